"""Values whose exact text decides: numbers, links, damaged workbooks, forecasts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kessan.functions.numbers import to_integer, to_number
from kessan.operators.forecast import predict_announcement_dates
from kessan.plans.landed import _output_root
from kessan.sources.links import extract_links
from kessan.sources.xlsx import WorkbookError, read_first_sheet
from tests.test_workbooks import ROWS, STRINGS, make_xlsx


def test_numbers_allow_no_surrounding_text(spark):
    df = spark.createDataFrame([("3600",), ("3600\n",), ("\n3600",), (" 1",)], "s string")
    rows = df.select(to_number(F.col("s")), to_integer(F.col("s"))).collect()
    assert [tuple(r) for r in rows] == [(3600.0, 3600), (None, None), (None, None), (None, None)]


def test_links_after_attributes_with_markup(spark):
    html = ('<a title="a > b" href="/x.xlsx">x</a> <a data-t=\' href="no" \' class=c HREF=y.xlsx>y</a>'
            '<abbr href="no">z</abbr> <a download href=\'/z.xlsx\'>z</a> <a name="n">n</a>')
    pages = spark.createDataFrame([(1, "https://host.example/p", html)], "page_id long, url string, html string")
    assert [r.href for r in extract_links(pages).orderBy("link_no").collect()] == ["/x.xlsx", "y.xlsx", "/z.xlsx"]


def test_damaged_workbooks_fail_in_one_way():
    """The bytes are damaged on purpose, in random places."""
    draw, whole = random.Random(3), make_xlsx(ROWS, STRINGS)
    for _ in range(300):
        content = bytearray(whole)
        for _ in range(draw.randint(1, 20)):
            content[draw.randrange(len(content))] = draw.randrange(256)
        try:
            read_first_sheet(bytes(content))
        except WorkbookError:
            pass
    with pytest.raises(WorkbookError):
        read_first_sheet(b"not a workbook")


def test_forecasts_lie_after_the_as_of_day(spark):
    """Made-up disclosures: one company stopped years ago, one has a single disclosure."""
    rows = [("10010", dt.date(2021, 2, 10), "3Q"), ("10010", dt.date(2021, 5, 12), "FY"), ("10010", dt.date(2020, 8, 5), "1Q"),
            ("20020", dt.date(2024, 1, 9), "1Q")]
    statements = spark.createDataFrame(rows, "LocalCode string, DisclosedDate date, TypeOfCurrentPeriod string")
    day = dt.date(2026, 6, 1)
    found = {r.Code: r for r in predict_announcement_dates(statements, spark.createDataFrame([], "code string"), day).collect()}
    assert found["10010"].predicted_date == dt.date(2026, 8, 5)
    assert day < found["20020"].predicted_date <= day + dt.timedelta(days=91)


def test_each_landing_has_its_own_stored_tables(spark):
    assert _output_root(spark, "quotes", "/a") == _output_root(spark, "quotes", "/a/") != _output_root(spark, "quotes", "/b")
