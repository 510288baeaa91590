"""Column functions on literal cases, including odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kessan.functions.codes import sheet_code, watch_code
from kessan.functions.dates import parse_ymd
from kessan.functions.numbers import to_integer, to_number
from kessan.functions.periods import extract_period
from kessan.functions.text import clean_text
from kessan.functions.urls import resolve_url, url_base


def one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_ymd_accepts_real_dates_only(spark):
    got = one_column(spark, ["2025-08-05", "2025-8-5", "2025-02-30", "TBD", "未定", "2025/07/24",
                             "2025-001-05", " 2025-01-05", "", None], parse_ymd)
    assert got == [dt.date(2025, 8, 5), dt.date(2025, 8, 5), None, None, None, None, None, None,
                   None, None]


def test_to_number_rejects_text_around_digits(spark):
    got = one_column(spark, ["3600", "-2.5", "1e3", "-", "", "1d", "NaN", " 1", None], to_number)
    assert got == [3600.0, -2.5, 1000.0, None, None, None, None, None, None]


def test_to_integer_needs_an_integer(spark):
    assert one_column(spark, ["0", "3", "0.0", "x", None], to_integer) == [0, 3, None, None, None]


def test_sheet_code_pads_numbers_and_strips_text(spark):
    df = spark.createDataFrame(
        [("number", "25"), ("number", "2048.0"), ("number", "20480"), ("text", " 130A "),
         ("text", "25"), ("text", "　2048\t")], "kind string, value string")
    got = [r[0] for r in df.select(sheet_code(F.col("kind"), F.col("value"))).collect()]
    assert got == ["0025", "2048", "20480", "130A", "25", "2048"]


def test_watch_code_normalises(spark):
    got = one_column(spark, [" 2048 ", "9wj1", "20480", "  ", None, "481B0"], watch_code)
    assert got == ["20480", "9WJ10", "20480", None, None, "481B0"]


def test_clean_text_strips_unicode_space(spark):
    got = one_column(spark, ["　name\t", None, " a b "], clean_text)
    assert got == ["name", "", "a b"]


def test_resolve_url_branches(spark):
    df = spark.createDataFrame([("/a.xlsx",), ("a.xlsx",), ("https://h/a.xlsx",), ("//h/a.xlsx",)], "h string")
    base = F.lit("https://www.exchange.example")
    got = [r[0] for r in df.select(resolve_url(F.col("h"), base)).collect()]
    assert got == ["https://www.exchange.example/a.xlsx", "https://www.exchange.example/a.xlsx",
                   "https://h/a.xlsx", "https://www.exchange.example//h/a.xlsx"]
    assert one_column(spark, ["https://www.x.example/p/q?x=1", "not a url"], url_base) == [
        "https://www.x.example", None]


def test_extract_period_cases(spark):
    df = spark.createDataFrame([
        ("Data can be read from 2022-04-04 ~ 2024-04-03 with this plan.",),
        ("allowed=2021-07-01~2021-09-30;",),
        ("The service is closed for maintenance.",),
        ("wide tilde 2024-01-01 〜 2024-12-31",),
        ("ideographic space 2024-01-01　~　2024-12-31",),
        ("two: 2024-01-01 ~ 2024-02-01 and 2025-01-01 ~ 2025-02-01",),
        (None,)], "m string")
    got = [tuple(r[0]) for r in df.select(extract_period(F.col("m"))).collect()]
    assert got == [("2022-04-04", "2024-04-03"), ("2021-07-01", "2021-09-30"), (None, None),
                   (None, None), ("2024-01-01", "2024-12-31"), ("2024-01-01", "2024-02-01"),
                   (None, None)]
