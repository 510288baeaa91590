"""Quarterly results, valuations, reactions, current dates and what to fetch again.

All companies, prices and figures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kessan.operators.announcements import current_announcements
from kessan.operators.schedule import announcement_reschedules
from kessan.operators.statements import announcement_vs_disclosure, quarterly_results, results_surprise
from kessan.operators.valuation import ISSUED, TREASURY, daily_valuation, earnings_reaction, factor_portfolios, sector_indices
from kessan.schemas import STATEMENT_DATE_FIELDS, STATEMENT_FIELDS, STATEMENT_NUMBER_FIELDS
from kessan.sources.paged_json import page_chain_order
from tests.helpers import T0, chain, responses

STATEMENTS = T.StructType([T.StructField(f, T.DateType() if f in STATEMENT_DATE_FIELDS else T.DoubleType()
                                         if f in STATEMENT_NUMBER_FIELDS else T.StringType()) for f in STATEMENT_FIELDS])


def day(text):
    return dt.date.fromisoformat(text)


def statements(spark, *rows):
    whole = [{"LocalCode": "10010", "TypeOfDocument": "FYFinancialStatements_Consolidated_JP", "DisclosureNumber": str(i), **row}
             for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(f) for f in STATEMENT_FIELDS) for row in whole], STATEMENTS)


def bars(spark, *rows):
    return spark.createDataFrame([(c, day(d), close, close, factor) for c, d, close, factor in rows],
                                 "Code string, Date date, Close double, AdjustmentClose double, AdjustmentFactor double")


def test_quarterly_results(spark):
    def disclosed(end, period, sales, profit, on="2025-01-01", **more):
        return {"CurrentFiscalYearEndDate": day(end), "TypeOfCurrentPeriod": period, "NetSales": sales, "Profit": profit,
                "DisclosedDate": day(on), **more}
    found = quarterly_results(statements(
        spark, disclosed("2024-03-20", "1Q", 1.0, 1.0), disclosed("2024-03-31", "1Q", 100.0, -5.0),
        disclosed("2025-03-31", "1Q", 90.0, 7.0), disclosed("2025-03-31", "1Q", 110.0, 8.0, on="2025-02-01"),
        disclosed("2025-03-31", "2Q", 250.0, None), disclosed("2025-03-31", "FY", 900.0, 50.0),
        disclosed("2025-03-31", "3Q", 1.0, 1.0, TypeOfDocument="EarnForecastRevision"))).collect()
    got = {(str(r.CurrentFiscalYearEndDate), r.TypeOfCurrentPeriod): (r.sales, r.profit, r.sales_growth, r.profit_growth) for r in found}
    assert got == {("2024-03-20", "1Q"): (1.0, 1.0, None, None), ("2024-03-31", "1Q"): (100.0, -5.0, None, None),
                   ("2025-03-31", "1Q"): (110.0, 8.0, pytest.approx(0.1), None),
                   ("2025-03-31", "2Q"): (140.0, None, None, None), ("2025-03-31", "FY"): (None, None, None, None)}


def test_valuation_uses_what_was_known_and_restates_splits(spark):
    prices = bars(spark, ("10010", "2025-01-06", 10.0, 1.0), ("10010", "2025-01-07", 10.0, 0.5), ("10010", "2025-01-08", 6.0, 0.5),
                  ("10010", "2025-01-09", None, 0.5), ("10010", "2025-01-10", 3.0, 0.0), ("20020", "2025-01-08", 5.0, 1.0))
    known = statements(spark, {"DisclosedDate": day("2025-01-07"), ISSUED: 110.0, TREASURY: 10.0, "Equity": 600.0,
                               "NextYearForecastProfit": 60.0},
                       {"DisclosedDate": day("2025-01-09"), "Equity": -1.0, "ForecastProfit": 120.0})
    got = {(r.Code, r.Date.day): (r.market_cap, r.price_to_book, r.price_to_earnings) for r in daily_valuation(prices, known).collect()}
    assert got == {("10010", 6): (None, None, None), ("10010", 7): (None, None, None), ("10010", 8): (1200.0, 2.0, 20.0),
                   ("10010", 10): (1200.0, None, 10.0), ("20020", 8): (None, None, None)}


def test_moved_announcements(spark):
    fetches = {"a": [("13010", "2025-05-10", "1Q"), ("13010", "2025-05-12", "1Q"), ("20020", "2025-05-10", "1Q")],
               "b": [("20020", "2025-11-07", "1Q"), ("20020", "TBD", "1Q")],
               "c": [("13010", "2025-5-9", "1Q"), ("20020", "2025-11-07", "1Q"), ("20020", "2025-05-01", None)]}
    rows = [(name, T0 + dt.timedelta(hours=i), *row, None) for i, (name, found) in enumerate(fetches.items()) for row in found]
    api = spark.createDataFrame(rows, "request_id string, fetched_at timestamp, Code string, Date string, FiscalQuarter string, "
                                      "AnnouncementDate string")
    got = [(r.Code, str(r.old_date), str(r.new_date)) for r in announcement_reschedules(api).collect()]
    assert got == [("13010", "2025-05-10", "2025-05-09")]


def test_failed_pages_are_never_last(spark):
    rows = [*chain("good", "statements", "statements", [[], []]), *chain("failed", "statements", "statements", [[], []], statuses={1: 500}),
            *chain("list", "statements", "statements", [[]], bodies={0: "[{}]"})]
    got = sorted((r.request_id, r.position, r.is_last) for r in page_chain_order(responses(spark, rows)).collect())
    assert got == [("failed", 1, False), ("failed", 2, False), ("good", 1, False), ("good", 2, True), ("list", 1, False)]


def test_announcements_against_disclosures(spark):
    known = statements(spark, *({"DisclosedDate": day(d)} for d in ("2025-01-31", "2025-03-10", "2025-03-12", "2025-03-12")))
    events = spark.createDataFrame([(d + code, code, day(d)) for d, code in (
        ("2025-01-01", "10010"), ("2025-03-02", "10010"), ("2025-03-11", "10010"), ("2025-03-12", "10010"), ("2025-04-12", "10010"),
        ("2025-03-12", "20020"))], "uid string, code string, event_date date")
    got = {r.uid: (r.status, r.nearest_date and str(r.nearest_date)) for r in announcement_vs_disclosure(events, known).collect()}
    assert got == {"2025-01-0110010": ("other_date", "2025-01-31"), "2025-03-0210010": ("other_date", "2025-03-10"),
                   "2025-03-1110010": ("other_date", "2025-03-10"), "2025-03-1210010": ("on_date", "2025-03-12"),
                   "2025-04-1210010": ("none", None), "2025-03-1220020": ("none", None)}


def test_reaction_against_the_market(spark):
    prices = bars(spark, *((code, d, close, 1.0) for code, closes in {"10010": (100.0, 1.0, 110.0), "20020": (10.0, None, 9.0),
                                                                     "30030": (5.0, 5.0, None)}.items()
                           for d, close in zip(("2025-01-06", "2025-01-07", "2025-01-08"), closes)))
    known = statements(spark, {"DisclosedDate": day("2025-01-07")}, {"DisclosedDate": day("2025-01-08")},
                       {"DisclosedDate": day("2025-01-07"), "LocalCode": None})
    got = {r.DisclosureNumber: r for r in earnings_reaction(prices, known).collect()}
    assert (got["0"].before_date, got["0"].after_date) == (day("2025-01-06"), day("2025-01-08"))
    assert (got["0"].reaction, got["0"].market, got["0"].excess) == pytest.approx((0.1, 0.0, 0.1))
    assert (got["1"].before_date, got["1"].after_date, got["1"].reaction, got["1"].market) == (day("2025-01-07"), None, None, None)
    assert got["2"].before_date is None and got["2"].excess is None


def test_current_announcements_keep_the_first_in_merge_order(spark):
    rows = [("13010", "2025-05-10", "1Q"), ("1301", "2025-05-20", "1Q"), ("1301", "2025-05-10", "2Q"), ("13010", "2025-11-10", "1Q"),
            ("13010", "2026-05-12", "1Q"), ("2001", "2025-05-10", ""), ("2001", "2025-05-11", ""), (None, "2025-05-10", "1Q"),
            ("3001", "TBD", "1Q")]
    merged = spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], "Code string, Date string, FiscalQuarter string, i int")
    merged = merged.select("Code", "Date", "FiscalQuarter", F.struct("i").alias("_order"), F.lit("Made-up").alias("CompanyName"),
                           *(F.lit(None).cast("string").alias(c) for c in ("AnnouncementDate", "FiscalYear")))
    got = {r.uid for r in current_announcements(merged, T0).collect()}
    # 2025-11-10 is 174 days after a date that is itself superseded
    assert got == {"13010-announcement-2025-05-10", "13010-announcement-2026-05-12", "2001-announcement-2025-05-10",
                   "2001-announcement-2025-05-11"}


def test_results_surprise(spark):
    year = {"CurrentFiscalYearEndDate": day("2025-03-31")}
    given = lambda on, **more: {**year, "DisclosedDate": day(on), "TypeOfCurrentPeriod": "FY", **more}
    found = {r.DisclosureNumber: r for r in results_surprise(statements(
        spark, given("2024-05-01", ForecastNetSales=100.0, ForecastProfit=-10.0, TypeOfDocument="EarnForecastRevision"),
        given("2024-11-01", ForecastNetSales=120.0, ForecastOperatingProfit=0.0, TypeOfCurrentPeriod="2Q"),
        given("2025-05-01", NetSales=90.0, OperatingProfit=5.0, Profit=-5.0, ForecastNetSales=1.0, DisclosedTime="15:00"),
        given("2025-05-01", NetSales=150.0, DisclosedTime=None, LocalCode="20020"))).collect()}
    assert sorted(found) == ["2", "3"]
    assert tuple(found["2"])[4:] == (120.0, -0.25, 0.0, None, -10.0, 0.5)
    assert tuple(found["3"])[4:] == (None,) * 6


def test_sector_indices(spark):
    returns = spark.createDataFrame([(c, day(d), day(p), r) for c, d, p, r in [
        ("1", "2025-01-07", "2025-01-06", 0.1), ("2", "2025-01-07", "2025-01-06", -0.2), ("3", "2025-01-07", "2025-01-06", 0.5),
        ("1", "2025-01-08", "2025-01-07", 0.2), ("2", "2025-01-08", "2025-01-07", None)]], "Code string, Date date, prev_date date, ret double")
    values = spark.createDataFrame([(c, day(d), v) for c, d, v in [
        ("1", "2025-01-06", 30.0), ("2", "2025-01-06", 10.0), ("3", "2025-01-06", None), ("1", "2025-01-07", 33.0), ("2", "2025-01-07", 8.0)]],
        "Code string, Date date, market_cap double")
    snaps = spark.createDataFrame([("1", day("2025-01-01"), "Tea"), ("1", day("2025-01-07"), "Rice"), ("2", day("2025-01-07"), "Tea")],
                                  "Code string, snapshot_date date, Sector33CodeName string")
    found = {(r.scope, r.sector, r.Date.day): (r.codes, round(r.ret, 9), round(r.level, 9)) for r in sector_indices(returns, values, snaps).collect()}
    assert found == {("market", None, 7): (2, 0.025, 102.5), ("market", None, 8): (1, 0.2, 123.0),
                     ("sector", "Tea", 7): (1, 0.1, 110.0), ("sector", "Rice", 8): (1, 0.2, 120.0)}


def test_factor_portfolios(spark):
    values = spark.createDataFrame([(str(i), day("2025-01-20"), float(i)) for i in range(1, 8)] + [("1", day("2025-01-10"), 99.0), (None, day("2025-01-20"), 1.0)],
                                   "Code string, Date date, price_to_book double")
    prices = bars(spark, ("1", "2025-01-30", 10.0, 1.0), ("1", "2025-02-03", 50.0, 1.0), ("1", "2025-02-20", 12.0, 1.0),
                  ("1", "2025-02-21", 0.0, 1.0), ("2", "2025-01-30", 10.0, 1.0), ("2", "2025-02-20", 10.0, 1.0), ("3", "2025-03-03", 9.0, 1.0))
    found = {r.group: (r.companies, r.priced, r.mean_return and round(r.mean_return, 9)) for r in factor_portfolios(prices, values, groups=3).collect()}
    assert found == {1: (3, 2, 0.1), 2: (2, 0, None), 3: (2, 0, None)}
