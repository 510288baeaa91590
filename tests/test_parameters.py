"""The optional conditions of the dataset scans, and weekly and monthly bars."""

from __future__ import annotations

import datetime as dt

import pytest

from kessan.plans import incremental, store
from kessan.sources import datasets, memo
from kessan.sources.landing import Landing
from tests.helpers import T0, chain, responses

DAY = dt.date


def bar(code, date, close=None, **more):
    return {"Code": code, "Date": date, "AdjustmentClose": close, **more}


@pytest.fixture(scope="module")
def landed(spark):
    """Landed pages of four datasets, with values made up for the test."""
    quotes = [[bar("11110", "2024-01-30", 5), bar("22220", "2024-1-31", 7)], [bar("11110", "2024-02-01", 6), bar("11110", "TBD")]]
    listed = [[{"Code": "11110", "Date": "2024-01-31"}, {"Code": "22220", "Date": "2024-01-31"}, {"Code": "11110", "Date": "2024-02-29"}]]
    figures = [[{"LocalCode": "11110", "DisclosedDate": "2024-05-10"}, {"LocalCode": "22220", "DisclosedDate": "2024-05-13"},
                {"LocalCode": "11110", "DisclosedDate": "2024-08-09"}]]
    days = [[{"Date": "2024-05-03", "HolidayDivision": 0}, {"Date": "2024-05-07", "HolidayDivision": "1"}, {"Date": "2024-05-04", "HolidayDivision": "0"}]]
    return responses(spark, chain("q", "daily_quotes", "daily_quotes", quotes) + chain("l", "listed_info", "info", listed)
                     + chain("s", "statements", "statements", figures) + chain("m", "market_days", "market_days", days))


def test_conditions_of_each_scan(landed):
    quotes = lambda **c: sorted((r.Code, r.Date.day) for r in datasets.scan_daily_quotes(landed, **c).collect())
    assert quotes(code="11110", from_="2024-01-30") == [("11110", 1), ("11110", 30)]
    assert quotes(from_="2024-01-31", to="2024-02-01") == [("11110", 1), ("22220", 31)]
    assert quotes(to="2024-01-30") == [("11110", 30)]
    listed = lambda **c: sorted((r.Code, r.Date) for r in datasets.scan_listed_info(landed, **c).collect())
    assert listed(code="11110", date="2024-02-29") == [("11110", "2024-02-29")]
    assert listed(date="2024-01-31") == [("11110", "2024-01-31"), ("22220", "2024-01-31")]
    figures = lambda **c: sorted((r.LocalCode, r.DisclosedDate) for r in datasets.scan_statements(landed, **c).collect())
    assert figures(code="11110", to="2024-05-31") == [("11110", "2024-05-10")]
    assert figures(date="2024-05-13") == [("22220", "2024-05-13")]
    assert figures(from_="2024-05-13") == [("11110", "2024-08-09"), ("22220", "2024-05-13")]
    days = lambda **c: sorted(r.Date for r in datasets.scan_market_days(landed, **c).collect())
    assert days(holidaydivision="0", from_="2024-05-04") == ["2024-05-04"]
    assert days(to="2024-05-04") == ["2024-05-03", "2024-05-04"]


def test_a_condition_leaves_nothing_written_for_others(landed, monkeypatch):
    datasets.scan_daily_quotes(landed, code="1")  # the checks of the pages are kept
    fresh = landed.select("*")
    memo._slot(fresh).update({k: v for k, v in memo._slot(landed).items() if k[0] == "pages"})
    monkeypatch.setattr(memo, "materialize", lambda df: pytest.fail("records were written before the condition"))
    assert datasets.scan_daily_quotes(fresh, code="11110", to="2024-01-30").count() == 1


def test_price_bars(spark, scratch):
    pages = [[bar("1", "2024-01-29", 10, AdjustmentOpen=9, AdjustmentHigh=12, AdjustmentLow=8, AdjustmentVolume=5, TurnoverValue=50),
              bar("1", "2024-01-31", None, AdjustmentHigh=13), bar("1", "2024-02-02", 11, AdjustmentOpen=10, AdjustmentLow=7, AdjustmentVolume=1),
              bar("2", "2024-02-02", None)]]
    again = [[bar("1", "2024-02-02", 15, AdjustmentOpen=10, AdjustmentLow=7, AdjustmentVolume=1)]]
    rows = chain("a", "daily_quotes", "daily_quotes", pages)
    responses(spark, rows).write.parquet(f"{scratch}/in/1")
    landing = lambda: Landing(spark.read.parquet(f"{scratch}/in/*"), *[None] * 4)
    bars = lambda **c: {(r.Code, r.period, r.start): tuple(r)[3:] for r in incremental.price_bars(landing(), f"{scratch}/bars", **c).collect()}
    everything = bars()
    assert everything == {
        ("1", "week", DAY(2024, 1, 29)): (9, 13, 7, 11, 6, 50, 2), ("1", "month", DAY(2024, 1, 1)): (9, 13, 8, 10, 5, 50, 1),
        ("1", "month", DAY(2024, 2, 1)): (10, None, 7, 11, 1, None, 1), ("2", "week", DAY(2024, 1, 29)): (None,) * 6 + (0,),
        ("2", "month", DAY(2024, 2, 1)): (None,) * 6 + (0,)}
    first = store.current(spark, f"{scratch}/bars")
    assert bars(code="1") == {k: v for k, v in everything.items() if k[0] == "1"}
    assert bars(code="1", from_="2024-01-30", to="2024-01-31") == {
        ("1", "week", DAY(2024, 1, 29)): (None, 13, None, None, None, None, 0), ("1", "month", DAY(2024, 1, 1)): (None, 13, None, None, None, None, 0)}
    assert store.current(spark, f"{scratch}/bars") == first  # the same files are taken in once
    responses(spark, chain("b", "daily_quotes", "daily_quotes", again, start=T0 + dt.timedelta(days=1))).write.parquet(f"{scratch}/in/2")
    assert bars(code="1")["1", "month", DAY(2024, 2, 1)][3] == 15
