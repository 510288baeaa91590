"""Quotes and listings, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt

from kessan.operators import listings as ls
from kessan.operators import quotes as q
from kessan.schemas import LISTING_ATTRIBUTES
from tests.helpers import T0, chain, responses


def bar(day, code="9WJ10", close=100.0, factor=1.0, adj=None, volume=10.0, high=None, low=None):
    return {"Date": day, "Code": code, "Open": close, "High": high if high is not None else close,
            "Low": low if low is not None else close, "Close": close, "Volume": volume,
            "TurnoverValue": close * volume, "AdjustmentFactor": factor,
            "AdjustmentClose": adj if adj is not None else close}


def quote_rows():
    rows = []
    # One hot code polled again and again, with a revised close later.
    for i in range(6):
        rows += chain(f"r{i}", "daily_quotes", "daily_quotes",
                      [[bar("2025-01-06", close=100.0 + (i == 5)), bar("2025-01-07", close=110.0)],
                       [bar("2025-01-08", close=99.0, volume=0.0)]],
                      start=T0 + dt.timedelta(days=i))
    rows += chain("other", "daily_quotes", "daily_quotes",
                  [[bar("2025-01-06", code="13010", close=50.0, factor=2.0, adj=25.0),
                    bar("2025-01-07", code="13010", close=30.0, adj=30.0),
                    bar("2025-01-08", code="13010", close=-1.0, high=5.0, low=6.0)]])
    return rows


def test_latest_takes_the_newest_fetch(spark):
    bars = {(r.Code, r.Date.isoformat()): r for r in q.latest_bars(
        __import__("kessan.sources.datasets", fromlist=["x"]).scan_daily_quotes(responses(spark, quote_rows()))).collect()}
    assert len(bars) == 6
    assert bars[("9WJ10", "2025-01-06")].Close == 101.0
    revisions = q.quote_revisions(responses(spark, quote_rows())).collect()
    assert [(r.Code, r.Date.isoformat(), r.versions, r.fetches) for r in revisions] == [
        ("9WJ10", "2025-01-06", 2, 6)]


def test_checks_and_returns(spark):
    from kessan.sources.datasets import scan_daily_quotes
    bars = q.latest_bars(scan_daily_quotes(responses(spark, quote_rows())))
    rules = sorted((r.Code, r.Date.isoformat(), r.rule) for r in q.quote_anomalies(bars).collect())
    assert rules == [("13010", "2025-01-08", "close_outside_range"), ("13010", "2025-01-08", "high_below_low"),
                     ("13010", "2025-01-08", "negative"), ("13010", "2025-01-08", "open_outside_range")]
    returns = {(r.Code, r.Date.isoformat()): r.ret for r in q.daily_returns(bars).collect()}
    assert abs(returns[("9WJ10", "2025-01-07")] - (110.0 / 101.0 - 1)) < 1e-12
    assert ("9WJ10", "2025-01-06") not in returns
    # 13010 split 2:1 on the 6th: 50 * (factors after it: 1, 1) = 50 but served 25.
    bad = {(r.Code, r.Date.isoformat()): r.expected for r in q.adjustment_consistency(bars).collect()}
    assert bad == {("13010", "2025-01-06"): 50.0}
    splits = [(r.Code, r.AdjustmentFactor) for r in q.split_events(bars).collect()]
    assert splits == [("13010", 2.0)]


def snapshot_rows():
    def rec(day, code, name, market="プライム"):
        values = dict.fromkeys(LISTING_ATTRIBUTES, "x")
        values.update({"Date": day, "Code": code, "CompanyName": name, "MarketCodeName": market})
        return values
    months = ["2025-01-01", "2025-02-01", "2025-03-01", "2025-04-01"]
    rows = []
    for i, day in enumerate(months):
        recs = [rec(day, "A", "Alpha", "グロース" if i >= 2 else "プライム")]
        if i != 1:
            recs.append(rec(day, "B", "Beta"))
        if i == 3:
            recs.append(rec(day, "C", None))
        rows += chain(f"s{i}", "listed_info", "info", [recs], start=T0 + dt.timedelta(days=i))
    # A later fetch of the first snapshot renames B; the later fetch wins.
    rows += chain("s0b", "listed_info", "info", [[rec(months[0], "B", "Beta2")]], start=T0 + dt.timedelta(days=9))
    return rows


def test_listing_history_changes_and_codes(spark):
    snaps = ls.snapshots(responses(spark, snapshot_rows()))
    history = sorted((r.Code, r.valid_from.isoformat(), r.valid_to and r.valid_to.isoformat(), r.CompanyName)
                     for r in ls.listing_history(snaps).collect())
    assert history == [("A", "2025-01-01", "2025-03-01", "Alpha"), ("A", "2025-03-01", None, "Alpha"),
                       ("B", "2025-01-01", "2025-02-01", "Beta2"), ("B", "2025-03-01", None, "Beta"),
                       ("C", "2025-04-01", None, None)]
    changes = sorted((r.Code, r.Date.isoformat(), r.attribute, r.old_value, r.new_value)
                     for r in ls.listing_changes(snaps).collect())
    assert changes == [("A", "2025-03-01", "MarketCodeName", "プライム", "グロース")]
    moves = sorted((r.Date.isoformat(), r.Code, r.change) for r in ls.new_and_delisted_codes(snaps).collect())
    assert moves == [("2025-02-01", "B", "delisted"), ("2025-03-01", "B", "listed"), ("2025-04-01", "C", "listed")]
    latest = {r.Code: (r.snapshot_date.isoformat(), r.MarketCodeName) for r in ls.listing_latest(snaps).collect()}
    assert latest == {"A": ("2025-04-01", "グロース"), "B": ("2025-04-01", "プライム"), "C": ("2025-04-01", "プライム")}


def test_market_as_of_a_bar(spark):
    snaps = ls.snapshots(responses(spark, snapshot_rows()))
    bars = spark.createDataFrame(
        [("A", dt.date(2024, 12, 31), 1.0), ("A", dt.date(2025, 3, 1), 2.0), ("A", dt.date(2025, 2, 15), 3.0)],
        "Code string, Date date, TurnoverValue double")
    got = sorted((r.Date.isoformat(), r.market) for r in ls.market_as_of(bars, snaps).collect())
    assert got == [("2024-12-31", None), ("2025-02-15", "プライム"), ("2025-03-01", "グロース")]


def test_null_codes_match_each_other(spark):
    day = dt.date
    bars = spark.createDataFrame([(None, day(2025, 1, 6)), (None, day(2025, 1, 8)), ("1", day(2025, 1, 6))], "Code string, Date date")
    days = spark.createDataFrame([(day(2025, 1, d), True) for d in (6, 7, 8)], "day date, is_open boolean")
    assert [tuple(r) for r in q.missing_quote_days(bars, days).collect()] == [(None, day(2025, 1, 7))]
    snaps = spark.createDataFrame([(c, day(2025, m, 1)) for c, m in [(None, 1), (None, 2), ("1", 1), ("2", 2)]], "Code string, snapshot_date date")
    assert sorted((r.Code, r.change) for r in ls.new_and_delisted_codes(snaps).collect()) == [("1", "delisted"), ("2", "listed")]
