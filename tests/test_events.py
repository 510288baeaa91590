"""Merge priority, announcement events, closures and the date fallback.

All companies and dates are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from kessan.functions.dates import ts_literal
from kessan.operators import announcements as ann
from kessan.operators import calendar as cal
from kessan.operators.dedup import keep_first
from tests.helpers import chain, responses

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def api_rows():
    records = [
        {"Date": "2025-07-24", "Code": "20480", "CompanyName": "みなと架空水産", "FiscalYear": "6月30日",
         "FiscalQuarter": "第１四半期", "SectorName": "食品"},
        {"Date": "", "AnnouncementDate": "2025-07-25", "Code": "77310", "CompanyName": None,
         "FiscalQuarter": None, "FiscalYear": ""},
        {"Date": "", "AnnouncementDate": "2025-07-29", "Code": "77310", "CompanyName": "later row"},
        {"Date": "2025-02-30", "Code": "99990", "CompanyName": "bad"},
        {"Date": "2025-9-1", "Code": "1,2;3", "CompanyName": "a\\b"},
    ]
    return chain("ann1", "announcement", "announcement", [records])


def sheet_frame(spark):
    return spark.createDataFrame(
        [("20480", "sheet copy", "2025-07-24", "2025-07-24", "", "", "2026", "w1", 6),
         ("2048", "みなと架空水産", "2025-07-24", "2025-07-24", "", "第１四半期", "2026", "w1", 7),
         ("2048", "second book", "2025-07-24", "2025-07-24", "", "", "2026", "w2", 6)],
        "Code string, CompanyName string, Date string, AnnouncementDate string, FiscalYearEnd string, "
        "FiscalQuarter string, FiscalYear string, input_id string, row_no bigint")


def merged(spark, monkeypatch):
    monkeypatch.setattr(ann, "sheet_announcements",
                        lambda pages, books: keep_first(sheet_frame(spark), ["Code", "Date"],
                                                        [F.col("input_id"), F.col("row_no")]))
    return ann.merged_rows(responses(spark, api_rows()), spark.range(0), spark.range(0))


def test_api_wins_and_codes_compare_as_text(spark, monkeypatch):
    rows = {(r.Code, r.Date): r for r in merged(spark, monkeypatch).collect()}
    assert rows[("20480", "2025-07-24")].source == "api"
    assert rows[("2048", "2025-07-24")].CompanyName == "みなと架空水産"
    # Rows with an empty Date share one key; the first in order wins.
    assert rows[("77310", "")].AnnouncementDate == "2025-07-25"
    assert len(rows) == 5


def test_events_fall_back_and_skip_bad_dates(spark, monkeypatch):
    events = {r.uid: r for r in ann.announcement_events(merged(spark, monkeypatch), ts_literal(RUN)).collect()}
    assert "99990-announcement-2025-02-30" not in events
    assert events["77310-announcement-2025-07-25"].summary == "[決算]  (77310)"
    assert events["20480-announcement-2025-07-24"].summary == "[決算] みなと架空水産 (20480) 第１四半期 6月30日"
    assert events["2048-announcement-2025-07-24"].summary == "[決算] みなと架空水産 (2048) 第１四半期 2026"
    assert events["1,2;3-announcement-2025-9-1"].event_date == dt.date(2025, 9, 1)
    rejected = ann.rejected_announcement_dates(merged(spark, monkeypatch)).collect()
    assert [(r.code, r.date_text) for r in rejected] == [("99990", "2025-02-30")]


def calendar_rows():
    days = [{"Date": "2024-01-01", "HolidayDivision": "0", "IsTradingDay": None},
            {"Date": "2024-01-02", "HolidayDivision": 3},
            {"Date": "2024-01-03", "HolidayDivision": 1, "IsTradingDay": False},
            {"Date": "2024-01-04"},
            {"Date": "2024-01-04", "HolidayDivision": 0},
            {"Date": "2024-01-05", "HolidayDivision": 2, "IsTradingDay": True},
            {"Date": "some day", "HolidayDivision": 0, "IsTradingDay": False}]
    return responses_rows(days)


def responses_rows(days):
    return chain("cal", "market_days", "market_days", [days[:4], days[4:]])


def test_closure_rule_and_division(spark):
    r = responses(spark, calendar_rows())
    closed = {row.day.isoformat(): row.division for row in cal.closed_days(r).collect()}
    assert closed == {"2024-01-01": 0, "2024-01-03": 1, "2024-01-04": 0}
    days = {row.day.isoformat(): (row.is_open, row.next_open_day and row.next_open_day.isoformat())
            for row in cal.next_trading_day(r).collect()}
    assert days["2024-01-01"] == (False, "2024-01-02")
    assert days["2024-01-04"] == (False, "2024-01-05")
    rejected = cal.rejected_closure_dates(r).collect()
    assert [x.date_text for x in rejected] == ["some day"]


def test_fallback_window(spark):
    r = responses(spark, calendar_rows())
    requests = spark.createDataFrame([
        ("granted", dt.date(2024, 1, 2), dt.date(2024, 1, 3), 200, ""),
        ("refused", dt.date(2026, 1, 1), dt.date(2026, 12, 31), 400, "covers 2024-01-01 ~ 2024-01-02"),
        ("reversed", dt.date(2026, 1, 1), dt.date(2026, 12, 31), 400, "covers 2024-01-05 ~ 2024-01-01"),
        ("none", dt.date(2026, 1, 1), dt.date(2026, 12, 31), 500, None),
        ("backwards", dt.date(2024, 1, 5), dt.date(2024, 1, 1), 200, "")],
        "request_id string, from_date date, to_date date, status int, message string")
    got = sorted((x.request_id, x.day.isoformat(), x.used_fallback)
                 for x in cal.market_days_with_fallback(requests, r).collect())
    assert got == [("granted", "2024-01-02", False), ("granted", "2024-01-03", False),
                   ("refused", "2024-01-01", True), ("refused", "2024-01-02", True)]
    events = cal.closure_events_by_request(requests, r, ts_literal(RUN)).collect()
    assert sorted((e.request_id, e.uid) for e in events) == [
        ("granted", "holiday-2024-01-03"), ("refused", "holiday-2024-01-01")]
    assert {e.summary for e in events} == {"[休場日] 取引所休場"}
