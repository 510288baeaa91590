"""Announcement-date forecast, judged on held-out disclosures."""

from __future__ import annotations

import datetime as dt

from kessan.operators.forecast import predict_announcement_dates


def test_held_out_disclosures_are_predicted_closely(spark):
    rows = []
    # Made-up disclosure history: a regular reporter whose days drift by a day a year.
    for year in (2022, 2023, 2024):
        drift = year - 2022
        for period, month, day in (("FY", 5, 12), ("1Q", 8, 8), ("2Q", 11, 10), ("3Q", 2, 9)):
            y = year + 1 if period == "3Q" else year
            rows.append(("10010", dt.date(y, month, day + drift), period))
    # A company with a single disclosure falls back to the default gap.
    rows.append(("20020", dt.date(2024, 6, 1), "FY"))
    statements = spark.createDataFrame(rows, "LocalCode string, DisclosedDate date, TypeOfCurrentPeriod string")
    # Hold out everything after the cut and forecast it.
    cut = dt.date(2024, 12, 31)
    scheduled = spark.createDataFrame([("3003",)], "code string")
    got = {r.Code: r for r in predict_announcement_dates(statements, scheduled, cut).collect()}
    held_out = [d for c, d, p in rows if c == "10010" and d > cut]
    assert got["10010"].next_period == "3Q"
    assert abs((got["10010"].predicted_date - min(held_out)).days) <= 2
    assert got["20020"].predicted_date == dt.date(2025, 3, 1)  # the first multiple of 91 days after the cut
    assert got["20020"].basis == "median_gap"


def test_scheduled_companies_are_left_out(spark):
    statements = spark.createDataFrame([("10010", dt.date(2024, 5, 1), "FY")],
                                       "LocalCode string, DisclosedDate date, TypeOfCurrentPeriod string")
    scheduled = spark.createDataFrame([("1001",)], "code string")
    assert predict_announcement_dates(statements, scheduled, dt.date(2024, 6, 1)).count() == 0
