"""Forecast the next earnings announcement of companies without a schedule.

Companies tend to report each period on about the same day every year, so
the forecast for a company's next period is the next anniversary of the day it
last disclosed that same period type.  When the company has no disclosure of
that period type yet, its latest disclosure is moved on by its median gap
between disclosures (91 days when it has a single one).  Forecasts always lie
after the as-of day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessan.functions.codes import five_char_code

# Order of reporting periods within a fiscal year.
PERIOD_CYCLE = ["1Q", "2Q", "3Q", "FY"]
DEFAULT_GAP_DAYS = 91


def next_period(period):
    out = F.lit(None).cast("string")
    for current, following in zip(PERIOD_CYCLE, PERIOD_CYCLE[1:] + PERIOD_CYCLE[:1]):
        out = F.when(period == current, F.lit(following)).otherwise(out)
    return out


def disclosure_history(statements: DataFrame) -> DataFrame:
    """One row per company and disclosure day with its period type."""
    return (statements.filter(F.col("LocalCode").isNotNull() & F.col("DisclosedDate").isNotNull())
            .select(F.col("LocalCode").alias("Code"), "DisclosedDate", "TypeOfCurrentPeriod").distinct())


def predict_announcement_dates(statements: DataFrame, scheduled_codes: DataFrame, as_of) -> DataFrame:
    """``Code, last_disclosed, next_period, predicted_date, basis`` for every
    company with disclosures up to ``as_of`` and no scheduled announcement
    on or after it.  ``scheduled_codes`` holds ``code`` values (4- or
    5-character forms)."""
    start = F.lit(as_of).cast("date")
    history = disclosure_history(statements).filter(F.col("DisclosedDate") <= start)
    w = Window.partitionBy("Code").orderBy("DisclosedDate")
    gaps = history.select("Code", F.datediff("DisclosedDate", F.lag("DisclosedDate").over(w)).alias("gap"))
    typical = gaps.groupBy("Code").agg(F.percentile_approx("gap", 0.5, 1000).alias("gap"))
    last = history.groupBy("Code").agg(
        F.max_by(F.struct("DisclosedDate", "TypeOfCurrentPeriod"), "DisclosedDate").alias("l"))
    last = last.select("Code", F.col("l.DisclosedDate").alias("last_disclosed"),
                       next_period(F.col("l.TypeOfCurrentPeriod")).alias("next_period"))
    same_period = history.groupBy("Code", F.col("TypeOfCurrentPeriod").alias("next_period")).agg(
        F.max("DisclosedDate").alias("previous_same"))
    joined = last.join(same_period, ["Code", "next_period"], "left").join(typical, "Code", "left")
    # The first anniversary, or multiple of the gap, after the as-of day.
    years = F.floor(F.months_between(start, "previous_same") / 12) + 1
    by_year = F.add_months(F.col("previous_same"), (12 * years).cast("int"))
    gap = F.coalesce(F.col("gap"), F.lit(DEFAULT_GAP_DAYS))
    gaps_passed = F.floor(F.datediff(start, "last_disclosed") / gap) + 1
    by_gap = F.date_add(F.col("last_disclosed"), (gaps_passed * gap).cast("int"))
    out = joined.select(
        "Code", "last_disclosed", "next_period",
        F.when(F.col("previous_same").isNotNull(), by_year).otherwise(by_gap).alias("predicted_date"),
        F.when(F.col("previous_same").isNotNull(), "same_period_last_year").otherwise("median_gap").alias("basis"))
    scheduled = scheduled_codes.select(five_char_code(F.col("code")).alias("Code")).distinct()
    return out.join(scheduled, five_char_code(out["Code"]) == scheduled["Code"], "left_anti")
