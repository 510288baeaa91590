"""Daily price bars: the latest version per key, revisions, checks and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessan.operators.dedup import keep_latest
from kessan.schemas import QUOTE_NUMBER_FIELDS
from kessan.sources.datasets import scan_daily_quotes
from kessan.sources.memo import memoized

BAR_COLUMNS = ["Code", "Date", *QUOTE_NUMBER_FIELDS, "fetched_at"]


def fetch_order() -> list:
    """Latest fetch first; ties by greater request id, then earlier page and item."""
    return [F.col("fetched_at"), F.col("request_id"),
            -F.col("page_index"), -F.col("item_no")]


def latest_bars(quotes: DataFrame) -> DataFrame:
    """One bar per ``(Code, Date)`` from a frame of scanned quote records.

    The winner is picked by a grouped ``max_by`` that combines map-side, so
    a code polled again and again (many copies of one key) never lands
    whole in one task.
    """
    rows = quotes.filter(F.col("Date").isNotNull()).select(
        *BAR_COLUMNS, "request_id", "page_index", "item_no")
    return keep_latest(rows, ["Code", "Date"], fetch_order()).select(*BAR_COLUMNS)


def quotes_latest(responses: DataFrame) -> DataFrame:
    return memoized(responses, "quotes_latest", lambda: latest_bars(scan_daily_quotes(responses)))


def price_bars(bars: DataFrame) -> DataFrame:
    """Weekly and monthly bars from the latest daily ones, one row per code, period and start.

    A figure skips days on which it is null.  Weeks start on Monday; a period of
    which only some days are given covers those.
    """
    periods = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("Date", p).alias("start")) for p in ("week", "month"))))
    day_with = lambda field: F.when(F.col(field).isNotNull(), F.col("Date"))
    return (bars.select("*", periods.alias("of")).groupBy("Code", "of.period", "of.start").agg(
        F.min_by("AdjustmentOpen", day_with("AdjustmentOpen")).alias("open"), F.max("AdjustmentHigh").alias("high"),
        F.min("AdjustmentLow").alias("low"), F.max_by("AdjustmentClose", day_with("AdjustmentClose")).alias("close"),
        F.sum("AdjustmentVolume").alias("volume"), F.sum("TurnoverValue").alias("turnover"),
        F.count("AdjustmentClose").alias("days")))


def quote_revisions(responses: DataFrame) -> DataFrame:
    """Bars whose values changed between fetches, with the number of versions."""
    quotes = scan_daily_quotes(responses).filter(F.col("Date").isNotNull())
    values = F.struct(*[F.col(f) for f in QUOTE_NUMBER_FIELDS])
    return (quotes.groupBy("Code", "Date").agg(
        F.count_distinct(values).alias("versions"),
        F.count_distinct("request_id").alias("fetches"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"))
        .filter(F.col("versions") > 1))


# Bar validation rules: name and the condition that breaks it.
def _rules():
    c = F.col
    negative = None
    for f in ["Open", "High", "Low", "Close", "Volume", "TurnoverValue"]:
        cond = F.coalesce(c(f) < 0, F.lit(False))
        negative = cond if negative is None else (negative | cond)
    return [
        ("high_below_low", c("High") < c("Low")),
        ("close_outside_range", (c("Close") < c("Low")) | (c("Close") > c("High"))),
        ("open_outside_range", (c("Open") < c("Low")) | (c("Open") > c("High"))),
        ("negative", negative),
        ("missing_close", c("Close").isNull() & (c("Volume") > 0)),
        ("bad_factor", c("AdjustmentFactor") <= 0),
    ]


def quote_anomalies(bars: DataFrame) -> DataFrame:
    """One row per bar and broken rule; a null comparison breaks nothing."""
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _rules()])
    return (bars.select("Code", "Date", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule")))


def split_events(bars: DataFrame) -> DataFrame:
    return (bars.filter(F.col("AdjustmentFactor").isNotNull() & (F.col("AdjustmentFactor") != 1))
            .select("Code", "Date", "AdjustmentFactor"))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Close-to-close returns on adjusted closes within each code.

    After de-duplication a code has one bar per day, so a window per code
    is bounded by the number of trading days.
    """
    w = Window.partitionBy("Code").orderBy("Date")
    rows = bars.filter(F.col("AdjustmentClose").isNotNull()).select(
        "Code", "Date", "AdjustmentClose",
        F.lag("Date").over(w).alias("prev_date"),
        F.lag("AdjustmentClose").over(w).alias("prev_close"))
    return rows.filter(F.col("prev_date").isNotNull()).select(
        "Code", "Date", "prev_date",
        F.when(F.col("prev_close") != 0, F.col("AdjustmentClose") / F.col("prev_close") - 1)
        .alias("ret"))


def adjustment_consistency(bars: DataFrame) -> DataFrame:
    """Bars whose adjusted close disagrees with close times later factors.

    The product of later factors is a running product over the code's bars
    in descending date order, so each bar is visited once.
    """
    w = Window.partitionBy("Code").orderBy(F.col("Date").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    later = F.product(F.coalesce(F.col("AdjustmentFactor"), F.lit(1.0))).over(w)
    rows = bars.select("Code", "Date", "Close", "AdjustmentClose",
                       (F.col("Close") * F.coalesce(later, F.lit(1.0))).alias("expected"))
    tolerance = F.greatest(F.lit(0.1), F.lit(0.001) * F.abs(F.col("expected")))
    return (rows.filter(F.col("Close").isNotNull() & F.col("AdjustmentClose").isNotNull()
                        & (F.abs(F.col("AdjustmentClose") - F.col("expected")) > tolerance))
            .select("Code", "Date", "AdjustmentClose", "expected"))


def approx_distinct_codes_per_day(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct codes per day over all landed quotes."""
    quotes = scan_daily_quotes(responses).filter(F.col("Date").isNotNull())
    return quotes.groupBy("Date").agg(
        F.approx_count_distinct("Code", rsd).cast("double").alias("codes_estimate"))


def quotes_on_closed_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Bars dated on a closed day, or on a day the calendar does not know."""
    joined = bars.select("Code", "Date").join(
        days.select(F.col("day").alias("Date"), "is_open"), "Date", "left")
    return joined.select(
        "Code", "Date",
        F.when(F.col("is_open").isNull(), "unknown_day").when(~F.col("is_open"), "closed")
        .alias("reason")).filter(F.col("reason").isNotNull())


def missing_quote_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Open days inside each code's quoted range that have no bar.

    Each code's range is expanded into its days (the output is of the same
    order), matched against the open days and anti-joined with the bars.
    """
    ranges = bars.groupBy("Code").agg(F.min("Date").alias("lo"), F.max("Date").alias("hi"))
    open_days = days.filter("is_open").select("day")
    expanded = ranges.select("Code", F.explode(F.sequence("lo", "hi")).alias("day"))
    present = bars.select(F.col("Code").alias("_code"), F.col("Date").alias("_day"))
    return (expanded.join(open_days, "day")
            .join(present, F.col("Code").eqNullSafe(F.col("_code")) & (F.col("day") == F.col("_day")), "left_anti")
            .select("Code", "day"))
