"""Market days, closures and the calendar-window fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessan.functions.dates import format_ymd, parse_ymd
from kessan.functions.numbers import to_integer
from kessan.functions.periods import extract_period, valid_period
from kessan.functions.text import non_empty
from kessan.sources.datasets import is_closed_record, scan_market_days
from kessan.sources.memo import memoized

CLOSURE_TITLE = "[休場日] 取引所休場"

# The same result in DuckDB SQL over the landed ``calendar_requests`` table.
# RE2 has no Unicode white-space class, so the white space is spelled out.
SUBSCRIPTION_PERIODS_SQL = r"""
SELECT request_id,
       nullif(regexp_extract(message, '([0-9]{4}-[0-9]{2}-[0-9]{2})' || ws || '~' || ws
                             || '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS period_from,
       nullif(regexp_extract(message, '([0-9]{4}-[0-9]{2}-[0-9]{2})' || ws || '~' || ws
                             || '([0-9]{4}-[0-9]{2}-[0-9]{2})', 2), '') AS period_to
FROM calendar_requests,
     (SELECT '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*' AS ws)
"""


def market_day_records(responses: DataFrame) -> DataFrame:
    """Calendar records with their parsed day and closure flag."""
    return memoized(responses, "market_day_records", lambda: _market_day_records(responses))


def _market_day_records(responses: DataFrame) -> DataFrame:
    md = scan_market_days(responses)
    return md.select(
        "Date", "HolidayDivision", "IsTradingDay",
        parse_ymd(F.col("Date")).alias("day"),
        to_integer(F.col("HolidayDivision")).alias("division"),
        is_closed_record(F.col("HolidayDivision"), F.col("IsTradingDay")).alias("closed"))


def closed_days(responses: DataFrame) -> DataFrame:
    """Distinct closure days; a day is closed if any of its records says so.
    ``division`` is the smallest integer division among its records."""
    days = market_day_records(responses).filter(F.col("day").isNotNull())
    return (days.groupBy("day")
            .agg(F.bool_or("closed").alias("closed"), F.min("division").alias("division"))
            .filter("closed").select("day", F.col("division").cast("int").alias("division")))


def market_days(responses: DataFrame) -> DataFrame:
    """Every distinct valid day of the landed calendar with ``is_open``."""
    days = market_day_records(responses).filter(F.col("day").isNotNull())
    return days.groupBy("day").agg((~F.bool_or("closed")).alias("is_open"))


def next_trading_day(responses: DataFrame) -> DataFrame:
    """Each calendar day with whether it is open and its neighbouring open days.

    The trading calendar holds one row per calendar day (about 365 a year)
    and does not grow with the other data, so ordering it in one window is
    cheap; the scan and grouping before it run fully in parallel.
    """
    days = market_days(responses)
    open_day = F.when(F.col("is_open"), F.col("day"))
    ordered = Window.orderBy("day")
    after = ordered.rowsBetween(1, Window.unboundedFollowing)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "day", "is_open",
        F.first(open_day, ignorenulls=True).over(after).alias("next_open_day"),
        F.last(open_day, ignorenulls=True).over(before).alias("prev_open_day"))


def subscription_periods(requests: DataFrame) -> DataFrame:
    """The first ``D1 ~ D2`` period named in each request's message, as text."""
    period = extract_period(F.col("message"))
    return requests.select("request_id", period["period_from"].alias("period_from"),
                           period["period_to"].alias("period_to"))


def request_windows(requests: DataFrame) -> DataFrame:
    """``request_id, lo, hi, used_fallback`` for requests with a usable window.

    A granted request (status 200) uses its own window; a refused one uses
    the covered period its message names, when both dates are real and
    ordered, even if that period lies in the past.
    """
    period = extract_period(F.col("message"))
    fallback = valid_period(period["period_from"], period["period_to"])
    granted = F.col("status") == 200
    windows = requests.select(
        "request_id",
        F.when(granted, F.col("from_date")).otherwise(fallback["lo"]).alias("lo"),
        F.when(granted, F.col("to_date")).otherwise(fallback["hi"]).alias("hi"),
        (~granted).alias("used_fallback"))
    return windows.filter(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))


def market_days_with_fallback(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per request and known market day inside its window."""
    windows = request_windows(requests)
    days = market_days(responses).select("day")
    expanded = windows.select("request_id", "used_fallback",
                              F.explode(F.sequence("lo", "hi")).alias("day"))
    return expanded.join(days, "day").select("request_id", "day", "used_fallback")


def closure_events(days: DataFrame, run_ts, keep: tuple[str, ...] = ()) -> DataFrame:
    """All-day closure events for a frame with a ``day`` column."""
    return days.select(
        *keep,
        F.concat(F.lit("holiday-"), format_ymd(F.col("day"))).alias("uid"),
        F.lit(CLOSURE_TITLE).alias("summary"),
        F.col("day").alias("event_date"),
        F.lit(run_ts).cast("timestamp").alias("dtstamp"))


def closure_events_by_request(requests: DataFrame, responses: DataFrame, run_ts) -> DataFrame:
    """One closure event per request and closed day in its window."""
    days = market_days_with_fallback(requests, responses)
    closed = closed_days(responses).select("day")
    return closure_events(days.join(closed, "day"), run_ts, keep=("request_id",))


def closures_in_window(responses: DataFrame, as_of, run_ts, days: int = 365) -> DataFrame:
    """Closure events for ``as_of`` to ``as_of + days`` from the landed calendar."""
    start = F.lit(as_of).cast("date")
    closed = closed_days(responses).filter(
        (F.col("day") >= start) & (F.col("day") <= F.date_add(start, days)))
    return closure_events(closed, run_ts)


def rejected_closure_dates(responses: DataFrame) -> DataFrame:
    """Closure records whose date text is present but unparsable."""
    recs = market_day_records(responses)
    return (recs.filter(F.col("closed") & non_empty(F.col("Date")) & F.col("day").isNull())
            .select(F.lit(None).cast("string").alias("code"), F.col("Date").alias("date_text")))
