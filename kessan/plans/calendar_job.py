"""The calendar job: announcements and closures as one event set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.functions.dates import ts_literal, utc_day
from kessan.operators.announcements import (announcement_events, current_announcements, merged_rows,
                                            rejected_announcement_dates)
from kessan.operators.calendar import closure_events_by_request, closures_in_window, rejected_closure_dates
from kessan.sources.landing import Landing
from kessan.sources.memo import memoized

EVENT_COLUMNS = ["uid", "summary", "event_date", "dtstamp", "kind", "code"]


def latest_request(requests: DataFrame) -> DataFrame:
    """The calendar request with the latest ``requested_at`` (ties: greater id),
    as a one-row frame of ``request_id``."""
    return requests.agg(F.max_by("request_id", F.struct("requested_at", "request_id"))
                        .alias("request_id"))


def chosen_request(requests: DataFrame, request_id: str | None) -> DataFrame:
    if request_id is None:
        return latest_request(requests)
    return requests.filter(F.col("request_id") == request_id).select("request_id")


def merged_announcement_events(landing: Landing, run_ts) -> DataFrame:
    merged = merged_rows(landing.api_responses, landing.web_pages, landing.workbooks)
    return announcement_events(merged, ts_literal(run_ts))


def calendar_events(landing: Landing, run_ts, request_id: str | None = None) -> DataFrame:
    """Announcement events (never filtered by date) plus the closure events
    of one calendar request, all stamped with ``run_ts``."""
    return memoized(landing, ("events", str(run_ts), request_id),
                    lambda: _calendar_events(landing, run_ts, request_id))


def _calendar_events(landing: Landing, run_ts, request_id: str | None) -> DataFrame:
    stamp = ts_literal(run_ts)
    announcements = merged_announcement_events(landing, run_ts).select(
        "uid", "summary", "event_date", "dtstamp", F.lit("announcement").alias("kind"), "code")
    request = chosen_request(landing.calendar_requests, request_id)
    requests = landing.calendar_requests.join(request, "request_id", "left_semi")
    closures = closure_events_by_request(requests, landing.api_responses, stamp).select(
        "uid", "summary", "event_date", "dtstamp", F.lit("closure").alias("kind"),
        F.lit(None).cast("string").alias("code"))
    return announcements.unionByName(closures).dropDuplicates(["uid"])


def company_events(landing: Landing, run_ts, sources: tuple[str, str] = ("api", "sheet")) -> DataFrame:
    """Each company's announcements once per quarter, and the closures of the
    365 days from ``run_ts`` on."""
    stamp = ts_literal(run_ts)
    merged = merged_rows(landing.api_responses, landing.web_pages, landing.workbooks, sources)
    announcements = current_announcements(merged, stamp).withColumn("kind", F.lit("announcement"))
    closures = (closures_in_window(landing.api_responses, utc_day(stamp), stamp)
                .withColumn("kind", F.lit("closure")).withColumn("code", F.lit(None).cast("string")))
    return announcements.unionByName(closures).select(*EVENT_COLUMNS)


def rejected_dates(landing: Landing) -> DataFrame:
    """Announcement and closure rows skipped for an unparsable date, counted."""
    merged = merged_rows(landing.api_responses, landing.web_pages, landing.workbooks)
    ann = rejected_announcement_dates(merged).withColumn("kind", F.lit("announcement"))
    clo = rejected_closure_dates(landing.api_responses).withColumn("kind", F.lit("closure"))
    return (ann.unionByName(clo).groupBy("kind", "code", "date_text")
            .agg(F.count(F.lit(1)).alias("n")))
