"""Published calendars: jobs run with all of their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.operators.quality import failed_inputs
from kessan.plans import store
from kessan.plans.calendar_job import EVENT_COLUMNS, calendar_events, company_events, rejected_dates
from kessan.plans.feeds import write_calendar_files
from kessan.plans.ingest import ingest_counts
from kessan.sources.landing import Landing
from kessan.sources.memo import materialize

# Default names of the published calendar files.
CALENDAR_NAME = "earnings-calendar"
COMPANY_CALENDAR_NAME = "company-calendar"


def write_calendar(events: DataFrame, root: str, name: str) -> None:
    """Write all events as one calendar at ``<root>/<name>.ics``."""
    rows = events.select(F.lit(name).alias("feed_id"), "uid", "summary", "event_date", "dtstamp")
    write_calendar_files(rows, events.sparkSession.createDataFrame([(name,)], "feed_id string"), root)


def publish_calendar(landing: Landing, root: str, run_ts, request_id: str | None = None,
                     name: str = CALENDAR_NAME) -> tuple[str, DataFrame]:
    """Run the calendar job once and write everything it produces below ``root``.

    Every event goes into the calendar at ``<root>/<name>.ics``, which replaces
    that of the last run.  A new committed version folder gets the tables:

    - ``events``: the same events;
    - ``failed_inputs``, ``rejected_dates``, ``ingest_counts``: what was
      refused or skipped, and what was read.

    The calendar is replaced last, so a failed run leaves the old one in place.
    Returns the version folder and the events read back from it.
    """
    spark = landing.api_responses.sparkSession
    version = store.new_version(root)
    calendar_events(landing, run_ts, request_id).write.parquet(f"{version}/events")
    failed_inputs(landing.api_responses, landing.workbooks, landing.web_pages).write.parquet(
        f"{version}/failed_inputs")
    rejected_dates(landing).write.parquet(f"{version}/rejected_dates")
    ingest_counts(landing).write.parquet(f"{version}/ingest_counts")
    store.commit(spark, version)
    events = spark.read.parquet(f"{version}/events").select(*EVENT_COLUMNS)
    write_calendar(events, root, name)
    return version, events


def publish_company_calendar(landing: Landing, root: str, run_ts, sources: tuple[str, str] = ("api", "sheet"),
                             name: str = COMPANY_CALENDAR_NAME) -> DataFrame:
    """Write the current calendar, one event per company and quarter, to
    ``<root>/<name>.ics`` and return its events."""
    events = materialize(company_events(landing, run_ts, sources))
    write_calendar(events, root, name)
    return events
