"""Jobs that keep stored tables current across runs, and run-to-run diffs.

Stored tables live in versioned folders (``plans.store``): each merge
writes a new committed version, so it is applied atomically, a failed run
leaves the previous version in place, and re-applying a run changes
nothing because every merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kessan.functions.dates import as_date, ts_literal, utc_day
from kessan.operators import listings as ls
from kessan.operators import quotes as q
from kessan.plans import calendar_job, feeds, store
from kessan.plans.keyed_table import KeyedTable
from kessan.schemas import LISTING_ATTRIBUTES, QUOTE_NUMBER_FIELDS
from kessan.sources import datasets
from kessan.sources.landing import Landing
from kessan.sources.memo import materialize

QUOTE_TABLE = T.StructType(
    [T.StructField("Code", T.StringType()), T.StructField("Date", T.DateType())]
    + [T.StructField(f, T.DoubleType()) for f in QUOTE_NUMBER_FIELDS]
    + [T.StructField("fetched_at", T.TimestampType()), T.StructField("request_id", T.StringType()),
       T.StructField("page_index", T.IntegerType()), T.StructField("item_no", T.IntegerType())])

EVENT_STORE = T.StructType([
    T.StructField("uid", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("event_date", T.DateType()), T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_changed", T.TimestampType()), T.StructField("removed_at", T.TimestampType())])

DIMENSION = T.StructType(
    [T.StructField("Code", T.StringType()), T.StructField("valid_from", T.DateType()),
     T.StructField("valid_to", T.DateType())]
    + [T.StructField(a, T.StringType()) for a in LISTING_ATTRIBUTES])


# The landed files that a version of the stored bars has taken in.
LANDED_FILES = "landed-files.txt"

# --- Daily quotes ------------------------------------------------------------

def quote_batches(responses: DataFrame) -> DataFrame:
    """Each landed row with the batch (UTC day) its request is applied in:
    the day of the request's last landed row."""
    day = responses.groupBy("request_id").agg(F.max(utc_day(F.col("fetched_at"))).alias("batch_day"))
    return responses.join(day, "request_id")


def quote_table(root: str) -> KeyedTable:
    """The stored bars, by code.  A bar is replaced only by a later fetch (ties as in ``quotes_latest``)."""
    return KeyedTable(root.rstrip("/"), QUOTE_TABLE, ("Code", "Date"), tuple(q.fetch_order()), "Code")


def apply_quote_batch(root: str, batch_responses: DataFrame) -> None:
    """Merge one landed batch of quote pages into the stored table at ``root``
    (created when absent); buckets without new bars stay as they are."""
    records = datasets.scan_daily_quotes(batch_responses)
    quote_table(root).merge(records.filter(F.col("Date").isNotNull()).select(*QUOTE_TABLE.fieldNames()))


def quotes_upsert(landing: Landing, root: str, batch_days: list | None = None) -> DataFrame:
    """Apply quote batches in day order and return the stored table.

    ``batch_days`` lists the UTC days to apply one by one.  By default all
    landed batches are applied in one merge: replacing only by a later
    fetch is a maximum, so applying the day batches one after another gives
    the same table as applying them together.
    """
    spark = landing.api_responses.sparkSession
    pages = quote_batches(landing.api_responses.filter(F.col("dataset") == "daily_quotes"))
    if batch_days is None:
        apply_quote_batch(root, pages.drop("batch_day"))
    else:
        for day in batch_days:
            batch = pages.filter(F.col("batch_day") == F.lit(day).cast("date")).drop("batch_day")
            apply_quote_batch(root, batch)
    return quote_table(root).read(spark).select(*q.BAR_COLUMNS)


def price_bars(landing: Landing, root: str, code: str = "", from_: str = "", to: str = "") -> DataFrame:
    """Weekly and monthly bars from the stored daily bars at ``root``, of one code or of all.

    The table first takes in the landed pages, unless its newest version has seen the
    same files.  Then only the bars asked for are read.
    """
    spark, table = landing.api_responses.sparkSession, quote_table(root)
    landed = store.describe_files(spark, landing.api_responses.inputFiles())
    newest = store.current(spark, table.root)
    if newest is None or store.read_text(spark, f"{newest}/{LANDED_FILES}") != landed:
        version = store.new_version(table.root)
        store.write_text(spark, f"{version}/{LANDED_FILES}", landed)
        table.merge(datasets.scan_daily_quotes(landing.api_responses).where("Date is not null").select(*QUOTE_TABLE.fieldNames()), version)
    bars = table.read(spark, code or None)
    if from_:
        bars = bars.where(F.col("Date") >= F.lit(as_date(from_)))
    if to:
        bars = bars.where(F.col("Date") <= F.lit(as_date(to)))
    return q.price_bars(bars)


# --- Calendar runs -------------------------------------------------------------

def calendar_at(landing: Landing, cutoff, run_ts=None, request_id: str | None = None) -> DataFrame:
    """The calendar built from inputs landed up to ``cutoff``."""
    return calendar_job.calendar_events(landing.landed_by(cutoff), run_ts or cutoff, request_id)


def calendar_refresh_diff(landing: Landing, t1, t2, run_ts, request_id: str | None = None) -> DataFrame:
    """Added, removed and changed events between two cut-offs (stamps ignored)."""
    old = calendar_at(landing, t1, run_ts, request_id).select(
        "uid", F.col("summary").alias("old_summary"), F.col("event_date").alias("old_date"))
    new = calendar_at(landing, t2, run_ts, request_id).select(
        "uid", F.col("summary").alias("new_summary"), F.col("event_date").alias("new_date"))
    both = old.join(new, "uid", "full")
    change = (F.when(F.col("old_date").isNull() & F.col("old_summary").isNull(), "added")
              .when(F.col("new_date").isNull() & F.col("new_summary").isNull(), "removed")
              .when(~F.col("old_summary").eqNullSafe(F.col("new_summary"))
                    | ~F.col("old_date").eqNullSafe(F.col("new_date")), "changed"))
    return (both.select("uid", change.alias("change"), "old_summary", "new_summary", "old_date", "new_date")
            .filter(F.col("change").isNotNull()))


def merge_event_run(stored: DataFrame, events: DataFrame, run_ts) -> DataFrame:
    """Merge one calendar run into the event store.

    New uids are inserted; a uid whose summary or date changed records the
    run as its last change; a uid missing from the run is marked removed
    (once); a uid seen again clears its removal.
    """
    stamp = ts_literal(run_ts)
    run = events.select("uid", F.col("summary").alias("n_summary"), F.col("event_date").alias("n_date"))
    both = stored.join(run, "uid", "full")
    in_run = F.col("n_date").isNotNull() | F.col("n_summary").isNotNull()
    known = F.col("first_seen").isNotNull()
    differs = ~F.col("summary").eqNullSafe(F.col("n_summary")) | ~F.col("event_date").eqNullSafe(F.col("n_date"))
    return both.select(
        "uid",
        F.when(in_run, F.col("n_summary")).otherwise(F.col("summary")).alias("summary"),
        F.when(in_run, F.col("n_date")).otherwise(F.col("event_date")).alias("event_date"),
        F.when(known, F.col("first_seen")).otherwise(stamp).alias("first_seen"),
        F.when(~known, stamp).when(in_run & differs, stamp).otherwise(F.col("last_changed")).alias("last_changed"),
        F.when(in_run, F.lit(None).cast("timestamp"))
        .otherwise(F.coalesce(F.col("removed_at"), stamp)).alias("removed_at"))


def event_store_merge(landing: Landing, cutoffs: list, root: str, request_id: str | None = None) -> DataFrame:
    """Run the calendar at each cut-off in order and merge every run into the
    stored event table at ``root``; return the table after the last run.

    A run that is not later than the newest one the table shows was applied
    before, or came too late, and changes nothing.
    """
    spark = landing.api_responses.sparkSession
    for cutoff in cutoffs:
        stored = store.read_current(spark, root, EVENT_STORE)
        newest = F.max(F.greatest("first_seen", "last_changed", "removed_at"))
        if stored.agg(newest >= ts_literal(cutoff)).first()[0]:
            continue
        events = calendar_at(landing, cutoff, cutoff, request_id)
        store.write_version(merge_event_run(stored, events, cutoff), root)
    return store.read_current(spark, root, EVENT_STORE)


# --- Feeds ---------------------------------------------------------------------

def feed_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per feed, uids only in new, only in old, and changed in between."""
    o = old.select("feed_id", "uid", F.col("summary").alias("os"), F.col("event_date").alias("od"))
    n = new.select("feed_id", "uid", F.col("summary").alias("ns"), F.col("event_date").alias("nd"),
                   F.lit(True).alias("in_new"))
    both = o.withColumn("in_old", F.lit(True)).join(n, ["feed_id", "uid"], "full")
    changed = (F.col("in_old") & F.col("in_new")
               & (~F.col("os").eqNullSafe(F.col("ns")) | ~F.col("od").eqNullSafe(F.col("nd"))))
    counts = both.groupBy("feed_id").agg(
        F.count_if(F.col("in_new") & F.col("in_old").isNull()).alias("added"),
        F.count_if(F.col("in_old") & F.col("in_new").isNull()).alias("removed"),
        F.count_if(F.coalesce(changed, F.lit(False))).alias("changed"))
    return counts.filter((F.col("added") + F.col("removed") + F.col("changed")) > 0)


def changed_feeds(landing: Landing, t1, t2, run_ts, root: str | None = None,
                  request_id: str | None = None) -> DataFrame:
    """Feeds whose content differs between two cut-offs; when ``root`` is
    given, only those feeds' files there are replaced."""
    old = feeds.feed_events(calendar_at(landing, t1, run_ts, request_id), landing.watchlists)
    new = feeds.feed_events(calendar_at(landing, t2, run_ts, request_id), landing.watchlists)
    diff = materialize(feed_diff(old, new))
    if root is not None:
        changed = diff.select("feed_id")
        feeds.write_calendar_files(new.join(changed, "feed_id", "left_semi"), changed, root)
    return diff


# --- Listing dimension -----------------------------------------------------------

def merge_listing_history(stored: DataFrame, history: DataFrame) -> DataFrame:
    """Merge freshly derived runs into the stored dimension.

    From a code's first fresh run on, its fresh runs replace the stored ones: a
    run may have been closed since, or joined with the next by a later fetch.
    """
    fresh = history.select(*DIMENSION.fieldNames())
    since = fresh.groupBy("Code").agg(F.min("valid_from").alias("since"))
    kept = (stored.join(since, "Code", "left").where(F.col("since").isNull() | (F.col("valid_from") < F.col("since")))
            .drop("since"))
    return kept.unionByName(fresh)


def listing_history_scd2(landing: Landing, root: str) -> DataFrame:
    spark = landing.api_responses.sparkSession
    history = ls.listing_history(ls.snapshots(landing.api_responses))
    stored = store.read_current(spark, root, DIMENSION)
    store.write_version(merge_listing_history(stored, history), root)
    return store.read_current(spark, root, DIMENSION)
