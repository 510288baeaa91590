"""Calendars published as complete releases.

A release is a folder with the calendars that it had to write and a table that names
the file of every feed, written earlier or now.  It counts once a marker is set behind
both, so subscribers' files change together or not at all, in any storage that Spark
can write.  Files of unchanged feeds are neither read nor written again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.functions.dates import as_timestamp, ts_literal
from kessan.plans import store
from kessan.plans.calendar_job import calendar_events
from kessan.plans.feeds import calendar_name, feed_events, write_calendar_files
from kessan.sources.landing import Landing
from kessan.sources.memo import materialize

RELEASED_FEEDS = "feed_id string, address string, events long, content string, written_at timestamp, writes long"
CUTOFF = "cutoff.txt"


def read_release(spark: SparkSession, root: str) -> DataFrame:
    """Every feed of the newest release: the ``address`` of its file below ``root``, its number of
    ``events``, a digest of its ``content``, and when and how often it was written."""
    newest = store.current(spark, root)
    return spark.read.schema(RELEASED_FEEDS).parquet(f"{newest}/feeds") if newest else spark.createDataFrame([], RELEASED_FEEDS)


def publish_release(rows: DataFrame, feeds: DataFrame, root: str, cutoff) -> bool:
    """Publish the events ``rows`` (``feed_events``) of all ``feeds`` as one release, and tell
    whether there was anything to write."""
    spark, root = feeds.sparkSession, root.rstrip("/")
    # Uids are unique within a feed, so equal sums of bits mean equal sets of events.
    event = [F.col("uid"), F.col("summary"), F.col("event_date")]
    bits = lambda seed: F.hex(F.bit_xor(F.xxhash64(*event, F.lit(seed))))
    content = rows.groupBy("feed_id").agg(F.count("*").alias("events"), F.concat(bits(0), bits(1)).alias("content"))
    before = read_release(spark, root).select("feed_id", "address", "writes", F.col("content").alias("old"), F.col("written_at").alias("old_at"))
    now = (feeds.select("feed_id").distinct().join(content, "feed_id", "left")
           .select("feed_id", F.coalesce("events", F.lit(0)).alias("events"), F.coalesce("content", F.lit("")).alias("content"))
           .join(before, "feed_id", "left").withColumn("changed", ~F.col("content").eqNullSafe(F.col("old"))))
    now = materialize(now)
    changed = now.where("changed").select("feed_id")
    if changed.isEmpty():
        return False
    version = store.new_version(root)
    write_calendar_files(rows.join(changed, "feed_id", "left_semi"), changed, f"{version}/calendars")
    name = F.concat(F.lit(f"{version.rsplit('/', 1)[1]}/calendars/"), calendar_name("feed_id"), F.lit(".ics"))
    pick = lambda new, old: F.when(F.col("changed"), new).otherwise(F.col(old))
    now.select("feed_id", pick(name, "address").alias("address"), "events", "content",
               pick(ts_literal(cutoff), "old_at").alias("written_at"),
               (F.coalesce("writes", F.lit(0)) + F.col("changed").cast("long")).alias("writes")).write.parquet(f"{version}/feeds")
    store.write_text(spark, f"{version}/{CUTOFF}", as_timestamp(cutoff).isoformat())
    store.commit(spark, version)
    return True


def calendar_release(landing: Landing, cutoffs: list, root: str, request_id: str | None = None) -> DataFrame:
    """Release the watchlist calendars as of each cut-off, in order, and return
    ``feed_id, events, written_at, writes`` of the last release.

    A release sees what had landed, and which codes had been added, by its cut-off.
    Cut-offs before that of the newest release are passed over; repeating the newest
    one writes nothing unless its inputs have changed.
    """
    spark = landing.watchlists.sparkSession
    for cutoff in cutoffs:
        newest = store.current(spark, root)
        if newest and as_timestamp(store.read_text(spark, f"{newest}/{CUTOFF}")) > as_timestamp(cutoff):
            continue
        then = replace(landing.landed_by(cutoff), watchlists=landing.watchlists.where(F.col("added_at") <= ts_literal(cutoff)))
        rows = materialize(feed_events(calendar_events(then, cutoff, request_id), then.watchlists))
        publish_release(rows, then.watchlists, root, cutoff)
    return read_release(spark, root).select("feed_id", "events", "written_at", "writes")
