"""Watchlist feeds: membership, per-feed events and iCalendar files."""

from __future__ import annotations

import urllib.parse
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kessan.functions import ical
from kessan.functions.codes import watch_code
from kessan.plans import store
from kessan.plans.calendar_job import calendar_events
from kessan.sources.landing import Landing
from kessan.sources.memo import materialize

FEED_EVENT_COLUMNS = ["feed_id", "uid", "summary", "event_date", "dtstamp", "kind"]

# The same membership in DuckDB SQL over the landed ``watchlists`` table.
WATCHLIST_CLEAN_SQL = r"""
WITH cleaned AS (
  SELECT feed_id, added_at,
         upper(regexp_replace(code, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS c
  FROM watchlists)
SELECT feed_id, CASE WHEN length(c) = 4 THEN c || '0' ELSE c END AS code,
       min(added_at) AS first_added_at, count(*) AS rows
FROM cleaned WHERE c IS NOT NULL AND c <> ''
GROUP BY 1, 2
"""


def watchlist_clean(watchlists: DataFrame) -> DataFrame:
    """One row per feed and normalised code (stripped, upper-cased, 4
    characters widened to 5), with the first time it was added and how many
    landed rows map to it."""
    return (watchlists.select("feed_id", watch_code(F.col("code")).alias("code"), "added_at")
            .filter(F.col("code").isNotNull())
            .groupBy("feed_id", "code")
            .agg(F.min("added_at").alias("first_added_at"), F.count(F.lit(1)).alias("rows")))


def feed_events(events: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Events per feed: announcements whose code is on the feed, and every
    closure event on every feed.

    A popular code sits on many feeds; the join is on the code, and
    adaptive execution splits a skewed code across tasks.  The closure set
    is one request's closed days (bounded by the calendar), and every feed
    gets all of them, so it is broadcast.
    """
    members = watchlist_clean(watchlists).select("feed_id", "code")
    announcements = (events.filter(F.col("kind") == "announcement")
                     .withColumn("code", watch_code(F.col("code")))
                     .join(members, "code")
                     .select(*FEED_EVENT_COLUMNS))
    feeds = watchlists.select("feed_id").distinct()
    closures = events.filter(F.col("kind") == "closure").drop("code")
    closure_rows = feeds.crossJoin(F.broadcast(closures)).select(*FEED_EVENT_COLUMNS)
    return announcements.unionByName(closure_rows).dropDuplicates(["feed_id", "uid"])


def watchlist_feeds(landing: Landing, run_ts, request_id: str | None = None) -> DataFrame:
    return feed_events(calendar_events(landing, run_ts, request_id), landing.watchlists)


def feed_event_counts(feed_rows: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Announcement and closure events and distinct member codes per feed."""
    counts = feed_rows.groupBy("feed_id").agg(
        F.count_if(F.col("kind") == "announcement").alias("announcements"),
        F.count_if(F.col("kind") == "closure").alias("closures"))
    codes = watchlist_clean(watchlists).groupBy("feed_id").agg(F.count(F.lit(1)).alias("codes"))
    return (counts.join(codes, "feed_id", "left")
            .select("feed_id", "announcements", "closures",
                    F.coalesce("codes", F.lit(0)).cast("long").alias("codes")))


def calendar_blocks(feed_rows: DataFrame, feeds: DataFrame) -> DataFrame:
    """The head, every event and the end of each feed's file as one row each, with the keys that order them."""
    ends = feeds.select("feed_id", F.explode(F.array(F.lit(0), F.lit(2))).alias("section"))
    body = feed_rows.select("feed_id", F.lit(1).alias("section"), "event_date", "uid", "summary", "dtstamp")
    return body.unionByName(ends, allowMissingColumns=True)


def block_text() -> Column:
    """The lines of a row of ``calendar_blocks``."""
    event = ical.render_vevent(F.col("uid"), F.col("summary"), F.col("event_date"), F.col("dtstamp"))
    return (F.when(F.col("section") == 0, ical.CRLF.join(ical.CALENDAR_HEADER))
            .when(F.col("section") == 2, ical.CRLF.join(ical.CALENDAR_FOOTER)).otherwise(event))


def calendar_name(feed_id: str) -> Column:
    """The name of a feed's file, without its ending: different ids have different names.
    None begins with a dot or an underscore, which would hide the file; ``+`` is the empty id's."""
    name = F.replace(F.url_encode(feed_id), F.lit("+"), F.lit("%20"))
    name = F.regexp_replace(F.regexp_replace(name, "^[.]", "%2E"), "^_", "%5F")
    return F.when(name == "", "+").otherwise(name)


def write_calendar_files(feed_rows: DataFrame, feeds: DataFrame, root: str) -> None:
    """Write each feed's calendar to ``<root>/<feed_id>.ics``, in place of the last one.

    ``root`` may be any address that Spark can write, object stores included.  Each
    feed's events are routed to one task, sorted there (date, uid) and then rendered.
    All files are complete as drafts below ``root`` before the first takes its feed's
    address.  Subscribers therefore see the old file or the new one, never part of a
    file, and a job that fails while writing changes none.  Files of other feeds stay
    as they are.  Feeds without an id have no address and are left out.
    """
    spark, root = feeds.sparkSession, root.rstrip("/")
    drafts = f"{root}/.drafts-{uuid.uuid4().hex}"
    try:
        # Route on a key derived from feed_id: when every branch of the union
        # is already hash-partitioned on feed_id, Spark would otherwise drop the
        # exchange and leave a feed's header, events and footer in different
        # tasks (the union concatenates partitions).
        # Nobody reads the drafts yet, so each task may put its own files there (version 2)
        # instead of leaving those of all feeds to the end of the job.
        # A name that can't be null keeps Spark from sorting once more, by name only.
        (calendar_blocks(feed_rows, feeds).where("feed_id is not null")
         .withColumn("file", F.coalesce(calendar_name("feed_id"), F.lit("+")))
         .repartition(F.xxhash64("feed_id"))
         .sortWithinPartitions("file", "section", "event_date", "uid")
         .select("file", block_text().alias("text"))
         .write.partitionBy("file").option("lineSep", ical.CRLF)
         .option("mapreduce.fileoutputcommitter.algorithm.version", "2").text(drafts))
        names = {f: f"{urllib.parse.unquote(f.removeprefix('file='))}.ics"
                 for f in store.folder_names(spark, drafts) if f.startswith("file=")}
        store.publish_files(spark, drafts, names, root)
    finally:
        store.remove_own(spark, drafts)


def read_calendar_files(spark, folder: str) -> DataFrame:
    """Events parsed back from the ``.ics`` files of a folder: unfolded and
    unescaped, one row per VEVENT."""
    files = spark.read.text(f"{folder.rstrip('/')}/*.ics", wholetext=True)
    name = F.regexp_extract(F.input_file_name(), r"([^/]+)\.ics$", 1)
    # once for the address that Spark gives, once for the file's own name
    name = F.when(name == "+", "").otherwise(F.url_decode(F.url_decode(name)))
    text = ical.unfold(F.col("value"))
    blocks = files.select(
        name.alias("feed_id"),
        F.posexplode(F.split(text, r"BEGIN:VEVENT\r\n")).alias("n", "block")).filter(F.col("n") > 0)

    return blocks.select(
        "feed_id",
        ical.unescape_text(F.regexp_extract(F.col("block"), r"(?m)^UID:([^\r\n]*)", 1)).alias("uid"),
        ical.unescape_text(F.regexp_extract(F.col("block"), r"(?m)^SUMMARY:([^\r\n]*)", 1)).alias("summary"),
        F.to_date(F.regexp_extract(F.col("block"), r"(?m)^DTSTART;VALUE=DATE:([0-9]{8})", 1),
                  "yyyyMMdd").alias("event_date"),
        ical.parse_stamp(F.regexp_extract(F.col("block"), r"(?m)^DTSTAMP:([0-9TZ]+)", 1)).alias("dtstamp"))


def calendar_files(landing: Landing, run_ts, root: str, request_id: str | None = None) -> DataFrame:
    """Write every feed's calendar and return the events read back from it."""
    rows = watchlist_feeds(landing, run_ts, request_id)
    feeds = landing.watchlists.select("feed_id").distinct()
    write_calendar_files(rows, feeds, root)
    # a later run replaces the files, so what this run wrote is read now
    return materialize(read_calendar_files(landing.watchlists.sparkSession, root).join(feeds, "feed_id", "left_semi"))
