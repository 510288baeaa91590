"""Calendars in storage that only Spark's file systems open, released as a whole."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from kessan.plans import release, store
from kessan.plans.feeds import calendar_blocks, read_calendar_files, write_calendar_files

FEED_ROWS = "feed_id string, uid string, summary string, event_date date, dtstamp timestamp"
DAY, RUN = dt.date(2025, 5, 5), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def events(spark, *rows):
    return spark.createDataFrame([(*row, DAY, RUN) for row in rows], FEED_ROWS)


def tree(folder: str) -> dict[str, float]:
    return {os.path.join(at, f): os.path.getmtime(os.path.join(at, f)) for at, _, names in os.walk(folder) for f in names}


@pytest.fixture()
def remote(spark, scratch):
    """An address with a scheme that plain file functions do not know."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    name = os.path.basename(scratch).replace("_", "-")
    conf.set(f"fs.viewfs.mounttable.{name}.link./cal", f"file://{scratch}")
    return f"viewfs://{name}/cal/out"


def test_calendars_at_a_cluster_address(spark, remote):
    rows = events(spark, ("a b+c/d", "u1", "One"), ("", "u2", "Two"), ("_é*~.", "u3", "Three"))
    for summary in ("One", "Changed"):
        changed = rows.withColumn("summary", F.when(F.col("uid") == "u1", summary).otherwise(F.col("summary")))
        write_calendar_files(changed, changed.select("feed_id"), remote)
        found = {(r.feed_id, r.uid, r.summary) for r in read_calendar_files(spark, remote).collect()}
        assert found == {("a b+c/d", "u1", summary), ("", "u2", "Two"), ("_é*~.", "u3", "Three")}


def test_new_calendars_need_no_replacement_and_events_travel_whole(spark, scratch, monkeypatch):
    rows = events(spark, ("a", "u1", "One"), ("a", "u2", "Two"), ("b", "u1", "One"))
    feeds = spark.createDataFrame([("a",), ("b",), ("c",)], "feed_id string")
    replaced, replace = [], store.replace_file
    monkeypatch.setattr(store, "replace_file", lambda s, source, target: (replaced.append(os.path.basename(target)), replace(s, source, target)))
    write_calendar_files(rows, feeds, scratch)
    assert replaced == [] and sorted(os.listdir(scratch)) == ["a.ics", "b.ics", "c.ics"]
    write_calendar_files(rows.where("feed_id = 'a'"), feeds.where("feed_id = 'a'"), scratch)
    assert replaced == ["a.ics"] and sorted(os.listdir(scratch)) == ["a.ics", "b.ics", "c.ics"]
    assert calendar_blocks(rows, feeds).count() == 3 + 2 * 3


def test_a_failed_job_leaves_old_files_and_no_drafts(spark, scratch):
    rows = events(spark, ("a", "u1", "One"), ("b", "u2", "Two"))
    write_calendar_files(rows, rows.select("feed_id"), scratch)
    before = tree(scratch)
    broken = rows.withColumn("summary", F.when(F.col("feed_id") == "b", F.raise_error(F.lit("stopped"))).otherwise(F.lit("New")))
    with pytest.raises(Exception, match="stopped"):
        write_calendar_files(broken, rows.select("feed_id"), scratch)
    assert tree(scratch) == before


def test_releases_write_changed_calendars_only(spark, remote, monkeypatch):
    at = lambda month: dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc)
    told = lambda: {r.feed_id: (r.events, r.written_at.month, r.writes) for r in release.read_release(spark, remote).collect()}
    feeds = spark.createDataFrame([("a",), ("b",), ("A",), ("a",)], "feed_id string")
    first = events(spark, ("a", "u1", "One"), ("a", "u2", "Two"), ("b", "u1", "One"))
    second = events(spark, ("a", "u2", "Two"), ("a", "u1", "One"), ("b", "u1", "Other"))
    assert release.publish_release(first, feeds, remote, at(1))
    assert told() == {"a": (2, 1, 1), "b": (1, 1, 1), "A": (0, 1, 1)}
    with monkeypatch.context() as broken:
        broken.setattr(store, "commit", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            release.publish_release(second, feeds, remote, at(2))
    assert told() == {"a": (2, 1, 1), "b": (1, 1, 1), "A": (0, 1, 1)}
    assert release.publish_release(second, feeds, remote, at(2))
    assert told() == {"a": (2, 1, 1), "b": (1, 2, 2), "A": (0, 1, 1)}
    assert not release.publish_release(second, feeds, remote, at(3))
    for row in release.read_release(spark, remote).collect():
        text = spark.read.text(f"{remote}/{row.address}", wholetext=True).first()[0]
        assert text.startswith("BEGIN:VCALENDAR\r\n") and text.endswith("END:VCALENDAR\r\n") and text.count("BEGIN:VEVENT") == row.events
