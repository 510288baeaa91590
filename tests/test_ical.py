"""iCalendar text: escaping and folding laws, files and their read-back."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kessan.functions import ical
from kessan.plans.feeds import read_calendar_files, write_calendar_files

STAMP = dt.datetime(2026, 1, 1, 9, 30, 15, tzinfo=dt.timezone.utc)
SUMMARIES = ["[決算] テスト会社 (1234) 第１四半期 3月31日",
             "[決算] " + "とても長い会社名" * 12 + ", ; \\ 終わり",
             "line\nbreak, comma; semi \\n literal 😀" * 3, ""]


def events(spark, feed_ids=("f1", "f2")):
    rows = [(f, f"uid-{i}", s, dt.date(2025, 8, 14 + i), STAMP) for f in feed_ids for i, s in enumerate(SUMMARIES)]
    return spark.createDataFrame(rows, "feed_id string, uid string, summary string, event_date date, dtstamp timestamp")


def test_vevent_unfolds_and_unescapes(spark):
    df = events(spark, ("f1",))
    blocks = df.select("uid", "summary", ical.render_vevent(F.col("uid"), F.col("summary"), F.col("event_date"),
                                                              F.col("dtstamp")).alias("v")).collect()
    for row in blocks:
        lines = row.v.split("\r\n")
        assert lines[0] == "BEGIN:VEVENT" and lines[-1] == "END:VEVENT"
        assert all(len(line.encode("utf-8")) <= 75 for line in lines)
        assert "DTSTAMP:20260101T093015Z" in lines
        unfolded = row.v.replace("\r\n ", "")
        summary = [x for x in unfolded.split("\r\n") if x.startswith("SUMMARY:")][0][len("SUMMARY:"):]
        back = spark.createDataFrame([(summary,)], "s string").select(ical.unescape_text(F.col("s"))).first()[0]
        assert back == row.summary


@settings(max_examples=15, deadline=None)
@given(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=120))
def test_escape_fold_round_trip(spark, text):
    df = spark.createDataFrame([(text,)], "s string")
    line = F.concat(F.lit("SUMMARY:"), ical.escape_text(F.col("s")))
    folded, = df.select(ical.fold_line(line)).first()
    assert all(len(part.encode("utf-8")) <= 75 for part in folded.split("\r\n"))
    unfolded = folded.replace("\r\n ", "")[len("SUMMARY:"):]
    back = spark.createDataFrame([(unfolded,)], "s string").select(ical.unescape_text(F.col("s"))).first()[0]
    assert back == text


def test_files_are_reproducible_and_read_back(spark, scratch):
    df = events(spark)
    feeds = spark.createDataFrame([("f1",), ("f2",), ("empty",)], "feed_id string")
    first, second = f"{scratch}/a", f"{scratch}/b"
    write_calendar_files(df, feeds, first)
    write_calendar_files(df.repartition(7), feeds.repartition(3), f"file:{second}")
    names = sorted(os.listdir(first))
    assert names == ["empty.ics", "f1.ics", "f2.ics"]
    for name in names:
        a = open(os.path.join(first, name), "rb").read()
        b = open(os.path.join(second, name), "rb").read()
        assert a == b
        text = a.decode("utf-8")
        assert text.startswith("BEGIN:VCALENDAR\r\nVERSION:2.0\r\nPRODID:") and text.endswith("END:VCALENDAR\r\n")
        assert all(len(line.encode("utf-8")) <= 75 for line in text.split("\r\n"))
    back = read_calendar_files(spark, first).collect()
    want = {(r.feed_id, r.uid, r.summary, r.event_date, r.dtstamp) for r in df.collect()}
    assert {(r.feed_id, r.uid, r.summary, r.event_date, r.dtstamp) for r in back} == want


def test_only_the_given_feeds_are_replaced(spark, scratch):
    df = events(spark, ("a b/ü+%", "other"))
    write_calendar_files(df, df.select("feed_id").distinct(), scratch)
    changed = df.where("feed_id <> 'other'").withColumn("summary", F.lit("moved"))
    write_calendar_files(changed, changed.select("feed_id").distinct(), scratch)
    found = {(r.feed_id, r.uid): r.summary for r in read_calendar_files(spark, scratch).collect()}
    assert found == {(r.feed_id, r.uid): r.summary if r.feed_id == "other" else "moved" for r in df.collect()}
    assert len(os.listdir(scratch)) == 2


def test_published_calendar_has_all_outputs(spark, data_dir, scratch):
    from kessan.plans.publish import publish_calendar
    from kessan.sources.landing import Landing
    landing = Landing.load(spark, os.path.join(data_dir, "sf0.001"))
    version, events = publish_calendar(landing, f"{scratch}/cal", "2026-01-01T00:00:00Z")
    folder = version.replace("file:", "")
    assert sorted(n for n in os.listdir(folder) if not n.startswith(".")) == [
        "_COMMITTED", "events", "failed_inputs", "ingest_counts", "rejected_dates"]
    assert os.path.exists(f"{scratch}/cal/earnings-calendar.ics")
    assert read_calendar_files(spark, f"{scratch}/cal").count() == events.count() > 0
