"""Analyses of the announcement schedule and its events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessan.functions.codes import five_char_code
from kessan.functions.dates import parse_ymd
from kessan.operators.announcements import date_text


def announcement_reschedules(api: DataFrame, most_days: int = 180) -> DataFrame:
    """Announcements whose date moved between successive fetches of the schedule.

    ``api`` holds scanned announcement records.  A fetch is one request,
    ordered by its first landing time then id; per code and quarter each
    fetch that has one contributes its earliest date, and is compared with the
    one before it.  A quarter names no year, so dates over ``most_days`` apart are
    those of different years and no move.
    """
    rows = api.select("request_id", "fetched_at", "Code", "FiscalQuarter",
                      parse_ymd(date_text(F.col("Date"), F.col("AnnouncementDate"))).alias("d")).where("d is not null")
    fetches = rows.groupBy("request_id").agg(F.min("fetched_at").alias("fetched_at"))
    per_fetch = (rows.where("FiscalQuarter is not null").groupBy("Code", "FiscalQuarter", "request_id")
                 .agg(F.min("d").alias("new_date")).join(fetches, "request_id"))
    order = Window.partitionBy("Code", "FiscalQuarter").orderBy("fetched_at", "request_id")
    return (per_fetch.select("Code", "FiscalQuarter", "fetched_at", F.lag("new_date").over(order).alias("old_date"), "new_date")
            .where(F.abs(F.datediff("new_date", "old_date")).between(1, most_days)))


def peak_announcement_days(events: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` days with the most announcement events (ties: earlier day)."""
    counts = events.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))
    w = Window.orderBy(F.col("events").desc(), F.col("event_date"))
    return (counts.select("event_date", "events", F.row_number().over(w).alias("rank"))
            .filter(F.col("rank") <= top).select("event_date", "events", F.col("rank").cast("int")))


def announcements_by_sector_day(merged: DataFrame) -> DataFrame:
    day = parse_ymd(date_text(F.col("Date"), F.col("AnnouncementDate")))
    rows = merged.select(day.alias("day"), "SectorName", "Code").filter(F.col("day").isNotNull())
    return rows.groupBy("day", "SectorName").agg(
        F.count(F.lit(1)).alias("announcements"), F.count_distinct("Code").alias("codes"))


def unlisted_announcement_codes(events: DataFrame, listed_codes: DataFrame) -> DataFrame:
    """Event codes that appear in no listing snapshot."""
    ev = events.filter(F.col("code").isNotNull())
    missing = ev.join(listed_codes.select(F.col("Code").alias("code")).distinct(), "code", "left_anti")
    return missing.groupBy("code").agg(
        F.count(F.lit(1)).alias("events"),
        F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources"))


def code_crosswalk(sheet_codes: DataFrame, api_codes: DataFrame) -> DataFrame:
    """Map each workbook code to the API's code form when the API knows it."""
    known = api_codes.select(F.col("Code").alias("known")).filter(F.col("known").isNotNull()).distinct()
    codes = sheet_codes.select(F.col("Code").alias("sheet_code")).distinct()
    widened = codes.withColumn("wide", F.when(F.char_length("sheet_code") == 4,
                                              F.concat("sheet_code", F.lit("0"))))
    with_wide = widened.join(known.withColumnRenamed("known", "wide").withColumn("w_ok", F.lit(True)),
                             "wide", "left")
    with_same = with_wide.join(known.withColumnRenamed("known", "sheet_code").withColumn("s_ok", F.lit(True)),
                               "sheet_code", "left")
    return with_same.select(
        "sheet_code",
        F.when(F.col("w_ok"), F.col("wide")).when(F.col("s_ok"), F.col("sheet_code")).alias("api_code"))


def duplicate_company_events(events: DataFrame) -> DataFrame:
    """Events of one company on one day under two code forms."""
    rows = events.select(five_char_code(F.col("code")).alias("norm_code"), "event_date", "uid")
    return (rows.groupBy("norm_code", "event_date")
            .agg(F.count(F.lit(1)).alias("events"), F.array_sort(F.collect_list("uid")).alias("uids"))
            .filter(F.col("events") > 1))


def announcements_on_closed_days(events: DataFrame, days: DataFrame) -> DataFrame:
    closed = days.filter(~F.col("is_open")).select(F.col("day").alias("event_date"), "next_open_day")
    return events.join(closed, "event_date").select("uid", "event_date", "next_open_day")


def upcoming_announcements(feed_rows: DataFrame, as_of, horizon: int = 14) -> DataFrame:
    start = F.lit(as_of).cast("date")
    rows = feed_rows.filter((F.col("kind") == "announcement") & (F.col("event_date") >= start)
                            & (F.col("event_date") <= F.date_add(start, horizon)))
    return rows.select("feed_id", "uid", "event_date", "summary",
                       F.datediff("event_date", start).cast("int").alias("days_until"))
