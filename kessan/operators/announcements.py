"""Announcement rows from both sources, merged by priority, and their events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessan.functions.codes import watch_code
from kessan.functions.dates import parse_ymd
from kessan.functions.text import non_empty
from kessan.operators.dedup import keep_first
from kessan.sources.datasets import scan_announcements
from kessan.sources.links import workbook_links
from kessan.sources.memo import memoized
from kessan.sources.workbooks import scan_workbooks, sheet_rows

SHEET_COLUMNS = ["Code", "CompanyName", "Date", "AnnouncementDate", "FiscalYearEnd",
                 "FiscalQuarter", "FiscalYear"]
MERGE_COLUMNS = ["Code", "Date", "source", "CompanyName", "AnnouncementDate", "FiscalYear",
                 "FiscalQuarter", "FiscalYearEnd", "SectorName", "Section"]
EVENT_TITLE_PREFIX = "[決算] "


def linked_workbooks(web_pages: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Workbooks whose URL is linked from an index page (exact text).

    The semi-join runs before decoding, so unlinked files are never opened.
    """
    links = workbook_links(web_pages)
    return workbooks.filter(F.col("url").isNotNull()).join(links, "url", "left_semi")


def sheet_announcements(web_pages: DataFrame, workbooks: DataFrame) -> DataFrame:
    """De-duplicated announcement rows of the workbooks the index pages link.

    Rows are ordered by workbook id, then sheet row, and the first row of
    each ``(Code, Date)`` is kept.
    """
    rows = sheet_rows(scan_workbooks(linked_workbooks(web_pages, workbooks)))
    kept = keep_first(rows.select(*SHEET_COLUMNS, "input_id", "row_no"), ["Code", "Date"],
                      [F.col("input_id"), F.col("row_no")])
    return kept.select(*SHEET_COLUMNS, "input_id", "row_no")


def merge_candidates(responses: DataFrame, web_pages: DataFrame, workbooks: DataFrame,
                     api: DataFrame | None = None, sources: tuple[str, str] = ("api", "sheet")) -> DataFrame:
    """API and sheet rows by column name with their merge order.

    Rows come in the order of ``sources``.  API rows are ordered by newest fetch
    (by the request's first landing time), then request, page and item; sheet
    rows by workbook and row.  ``_order`` holds that order.  ``api`` may pass announcement
    records scanned already (with their position columns).
    """
    if api is None:
        api = scan_announcements(responses)
    fetched = api.groupBy("request_id").agg(F.min("fetched_at").alias("_req_ts"))
    api = api.join(fetched, "request_id").select(
        "Code", "Date", F.lit("api").alias("source"), "CompanyName", "AnnouncementDate",
        "FiscalYear", "FiscalQuarter", F.lit(None).cast("string").alias("FiscalYearEnd"),
        "SectorName", "Section",
        F.struct(F.lit(sources.index("api")).alias("rank"), (-F.unix_micros("_req_ts")).alias("ts"),
                 F.col("request_id").alias("id"), F.col("page_index").cast("long").alias("p"),
                 F.col("item_no").cast("long").alias("i")).alias("_order"))
    sheet = sheet_announcements(web_pages, workbooks).select(
        "Code", "Date", F.lit("sheet").alias("source"), "CompanyName", "AnnouncementDate",
        "FiscalYear", "FiscalQuarter", "FiscalYearEnd",
        F.lit(None).cast("string").alias("SectorName"), F.lit(None).cast("string").alias("Section"),
        F.struct(F.lit(sources.index("sheet")).alias("rank"), F.lit(0).cast("long").alias("ts"),
                 F.col("input_id").alias("id"), F.col("row_no").alias("p"),
                 F.lit(0).cast("long").alias("i")).alias("_order"))
    return api.unionByName(sheet)


def merged_rows(responses: DataFrame, web_pages: DataFrame, workbooks: DataFrame,
                sources: tuple[str, str] = ("api", "sheet")) -> DataFrame:
    """The first row per ``(Code, Date)`` in merge order, with ``_order``.

    Codes are compared as text: ``13010`` and ``1301`` are different keys.
    """
    return memoized(responses, ("merged", web_pages, workbooks, sources), lambda: keep_first(
        merge_candidates(responses, web_pages, workbooks, sources=sources), ["Code", "Date"], [F.col("_order")]))


def announcement_merge(responses: DataFrame, web_pages: DataFrame, workbooks: DataFrame) -> DataFrame:
    return merged_rows(responses, web_pages, workbooks).select(*MERGE_COLUMNS)


def date_text(df_date, df_announcement_date):
    """``Date``, or ``AnnouncementDate`` when ``Date`` is null or empty."""
    return F.when(non_empty(df_date), df_date).otherwise(df_announcement_date)


def event_summary(name, code, quarter, year):
    """``[決算] name (code)``, then the quarter and the year when present."""
    head = F.concat(F.lit(EVENT_TITLE_PREFIX), F.coalesce(name, F.lit("")), F.lit(" ("),
                    F.coalesce(code, F.lit("")), F.lit(")"))
    return F.concat_ws(" ", head, F.when(non_empty(quarter), quarter), F.when(non_empty(year), year))


def announcement_events(merged: DataFrame, run_ts) -> DataFrame:
    """One all-day event per merged row with a real date.

    ``merged`` is the output of ``merged_rows`` (it carries ``_order``).
    When two rows give the same uid, the one earlier in merge order wins.
    """
    text = date_text(F.col("Date"), F.col("AnnouncementDate"))
    rows = merged.select(
        F.concat(F.coalesce(F.col("Code"), F.lit("")), F.lit("-announcement-"), text).alias("uid"),
        event_summary(F.col("CompanyName"), F.col("Code"), F.col("FiscalQuarter"),
                      F.col("FiscalYear")).alias("summary"),
        parse_ymd(text).alias("event_date"),
        "source", F.col("Code").alias("code"), "_order",
    ).filter(F.col("event_date").isNotNull())
    events = keep_first(rows, ["uid"], [F.col("_order")])
    return events.select("uid", "summary", "event_date",
                         F.lit(run_ts).cast("timestamp").alias("dtstamp"), "source", "code")


def current_announcements(merged: DataFrame, run_ts, days: int = 180) -> DataFrame:
    """One event per company and quarter: the date that comes first in merge order.

    Codes are compared in their five-character form.  A row is superseded by any
    earlier one of the same company on the same day, or with the same quarter and
    a date at most ``days`` away.  Rows without a real date or a code are left out.
    A company has a row per scheduled day at most, so its windows stay small.
    """
    text = date_text(F.col("Date"), F.col("AnnouncementDate"))
    rows = merged.select(
        F.concat("Code", F.lit("-announcement-"), text).alias("uid"),
        event_summary(F.col("CompanyName"), F.col("Code"), F.col("FiscalQuarter"), F.col("FiscalYear")).alias("summary"),
        parse_ymd(text).alias("event_date"), F.lit(run_ts).cast("timestamp").alias("dtstamp"),
        watch_code(F.col("Code")).alias("code"), "FiscalQuarter", "_order",
    ).where("event_date is not null and code is not null")
    same_day = Window.partitionBy("code", "event_date")
    same_quarter = Window.partitionBy("code", "FiscalQuarter").orderBy(F.unix_date("event_date")).rangeBetween(-days, days)
    return (rows.withColumn("day_first", F.min("_order").over(same_day))
            .withColumn("quarter_first", F.min("_order").over(same_quarter))
            .where((F.col("day_first") == F.col("_order"))
                   & (~non_empty(F.col("FiscalQuarter")) | (F.col("quarter_first") == F.col("_order"))))
            .select("uid", "summary", "event_date", "dtstamp", "code"))


def rejected_announcement_dates(merged: DataFrame) -> DataFrame:
    """Kept merge rows whose date text is present but not a real date."""
    text = date_text(F.col("Date"), F.col("AnnouncementDate"))
    return (merged.select(F.col("Code").alias("code"), text.alias("date_text"))
            .filter(non_empty(F.col("date_text")) & parse_ymd(F.col("date_text")).isNull()))
