"""Keep the announcement event set current as inputs keep landing.

Three streams feed it: API pages go through the page ingest (a request
counts once it is complete and good), index pages and workbooks are
accumulated as they land.  After the streams have taken what is available,
the event set is rebuilt from everything that has arrived and committed as
a new version of the event table, so a later row that wins the merge
replaces the earlier event and an event whose row lost its key disappears.
Each stream keeps its own checkpoint, and a batch counts once its folder is
committed, so restarts neither lose nor repeat input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kessan.functions.dates import ts_literal
from kessan.operators.announcements import announcement_events, merge_candidates
from kessan.operators.dedup import keep_first
from kessan.plans import store
from kessan.schemas import ANNOUNCEMENT_FIELDS, POSITION_COLUMNS, string_struct
from kessan.sources.workbooks import workbook_failures
from kessan.streaming.page_ingest import read_records, run_page_ingest

WEB_PAGES = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
                          T.StructField("html", T.StringType()), T.StructField("fetched_at", T.TimestampType())])
WORKBOOKS = T.StructType([T.StructField("input_id", T.StringType()), T.StructField("url", T.StringType()),
                          T.StructField("content", T.BinaryType()), T.StructField("fetched_at", T.TimestampType())])
EVENTS = T.StructType([T.StructField("uid", T.StringType()), T.StructField("summary", T.StringType()),
                       T.StructField("event_date", T.DateType()), T.StructField("dtstamp", T.TimestampType()),
                       T.StructField("source", T.StringType()), T.StructField("code", T.StringType())])


def _accumulate(spark: SparkSession, source: str, schema: T.StructType, root: str, checkpoint: str,
                on_batch=None) -> None:
    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = store.new_batch(spark, root, batch_id)
        if folder is None:
            return
        batch.write.parquet(f"{folder}/data")
        if on_batch is not None:
            on_batch(batch, folder)
        store.commit(spark, folder)

    query = (spark.readStream.schema(schema).parquet(source).writeStream
             .foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read_accumulated(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    folders = store.versions(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{f}/data" for f in folders])


def _report_failed_workbooks(batch: DataFrame, folder: str) -> None:
    workbook_failures(batch).write.parquet(f"{folder}/failed")


def announcement_records(records: DataFrame) -> DataFrame:
    """Typed announcement records from emitted page records."""
    fields = F.from_json(F.col("record"), string_struct(ANNOUNCEMENT_FIELDS))
    return (records.filter(F.col("dataset") == "announcement")
            .select(*[fields[f].alias(f) for f in ANNOUNCEMENT_FIELDS], *POSITION_COLUMNS))


def run_announcement_events(spark: SparkSession, api_source: str, pages_source: str, books_source: str,
                            root: str, checkpoint: str, run_ts) -> DataFrame:
    root = root.rstrip("/")
    run_page_ingest(spark, api_source, f"{root}/api", f"{checkpoint}/api")
    _accumulate(spark, pages_source, WEB_PAGES, f"{root}/web_pages", f"{checkpoint}/web_pages")
    _accumulate(spark, books_source, WORKBOOKS, f"{root}/workbooks", f"{checkpoint}/workbooks",
                on_batch=_report_failed_workbooks)
    api = announcement_records(read_records(spark, f"{root}/api"))
    pages = _read_accumulated(spark, f"{root}/web_pages", WEB_PAGES).dropDuplicates(["page_id"])
    books = _read_accumulated(spark, f"{root}/workbooks", WORKBOOKS).dropDuplicates(["input_id"])
    rows = merge_candidates(None, pages, books, api=api)
    merged = keep_first(rows, ["Code", "Date"], [F.col("_order")])
    events = announcement_events(merged, ts_literal(run_ts))
    store.write_version(events, f"{root}/events")
    return store.read_current(spark, f"{root}/events", EVENTS)
