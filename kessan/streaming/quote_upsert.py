"""Keep the stored daily-quotes table current from a stream of landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.operators.dedup import keep_latest
from kessan.operators.quotes import BAR_COLUMNS, fetch_order
from kessan.plans import store
from kessan.plans.incremental import QUOTE_TABLE
from kessan.schemas import DAILY_QUOTE_FIELDS, QUOTE_NUMBER_FIELDS, string_struct
from kessan.functions.dates import parse_ymd
from kessan.functions.numbers import to_number
from kessan.streaming.page_ingest import read_records, run_page_ingest


def quote_rows(records: DataFrame) -> DataFrame:
    """Typed bars from emitted daily-quote records (as ``scan_daily_quotes``)."""
    quotes = records.filter(F.col("dataset") == "daily_quotes")
    fields = F.from_json(F.col("record"), string_struct(DAILY_QUOTE_FIELDS))
    return quotes.select(
        fields["Code"].alias("Code"), parse_ymd(fields["Date"]).alias("Date"),
        *[to_number(fields[f]).alias(f) for f in QUOTE_NUMBER_FIELDS],
        "fetched_at", "request_id", "page_index", "item_no").filter(F.col("Date").isNotNull())


def upsert_into(table_root: str, pages_root: str):
    """A batch callback that keeps the quotes table equal to the latest bar of
    every code and day among all valid requests.

    A stored bar is replaced only by a later fetch, so a late page still wins.
    Bars of a retracted request go, and the records ingested earlier say which
    bar takes their place.
    """
    def apply(records: DataFrame, retracted: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        version = store.new_batch(spark, table_root, batch_id)
        if version is None:
            return
        columns = QUOTE_TABLE.fieldNames()
        stored = store.read_current(spark, table_root, QUOTE_TABLE)
        candidates = stored.unionByName(quote_rows(records).select(*columns))
        if not retracted.isEmpty():
            gone = stored.join(retracted, "request_id", "left_semi").select("Code", "Date")
            earlier = quote_rows(read_records(spark, pages_root)).select(*columns)
            candidates = (candidates.unionByName(earlier.join(gone, ["Code", "Date"], "left_semi"))
                          .join(retracted, "request_id", "left_anti"))
        merged = keep_latest(candidates, ["Code", "Date"], fetch_order())
        merged.select(*columns).write.parquet(f"{version}/data")
        store.commit(spark, version)
    return apply


def run_quote_upsert(spark: SparkSession, source: str, root: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    table = f"{root.rstrip('/')}/quotes"
    pages = f"{root.rstrip('/')}/pages"
    run_page_ingest(spark, source, pages, checkpoint, max_files_per_trigger, on_batch=upsert_into(table, pages))
    return store.read_current(spark, table, QUOTE_TABLE).select(*BAR_COLUMNS)
