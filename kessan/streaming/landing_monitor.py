"""The state of every API request, kept current while its pages land.

Keyed state holds what is known of each request: its pages, and how far its chain has
been followed from the first page.  A new page only touches its own request and
continues the chain where it stopped, so a batch costs what its pages cost, however
much has landed before.  No body is read twice.

A batch's verdicts are merged into a stored table.  Whether a request that lacks pages
is still waiting or has stalled depends on the newest page of all requests; that is
decided when the table is read, so a request stalls without another page of its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from kessan.plans import store
from kessan.plans.keyed_table import KeyedTable
from kessan.sources.paged_json import PAGE_VERSION, page_facts
from kessan.streaming.page_ingest import RESPONSE_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

VERDICTS = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("request_id", T.StringType()),
    T.StructField("verdict", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("pages", T.LongType()), T.StructField("last_page_at", T.TimestampType()),
    T.StructField("batch", T.LongType())])


class RequestState(StatefulProcessor):
    """Follows each request's chain of pages."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.versions = handle.getMapState("versions", "url string", "version long")
        self.following = handle.getMapState("following", "url_key string", "next_key string")
        # open_key is the key that the last page reached so far asks to go on with
        self.known = handle.getValueState(
            "known", "pages long, reached long, open_key string, last_page_us long, status boolean, body boolean, chain boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = self.known.get() if self.known.exists() else (0, 0, None, 0, False, False, False)
        pages, reached, open_key, last_page, bad_status, bad_body, bad_chain = known
        for row in (row for frame in rows for row in frame.itertuples(index=False)):
            last_page = max(last_page, row.fetched_us)
            bad_status |= not row.status_ok
            bad_body |= not row.ok
            if self.versions.containsKey((row.url,)):
                bad_chain |= self.versions.getValue((row.url,))[0] != row.version
                continue
            self.versions.updateValue((row.url,), (row.version,))
            pages += 1
            if row.url_key is None:
                bad_chain |= reached > 0
                reached, open_key = max(reached, 1), row.next_key
            elif self.following.containsKey((row.url_key,)):
                bad_chain = True
            else:
                self.following.updateValue((row.url_key,), (row.next_key,))
        while reached and open_key is not None and reached < pages and self.following.containsKey((open_key,)):
            open_key = self.following.getValue((open_key,))[0]
            reached += 1
        self.known.update((pages, reached, open_key, last_page, bool(bad_status), bool(bad_body), bool(bad_chain)))
        whole = reached == pages and open_key is None and not bad_chain
        reason = "status" if bad_status else "body" if bad_body else None if whole else "chain"
        verdict = {None: "good", "chain": "open"}.get(reason, "rejected")
        yield pd.DataFrame({"dataset": [key[0]], "request_id": [key[1]], "verdict": [verdict], "reason": [reason],
                            "pages": [pages], "last_page_us": [last_page]})

    def close(self) -> None:
        pass


def verdict_table(root: str) -> KeyedTable:
    return KeyedTable(f"{root.rstrip('/')}/verdicts", VERDICTS, ("dataset", "request_id"), ("batch",), "request_id")


def run_landing_monitor(spark: SparkSession, source: str, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Take in every page file now under ``source`` and stop; a later call resumes from
    ``checkpoint`` with the files that arrived since."""
    table = verdict_table(root)

    def merge(changed: DataFrame, batch_id: int) -> None:
        version = store.new_batch(changed.sparkSession, table.root, batch_id)
        if version:
            table.merge(changed.withColumn("last_page_at", F.timestamp_micros("last_page_us"))
                        .withColumn("batch", F.lit(batch_id).cast("long")).select(*VERDICTS.fieldNames()), version)

    reader = spark.readStream.schema(RESPONSE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    facts = page_facts(reader.parquet(source)).select(
        "dataset", "request_id", "url", "url_key", "next_key", F.coalesce("status_ok", F.lit(False)).alias("status_ok"),
        F.coalesce("ok", F.lit(False)).alias("ok"), F.unix_micros("fetched_at").alias("fetched_us"),
        F.xxhash64(*PAGE_VERSION).alias("version"))
    changes = facts.groupBy("dataset", "request_id").transformWithStateInPandas(
        RequestState(), "dataset string, request_id string, verdict string, reason string, pages long, last_page_us long",
        outputMode="Update", timeMode="None")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the store that it starts with
    try:
        query = (changes.writeStream.outputMode("update").foreachBatch(merge)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()


def read_monitor(spark: SparkSession, root: str, wait: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """The verdict on every request: ``good``, ``rejected``, ``waiting`` for more pages, or
    ``stalled`` if other requests have had pages for longer than ``wait`` since its last one."""
    verdicts = verdict_table(root).read(spark)
    newest = verdicts.agg(F.max("last_page_at").alias("newest"))
    late = F.col("last_page_at") < F.col("newest") - F.lit(wait)
    verdict = F.when(F.col("verdict") != "open", F.col("verdict")).when(late, "stalled").otherwise("waiting")
    return verdicts.crossJoin(F.broadcast(newest)).select(
        "dataset", "request_id", verdict.alias("verdict"), "reason", "pages", "last_page_at")
