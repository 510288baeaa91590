"""The landing zone: the raw tables every job starts from."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kessan.functions.dates import ts_literal

LANDED_TABLES = ("api_responses", "web_pages", "workbooks",
                 "calendar_requests", "watchlists")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One landed table stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer splits than the cluster has cores.

    Landed page bodies are parsed row by row; a small landing file with one
    row group would otherwise be parsed by a single task.  Large landings
    arrive in many splits and pass through unchanged.  Filters and column
    pruning still reach the scan below the round-robin exchange.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class Landing:
    """Lazy handles on the landed tables.

    ``api_responses``: one row per landed page of a paged REST response.
    ``web_pages``: fetches of the exchange's earnings-schedule index page.
    ``workbooks``: downloaded .xlsx files.  ``calendar_requests``: requests
    for market-calendar windows.  ``watchlists``: codes on calendar feeds.
    """

    api_responses: DataFrame
    web_pages: DataFrame
    workbooks: DataFrame
    calendar_requests: DataFrame
    watchlists: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base: str) -> "Landing":
        spark.conf.set("spark.sql.session.timeZone", "UTC")  # landed timestamps are UTC instants
        tables = {name: read_table(spark, base, name) for name in LANDED_TABLES}
        tables["api_responses"] = spread(tables["api_responses"])
        return cls(**tables)

    def landed_by(self, cutoff) -> "Landing":
        """The inputs as they stood at ``cutoff``: API pages, index pages and
        workbooks fetched at or before it; requests and watchlists whole."""
        limit = ts_literal(cutoff)
        return replace(
            self,
            api_responses=self.api_responses.filter(F.col("fetched_at") <= limit),
            web_pages=self.web_pages.filter(F.col("fetched_at") <= limit),
            workbooks=self.workbooks.filter(F.col("fetched_at") <= limit),
        )
