"""Listed-company snapshots: latest record, history, changes and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kessan.functions.dates import parse_ymd
from kessan.operators.dedup import keep_latest
from kessan.schemas import LISTING_ATTRIBUTES
from kessan.sources.datasets import scan_listed_info
from kessan.sources.memo import memoized


def snapshots(responses: DataFrame) -> DataFrame:
    """One record per ``(Code, snapshot day)``: records with a real date,
    the latest fetch winning (ties by greater request id)."""
    def build():
        rows = scan_listed_info(responses).select(
            "Code", parse_ymd(F.col("Date")).alias("snapshot_date"), *LISTING_ATTRIBUTES,
            "fetched_at", "request_id").filter(F.col("snapshot_date").isNotNull())
        kept = keep_latest(rows, ["Code", "snapshot_date"], [F.col("fetched_at"), F.col("request_id")])
        return kept.select("Code", "snapshot_date", *LISTING_ATTRIBUTES)
    return memoized(responses, "listing_snapshots", build)


def listing_latest(snaps: DataFrame) -> DataFrame:
    """Each company's record from its latest snapshot."""
    return keep_latest(snaps, ["Code"], [F.col("snapshot_date")]).select(
        "Code", "snapshot_date", *LISTING_ATTRIBUTES)


def snapshot_days(snaps: DataFrame) -> DataFrame:
    """Distinct snapshot days with their rank and the following day.

    Snapshot days number one per landing of the listing (monthly), so the
    ordered pass over them is tiny; the per-company work stays partitioned.
    """
    w = Window.orderBy("snapshot_date")
    return snaps.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(w).alias("day_no"),
        F.lead("snapshot_date").over(w).alias("next_day"),
        F.lag("snapshot_date").over(w).alias("prev_day"))


def _attrs_equal(a: str, b: str) -> F.Column:
    out = F.lit(True)
    for attr in LISTING_ATTRIBUTES:
        out = out & F.col(f"{a}.{attr}").eqNullSafe(F.col(f"{b}.{attr}"))
    return out


def listing_history(snaps: DataFrame) -> DataFrame:
    """Runs of unchanged attributes per company over consecutive snapshot days."""
    days = snapshot_days(snaps)
    rows = snaps.join(days.select("snapshot_date", "day_no"), "snapshot_date")
    w = Window.partitionBy("Code").orderBy("day_no")
    attrs = F.struct(*LISTING_ATTRIBUTES)
    rows = rows.select("Code", "snapshot_date", "day_no", attrs.alias("a"),
                       F.lag("day_no").over(w).alias("prev_no"),
                       F.lag(attrs).over(w).alias("p"))
    same = F.col("prev_no").isNotNull() & (F.col("prev_no") == F.col("day_no") - 1) & _attrs_equal("a", "p")
    rows = rows.withColumn("new_run", F.when(same, 0).otherwise(1))
    rows = rows.withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.groupBy("Code", "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("day_no").alias("last_no"),
        F.first("a").alias("a"))
    ends = days.select(F.col("day_no").alias("last_no"), F.col("next_day").alias("valid_to"))
    return runs.join(ends, "last_no").select(
        "Code", "valid_from", "valid_to", *[F.col(f"a.{x}").alias(x) for x in LISTING_ATTRIBUTES])


def listing_changes(snaps: DataFrame) -> DataFrame:
    """Attribute changes between consecutive snapshot days that both list a code."""
    days = snapshot_days(snaps)
    rows = snaps.join(days.select("snapshot_date", "day_no"), "snapshot_date")
    w = Window.partitionBy("Code").orderBy("day_no")
    attrs = F.struct(*LISTING_ATTRIBUTES)
    rows = rows.select("Code", "snapshot_date", "day_no", attrs.alias("a"),
                       F.lag("day_no").over(w).alias("prev_no"), F.lag(attrs).over(w).alias("p"))
    rows = rows.filter(F.col("prev_no") == F.col("day_no") - 1)
    changes = F.array(*[F.when(~F.col(f"a.{x}").eqNullSafe(F.col(f"p.{x}")),
                               F.struct(F.lit(x).alias("attribute"), F.col(f"p.{x}").alias("old_value"),
                                        F.col(f"a.{x}").alias("new_value")))
                        for x in LISTING_ATTRIBUTES])
    return (rows.select("Code", F.col("snapshot_date").alias("Date"),
                        F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c"))
            .select("Code", "Date", "c.attribute", "c.old_value", "c.new_value"))


def new_and_delisted_codes(snaps: DataFrame) -> DataFrame:
    """Codes appearing on, or disappearing from, each snapshot day after the first."""
    days = snapshot_days(snaps)
    present = snaps.select("Code", "snapshot_date")
    other = present.select(F.col("Code").alias("_code"), F.col("snapshot_date").alias("_day"))
    there = lambda day: F.col("Code").eqNullSafe(F.col("_code")) & (F.col(day) == F.col("_day"))
    listed = (present.join(days, "snapshot_date").filter(F.col("prev_day").isNotNull())
              .join(other, there("prev_day"), "left_anti")
              .select(F.col("snapshot_date").alias("Date"), "Code", F.lit("listed").alias("change")))
    delisted = (present.join(days, "snapshot_date").filter(F.col("next_day").isNotNull())
                .join(other, there("next_day"), "left_anti")
                .select(F.col("next_day").alias("Date"), "Code", F.lit("delisted").alias("change")))
    return listed.unionByName(delisted)


def sector_membership_counts(snaps: DataFrame) -> DataFrame:
    return snaps.groupBy(F.col("snapshot_date").alias("Date"), "Sector33CodeName", "MarketCodeName").agg(
        F.count_distinct("Code").alias("companies"))


def market_as_of(bars: DataFrame, snaps: DataFrame, attribute: str = "MarketCodeName", name: str = "market") -> DataFrame:
    """Each bar with an attribute, called ``name``, of its code's latest snapshot on
    or before the bar's day (null when there is none).

    An as-of join written as a union and a running ``last`` per code, so
    work is linear in rows instead of pairing every bar with every snapshot.
    """
    tagged_bars = bars.select("*", F.col("Date").alias("_d"), F.lit(1).alias("_t"),
                              F.lit(None).cast("string").alias("_m"))
    tagged_snaps = snaps.select("Code", F.col("snapshot_date").alias("_d"), F.lit(0).alias("_t"),
                                F.col(attribute).alias("_m"))
    both = tagged_bars.unionByName(tagged_snaps, allowMissingColumns=True)
    w = (Window.partitionBy("Code").orderBy("_d", "_t")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = both.withColumn(name, F.last(F.when(F.col("_t") == 0, F.struct(F.col("_m").alias("m"))),
                                              ignorenulls=True).over(w)["m"])
    return marked.filter(F.col("_t") == 1).drop("_d", "_t", "_m")


def daily_market_turnover(bars: DataFrame, snaps: DataFrame) -> DataFrame:
    traded = bars.filter(F.col("TurnoverValue").isNotNull())
    with_market = market_as_of(traded.select("Code", "Date", "TurnoverValue"), snaps)
    return with_market.groupBy("Date", "market").agg(
        F.count_distinct("Code").alias("codes"), F.sum("TurnoverValue").alias("turnover"))


def approx_turnover_quantiles(bars: DataFrame, snaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of traded value per market and month."""
    traded = bars.filter(F.col("TurnoverValue").isNotNull())
    with_market = market_as_of(traded.select("Code", "Date", "TurnoverValue"), snaps)
    q = F.percentile_approx("TurnoverValue", [0.5, 0.95], accuracy)
    return (with_market.groupBy("market", F.trunc("Date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("market", "month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))
