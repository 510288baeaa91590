"""Connected components of a link table by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kessan.sources.memo import materialize


def _low(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node, component`` for every node of ``links``; a component is named by its
    smallest node.

    Every round ties each node's neighbours to its smallest neighbour, first the
    larger ones, then the smaller ones (large-star and small-star), until only
    stars are left.  Rounds grow with the logarithm of the graph's diameter; no
    component is ever gathered in one place.
    """
    stars = materialize(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("other"))
                        .where("node <> other").distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        low = _low(both).withColumn("low", F.least("node", "low"))
        larger = (both.join(low, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
                  .distinct())
        low = _low(larger)
        stars = materialize(larger.join(low, "node").where("other <> low")
                            .select(F.col("other").alias("node"), F.col("low").alias("other"))
                            .unionByName(low.select("node", F.col("low").alias("other"))).distinct())
        # equal sums mean equal links: a round only ever lowers what a node is tied to
        new = stars.agg(F.count("*"), F.sum(F.col("other").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    roots = stars.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return stars.select("node", F.col("other").alias("component")).unionByName(roots)
