"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeatlas.llm.common import stored


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge.

    ``edges`` has columns a and b.  Rounds of two steps turn every component into a
    star around its smallest node: first each node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  Tables are stored between rounds.
    """
    def larger_first(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = stored(larger_first(edges).distinct(), "components")
    before = state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        spread = (both.join(_lowest(both), "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        pulled = spread.join(_lowest(spread), "a").select(F.inline(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))))
        edges = stored(pulled.filter("a > b").distinct(), "components")
        after = state(edges)
        if after == before:
            roots = edges.select(F.col("b").alias("a"), "b").distinct()
            return edges.union(roots).toDF("node", "component")
        before = after
