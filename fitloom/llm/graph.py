"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that every node (columns a, b of `edges`) can reach:
    rows (node, component).

    Alternates two steps until no edge changes: every node links its larger
    neighbours to the smallest one, then its smaller neighbours. Each edge
    stays one row, so a hub costs no more than its edges."""
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.union(least).distinct()
