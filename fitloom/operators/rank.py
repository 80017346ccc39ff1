"""Position of each row within its group, without a group per task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts each whole
group inside one task. Here the rows are range-partitioned on (g, o) instead,
so a large group spans many tasks:

1. range-partition on (g, o), sort inside each partition, and number rows in
   that order; a stored copy fixes partitions and numbers;
2. per (group, partition): its row count and first number -- a table of at
   most groups x partitions rows;
3. a running sum of those counts over the partitions of each group gives
   the rows of the group in earlier partitions;
4. position = rows in earlier partitions + (own number - first number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.operators.prepare import materialize


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def ordered_index(df: DataFrame, by: list[str], order: list[Column], name: str = "index") -> DataFrame:
    """Add `name`: 0-based position of each row within its group of `by`
    under `order`, which should be a total order within the group."""
    keys = [F.col(c) for c in by]
    ranged = materialize(
        df.repartitionByRange(_partitions(df), *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    firsts = ranged.groupBy(*by, "_part").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_count"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(by)],
        F.col("_part").alias("_p"),
        "_first",
        F.coalesce(F.sum("_count").over(earlier), F.lit(0)).alias("_before"),
    )
    cond = [ranged[c].eqNullSafe(offsets[f"_g{i}"]) for i, c in enumerate(by)] + [ranged["_part"] == offsets["_p"]]
    joined = ranged.join(offsets, on=cond)
    position = (F.col("_before") + F.col("_seq") - F.col("_first")).cast("long")
    return joined.withColumn(name, position).drop(
        "_part", "_seq", "_p", "_first", "_before", *[f"_g{i}" for i in range(len(by))]
    )
