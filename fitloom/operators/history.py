"""What was known before each row: totals over strictly earlier rows of its group.

A window over a group sorts the whole group in one task. Here moments are
range-partitioned on group and time, so a busy group spans many tasks: each
partition sums up its own part, and what lies in earlier partitions is added
from a small table of totals per group and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.operators.prepare import materialize


def totals_before(moments: DataFrame, group: str, at: str, amounts: list[str]) -> DataFrame:
    """Replace each of `amounts` by its total over the group's earlier moments,
    0 without any. `moments` has one row per group and time; its other columns
    are kept."""
    kept = [c for c in moments.columns if c not in amounts]
    tasks = int(moments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(moments.repartitionByRange(tasks, group, at).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(group, "_part").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    parts = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(group, "_part").agg(*[F.sum(a).alias(a) for a in amounts])
    totals = totals.select(group, "_part", *[F.coalesce(F.sum(a).over(parts), F.lit(0)).alias(f"_{a}") for a in amounts])
    own = ranged.select(*kept, "_part", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(a) for a in amounts])
    return own.join(totals, [group, "_part"]).select(*kept, *[(F.col(a) + F.col(f"_{a}")).alias(a) for a in amounts])


def recent_totals(rows: DataFrame, group: str, at: str, amounts: list[str], span: int) -> DataFrame:
    """Per group and time in `rows`: how many strictly earlier rows of the group
    are at most `span` older (`n_recent`), and their totals of `amounts`.

    A total is what came before the moment less what came before the span
    began; the beginnings take part as moments at which nothing happens."""
    sums = ["n_recent", *amounts]
    events = rows.groupBy(group, at).agg(F.count("*").alias("n_recent"), *[F.sum(a).alias(a) for a in amounts])
    happens = F.struct(at, *sums, F.lit(True).alias("event"))
    begins = F.struct((F.col(at) - span).alias(at), *[F.lit(0).cast(t).alias(c) for c, t in events.dtypes[2:]], F.lit(False).alias("event"))
    moments = events.select(group, F.inline(F.array(happens, begins))).groupBy(group, at).agg(
        *[F.sum(c).alias(c) for c in sums], F.max("event").alias("event")
    )
    before = materialize(totals_before(moments, group, at, sums))
    begun = before.select(group, (F.col(at) + span).alias(at), *[F.col(c).alias(f"_{c}") for c in sums])
    recent = before.where("event").join(begun, [group, at])
    recent = recent.select(group, at, *[(F.col(c) - F.col(f"_{c}")).alias(c) for c in sums])
    # Without rows a total is 0, not what rounding leaves of a difference.
    return recent.withColumns({a: F.when(F.col("n_recent") > 0, F.col(a)).otherwise(0) for a in amounts})
