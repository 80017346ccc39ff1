"""Data-quality profiles run before modelling: missing values, cardinality,
category spelling variants, repeated keys and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.operators.encode import stacked_values
from fitloom.operators.rank import ordered_index


def null_profile(df: DataFrame) -> DataFrame:
    """column_name, n_rows, n_null for every column, in one aggregation.
    Empty strings and placeholder words are values, not nulls."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.sum(F.col(c).isNull().cast("long")).alias(f"_z{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"_z{i}"), F.lit(0)).alias("n_null"))
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(F.col("_n").alias("n_rows"), F.explode(entries).alias("_e")).select(
        "_e.column_name", F.col("n_rows").cast("long").alias("n_rows"), F.col("_e.n_null").cast("long").alias("n_null")
    )


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column.

    Values are compared on their text form (exact for text and integers).
    All columns are counted in one job: (column, value) pairs are combined
    map-side, shuffled once, then counted per column.
    """
    cols = list(cols or df.columns)
    pairs = stacked_values(df, cols).where(F.col("value").isNotNull()).distinct()
    counted = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct")
    )


def _sketchable(df: DataFrame, c: str) -> F.Column:
    kind = dict(df.dtypes)[c]
    return F.col(c) if kind in ("int", "bigint", "string", "binary") else F.col(c).cast("string")


def estimated_distinct_counts(df: DataFrame, threshold: int = 1000, lg_k: int = 14) -> DataFrame:
    """column_name, approx_distinct, high_cardinality (approx_distinct > threshold).

    One pass builds a Theta sketch per column. It keeps up to 2^lg_k hashed
    values, so smaller columns are counted exactly and larger ones within about
    1 / 2^(lg_k/2), under 1% at the default. Sketches merge across partitions:
    a scan plus a few kilobytes per column, whatever the column holds.
    """
    counts = [F.theta_sketch_estimate(F.theta_sketch_agg(_sketchable(df, c), lg_k)) for c in df.columns]
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").alias("n")) for i, c in enumerate(df.columns)]
    estimates = df.agg(*[c.alias(f"_a{i}") for i, c in enumerate(counts)]).select(F.explode(F.array(*entries)).alias("_e"))
    n = F.coalesce(F.col("_e.n"), F.lit(0)).cast("long")
    return estimates.select("_e.column_name", n.alias("approx_distinct"), (n > threshold).alias("high_cardinality"))


def normal_form(value) -> F.Column:
    """Trim leading and trailing white space (Unicode) and lower-case."""
    return F.lower(F.regexp_replace(value, r"(?U)^\s+|\s+$", ""))


def category_variants(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values whose normal form is shared with another distinct value
    of the same column: column_name, value, normal, n (rows with that value)."""
    counts = (
        stacked_values(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normal", normal_form(F.col("value")))
    )
    same = Window.partitionBy("column_name", "normal")
    return (
        counts.withColumn("_k", F.count(F.lit(1)).over(same))
        .where(F.col("_k") > 1)
        .select("column_name", "value", "normal", F.col("n").cast("long").alias("n"))
    )


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on more than one row: key, n_rows, n_versions (distinct rows),
    conflicting = n_versions > 1.

    Rows are first counted per distinct row (spreading a hot key over all its
    versions), then per key with map-side partial sums.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return per_key.where(F.col("n_rows") > 1).select(
        key,
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_versions").cast("long").alias("n_versions"),
        (F.col("n_versions") > 1).alias("conflicting"),
    )


def value_balance(df: DataFrame, cols: list[str], name_col: str = "label_column") -> DataFrame:
    """Per column and value (null included): n, share of the column's non-null
    rows (null for the null row), and index (rank by n descending, ties by
    value, among non-null values)."""
    counts = (
        stacked_values(df, cols)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_col = counts.where(F.col("value").isNotNull()).groupBy("column_name").agg(F.sum("n").alias("_labelled"))
    ranked = ordered_index(
        counts.withColumn("_is_null", F.col("value").isNull()),
        ["column_name", "_is_null"],
        [F.col("n").desc(), F.col("value").asc()],
        "_index",
    )
    return ranked.join(per_col, "column_name", "left").select(
        F.col("column_name").alias(name_col),
        "value",
        F.col("n").cast("long").alias("n"),
        F.when(F.col("value").isNotNull(), F.col("n") / F.col("_labelled")).alias("share"),
        F.when(F.col("value").isNotNull(), F.col("_index").cast("int")).alias("label_index"),
    )
