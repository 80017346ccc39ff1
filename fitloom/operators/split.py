"""Row splitting: keyed hash splits and folds, and keyless random splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.hashing import BUCKETS, key_bucket


def split_label(key: str, train_share: float, seed: int = 1) -> Column:
    """'train' when the key's bucket is below ``train_share * 10000``, else 'test'."""
    cut = int(round(train_share * BUCKETS))
    return F.when(key_bucket(key, seed) < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def hash_split(df: DataFrame, key: str, train_share: float = 0.7, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) by the key's hash bucket; the same on any
    partitioning, row order or engine, with every row of a key on one side."""
    cut = int(round(train_share * BUCKETS))
    bucket = key_bucket(key, seed)
    return df.where(bucket < F.lit(cut)), df.where(bucket >= F.lit(cut))


def fold_of(key: str, k: int, seed: int = 1) -> Column:
    """Fold number ``bucket(key) mod k`` in ``0..k-1``."""
    return (key_bucket(key, seed) % F.lit(k)).cast("int")


def random_split(df: DataFrame, weights: list[float], seed: int | None = None) -> list[DataFrame]:
    """Keyless random split, each row independently to one side.

    Repeatable for a seed only on the same input partitioning; use
    :func:`hash_split` wherever a row key exists.
    """
    return df.randomSplit(weights, seed)


def random_split_label(df: DataFrame, train_share: float = 0.7, seed: int | None = None) -> DataFrame:
    """Add a 'split' column assigning each row to 'train' with probability
    `train_share` in one pass, so both sides come from the same draw."""
    r = F.rand(seed) if seed is not None else F.rand()
    return df.withColumn("split", F.when(r < F.lit(train_share), "train").otherwise("test"))
