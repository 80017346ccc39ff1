"""Reproducible hash buckets for splitting and folding rows by key.

bucket(key) = (first 8 hex digits of md5('<seed>:' || key as decimal text),
read as an unsigned integer) mod 10000.

The bucket depends only on the seed and the key, so a split or fold
assignment is the same on any engine, partitioning, row order or rerun, and
all rows sharing a key land on the same side. It is a pure column expression:
no shuffle, no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def key_bucket(key: str | Column, seed: int = 1) -> Column:
    """Bucket in ``0..9999`` of `key` under `seed`."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(BUCKETS)).cast("int")
