"""Tables the text operators read, and tables they write for themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.prepare import stored

__all__ = ["partitions", "stored", "texts"]


def texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Only the key and text of `docs`, under fixed names and types, so that
    other columns can neither clash nor be read."""
    return docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))


def partitions(spark: SparkSession) -> int:
    """How many tasks the session deals shuffled data to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
