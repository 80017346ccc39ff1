"""Saved models, one of which is in use.

Every version has a folder of its own and never changes. Which one is in use is
the last row of a small table beside them. A switch appends one row, which
appears at once or not at all, so whoever loads the model gets a whole one, also
after a job that stopped half-way.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

SWITCHES = "switch long, version string, n_train long"


def save_version(model: LogisticRegressionModel, store: str) -> str:
    """Save a model below `store` without using it; returns its version."""
    version = uuid.uuid4().hex
    model.save(f"{store.rstrip('/')}/versions/{version}")
    return version


def switches(spark: SparkSession, store: str) -> DataFrame | None:
    """All switches so far; None before the first."""
    try:
        return spark.read.schema(SWITCHES).parquet(f"{store.rstrip('/')}/in_use")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def use_version(spark: SparkSession, store: str, version: str, n_train: int) -> None:
    """Put a saved version in use, noting how many rows it was fitted on."""
    before = switches(spark, store)
    number = 0 if before is None else (before.agg(F.max("switch")).first()[0] or 0) + 1
    row = spark.createDataFrame([(number, version, n_train)], SWITCHES).coalesce(1)
    row.write.mode("append").parquet(f"{store.rstrip('/')}/in_use")


def version_in_use(spark: SparkSession, store: str) -> tuple[str, int] | None:
    """The version in use and the rows it was fitted on; None without one."""
    before = switches(spark, store)
    last = before.orderBy(F.desc("switch"), "version").first() if before is not None else None
    return (last["version"], last["n_train"]) if last else None


def load_version(store: str, version: str) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(f"{store.rstrip('/')}/versions/{version}")


def model_in_use(spark: SparkSession, store: str) -> LogisticRegressionModel:
    """The model in use, as saved."""
    used = version_in_use(spark, store)
    if used is None:
        raise LookupError(f"no model is in use in {store}")
    return load_version(store, used[0])
