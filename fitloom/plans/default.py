"""Credit-default forests on bank contacts.

Two variants: seven numeric fields after an SQL null check, and all encoded
categories plus numbers. Label: the default flag's class number (most
frequent value 0). Training rows hash below 7000 of 10000 by id; the forest
has 10 trees of depth 5 with a fixed seed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.checks import all_present
from fitloom.operators.encode import FeatureSpec, label_indexer
from fitloom.operators.evaluate import accuracy_expr
from fitloom.operators.models import array_col, forest
from fitloom.operators.prepare import column_roles, distinct_rows, materialize
from fitloom.operators.split import hash_split
from fitloom.plans.contacts import default_labeled_rows
from fitloom.sources.sinks import read_back, write_table
from fitloom.sources.tables import BANK_CONTACTS_SCHEMA, read_input, read_table, table_path
from fitloom.sources.workspace import scratch_path, tidy

PREDICTION_COLUMNS = ["id", "label", "features", "rawPrediction", "probability", "prediction"]


def _prediction_table(scored: DataFrame) -> DataFrame:
    return scored.select(
        "id",
        F.col("label").cast("double").alias("label"),
        array_col("features"),
        array_col("rawPrediction").alias("raw_prediction"),
        array_col("probability"),
        "prediction",
    )


@dataclass
class ForestRun:
    predictions: DataFrame
    test_error: float


def _finish(spark: SparkSession, scored: DataFrame, target: str) -> ForestRun:
    write_table(_prediction_table(scored), target)
    written = read_back(spark, target)
    accuracy = written.agg(accuracy_expr("label", "prediction")).first()[0]
    return ForestRun(written, None if accuracy is None else 1.0 - float(accuracy))


def numeric_forest_scored(spark: SparkSession, df: DataFrame) -> DataFrame:
    rows = default_labeled_rows(spark, df)
    train, test = hash_split(rows, "id", 0.7)
    return forest().fit(train).transform(test)


@tidy
def run_default_forest_numeric(spark: SparkSession, input_path: str, target: str) -> ForestRun:
    """Entry point: SQL null check, seven numeric fields, forest, prediction
    table written to `target` (fails if it exists), test error reported."""
    df = read_input(spark, input_path, BANK_CONTACTS_SCHEMA)
    return _finish(spark, numeric_forest_scored(spark, df), target)


def default_forest_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out default predictions of the numeric forest, read back from its table."""
    run = run_default_forest_numeric(
        spark, table_path(tables_dir, "bank_contacts"), scratch_path(spark, "default-forest-numeric")
    )
    return run.predictions


def default_forest_test_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout size, majority share, accuracy and test error of the numeric forest."""
    scored = numeric_forest_scored(spark, read_table(spark, tables_dir, "bank_contacts"))
    per_label = scored.groupBy("label").agg(
        F.count(F.lit(1)).alias("_n"), F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("_hit")
    )
    return per_label.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_holdout"),
        (F.max("_n") / F.sum("_n")).alias("majority_share"),
        (F.sum("_hit") / F.sum("_n")).alias("accuracy"),
    ).withColumn("test_error", 1.0 - F.col("accuracy"))


def mixed_spec() -> FeatureSpec:
    roles = column_roles(BANK_CONTACTS_SCHEMA, label="default", exclude=["id", "month"])
    return FeatureSpec(categorical=roles.categorical, numeric=roles.numeric, unseen="keep")


def mixed_forest_scored(df: DataFrame) -> DataFrame:
    spec = mixed_spec()
    usable = distinct_rows(df).where(F.col("default").isNotNull() & all_present(spec.numeric))
    rows = materialize(usable.select("id", "default", *spec.features))
    rows = label_indexer("default", "label").fit(rows).transform(rows)
    train, test = hash_split(rows, "id", 0.7)
    return spec.pipeline(forest()).fit(train).transform(test)


@tidy
def run_default_forest_mixed(spark: SparkSession, input_path: str, target: str) -> ForestRun:
    """Entry point: encoded categories and numbers, forest, full prediction
    table with features written to `target` (fails if it exists), test error."""
    df = read_input(spark, input_path, BANK_CONTACTS_SCHEMA)
    return _finish(spark, mixed_forest_scored(df), target)


def default_forest_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out default predictions of the mixed-feature forest."""
    run = run_default_forest_mixed(
        spark, table_path(tables_dir, "bank_contacts"), scratch_path(spark, "default-forest-mixed")
    )
    return run.predictions.select("id", "label", "raw_prediction", "probability", "prediction")


def default_forest_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows counted by true and predicted default class."""
    scored = mixed_forest_scored(read_table(spark, tables_dir, "bank_contacts"))
    return scored.groupBy(F.col("label").cast("double").alias("label"), "prediction").agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )
