"""Keeping the saved fraud model up to date.

The model in use is retrained on newer transactions, and both are judged on the
latest days, which neither has seen. The new one replaces the old one only if it
predicts those days better.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.evaluate import roc_auc_table
from fitloom.operators.models import class_one_probability
from fitloom.operators.prepare import one_per_key
from fitloom.operators.saved import load_version, save_version, use_version, version_in_use
from fitloom.plans.card import SECONDS_PER_DAY, fit_ridge, model_rows
from fitloom.sources.tables import CARD_TRANSACTIONS_SCHEMA, read_input, table_path
from fitloom.sources.workspace import scratch_path, tidy

REPORT = "model string, n_train bigint, n_test bigint, auc double, log_loss double, in_use boolean"


def log_loss() -> Column:
    """-ln of the probability given to the true class, from the margin, so that
    a probability that rounds to 0 costs what it should."""
    margin = vector_to_array("rawPrediction")[1]
    wrong = F.when(F.col("label") == 1, -margin).otherwise(margin)
    return F.greatest(wrong, F.lit(0.0)) + F.log1p(F.exp(-F.abs(wrong)))


def daily_rows(spark: SparkSession, input_path: str) -> DataFrame:
    """Usable labelled transactions with the `day` of the table they are from."""
    rows = one_per_key(read_input(spark, input_path, CARD_TRANSACTIONS_SCHEMA), ["txn_id"])
    return model_rows(rows).withColumn("day", F.floor(F.col("time") / SECONDS_PER_DAY))


def start_model(spark: SparkSession, rows: DataFrame, store: str, until_day: int) -> None:
    """Fit the fraud model on the days before `until_day`, save it in `store`
    and put it in use."""
    train = rows.where(F.col("day") < until_day)
    use_version(spark, store, save_version(fit_ridge(train), store), train.count())


def refresh_model(spark: SparkSession, rows: DataFrame, store: str, until_day: int) -> DataFrame:
    """Retrain on the days before `until_day`, compare with the model in use on
    the later ones, and switch if the mean log-loss there is lower. Returns one
    row per model; without later days the model in use stays."""
    version, n_current = version_in_use(spark, store)
    train, test = rows.where(F.col("day") < until_day), rows.where(F.col("day") >= until_day)
    versions = {"current": (version, n_current), "retrained": (save_version(fit_ridge(train), store), train.count())}
    scored = None
    for name, (saved, _) in versions.items():
        own = load_version(store, saved).transform(test)
        own = own.select(F.lit(name).alias("model"), "label", class_one_probability().alias("p1"), log_loss().alias("loss"))
        scored = own if scored is None else scored.unionByName(own)
    auc = {r["model"]: r["auc"] for r in roc_auc_table(scored, "p1", "label", by=["model"]).collect()}
    loss = {r["model"]: r for r in scored.groupBy("model").agg(F.count("*").alias("n"), F.avg("loss").alias("loss")).collect()}
    better = bool(loss) and loss["retrained"]["loss"] < loss["current"]["loss"]
    if better:
        use_version(spark, store, *versions["retrained"])
    report = [
        (name, n, loss[name]["n"] if loss else 0, auc.get(name), loss[name]["loss"] if loss else None, (name == "retrained") == better)
        for name, (_, n) in versions.items()
    ]
    return spark.createDataFrame(report, REPORT)


@tidy
def run_model_refresh(spark: SparkSession, input_path: str, store: str, first_days: int = 7, until_day: int = 12) -> DataFrame:
    """Entry point: refresh the fraud model in `store` from a table or export of
    transactions. A store without a model gets one of the first days."""
    rows = daily_rows(spark, input_path)
    if version_in_use(spark, store) is None:
        start_model(spark, rows, store, first_days)
    return refresh_model(spark, rows, store, until_day)


def card_model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model of the first week against one of twelve days, on the last two."""
    return run_model_refresh(spark, table_path(tables_dir, "card_transactions"), scratch_path(spark, "fraud-models"))
