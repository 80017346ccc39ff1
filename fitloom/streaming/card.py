"""Card transaction streams: deduplicating ingest and fraud scoring.

Redeliveries are identical copies of an earlier row; payments may arrive days
after payments with later event times. Every micro-batch appends only the
transactions that its target doesn't hold yet, so nothing is too late, no state
grows with the stream, and a batch that is repeated after a stop adds nothing.
The look into the target is bounded by the event times in the batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.models import class_one_probability
from fitloom.plans.card import valid_inputs, with_vectors
from fitloom.sources.tables import CARD_TRANSACTIONS_SCHEMA
from fitloom.streaming import run_until_caught_up

SCORES = "txn_id bigint, event_ts timestamp, fraud_probability double, flagged boolean"


def arriving_transactions(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Transactions landing as Parquet files."""
    reader = spark.readStream.schema(CARD_TRANSACTIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def append_new(target: str, result: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer: appends `result` of the transactions whose txn_id
    `target` doesn't have, once each."""

    def write(batch: DataFrame, _: int) -> None:
        first, last = batch.agg(F.min("event_ts"), F.max("event_ts")).first()
        if first is None:
            return
        known = batch.sparkSession.read.parquet(target).where(F.col("event_ts").between(first, last)).select("txn_id")
        new = batch.dropDuplicates(["txn_id"]).join(known, "txn_id", "left_anti").select(batch.columns)
        result(new).write.mode("append").parquet(target)

    return write


def _run(stream: DataFrame, target: str, schema, checkpoint: str, result: Callable[[DataFrame], DataFrame]) -> None:
    stream.sparkSession.createDataFrame([], schema).write.mode("ignore").parquet(target)
    run_until_caught_up(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_new(target, result)))


def ingest_transactions(
    spark: SparkSession, landing_dir: str, target: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Append every new transaction once to the Parquet table at `target`."""
    stream = arriving_transactions(spark, landing_dir, files_per_batch)
    _run(stream, target, CARD_TRANSACTIONS_SCHEMA, checkpoint, lambda new: new)


def score_transactions(
    spark: SparkSession,
    model: LogisticRegressionModel,
    landing_dir: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Score each arriving transaction once with a model fitted beforehand;
    rows with a null or NaN input are not scored. Appends txn_id, event_ts,
    fraud_probability and flagged to `target`."""

    def scores(new: DataFrame) -> DataFrame:
        scored = model.transform(with_vectors(new)).select(
            "txn_id", "event_ts", class_one_probability().alias("fraud_probability")
        )
        return scored.withColumn("flagged", F.col("fraud_probability") > 0.5)

    stream = arriving_transactions(spark, landing_dir, files_per_batch).where(valid_inputs())
    _run(stream, target, SCORES, checkpoint, scores)
