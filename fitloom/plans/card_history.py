"""A fraud model that knows what each card did before.

A stolen card pays more often, higher sums and at new merchants. Every
transaction gets its card's recent history, taken from strictly earlier
transactions only, so that the model learns from what a bank knows at the moment
of payment; later or simultaneous ones never count.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.checks import all_present
from fitloom.operators.history import recent_totals
from fitloom.operators.models import class_one_probability, ridge_logistic
from fitloom.operators.prepare import materialize
from fitloom.plans.card import SECONDS_PER_DAY, TRAINING_DAYS, transactions
from fitloom.sources.tables import CARD_FEATURES

HISTORY = ["n_24h", "amount_24h", "new_merchant"]

CARD_HISTORY_SQL = """
WITH t AS (SELECT DISTINCT txn_id, event_ts, card_id, merchant_id, CASE WHEN isnan(amount) THEN 0 ELSE amount END AS amount
           FROM card_transactions)
SELECT txn_id, count(*) OVER recent AS n_24h, coalesce(sum(coalesce(amount, 0)) OVER recent, 0) AS amount_24h,
  CAST(merchant_id IS NOT NULL AND event_ts = min(event_ts) OVER (PARTITION BY card_id, merchant_id) AS INTEGER) AS new_merchant
FROM t
WINDOW recent AS (PARTITION BY card_id ORDER BY event_ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW EXCLUDE GROUP)
"""


def with_history(payments: DataFrame) -> DataFrame:
    """Add each card's history to its payments, one row per transaction: n_24h
    and amount_24h, how many payments it made in the 24 hours before and their
    sum (a missing amount is 0), and new_merchant, 1 if it never paid there
    before. A payment without a merchant has 0."""
    rows = payments.withColumn("_at", F.unix_micros("event_ts"))
    spent = rows.select("card_id", "_at", F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0)).alias("amount_24h"))
    recent = recent_totals(spent, "card_id", "_at", ["amount_24h"], SECONDS_PER_DAY * 1_000_000)
    # Joined on the time as well, so that a card's favourite merchant isn't one task's work.
    first = rows.where("merchant_id is not null").groupBy("card_id", "merchant_id").agg(F.min("_at").alias("_at"))
    joined = rows.join(recent, ["card_id", "_at"]).join(first.withColumn("_new", F.lit(1)), ["card_id", "merchant_id", "_at"], "left")
    return joined.select(
        *payments.columns, F.col("n_recent").alias("n_24h"), "amount_24h", F.coalesce("_new", F.lit(0)).alias("new_merchant")
    )


def card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction's history, as the model uses it."""
    return with_history(transactions(spark, tables_dir)).select("txn_id", *HISTORY)


def card_history_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud probability of the last four days' transactions, from the payment
    and its card's history, by a model of the first ten days."""
    inputs = CARD_FEATURES + HISTORY
    rows = with_history(transactions(spark, tables_dir)).where(all_present(inputs, nan_is_missing=True) & F.col("class").isNotNull())
    rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(rows)
    rows = materialize(rows.select("txn_id", "time", *HISTORY, F.col("class").cast("double").alias("label"), "features"))
    cut = TRAINING_DAYS * SECONDS_PER_DAY
    model = ridge_logistic().fit(rows.where(F.col("time") < cut))
    return model.transform(rows.where(F.col("time") >= cut)).select(
        "txn_id", *HISTORY, "label", class_one_probability().alias("fraud_probability")
    )
