"""Card fraud models and reports.

Card payments arrive with redeliveries (identical copies sharing `txn_id`),
so every job first keeps one row per transaction. Model inputs are v1..v28
and amount; a row with a null or NaN input cannot enter a model. The label
`class` is 1 for confirmed fraud and may still be missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.checks import all_present, nan_names, null_names
from fitloom.operators.evaluate import TuningResult, cross_validate, logistic_grid, roc_auc_table
from fitloom.operators.models import (
    array_col,
    capped_logistic,
    class_columns,
    class_one_probability,
    coefficient_table,
    forest,
    prediction_above,
    quick_logistic,
    ridge_logistic,
)
from fitloom.operators.prepare import cast_columns, materialize, one_per_key
from fitloom.operators.rank import ordered_index
from fitloom.operators.split import fold_of, hash_split
from fitloom.sources.sinks import read_back, write_table
from fitloom.sources.tables import CARD_FEATURES, CARD_TRANSACTIONS_SCHEMA, read_input, read_table, table_path
from fitloom.sources.workspace import scratch_path, tidy

SECONDS_PER_DAY = 86400
TRAINING_DAYS = 10


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction (redelivered copies dropped)."""
    return one_per_key(read_table(spark, tables_dir, "card_transactions"), ["txn_id"])


def valid_inputs() -> F.Column:
    return all_present(CARD_FEATURES, nan_is_missing=True)


def with_vectors(rows: DataFrame, float32: bool = False) -> DataFrame:
    """Add `features` (v1..v28, amount; all rounded to 32-bit float if asked)
    and `label` (class as double). Rows must already have valid inputs."""
    if float32:
        rows = cast_columns(rows, CARD_FEATURES + ["class"], "float")
    assembler = VectorAssembler(inputCols=CARD_FEATURES, outputCol="features", handleInvalid="error")
    return assembler.transform(rows).withColumn("label", F.col("class").cast("double"))


def model_rows(df: DataFrame, float32: bool = False, only: list[str] | None = None) -> DataFrame:
    """Labelled transactions with valid inputs, vectorised, computed once; with
    the columns in `only`, if given, to store no number twice."""
    rows = with_vectors(df.where(valid_inputs() & F.col("class").isNotNull()), float32)
    return materialize(rows.select(only) if only else rows)


# --- keys, repeats, casts and vectors -------------------------------------------

CV_FOLDS_SQL = """
SELECT DISTINCT txn_id,
  CAST(CAST('0x' || substr(md5('1:' || CAST(txn_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 % 2 AS INTEGER) AS fold
FROM card_transactions
"""


def card_cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validation fold (k = 2) of every transaction from its id."""
    ids = read_table(spark, tables_dir, "card_transactions").select("txn_id").distinct()
    return ids.select("txn_id", fold_of("txn_id", 2).alias("fold"))


CARD_DEDUP_SQL = "SELECT DISTINCT * FROM card_transactions"


def card_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per card transaction, redelivered copies dropped."""
    return transactions(spark, tables_dir)


_FLOAT_COLS = ", ".join(f"CAST({c} AS FLOAT) AS {c}" for c in CARD_FEATURES)
FLOAT_CAST_SQL = f"SELECT txn_id, {_FLOAT_COLS}, CAST(class AS FLOAT) AS class FROM card_transactions"


def card_float_cast(spark: SparkSession, tables_dir: str, strict: bool = True) -> DataFrame:
    """Feature columns and label cast to 32-bit float in one projection, all rows."""
    df = read_table(spark, tables_dir, "card_transactions").select("txn_id", *CARD_FEATURES, "class")
    return cast_columns(df, CARD_FEATURES + ["class"], "float", strict=strict)


_VEC_SQL = ", ".join(f"CAST(CAST({c} AS FLOAT) AS DOUBLE)" for c in CARD_FEATURES)
_VALID_SQL = " AND ".join(f"{c} IS NOT NULL AND (isfinite({c}) OR isinf({c}))" for c in CARD_FEATURES)
FEATURE_VECTORS_SQL = f"""
SELECT DISTINCT txn_id, [{_VEC_SQL}] AS features, CAST(class AS DOUBLE) AS label
FROM card_transactions WHERE {_VALID_SQL}
"""


def card_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """29 numeric fields (as 32-bit floats widened to double) in one vector
    beside the fraud label; rows with an invalid input left out."""
    rows = transactions(spark, tables_dir).where(valid_inputs())
    return with_vectors(rows, float32=True).select("txn_id", array_col("features"), "label")


# --- reports ----------------------------------------------------------------------

CLASS_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM card_transactions),
top AS (SELECT merchant_id FROM t WHERE merchant_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, merchant_id LIMIT 1),
s AS (SELECT 'all' AS scope, class FROM t
      UNION ALL SELECT 'top_merchant', class FROM t WHERE merchant_id = (SELECT merchant_id FROM top)),
c AS (SELECT scope, class, count(*) AS n FROM s GROUP BY 1, 2)
SELECT scope, class, CAST(n AS BIGINT) AS n,
  CASE WHEN class IS NOT NULL THEN n / sum(CASE WHEN class IS NOT NULL THEN n ELSE 0 END) OVER (PARTITION BY scope) END AS share
FROM c
"""


def card_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share overall and at the merchant with the most transactions.

    One aggregation counts transactions per (merchant, class); every other
    step works on that small table, whose shuffle Spark reuses across the
    branches of the plan instead of rescanning the transactions.
    """
    per_merchant = (
        transactions(spark, tables_dir)
        .groupBy("merchant_id", "class")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = (
        per_merchant.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.sum("n").alias("_n"))
        .orderBy(F.col("_n").desc(), F.col("merchant_id").asc())
        .limit(1)
        .select("merchant_id")
    )
    # `top` is one row by construction, so broadcasting it is safe.
    at_top = per_merchant.join(F.broadcast(top), "merchant_id")
    counts = (
        per_merchant.groupBy("class")
        .agg(F.sum("n").alias("n"))
        .select(F.lit("all").alias("scope"), "class", "n")
        .unionByName(
            at_top.groupBy("class").agg(F.sum("n").alias("n")).select(F.lit("top_merchant").alias("scope"), "class", "n")
        )
    )
    labelled = F.sum(F.when(F.col("class").isNotNull(), F.col("n")).otherwise(0)).over(Window.partitionBy("scope"))
    return counts.select(
        "scope",
        "class",
        F.col("n").cast("long").alias("n"),
        F.when(F.col("class").isNotNull(), F.col("n") / labelled).alias("share"),
    )


_NULLS_SQL = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in CARD_FEATURES)
_NANS_SQL = ", ".join(f"CASE WHEN NOT isfinite({c}) AND NOT isinf({c}) THEN '{c}' END" for c in CARD_FEATURES)
INVALID_ROWS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT txn_id,
    list_filter([{_NULLS_SQL}], lambda x: x IS NOT NULL) AS null_features,
    list_filter([{_NANS_SQL}], lambda x: x IS NOT NULL) AS not_a_number,
    class IS NULL AS unlabelled
  FROM card_transactions)
WHERE len(null_features) > 0 OR len(not_a_number) > 0 OR unlabelled
"""


def card_invalid_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions that cannot enter a model, with the reasons named."""
    rows = transactions(spark, tables_dir)
    flagged = rows.select(
        "txn_id",
        null_names(CARD_FEATURES).alias("null_features"),
        nan_names(CARD_FEATURES).alias("not_a_number"),
        F.col("class").isNull().alias("unlabelled"),
    )
    return flagged.where((F.size("null_features") > 0) | (F.size("not_a_number") > 0) | F.col("unlabelled"))


# --- the lightly ridge-penalised fraud model ----------------------------------------


def fit_ridge(train: DataFrame) -> LogisticRegressionModel:
    return ridge_logistic().fit(train)


def card_logistic_converged_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge model coefficients (original units) fitted on all labelled rows."""
    model = fit_ridge(model_rows(transactions(spark, tables_dir)))
    return coefficient_table(spark, CARD_FEATURES, model)


def _scored(model, rows: DataFrame) -> DataFrame:
    out = class_columns(model.transform(rows))
    return out.withColumn("fraud_probability", class_one_probability())


def card_training_auc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact training ROC AUC of the ridge model (ties one half)."""
    rows = model_rows(transactions(spark, tables_dir))
    scored = _scored(fit_ridge(rows), rows)
    return roc_auc_table(scored, "fraud_probability", "label").select("n_rows", "n_positive", "auc")


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = model_rows(transactions(spark, tables_dir))
    train, test = hash_split(rows, "txn_id", 0.7)
    return _scored(fit_ridge(train), test)


def card_logistic_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out transactions scored by the ridge model fitted on the training split."""
    scored = _holdout(spark, tables_dir)
    return scored.select(
        "txn_id", "label", "fraud_probability", prediction_above(F.col("fraud_probability")).alias("prediction")
    )


def card_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout ROC AUC and accuracy against the all-genuine baseline."""
    report = roc_auc_table(_holdout(spark, tables_dir), "fraud_probability", "label", threshold=0.5)
    return report.select("n_rows", "n_positive", "auc", "accuracy", "baseline_accuracy")


def card_out_of_time_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the first ten days, measure per later day: rows, frauds, exact
    AUC and mean fraud probability."""
    rows = model_rows(transactions(spark, tables_dir)).withColumn(
        "day", F.floor(F.col("time") / SECONDS_PER_DAY).cast("int")
    )
    train, test = rows.where(F.col("day") < TRAINING_DAYS), rows.where(F.col("day") >= TRAINING_DAYS)
    scored = _scored(fit_ridge(train), test)
    report = roc_auc_table(scored, "fraud_probability", "label", by=["day"])
    return report.select(
        "day",
        "n_rows",
        F.col("n_positive").alias("n_fraud"),
        "auc",
        F.col("mean_score").alias("mean_fraud_probability"),
    )


@tidy
def run_fraud_scoring(spark: SparkSession, input_path: str, target: str) -> DataFrame:
    """Entry point: fit the ridge model on all labelled transactions, score
    those still unlabelled and write the scores to `target` (fails if it exists)."""
    df = one_per_key(read_input(spark, input_path, CARD_TRANSACTIONS_SCHEMA), ["txn_id"])
    model = fit_ridge(model_rows(df))
    pending = with_vectors(df.where(valid_inputs() & F.col("class").isNull()))
    scored = _scored(model, pending).select(
        "txn_id", "event_ts", "merchant_id", "fraud_probability", (F.col("fraud_probability") > 0.5).alias("flagged")
    )
    write_table(scored, target)
    return read_back(spark, target)


def card_fraud_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unlabelled transactions scored by the model fitted on labelled ones."""
    return run_fraud_scoring(spark, table_path(tables_dir, "card_transactions"), scratch_path(spark, "fraud-scores"))


# --- the quick 10-iteration model and its tuning --------------------------------------


def card_training_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ROC AUC of the unpenalised model (at most 10 iterations) on
    32-bit inputs."""
    rows = model_rows(transactions(spark, tables_dir), float32=True)
    scored = _scored(quick_logistic().fit(rows), rows)
    return roc_auc_table(scored, "fraud_probability", "label").select("n_rows", "n_positive", "auc")


@dataclass
class CardTuning:
    result: TuningResult
    candidates: DataFrame


def tune_card_logistic(df: DataFrame, parallelism: int = 4) -> CardTuning:
    rows = model_rows(df, True, ["txn_id", "features", "label"]).withColumn("_fold", fold_of("txn_id", 2))
    lr = capped_logistic()
    result = cross_validate(
        lr, logistic_grid(lr), rows, "_fold", 2, "label", [lr.regParam, lr.fitIntercept, lr.elasticNetParam], parallelism
    )
    return CardTuning(result, result.candidates)


@tidy
def run_card_tuning(spark: SparkSession, input_path: str, target: str, parallelism: int = 4) -> CardTuning:
    """Entry point: two-fold search over the twelve candidates on 32-bit
    inputs, best candidate refitted on all rows, candidates written to `target`.
    `parallelism` fits run at a time, each with a copy of its rows in memory."""
    df = one_per_key(read_input(spark, input_path, CARD_TRANSACTIONS_SCHEMA), ["txn_id"])
    tuning = tune_card_logistic(df, parallelism)
    write_table(tuning.candidates, target)
    return CardTuning(tuning.result, read_back(spark, target))


def card_logistic_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean two-fold ROC AUC of each regularisation candidate; best marked."""
    return run_card_tuning(
        spark, table_path(tables_dir, "card_transactions"), scratch_path(spark, "card-tuning")
    ).candidates


def card_tuned_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the best candidate refitted on all rows, with its settings."""
    tuning = tune_card_logistic(transactions(spark, tables_dir))
    model = tuning.result.best_model
    coefs = coefficient_table(spark, CARD_FEATURES, model)
    return coefs.select(
        "term",
        "coefficient",
        F.lit(float(model.getRegParam())).alias("reg_param"),
        F.lit(bool(model.getFitIntercept())).alias("fit_intercept"),
        F.lit(float(model.getElasticNetParam())).alias("elastic_net_param"),
    )


# --- forest --------------------------------------------------------------------------


def card_forest_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out fraud predictions of a 10-tree random forest."""
    rows = model_rows(transactions(spark, tables_dir))
    train, test = hash_split(rows, "txn_id", 0.7)
    scored = _scored(forest().fit(train), test)
    return scored.select(
        "txn_id", "label", "fraud_probability", prediction_above(F.col("fraud_probability")).alias("prediction")
    )


# --- text exports -----------------------------------------------------------------------


def float_training_columns(df: DataFrame, strict: bool = True) -> DataFrame:
    """From a card table or its text export: txn_id, v1..v28, amount and the
    label `class` cast to 32-bit float in one projection, `class` renamed to
    `label`. Strict casting fails on a malformed value; lenient gives null."""
    cast = cast_columns(df.select("txn_id", *CARD_FEATURES, "class"), CARD_FEATURES + ["class"], "float", strict)
    return cast.withColumnRenamed("class", "label")


# --- model quality per merchant -------------------------------------------------------


def card_merchant_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud share and holdout quality of the ridge fraud model per merchant.

    The model is fitted on the training split; per merchant over its labelled
    holdout transactions: n_rows, n_fraud, fraud_share, exact ROC AUC (null
    when the merchant lacks either class) and mean fraud probability. The AUC
    sweep splits every merchant's scores into ranges, so the largest merchant
    is not handled by a single task. Transactions without a merchant are left
    out.
    """
    scored = _holdout(spark, tables_dir).where(F.col("merchant_id").isNotNull())
    report = roc_auc_table(scored, "fraud_probability", "label", by=["merchant_id"])
    return report.select(
        "merchant_id",
        "n_rows",
        F.col("n_positive").alias("n_fraud"),
        (F.col("n_positive") / F.col("n_rows")).alias("fraud_share"),
        "auc",
        F.col("mean_score").alias("mean_fraud_probability"),
    )


# --- where to raise alerts ----------------------------------------------------------

CAUGHT_PERCENT = range(10, 101, 10)


def card_alert_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per share of frauds to catch: the fraud probability to raise alerts at,
    and how many alerts, caught frauds, recall and precision that means on
    held-out transactions. No rows without a fraud.

    Frauds are ranked over many tasks; ten thresholds come to the driver."""
    scored = materialize(_holdout(spark, tables_dir).select("txn_id", "label", F.col("fraud_probability").alias("score")))
    frauds = scored.where("label = 1")
    n = frauds.count()
    places = [-(-percent * n // 100) - 1 for percent in CAUGHT_PERCENT]
    ranked = ordered_index(frauds, [], [F.col("score").desc(), F.col("txn_id").asc()], "place")
    at_place = {r.place: r.score for r in ranked.where(F.col("place").isin(places)).select("place", "score").collect()}
    thresholds = [(percent, at_place[place]) for percent, place in zip(CAUGHT_PERCENT, places)] if n else []
    counts = [
        F.struct(
            F.lit(p).alias("target_pct"), F.lit(t).alias("threshold"), F.count_if(F.col("score") >= t).alias("n_flagged"),
            F.count_if((F.col("score") >= t) & (F.col("label") == 1)).alias("n_caught"),
        )
        for p, t in thresholds
    ]
    if not counts:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return scored.agg(F.array(*counts).alias("rows")).select(F.inline("rows")).select(
        "*", (F.col("n_caught") / n).alias("recall"), (F.col("n_caught") / F.col("n_flagged")).alias("precision")
    )


ALERT_SCHEMA = "target_pct int, threshold double, n_flagged bigint, n_caught bigint, recall double, precision double"
