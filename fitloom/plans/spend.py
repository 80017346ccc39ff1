"""Yearly spend regression for shop customers.

Features: avg_session_length, time_on_app, time_on_website and
length_of_membership; label yearly_amount_spent. Rows with a null or NaN in
any of the five are left out and exact repeats count once; implausible values
are kept as they are. Training rows are those whose customer id hashes below
7500 of 10000. The model is ordinary least squares with an intercept, solved
from the normal equations (one distributed pass builds the small Gram matrix).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.checks import all_present
from fitloom.functions.hashing import key_bucket
from fitloom.operators.evaluate import regression_metrics
from fitloom.operators.models import array_col, least_squares
from fitloom.operators.prepare import distinct_rows, materialize
from fitloom.operators.split import fold_of, hash_split, split_label
from fitloom.sources.sinks import read_back, write_table
from fitloom.sources.tables import SHOP_CUSTOMERS_SCHEMA, read_input, read_table, table_path
from fitloom.sources.workspace import scratch_path, tidy

# The four usage figures, in slot order, and the spend label.
FEATURES = ["avg_session_length", "time_on_app", "time_on_website", "length_of_membership"]
LABEL = "yearly_amount_spent"
TRAIN_SHARE = 0.75


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_customers")


def with_vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def usable_rows(df: DataFrame) -> DataFrame:
    """Distinct customers with all four features and the label present (not NaN)."""
    rows = distinct_rows(df).where(all_present(FEATURES + [LABEL], nan_is_missing=True))
    return materialize(with_vectors(rows.select("customer_id", *FEATURES, LABEL)))


SHOP_SPLIT_SQL = """
SELECT customer_id, b AS bucket, CASE WHEN b < 7500 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT customer_id,
        CAST(CAST('0x' || substr(md5('1:' || CAST(customer_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 AS INTEGER) AS b
      FROM shop_customers)
"""


def shop_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """75/25 split of customer ids by hash bucket."""
    ids = customers(spark, tables_dir).select("customer_id").distinct()
    return ids.select(
        "customer_id", key_bucket("customer_id").alias("bucket"), split_label("customer_id", TRAIN_SHARE).alias("split")
    )


SHOP_VECTORS_SQL = """
SELECT DISTINCT customer_id, [avg_session_length, time_on_app, time_on_website, length_of_membership] AS features,
  yearly_amount_spent AS label
FROM (SELECT DISTINCT * FROM shop_customers)
WHERE avg_session_length IS NOT NULL AND (isfinite(avg_session_length) OR isinf(avg_session_length))
  AND time_on_app IS NOT NULL AND (isfinite(time_on_app) OR isinf(time_on_app))
  AND time_on_website IS NOT NULL AND (isfinite(time_on_website) OR isinf(time_on_website))
  AND length_of_membership IS NOT NULL AND (isfinite(length_of_membership) OR isinf(length_of_membership))
"""


def shop_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four usage figures in one vector beside the spend label (null label kept)."""
    rows = distinct_rows(customers(spark, tables_dir)).where(all_present(FEATURES, nan_is_missing=True))
    return with_vectors(rows).select("customer_id", array_col("features"), F.col(LABEL).alias("label"))


@dataclass
class SpendFit:
    model: LinearRegressionModel
    train: DataFrame
    test: DataFrame

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(FEATURES, [float(x) for x in self.model.coefficients.toArray()]))
        rows.append(("intercept", float(self.model.intercept)))
        return spark.createDataFrame(rows, "term string, coefficient double")

    def holdout_predictions(self) -> DataFrame:
        return self.model.transform(self.test).select("customer_id", LABEL, "prediction")


def fit_spend(df: DataFrame) -> SpendFit:
    rows = usable_rows(df)
    train, test = hash_split(rows, "customer_id", TRAIN_SHARE)
    return SpendFit(least_squares(label=LABEL).fit(train), train, test)


@dataclass
class SpendRun:
    predictions: DataFrame
    coefficients: DataFrame
    holdout_metrics: DataFrame


@tidy
def run_spend_regression(spark: SparkSession, input_path: str, target: str) -> SpendRun:
    """Entry point: read customers with the declared schema, fit on the 75%
    split, write holdout predictions to `target` (fails if it exists) and
    report the coefficients and the holdout error summary."""
    df = read_input(spark, input_path, SHOP_CUSTOMERS_SCHEMA, multi_line=True)  # addresses hold line breaks
    fit = fit_spend(df)
    write_table(fit.holdout_predictions(), target)
    predictions = read_back(spark, target)
    metrics = regression_metrics(predictions, LABEL, "prediction")
    return SpendRun(predictions, fit.coefficients(spark), metrics)


def spend_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted yearly spend of each held-out customer."""
    run = run_spend_regression(spark, table_path(tables_dir, "shop_customers"), scratch_path(spark, "spend"))
    return run.predictions


def spend_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and intercept of the least-squares spend model."""
    return fit_spend(customers(spark, tables_dir)).coefficients(spark)


def spend_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rmse, mae and r2 of the spend model."""
    fit = fit_spend(customers(spark, tables_dir))
    return regression_metrics(fit.holdout_predictions(), LABEL, "prediction").select("n_rows", "rmse", "mae", "r2")


def spend_regression_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted values and residuals when the model is fitted on every usable customer."""
    rows = usable_rows(customers(spark, tables_dir))
    model = least_squares(label=LABEL).fit(rows)
    return model.transform(rows).select(
        "customer_id",
        F.col(LABEL).alias("label"),
        "prediction",
        (F.col(LABEL) - F.col("prediction")).alias("residual"),
    )


CV_FOLDS = 5


def spend_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated error (folds from a second hash of the id):
    per fold and pooled (fold = -1), rmse and r2 of out-of-fold predictions."""
    rows = usable_rows(customers(spark, tables_dir)).withColumn("fold", fold_of("customer_id", CV_FOLDS, seed=2))
    predicted = None
    for k in range(CV_FOLDS):
        model = least_squares(label=LABEL).fit(rows.where(F.col("fold") != k))
        part = model.transform(rows.where(F.col("fold") == k)).select("fold", LABEL, "prediction")
        predicted = part if predicted is None else predicted.unionByName(part)
    per_fold = regression_metrics(predicted, LABEL, "prediction", by=["fold"])
    pooled = regression_metrics(predicted, LABEL, "prediction").withColumn("fold", F.lit(-1))
    return per_fold.unionByName(pooled).select(F.col("fold").cast("int"), "n_rows", "rmse", "r2")


def spend_residual_outliers(spark: SparkSession, tables_dir: str, k: float = 3.5) -> DataFrame:
    """Customers whose spend is far from what their usage figures predict.

    Fit least squares on every usable customer, then score each residual by a
    robust z = (residual - median) / (1.4826 * median absolute deviation);
    customers with |z| > k are returned for review (implausible usage figures,
    data-entry errors, unusual buyers). The two medians are single numbers
    from mergeable quantile sketches (relative rank error 1e-4), so no group
    is collected in one task; a zero deviation flags nobody.
    """
    fitted = spend_regression_all_rows(spark, tables_dir)
    median = fitted.agg(F.percentile_approx("residual", 0.5, 10000)).first()[0]
    mad = None
    if median is not None:
        deviation = F.abs(F.col("residual") - F.lit(median))
        mad = fitted.agg(F.percentile_approx(deviation, 0.5, 10000)).first()[0]
    if mad:
        robust_z = (F.col("residual") - F.lit(median)) / F.lit(1.4826 * mad)
    else:
        robust_z = F.lit(None).cast("double")
    scored = fitted.withColumn("robust_z", robust_z)
    return scored.where(F.abs(F.col("robust_z")) > F.lit(k)).select(
        "customer_id", "label", "prediction", "residual", "robust_z"
    )


# --- how sure the coefficients are ------------------------------------------------


def student_t_quantile(share: float, degrees: float) -> float:
    """The value that a t-distributed variable stays below with probability
    `share` (over one half), by bisection on the integrated density."""
    scale = math.exp(math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2)) / math.sqrt(degrees * math.pi)
    nodes, weights = np.polynomial.legendre.leggauss(60)

    def density(x):
        return scale * (1 + x * x / degrees) ** (-(degrees + 1) / 2)

    def below(x: float) -> float:
        # Integrated over the angle, as the tail is long for few degrees of freedom.
        end = math.atan(x)
        angle = end / 2 * (nodes + 1)
        return 0.5 + end / 2 * float(weights @ (density(np.tan(angle)) / np.cos(angle) ** 2))

    low, high = 0.0, 1.0
    while below(high) < share:
        high *= 2
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return (low + high) / 2


def spend_coefficient_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coefficient of the model fitted on all usable customers, with its
    standard error, 95% confidence interval, and whether that excludes zero."""
    summary = (model := least_squares(label=LABEL).fit(usable_rows(customers(spark, tables_dir)))).summary
    values = [*map(float, model.coefficients.toArray()), float(model.intercept)]
    reach = student_t_quantile(0.975, summary.degreesOfFreedom)
    rows = [
        (term, value, error, value - reach * error, value + reach * error, abs(value) > reach * error)
        for term, value, error in zip([*FEATURES, "intercept"], values, map(float, summary.coefficientStandardErrors))
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, low double, high double, clear boolean")
