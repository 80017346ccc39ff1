"""Model estimators with the settings that define their results.

* Least squares: ordinary least squares with an intercept, solved from the
  normal equations. The Gram matrix is a d x d aggregate combined across
  partitions, so the data is read once whatever its size.
* Logistic regression: ``quick`` fits in at most 10 iterations by iteratively
  reweighted least squares (Newton steps, which reach the maximum-likelihood
  fit in a handful of iterations), with a penalty that is only there to keep
  a level seen in one class from running away, or with as little a penalty by
  L-BFGS where the vectors are too wide for a slots x slots matrix; ``capped`` takes at most 10
  L-BFGS steps; ``ridge`` minimises
  mean log-loss + 0.0005 * sum((w_j * sd_j)^2) with the intercept free,
  which has one optimum, so it is run to convergence.
* Random forest: 10 trees, depth 5, 32 bins, Gini, bootstrap samples and
  square-root feature subsets, with a fixed seed; its rows are spread so that
  no task holds too many slots.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's penalty is regParam/2 * sum((w_j * sd_j)^2) for standardised fits,
# so a weight of 0.0005 on the squared standardised coefficients is 0.001.
RIDGE_REG_PARAM = 0.001
FOREST_SEED = 1
# Vector slots of a forest's training rows per task, 4 bytes each.
SLOTS_PER_TASK = 16_000_000


def least_squares(features: str = "features", label: str = "label") -> LinearRegression:
    return LinearRegression(
        featuresCol=features,
        labelCol=label,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
    )


def capped_logistic(features: str = "features", label: str = "label", max_iter: int = 10) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, family="binomial")


NEWTON_P1 = "_p1"
# Too small to move a probability that data determine; without it the solution
# depends on the order of rows where a category level occurs in one class only.
STABILISER = 1e-8


def quick_logistic(features: str = "features", label: str = "label", max_iter: int = 10) -> GeneralizedLinearRegression:
    """Logistic regression by iteratively reweighted least squares.

    Each iteration aggregates a d x d weighted Gram matrix across partitions
    (one pass over the data) and solves it on the driver; Spark refuses vectors
    of more than 4096 slots.
    The class-1 probability lands in ``_p1``; see :func:`class_columns`.
    """
    return GeneralizedLinearRegression(
        featuresCol=features,
        labelCol=label,
        family="binomial",
        link="logit",
        fitIntercept=True,
        regParam=STABILISER,
        maxIter=max_iter,
        tol=1e-10,
        predictionCol=NEWTON_P1,
    )


def wide_logistic(features: str = "features", label: str = "label") -> LogisticRegression:
    """The quick model's counterpart for vectors of any width: what it aggregates
    and sends to the driver is one number per slot."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, regParam=STABILISER, maxIter=200, tol=1e-9, family="binomial"
    )


def fit_quick_logistic(
    rows: DataFrame, features: str = "features", label: str = "label", widest: int = 4096
) -> GeneralizedLinearRegressionModel | LogisticRegressionModel:
    """Fit the quick model, or its counterpart to vectors of more than `widest`
    slots. Output as :func:`class_columns` gives it."""
    first = rows.select(features).first()
    estimator = wide_logistic if first and first[0].size > widest else quick_logistic
    return estimator(features, label).fit(rows)


def class_columns(df: DataFrame) -> DataFrame:
    """Give a Newton fit's output the classifier columns: ``probability``
    vector [1 - p, p] and ``prediction`` (1 when p > 0.5, ties to 0)."""
    if NEWTON_P1 not in df.columns:
        return df
    p1 = F.col(NEWTON_P1)
    return (
        df.withColumn("probability", array_to_vector(F.array(1.0 - p1, p1)))
        .withColumn("prediction", F.when(p1 > 0.5, 1.0).otherwise(0.0))
        .drop(NEWTON_P1)
    )


def ridge_logistic(
    features: str = "features", label: str = "label", max_iter: int = 400, tol: float = 1e-10
) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=features,
        labelCol=label,
        regParam=RIDGE_REG_PARAM,
        elasticNetParam=0.0,
        standardization=True,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )


def spread_rows(rows: DataFrame, features: str, label: str) -> DataFrame:
    """The two columns, in enough partitions for each to have at most about
    SLOTS_PER_TASK slots; as they are if one partition could have them all.

    Rows are sorted within partitions, so that a partition that is read again has
    the same order and a forest draws the same samples from it."""
    first = rows.select(features).first()
    tasks = math.ceil(rows.count() * first[0].size / SLOTS_PER_TASK) if first else 0
    if tasks <= 1:
        return rows
    tasks = max(tasks, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.select(features, label).repartition(tasks).sortWithinPartitions(F.xxhash64(features, label))


class SpreadForestClassifier(RandomForestClassifier):
    """A random forest for wide vectors. Training keeps a number for every slot of
    every row, also where the vectors are sparse, so partitions that are small as
    a table can be gigabytes there."""

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        return super()._fit(spread_rows(dataset, self.getFeaturesCol(), self.getLabelCol()))


def forest(features: str = "features", label: str = "label", seed: int = FOREST_SEED) -> RandomForestClassifier:
    return SpreadForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=10,
        maxDepth=5,
        maxBins=32,
        impurity="gini",
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="sqrt",
        seed=seed,
    )


def class_one_probability(col: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(col)[1]


def coefficient_table(
    spark: SparkSession, names: list[str], model: LogisticRegressionModel, with_intercept: bool = True
) -> DataFrame:
    """(term, coefficient) per named slot, in original feature units, plus
    'intercept' when asked for."""
    coefs = [float(x) for x in model.coefficients.toArray()]
    rows = list(zip(names, coefs))
    if with_intercept:
        rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def array_col(col: str) -> Column:
    return vector_to_array(col).alias(col)


def prediction_above(prob: Column, threshold: float = 0.5) -> Column:
    """1.0 when the probability exceeds the threshold (exactly 0.5 gives 0)."""
    return F.when(prob > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
