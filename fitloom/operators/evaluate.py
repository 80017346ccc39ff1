"""Model evaluation and tuning.

Exact ROC AUC is computed as a DataFrame job, per group if asked:

1. count positives and negatives per distinct score (partial aggregation, so a
   score shared by a huge share of rows collapses map-side);
2. cut the distinct scores into ranges at approximate quantiles, so every
   range holds a similar number of distinct scores (about a million each,
   one range for small inputs);
3. per range, total the negatives; a running sum over the (few) ranges gives
   each range the negatives below it;
4. within each range, a running sum in score order gives the negatives below
   each score.

AUC = sum over scores of pos * (negatives below + neg / 2) / (P * N), which
counts ties as one half. No step holds more than one range of one group in a
task, and only the range bounds (one per range) pass through the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel
from pyspark.util import inheritable_thread_target

from fitloom.operators.prepare import materialize


# Distinct scores one range (one sorted window partition) should hold.
SCORES_PER_RANGE = 1_000_000


def _range_count(counts: DataFrame, ranges: int | None) -> int:
    """Ranges for the sweep: as asked, else enough for about a million
    distinct scores each."""
    return max(1, ranges or math.ceil(counts.count() / SCORES_PER_RANGE))


def roc_auc_table(
    scored: DataFrame,
    score: str,
    label: str,
    by: list[str] = (),
    ranges: int | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Exact ROC AUC of `score` against a 0/1 `label`, per group of `by`.

    Returns ``by..., n_rows, n_positive, auc, accuracy, baseline_accuracy,
    mean_score``; auc is null when a group lacks either class. accuracy
    predicts class 1 when the score exceeds `threshold` (exactly the threshold
    gives 0); baseline_accuracy is the share of class 0. All come from the
    same per-score counts, so no second pass over the scored rows is needed.
    Rows with a null score or a label other than 0/1 are ignored.
    """
    by = list(by)
    lab = F.col(label).cast("double")
    counts = (
        scored.where(F.col(score).isNotNull() & ((lab == 0.0) | (lab == 1.0)))
        .groupBy(*[F.col(c) for c in by], F.col(score).cast("double").alias("_score"))
        .agg(
            F.sum(F.when(lab == 1.0, 1).otherwise(0)).cast("long").alias("_pos"),
            F.sum(F.when(lab == 0.0, 1).otherwise(0)).cast("long").alias("_neg"),
        )
    )
    # Cut lineage: the counts feed both the quantile pass and the sweep.
    counts = materialize(counts)

    n = _range_count(counts, ranges)
    probs = [i / n for i in range(1, n)]
    bounds = counts.approxQuantile("_score", probs, 1.0 / (4 * n)) if probs else []
    inner = sorted({b for b in bounds if b is not None and math.isfinite(b)})
    splits = [-math.inf] + inner + [math.inf]
    if len(splits) > 2:
        bucketed = Bucketizer(splits=splits, inputCol="_score", outputCol="_range", handleInvalid="keep").transform(
            counts
        )
    else:
        bucketed = counts.withColumn("_range", F.lit(0.0))

    below_range = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(*by, "_range")
        .agg(F.sum("_neg").alias("_range_neg"))
        .select(*by, "_range", F.coalesce(F.sum("_range_neg").over(below_range), F.lit(0)).alias("_offset"))
    )
    below_score = Window.partitionBy(*by, "_range").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    # Null-safe on the group columns, so a null group keeps its rows.
    o = offsets.select(*[F.col(c).alias(f"_o_{i}") for i, c in enumerate(by)], F.col("_range").alias("_o_range"), "_offset")
    cond = [bucketed[c].eqNullSafe(o[f"_o_{i}"]) for i, c in enumerate(by)] + [bucketed["_range"] == o["_o_range"]]
    swept = (
        bucketed.join(o, on=cond)
        .drop(*[f"_o_{i}" for i in range(len(by))], "_o_range")
        .withColumn("_below", F.col("_offset") + F.coalesce(F.sum("_neg").over(below_score), F.lit(0)))
    )
    above = F.col("_score") > F.lit(threshold)
    agg = swept.groupBy(*by).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("n_rows"),
        F.sum("_pos").alias("n_positive"),
        F.sum("_neg").alias("_n_negative"),
        F.sum(F.col("_pos").cast("double") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_u"),
        F.sum(F.when(above, F.col("_pos")).otherwise(F.col("_neg"))).alias("_hits"),
        F.sum(F.col("_score") * (F.col("_pos") + F.col("_neg"))).alias("_score_sum"),
    )
    p = F.coalesce(F.col("n_positive"), F.lit(0))
    q = F.coalesce(F.col("_n_negative"), F.lit(0))
    n = F.coalesce(F.col("n_rows"), F.lit(0))
    return agg.select(
        *by,
        n.cast("long").alias("n_rows"),
        p.cast("long").alias("n_positive"),
        F.when((p > 0) & (q > 0), F.col("_u") / (p.cast("double") * q.cast("double"))).alias("auc"),
        F.when(n > 0, F.col("_hits") / n).alias("accuracy"),
        F.when(n > 0, q / n).alias("baseline_accuracy"),
        F.when(n > 0, F.col("_score_sum") / n).alias("mean_score"),
    )


def accuracy_expr(label: str = "label", prediction: str = "prediction") -> Column:
    """Share of rows whose prediction equals the label."""
    return F.avg((F.col(prediction) == F.col(label)).cast("double"))


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: list[str] = ()
) -> DataFrame:
    """n_rows, rmse, mae and r2 (1 - SSR / squared deviations from the group
    mean) per group, in one aggregation."""
    res = F.col(label) - F.col(prediction)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(res * res).alias("_ssr"),
        F.sum(F.abs(res)).alias("_sar"),
        F.var_pop(label).alias("_variance"),
    )
    n = F.col("n_rows").cast("double")
    sst = F.col("_variance") * n
    return agg.select(
        *by,
        F.col("n_rows").cast("long").alias("n_rows"),
        F.when(n > 0, F.sqrt(F.col("_ssr") / n)).alias("rmse"),
        F.when(n > 0, F.col("_sar") / n).alias("mae"),
        F.when((n > 0) & (sst > 0), 1.0 - F.col("_ssr") / sst).alias("r2"),
    )


# The candidate grid of the logistic tuning job, in the order it is searched
# (last parameter varying fastest): regParam, fitIntercept, elasticNetParam.
REG_PARAMS = [0.1, 0.01]
FIT_INTERCEPTS = [False, True]
ELASTIC_NET_PARAMS = [0.0, 0.5, 1.0]


def logistic_grid(lr) -> list[dict]:
    return (
        ParamGridBuilder()
        .addGrid(lr.regParam, REG_PARAMS)
        .addGrid(lr.fitIntercept, FIT_INTERCEPTS)
        .addGrid(lr.elasticNetParam, ELASTIC_NET_PARAMS)
        .build()
    )


@dataclass
class TuningResult:
    candidates: DataFrame
    best_index: int
    best_model: object
    mean_auc: list[float]


def cross_validate(
    estimator,
    grid: list[dict],
    data: DataFrame,
    fold_col: str,
    folds: int,
    label: str,
    param_order: list,
    parallelism: int = 4,
    features: Pipeline | None = None,
) -> TuningResult:
    """k-fold cross-validation on a precomputed fold column, scored by exact
    ROC AUC (ties one half); the best candidate (highest mean AUC, lowest
    number on ties) is refitted on all rows.

    `features`, when given, is an unfitted feature pipeline that does not
    depend on the candidates: it is fitted once per fold on that fold's
    training rows (and once on all rows for the refit), and the candidates
    share its output. Each fold's rows are cached once, `parallelism` fits run at
    a time as independent Spark jobs, each with a copy of the training rows, and fold membership is a plain
    column filter, so no row leaves the JVM. `param_order` lists the Param
    objects whose values label each candidate.
    """
    spark = data.sparkSession
    evaluator = BinaryClassificationEvaluator(labelCol=label, metricName="areaUnderROC", numBins=0)
    totals = [0.0] * len(grid)
    pool = ThreadPool(processes=max(1, min(parallelism, len(grid))))
    try:
        for k in range(folds):
            train = data.where(F.col(fold_col) != F.lit(k))
            valid = data.where(F.col(fold_col) == F.lit(k))
            if features is not None:
                encoder = features.fit(train)
                train, valid = encoder.transform(train), encoder.transform(valid)
            # Fits and scores need no other columns, which would fill the cache.
            used = [estimator.getFeaturesCol(), label]
            train = train.select(used).persist(StorageLevel.MEMORY_AND_DISK)
            valid = valid.select(used).persist(StorageLevel.MEMORY_AND_DISK)

            def score(i: int, train=train, valid=valid) -> float:
                model = estimator.fit(train, grid[i])
                return float(evaluator.evaluate(model.transform(valid, grid[i])))

            # Each search thread needs local properties of its own.
            tasks = [inheritable_thread_target(spark)(partial(score, i)) for i in range(len(grid))]
            try:
                for i, auc in enumerate(pool.imap(lambda task: task(), tasks)):
                    totals[i] += auc
            finally:
                train.unpersist()
                valid.unpersist()
        metrics = [t / folds for t in totals]
        best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
        if features is None:
            best_model = estimator.fit(data, grid[best])
        else:
            encoder = features.fit(data)
            fitted = estimator.fit(encoder.transform(data), grid[best])
            best_model = PipelineModel(stages=list(encoder.stages) + [fitted])
    finally:
        pool.close()
    rows = [(i, *[pm[p] for p in param_order], m, i == best) for i, (pm, m) in enumerate(zip(grid, metrics))]
    cols = (
        "candidate int, reg_param double, fit_intercept boolean, elastic_net_param double, "
        "mean_auc double, is_best boolean"
    )
    return TuningResult(spark.createDataFrame(rows, cols), best, best_model, metrics)
