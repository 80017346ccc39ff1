import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from fitloom.operators.encode import FeatureSpec
from fitloom.operators.models import capped_logistic, least_squares, ridge_logistic


def ridge_newton(x, y, lam=0.0005, iters=60):
    """Newton solver: mean log-loss + lam * sum((w_j * sd_j)^2), intercept free."""
    n, d = x.shape
    sd = x.std(axis=0, ddof=1)
    xa = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    pen = np.concatenate([2 * lam * sd**2, [0.0]])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ w))
        grad = xa.T @ (p - y) / n + pen * w
        hess = (xa.T * (p * (1 - p))) @ xa / n + np.diag(pen)
        w -= np.linalg.solve(hess, grad)
    return w[:-1], w[-1]


def test_least_squares_recovers_exact_plane(spark):
    pts = [(0, 0), (1, 0), (0, 1), (1, 1), (2, 1)]
    df = spark.createDataFrame([(float(a), float(c), 3.0 + 2 * a - c) for a, c in pts], "a double, c double, y double")
    df = FeatureSpec(categorical=[], numeric=["a", "c"]).pipeline().fit(df).transform(df)
    model = least_squares(label="y").fit(df)
    assert list(model.coefficients) == pytest.approx([2.0, -1.0], abs=1e-9)
    assert model.intercept == pytest.approx(3.0, abs=1e-9)


def test_identical_features_give_even_odds_and_class_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 1.0)], "x double, label double")
    df = FeatureSpec(categorical=[], numeric=["x"]).pipeline().fit(df).transform(df)
    out = capped_logistic().fit(df).transform(df).select(vector_to_array("probability").alias("p"), "prediction").collect()
    for r in out:
        assert r.p[1] == pytest.approx(0.5, abs=1e-6)
        assert r.prediction == 0.0


def test_ridge_logistic_reaches_the_unique_optimum(spark):
    rnd = np.random.default_rng(11)
    n = 600
    x = np.column_stack([rnd.normal(size=n), rnd.normal(scale=5.0, size=n), rnd.uniform(size=n)])
    logits = 0.8 * x[:, 0] - 0.3 * x[:, 1] + 2.0 * x[:, 2] - 1.0
    y = (rnd.uniform(size=n) < 1 / (1 + np.exp(-logits))).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, label double")
    df = FeatureSpec(categorical=[], numeric=["a", "b", "c"]).pipeline().fit(df).transform(df)
    model = ridge_logistic().fit(df)
    w, b = ridge_newton(x, y)
    assert list(model.coefficients) == pytest.approx(list(w), abs=1e-4)
    assert model.intercept == pytest.approx(b, abs=1e-4)


def test_forest_rows_are_spread_by_their_slots(spark, monkeypatch):
    from fitloom.operators import models

    monkeypatch.setattr(models, "SLOTS_PER_TASK", 1000, raising=False)
    df = spark.range(0, 400, 1, 1).selectExpr("double(id % 7) AS a", "double(id % 5) AS b", "double(id % 3 = 0) AS label")
    df = df.selectExpr("*", *[f"0.0 AS c{i}" for i in range(30)])
    df = FeatureSpec(categorical=[], numeric=[c for c in df.columns if c != "label"]).pipeline().fit(df).transform(df)
    context = spark.sparkContext
    context.setJobGroup("wide-forest", "forest on wide vectors")
    try:
        model = models.forest().fit(df)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("wide-forest") for s in tracker.getJobInfo(j).stageIds]
    trained = [s.numTasks for s in stages if s and "RandomForest" in s.name and "mapPartitions" in s.name]
    assert trained and min(trained) >= 400 * 32 // 1000
    assert model.getNumTrees == 10 and model.numFeatures == 32
