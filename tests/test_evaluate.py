import random

import numpy as np
import pytest

from fitloom.operators.evaluate import regression_metrics, roc_auc_table


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_small_case_counts_ties_as_half(spark):
    df = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)], "s double, y double")
    row = roc_auc_table(df, "s", "y").first()
    assert (row.n_rows, row.n_positive) == (4, 2)
    assert row.auc == pytest.approx(0.875)


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_grouped_auc_matches_brute_force(spark, ranges):
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", "c"]:
        for _ in range(300):
            s = round(rnd.random(), 2)  # many ties
            y = 1.0 if rnd.random() < s else 0.0
            rows.append((g, s, y))
    rows.append(("a", None, 1.0))
    rows.append(("b", 0.5, None))
    df = spark.createDataFrame(rows, "g string, s double, y double")
    got = {r.g: r.auc for r in roc_auc_table(df, "s", "y", by=["g"], ranges=ranges).collect()}
    for g in ["a", "b", "c"]:
        want = brute_auc([(s, y) for gg, s, y in rows if gg == g and s is not None and y is not None])
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_single_class_gives_null(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.6, 1.0)], "s double, y double")
    row = roc_auc_table(df, "s", "y").first()
    assert row.auc is None and row.n_positive == 2


def test_empty_input_gives_zero_rows_and_null(spark):
    df = spark.createDataFrame([], "s double, y double")
    row = roc_auc_table(df, "s", "y").first()
    assert row.n_rows == 0 and row.auc is None


def test_regression_metrics_match_numpy(spark):
    rnd = np.random.default_rng(3)
    y = rnd.normal(size=200)
    p = y + rnd.normal(scale=0.3, size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    row = regression_metrics(df, "y", "p").first()
    res = y - p
    assert row.n_rows == 200
    assert row.rmse == pytest.approx(np.sqrt(np.mean(res**2)))
    assert row.mae == pytest.approx(np.mean(np.abs(res)))
    assert row.r2 == pytest.approx(1 - np.sum(res**2) / np.sum((y - y.mean()) ** 2))


def test_null_group_is_kept(spark):
    rows = [(None, 0.2, 0.0), (None, 0.7, 1.0), ("a", 0.4, 1.0), ("a", 0.3, 0.0)]
    df = spark.createDataFrame(rows, "g string, s double, y double")
    got = {r.g: (r.n_rows, r.auc) for r in roc_auc_table(df, "s", "y", by=["g"]).collect()}
    assert got == {None: (2, 1.0), "a": (2, 1.0)}


def test_search_keeps_only_the_columns_that_fits_use(spark):
    from pyspark.ml.classification import LogisticRegression

    from fitloom.operators.encode import FeatureSpec
    from fitloom.operators.evaluate import cross_validate

    seen = []

    class Watched(LogisticRegression):
        def _fit(self, dataset):
            seen.append(dataset.columns)
            return super()._fit(dataset)

    rows = spark.range(80).selectExpr("double(id % 7) AS x", "double(id % 3 = 0) AS label", "int(id % 2) AS fold", "'long text' AS note")
    rows = FeatureSpec(categorical=[], numeric=["x"]).pipeline().fit(rows).transform(rows)
    lr = Watched(maxIter=5)
    grid = [{lr.regParam: r, lr.fitIntercept: True, lr.elasticNetParam: 0.0} for r in (0.1, 0.01)]
    cross_validate(lr, grid, rows, "fold", 2, "label", [lr.regParam, lr.fitIntercept, lr.elasticNetParam])
    assert len(seen) == 5 and all(columns == ["features", "label"] for columns in seen[:4])
