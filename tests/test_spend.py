import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.plans import spend
from fitloom.sources.csv import write_csv
from fitloom.sources.tables import read_table


def _numpy_fit(rows):
    x = np.array([[r[f] for f in spend.FEATURES] for r in rows])
    y = np.array([r[spend.LABEL] for r in rows])
    xa = np.hstack([x, np.ones((len(x), 1))])
    return np.linalg.lstsq(xa, y, rcond=None)[0]


def test_coefficients_match_least_squares(spark, tables_dir):
    fit = spend.fit_spend(spend.customers(spark, tables_dir))
    beta = _numpy_fit(fit.train.collect())
    got = {r.term: r.coefficient for r in spend.spend_coefficients(spark, tables_dir).collect()}
    assert [got[f] for f in spend.FEATURES] == pytest.approx(list(beta[:-1]), rel=1e-6)
    assert got["intercept"] == pytest.approx(beta[-1], rel=1e-6)


def test_shifting_labels_shifts_predictions(spark, tables_dir):
    df = spend.customers(spark, tables_dir)
    base = {r.customer_id: r.prediction for r in spend.fit_spend(df).holdout_predictions().collect()}
    shifted_df = df.withColumn(spend.LABEL, F.col(spend.LABEL) + 100.0)
    shifted = {r.customer_id: r.prediction for r in spend.fit_spend(shifted_df).holdout_predictions().collect()}
    assert base.keys() == shifted.keys()
    for k in base:
        assert shifted[k] - base[k] == pytest.approx(100.0, abs=1e-6)


def test_all_rows_residuals_sum_to_zero_and_are_orthogonal(spark, tables_dir):
    out = spend.spend_regression_all_rows(spark, tables_dir)
    feats = spend.usable_rows(spend.customers(spark, tables_dir)).select("customer_id", *spend.FEATURES)
    joined = out.join(feats, "customer_id").collect()
    res = np.array([r.residual for r in joined])
    assert abs(res.sum()) < 1e-6 * len(res) * 100
    for f in spend.FEATURES:
        x = np.array([r[f] for r in joined])
        assert abs(np.dot(res, x - x.mean())) / len(res) < 1e-4


def test_holdout_metrics_and_run_entry(spark, tables_dir, scratch):
    from fitloom.sources.tables import table_path

    run = spend.run_spend_regression(spark, table_path(tables_dir, "shop_customers"), scratch + "/pred")
    metrics = run.holdout_metrics.first()
    direct = spend.spend_holdout_metrics(spark, tables_dir).first()
    assert metrics.n_rows == direct.n_rows == run.predictions.count()
    assert metrics.rmse == pytest.approx(direct.rmse)
    assert direct.r2 > 0.5
    with pytest.raises(Exception):
        spend.run_spend_regression(spark, table_path(tables_dir, "shop_customers"), scratch + "/pred")


def test_run_entry_reads_a_text_export(spark, tables_dir, scratch):
    export = write_csv(read_table(spark, tables_dir, "shop_customers"), scratch + "/customers.csv")
    run = spend.run_spend_regression(spark, export, scratch + "/pred")
    direct = spend.spend_holdout_metrics(spark, tables_dir).first()
    metrics = run.holdout_metrics.first()
    assert metrics.n_rows == direct.n_rows and metrics.rmse == pytest.approx(direct.rmse)


def test_cross_validation_pools_all_usable_rows(spark, tables_dir):
    out = {r.fold: r for r in spend.spend_cross_validation(spark, tables_dir).collect()}
    assert set(out) == {-1, 0, 1, 2, 3, 4}
    usable = spend.usable_rows(spend.customers(spark, tables_dir)).count()
    assert out[-1].n_rows == usable == sum(out[k].n_rows for k in range(5))


def test_feature_vectors_keep_null_labels(spark, odd_dir):
    out = spend.shop_feature_vectors(spark, odd_dir)
    raw = read_table(spark, odd_dir, "shop_customers")
    assert out.count() <= raw.dropDuplicates().count()
    assert all(len(r.features) == 4 for r in out.collect())


def test_residual_outliers_match_numpy(spark, tables_dir):
    fitted = spend.spend_regression_all_rows(spark, tables_dir).collect()
    res = np.array([r.residual for r in fitted])
    med = np.median(res)
    mad = np.median(np.abs(res - med))
    z = (res - med) / (1.4826 * mad)
    want = {r.customer_id for r, zz in zip(fitted, z) if abs(zz) > 3.6}
    got = {r.customer_id: r.robust_z for r in spend.spend_residual_outliers(spark, tables_dir).collect()}
    # sketch medians may move the cut slightly; clear outliers must all be found
    assert want <= set(got)
    assert all(abs(v) > 3.5 for v in got.values())


def test_intervals_match_the_closed_form(spark, tables_dir):
    columns = [*spend.FEATURES, spend.LABEL]
    rows = np.array([[r[c] for c in columns] for r in spend.usable_rows(spend.customers(spark, tables_dir)).collect()])
    x, y = np.column_stack([rows[:, :-1], np.ones(len(rows))]), rows[:, -1]
    inverse = np.linalg.inv(x.T @ x)
    want = inverse @ x.T @ y
    error = np.sqrt(((y - x @ want) ** 2).sum() / (len(y) - 5) * np.diag(inverse))
    found = {r.term: r for r in spend.spend_coefficient_intervals(spark, tables_dir).collect()}
    for term, value, spread in zip([*spend.FEATURES, "intercept"], want, error):
        assert (found[term].coefficient, found[term].std_error) == pytest.approx((value, spread), rel=1e-6)
        assert found[term].clear == (found[term].low * found[term].high > 0)


@pytest.mark.parametrize("degrees,value", [(1, 12.7062), (2, 4.3027), (30, 2.0423), (1000, 1.9623)])
def test_student_t_quantile(degrees, value):
    assert spend.student_t_quantile(0.975, degrees) == pytest.approx(value, abs=1e-4)
