"""Refreshing the saved fraud model, also after stops half-way."""

import math

import pytest
from pyspark.sql import functions as F

from fitloom.operators.saved import load_version, model_in_use, save_version, switches, use_version, version_in_use
from fitloom.plans.card import fit_ridge
from fitloom.plans.card_refresh import daily_rows, refresh_model, run_model_refresh, start_model


@pytest.fixture(scope="module")
def rows(spark, tables_dir):
    return daily_rows(spark, f"{tables_dir}/card_transactions.parquet")


def test_report_and_model_in_use_agree(spark, tables_dir, scratch, rows):
    report = {r.model: r for r in run_model_refresh(spark, f"{tables_dir}/card_transactions.parquet", scratch).collect()}
    assert report.keys() == {"current", "retrained"} and sum(r.in_use for r in report.values()) == 1
    used = next(r for r in report.values() if r.in_use)
    assert used.log_loss == min(r.log_loss for r in report.values())
    assert version_in_use(spark, scratch)[1] == used.n_train == rows.where(F.col("day") < {"current": 7, "retrained": 12}[used.model]).count()

    scored = model_in_use(spark, scratch).transform(rows.where("day >= 12")).select("label", "probability").collect()
    loss = [-math.log(r.probability[int(r.label)]) for r in scored]
    assert sum(loss) / len(loss) == pytest.approx(used.log_loss, rel=1e-6) and used.n_test == len(loss)


def test_a_worse_model_isnt_used(spark, scratch, rows):
    good = fit_ridge(rows.where("day < 12"))
    use_version(spark, scratch, save_version(good, scratch), 12)
    # Answers are turned round, so that what is learned from them is wrong.
    turned = rows.withColumn("label", F.when(F.col("day") < 7, 1 - F.col("label")).otherwise(F.col("label")))
    report = {r.model: r for r in refresh_model(spark, turned, scratch, 7).collect()}
    assert report["current"].in_use and report["retrained"].log_loss > report["current"].log_loss
    assert model_in_use(spark, scratch).coefficients == good.coefficients


def test_a_model_saved_but_not_switched_to_changes_nothing(spark, scratch, rows):
    assert version_in_use(spark, scratch) is None
    with pytest.raises(LookupError):
        model_in_use(spark, scratch)
    start_model(spark, rows, scratch, 7)
    before = version_in_use(spark, scratch)
    other = save_version(fit_ridge(rows.where("day < 3")), scratch)  # a job that stops here
    assert version_in_use(spark, scratch) == before
    use_version(spark, scratch, other, 3)
    assert version_in_use(spark, scratch) == (other, 3) and switches(spark, scratch).count() == 2
    assert model_in_use(spark, scratch).coefficients == load_version(scratch, other).coefficients


def test_without_later_days_the_model_stays(spark, scratch, rows):
    start_model(spark, rows, scratch, 7)
    report = {r.model: r for r in refresh_model(spark, rows, scratch, 14).collect()}
    assert report["current"].in_use and {r.n_test for r in report.values()} == {0} and report["retrained"].log_loss is None
