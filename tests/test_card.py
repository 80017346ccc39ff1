import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.plans import card
from tests.test_evaluate import brute_auc
from tests.test_models import ridge_newton


def test_dedup_is_idempotent_and_one_row_per_id(spark, odd_dir):
    once = card.card_dedup(spark, odd_dir)
    assert once.count() == once.select("txn_id").distinct().count()
    twice = card.one_per_key(once, ["txn_id"])
    assert twice.count() == once.count()


def test_ridge_coefficients_match_newton_solver(spark, tables_dir):
    rows = card.model_rows(card.transactions(spark, tables_dir)).select(*card.CARD_FEATURES, "label").collect()
    x = np.array([[float(r[c]) for c in card.CARD_FEATURES] for r in rows])
    y = np.array([r.label for r in rows])
    w, b = ridge_newton(x, y, iters=80)
    got = {r.term: r.coefficient for r in card.card_logistic_converged_coefficients(spark, tables_dir).collect()}
    assert [got[c] for c in card.CARD_FEATURES] == pytest.approx(list(w), abs=2e-3, rel=2e-3)
    assert got["intercept"] == pytest.approx(b, abs=2e-3, rel=2e-3)


def test_training_auc_exact_matches_pairs(spark, tables_dir):
    rows = card.model_rows(card.transactions(spark, tables_dir))
    scored = card._scored(card.fit_ridge(rows), rows).select("fraud_probability", "label").collect()
    want = brute_auc([(r.fraud_probability, r.label) for r in scored])
    got = card.card_training_auc_exact(spark, tables_dir).first()
    assert got.auc == pytest.approx(want, abs=1e-12)
    assert got.n_rows == len(scored)


def test_binned_training_auc_close_to_converged(spark, tables_dir):
    approx = card.card_training_auc(spark, tables_dir).first()
    exact = card.card_training_auc_exact(spark, tables_dir).first()
    assert approx.n_rows == exact.n_rows and approx.n_positive == exact.n_positive
    assert abs(approx.auc - exact.auc) <= 0.01


def test_holdout_report_is_consistent(spark, tables_dir):
    rep = card.card_holdout_auc(spark, tables_dir).first()
    scored = card.card_logistic_holdout(spark, tables_dir)
    assert rep.n_rows == scored.count()
    assert rep.n_positive == scored.where("label = 1").count()
    assert rep.accuracy == pytest.approx(scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0])


def test_out_of_time_days_are_late_days(spark, tables_dir):
    rows = card.card_out_of_time_validation(spark, tables_dir).collect()
    assert rows and all(r.day >= 10 for r in rows)
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in rows)


def test_fraud_scoring_covers_unlabelled_valid_rows(spark, tables_dir):
    out = card.card_fraud_scoring(spark, tables_dir)
    pending = card.transactions(spark, tables_dir).where(card.valid_inputs() & F.col("class").isNull())
    assert out.count() == pending.count()
    assert all(r.flagged == (r.fraud_probability > 0.5) for r in out.collect())


def test_tuning_grid_order_and_best(spark, tables_dir):
    rows = sorted(card.card_logistic_tuning(spark, tables_dir).collect(), key=lambda r: r.candidate)
    assert [(r.reg_param, r.fit_intercept, r.elastic_net_param) for r in rows[:3]] == [
        (0.1, False, 0.0),
        (0.1, False, 0.5),
        (0.1, False, 1.0),
    ]
    best = max(rows, key=lambda r: (r.mean_auc, -r.candidate))
    assert [r.candidate for r in rows if r.is_best] == [best.candidate]


def test_invalid_rows_name_nan_separately(spark, tables_dir):
    rows = card.card_invalid_feature_rows(spark, tables_dir).collect()
    assert any(r.not_a_number for r in rows)
    assert all(r.null_features or r.not_a_number or r.unlabelled for r in rows)


def test_class_balance_shares(spark, tables_dir):
    rows = card.card_class_balance(spark, tables_dir).collect()
    for scope in ("all", "top_merchant"):
        shares = [
            r.share for r in rows if r.scope == scope and r["class"] is not None
        ]
        assert sum(shares) == pytest.approx(1.0)


def test_merchant_rates_add_up_to_holdout(spark, tables_dir):
    per = card.card_merchant_fraud_rates(spark, tables_dir).collect()
    scored = card._holdout(spark, tables_dir).where(F.col("merchant_id").isNotNull())
    assert sum(r.n_rows for r in per) == scored.count()
    assert sum(r.n_fraud for r in per) == scored.where("label = 1").count()
    rows = scored.select("merchant_id", "fraud_probability", "label").collect()
    for r in sorted(per, key=lambda r: -r.n_rows)[:3]:
        want = brute_auc([(x.fraud_probability, x.label) for x in rows if x.merchant_id == r.merchant_id])
        assert (r.auc is None and want is None) or r.auc == pytest.approx(want, abs=1e-12)


def test_forest_auc_when_enough_frauds(spark):
    import os

    from fitloom.operators.evaluate import roc_auc_table
    from tests.conftest import data_root

    d = os.path.join(data_root(), "sf0.1")
    scored = card.card_forest_classification(spark, d)
    rep = roc_auc_table(scored, "fraud_probability", "label").first()
    assert rep.n_positive >= 20
    assert rep.auc >= 0.8
    assert scored.where((F.col("prediction") == 1.0) != (F.col("fraud_probability") > 0.5)).count() == 0


def test_tuning_equals_a_manual_fold_loop(spark, tables_dir):
    from fitloom.operators.evaluate import roc_auc_table
    from fitloom.operators.models import capped_logistic
    from fitloom.operators.split import fold_of

    tuning = card.tune_card_logistic(card.transactions(spark, tables_dir))
    rows = card.model_rows(card.transactions(spark, tables_dir), float32=True).withColumn("_fold", fold_of("txn_id", 2))
    cand = 9  # reg_param 0.01, fit_intercept true, elastic_net_param 0
    aucs = []
    for k in range(2):
        lr = capped_logistic().setRegParam(0.01).setFitIntercept(True).setElasticNetParam(0.0)
        model = lr.fit(rows.where(F.col("_fold") != k))
        scored = card._scored(model, rows.where(F.col("_fold") == k))
        aucs.append(roc_auc_table(scored, "fraud_probability", "label").first().auc)
    assert tuning.result.mean_auc[cand] == pytest.approx(sum(aucs) / 2, abs=1e-9)


def test_alert_thresholds_catch_what_they_say(spark, tables_dir):
    scores = [(r.fraud_probability, r.label) for r in card.card_logistic_holdout(spark, tables_dir).collect()]
    frauds = sorted((p for p, label in scores if label == 1), reverse=True)
    for row in card.card_alert_thresholds(spark, tables_dir).collect():
        need = -(-row.target_pct * len(frauds) // 100)
        assert row.threshold == pytest.approx(frauds[need - 1], rel=1e-3)
        assert row.n_caught >= need and row.recall == row.n_caught / len(frauds)
        assert row.precision == row.n_caught / row.n_flagged
