import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fitloom.operators.encode import FeatureSpec
from fitloom.operators.models import class_columns, class_one_probability, fit_quick_logistic, ridge_logistic
from fitloom.plans import deposit
from tests.test_models import ridge_newton


def test_training_accuracy_near_converged_and_above_majority(spark, tables_dir):
    df = deposit.contacts(spark, tables_dir)
    capped = deposit.deposit_training_accuracy(spark, tables_dir).first()
    from pyspark.ml.classification import LogisticRegression

    fit = deposit.fit_deposit(df, LogisticRegression(maxIter=300, tol=1e-10))
    train = fit.scored(fit.train)
    converged = train.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    majority = train.groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    assert capped.n_train == fit.train.count()
    assert capped.accuracy >= majority - 0.01
    assert abs(capped.accuracy - converged) <= 0.01


def test_classification_probabilities_and_export(spark, tables_dir, scratch):
    from fitloom.sources.tables import table_path

    run = deposit.run_deposit_logistic(spark, table_path(tables_dir, "bank_contacts"), scratch + "/t")
    rows = run.predictions.collect()
    assert rows and all(abs(sum(r.probability) - 1.0) < 1e-9 for r in rows)
    assert all(r.prediction == (1.0 if r.probability[1] > 0.5 else 0.0) for r in rows)
    assert 0.0 < run.training_accuracy <= 1.0
    before = run.predictions.count()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        deposit.run_deposit_logistic(spark, table_path(tables_dir, "bank_contacts"), scratch + "/t")
    assert spark.read.parquet(scratch + "/t").count() == before


def test_converged_probabilities_match_newton_solver(spark, tables_dir):
    df = deposit.contacts(spark, tables_dir)
    fit = deposit.fit_deposit(df, ridge_logistic())
    feats = fit.model.transform(fit.train).select(vector_to_array("features").alias("f"), "label").collect()
    x = np.array([r.f for r in feats])
    y = np.array([r.label for r in feats])
    keep = x.std(axis=0, ddof=1) > 0
    w, b = ridge_newton(x[:, keep], y)
    test = fit.model.transform(fit.test).select(vector_to_array("features").alias("f"), vector_to_array("probability").alias("p")).collect()
    xt = np.array([r.f for r in test])[:, keep]
    want = 1 / (1 + np.exp(-(xt @ w + b)))
    got = np.array([r.p[1] for r in test])
    assert np.max(np.abs(got - want)) < 1e-4


def test_coefficient_terms_are_named_slots(spark, tables_dir):
    terms = [r.term for r in deposit.deposit_logistic_coefficients(spark, tables_dir).collect()]
    assert terms[-1] == "intercept"
    assert terms[-7:-1] == ["age", "balance", "duration", "campaign", "pdays", "previous"]
    assert all(t.split("_")[0] in {"job", "marital", "education", "housing", "loan", "poutcome"} for t in terms[:-7])


def test_forest_beats_majority(spark, tables_dir):
    out = deposit.deposit_forest_classification(spark, tables_dir)
    rows = out.collect()
    acc = np.mean([r.prediction == r.label for r in rows])
    share1 = np.mean([r.label for r in rows])
    assert acc >= max(share1, 1 - share1)
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in rows)


def test_holdout_metrics_label_both_sets(spark, tables_dir):
    rows = {r.set: r for r in deposit.deposit_holdout_metrics(spark, tables_dir).collect()}
    assert set(rows) == {"train", "test"}
    assert all(0.5 < r.auc <= 1 for r in rows.values())


def test_quick_model_is_close_to_maximum_likelihood(spark, tables_dir):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.regression import GeneralizedLinearRegressionModel

    df = deposit.contacts(spark, tables_dir)
    quick = deposit.fit_deposit(df)
    assert isinstance(quick.model.stages[-1], GeneralizedLinearRegressionModel)
    assert quick.model.stages[-1].summary.numIterations <= 10
    full = deposit.fit_deposit(df, LogisticRegression(maxIter=1000, tol=1e-12))
    a = {r.id: r.probability[1] for r in quick.scored(quick.test).select("id", "probability").collect()}
    b = {r.id: r.probability[1] for r in full.scored(full.test).select("id", "probability").collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[k] - b[k]) for k in a) <= 0.05


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_quick_model_does_not_depend_on_row_order(spark, tables_dir, parts):
    df = deposit.contacts(spark, tables_dir)
    columns = [*deposit.deposit_spec().features, "id", "label"]

    def probabilities(rows):
        fit = deposit.fit_deposit(rows)
        return sorted(((*map(str, r[:-1]), r.p) for r in fit.scored(fit.test).select(*columns, vector_to_array("probability")[1].alias("p")).collect()))

    first, again = probabilities(df), probabilities(df.orderBy(F.rand(parts)).repartition(parts))
    assert [r[:-1] for r in first] == [r[:-1] for r in again]
    assert max(abs(a[-1] - b[-1]) for a, b in zip(first, again)) <= 0.05


def test_lift_table_matches_sorted_holdout(spark, tables_dir):
    out = sorted(deposit.deposit_lift_by_decile(spark, tables_dir).collect(), key=lambda r: r.decile)
    fit = deposit.fit_deposit(deposit.contacts(spark, tables_dir))
    rows = fit.scored(fit.test).select("id", "label", vector_to_array("probability")[1].alias("p")).collect()
    rows.sort(key=lambda r: (-r.p, r.id))
    n = len(rows)
    want = {}
    for i, r in enumerate(rows):
        d = i * 10 // n + 1
        want.setdefault(d, [0, 0])
        want[d][0] += 1
        want[d][1] += int(r.label)
    assert [r.decile for r in out] == sorted(want)
    assert [(r.n_rows, r.n_subscribed) for r in out] == [tuple(want[d]) for d in sorted(want)]
    assert out[-1].cum_capture == pytest.approx(1.0)
    assert out[0].lift >= 1.0


def test_one_run_from_a_text_export_to_a_prediction_table(spark, tables_dir, scratch):
    from fitloom.sources.csv import write_csv

    export = write_csv(deposit.contacts(spark, tables_dir), scratch + "/contacts.csv")
    run = deposit.run_deposit_logistic(spark, export, scratch + "/predictions")
    want = deposit.deposit_logistic_classification(spark, tables_dir)
    assert run.predictions.count() == want.count() and 0.5 < run.training_accuracy < 1


def test_wide_vectors_are_fitted_without_a_matrix(spark, tables_dir):
    """The two quick solvers agree, and the second has no limit of width."""
    rows = deposit.labelled_rows(deposit.contacts(spark, tables_dir))
    rows = deposit.deposit_spec().pipeline().fit(rows).transform(rows)
    scored = [
        class_columns(fit_quick_logistic(rows, widest=widest).transform(rows)).select("id", "duration", class_one_probability().alias(name))
        for name, widest in (("narrow", 4096), ("wide", 1))
    ]
    far = scored[0].join(scored[1], ["id", "duration"]).where(F.abs(F.col("narrow") - F.col("wide")) > 0.05)
    assert far.count() == 0

    sparse = spark.range(6000).select(F.col("id").cast("string").alias("c"), (F.col("id") % 2).cast("double").alias("x"), (F.col("id") % 3 == 0).cast("double").alias("label"))
    sparse = FeatureSpec(["c"], ["x"]).pipeline().fit(sparse).transform(sparse)
    assert class_columns(fit_quick_logistic(sparse).transform(sparse)).where("prediction <> label").count() == 0
