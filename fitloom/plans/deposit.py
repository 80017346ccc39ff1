"""Term-deposit classification of bank contacts.

Rows: distinct contact rows with a deposit answer and all numeric inputs;
`contact`, `day`, `month` and `default` are not model inputs. The label is the
deposit answer's class number (most frequent answer 0). Training rows are
those whose id hashes below 7000 of 10000; category slots are learned on the
rows each model is fitted on, so held-out values never shape the encoding,
and a value unseen at fit time (or null) encodes as all zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fitloom.functions.checks import all_present, null_names
from fitloom.operators.encode import FeatureSpec, label_indexer, slot_names
from fitloom.operators.evaluate import (
    TuningResult,
    accuracy_expr,
    cross_validate,
    logistic_grid,
    roc_auc_table,
)
from fitloom.operators.models import (
    array_col,
    capped_logistic,
    class_columns,
    class_one_probability,
    coefficient_table,
    forest,
    prediction_above,
    fit_quick_logistic,
    ridge_logistic,
)
from fitloom.operators.prepare import column_roles, distinct_rows, materialize
from fitloom.operators.rank import ordered_index
from fitloom.operators.split import fold_of, hash_split
from fitloom.sources.sinks import read_back, write_table
from fitloom.sources.tables import BANK_CONTACTS_SCHEMA, BANK_LEADS_SCHEMA, read_input, read_table, table_path
from fitloom.sources.workspace import scratch_path, tidy

LABEL_SOURCE = "deposit"
# Not model inputs: the row key, and the contact channel, call date and
# default flag, which the deposit model leaves out.
NOT_INPUTS = ["id", "contact", "day", "month", "default"]


def deposit_spec(unseen: str = "keep") -> FeatureSpec:
    roles = column_roles(BANK_CONTACTS_SCHEMA, label=LABEL_SOURCE, exclude=NOT_INPUTS)
    return FeatureSpec(categorical=roles.categorical, numeric=roles.numeric, unseen=unseen)


def labelled_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with a deposit answer and every numeric input, plus `label`."""
    spec = deposit_spec()
    usable = distinct_rows(df).where(F.col(LABEL_SOURCE).isNotNull() & all_present(spec.numeric))
    rows = materialize(usable.select("id", LABEL_SOURCE, *spec.features))
    return label_indexer(LABEL_SOURCE, "label").fit(rows).transform(rows)


@dataclass
class DepositFit:
    model: PipelineModel
    spec: FeatureSpec
    train: DataFrame
    test: DataFrame

    def scored(self, rows: DataFrame) -> DataFrame:
        """Rows with features, probability vector and prediction."""
        return class_columns(self.model.transform(rows))


def fit_deposit(df: DataFrame, estimator=None, unseen: str = "keep") -> DepositFit:
    """Split, learn category slots on the training rows, fit the classifier.

    Without an estimator, the quick model of at most 10 Newton steps is used."""
    rows = labelled_rows(df)
    train, test = hash_split(rows, "id", 0.7)
    spec = deposit_spec(unseen)
    encoder = spec.pipeline().fit(train)
    # The solvers pass over the encoded rows once per iteration; keep them
    # for the fit and release them after.
    encoded = encoder.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = estimator.fit(encoded) if estimator is not None else fit_quick_logistic(encoded)
        model = PipelineModel(stages=list(encoder.stages) + [fitted])
    finally:
        encoded.unpersist()
    return DepositFit(model, spec, train, test)


def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_contacts")


# --- logistic regression, as the campaign job runs it --------------------------


@dataclass
class DepositRun:
    predictions: DataFrame
    training_accuracy: float | None


@tidy
def run_deposit_logistic(spark: SparkSession, input_path: str, target: str) -> DepositRun:
    """Entry point: fit the quick logistic model on the training split,
    write scored holdout rows (id, label, features, probability, prediction)
    to `target`, failing without writing if it exists, and report the
    training accuracy."""
    df = read_input(spark, input_path, BANK_CONTACTS_SCHEMA)
    fit = fit_deposit(df)
    scored = fit.scored(fit.test).select("id", "label", "features", "probability", "prediction")
    write_table(scored, target)
    accuracy = fit.scored(fit.train).agg(accuracy_expr("label", "prediction")).first()[0]
    return DepositRun(read_back(spark, target), None if accuracy is None else float(accuracy))


def deposit_logistic_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out contacts scored by the logistic model, read back from the written table."""
    run = run_deposit_logistic(spark, table_path(tables_dir, "bank_contacts"), scratch_path(spark, "deposit-logistic"))
    return run.predictions.select("id", "label", "probability", "prediction")


def deposit_prediction_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored holdout rows written in error-if-exists mode and read back."""
    run = run_deposit_logistic(spark, table_path(tables_dir, "bank_contacts"), scratch_path(spark, "deposit-export"))
    return run.predictions.select("id", "label", "features", "probability", "prediction")


def _scored_sets(fit: DepositFit) -> DataFrame:
    cols = ["label", class_one_probability().alias("p1")]
    return (
        fit.scored(fit.train)
        .select(F.lit("train").alias("set"), *cols)
        .unionByName(fit.scored(fit.test).select(F.lit("test").alias("set"), *cols))
    )


def _set_metrics(scored: DataFrame, by: str) -> DataFrame:
    """n_rows, accuracy (class 1 when its probability exceeds 0.5, the most
    probable class with ties to 0) and exact AUC per value of `by`."""
    return roc_auc_table(scored, "p1", "label", by=[by], threshold=0.5).select(by, "n_rows", "accuracy", "auc")


def deposit_holdout_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and holdout accuracy and exact ROC AUC, labelled by set."""
    fit = fit_deposit(contacts(spark, tables_dir))
    return _set_metrics(_scored_sets(fit), "set")


def deposit_training_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of training contacts the logistic model classifies correctly."""
    fit = fit_deposit(contacts(spark, tables_dir))
    return fit.scored(fit.train).agg(
        F.count(F.lit(1)).cast("long").alias("n_train"), accuracy_expr("label", "prediction").alias("accuracy")
    )


# --- converged ridge fits -------------------------------------------------------


def deposit_logistic_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout probabilities of the converged, lightly ridge-penalised model."""
    fit = fit_deposit(contacts(spark, tables_dir), ridge_logistic())
    p1 = class_one_probability()
    return fit.scored(fit.test).select(
        "id", "label", p1.alias("probability"), prediction_above(p1).alias("prediction")
    )


def deposit_logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient per named slot under a baseline encoding (k-1 slots per
    column, the least frequent training value as the all-zero baseline), which
    makes the ridge optimum's coefficients unique and readable."""
    spec = deposit_spec("error")
    rows = labelled_rows(contacts(spark, tables_dir)).where(all_present(spec.categorical))
    train, _ = hash_split(rows, "id", 0.7)
    model = spec.pipeline(ridge_logistic()).fit(train)
    return coefficient_table(spark, slot_names(spec, model), model.stages[-1])


# --- forest and comparison ------------------------------------------------------


def deposit_forest_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out contacts scored by a 10-tree random forest."""
    fit = fit_deposit(contacts(spark, tables_dir), forest())
    return fit.scored(fit.test).select("id", "label", array_col("probability"), "prediction")


def deposit_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model against random forest on the same holdout: n_rows,
    accuracy and exact ROC AUC of the class-1 probability per model."""
    df = contacts(spark, tables_dir)
    parts = []
    for name, est in [("logistic_regression", None), ("random_forest", forest())]:
        fit = fit_deposit(df, est)
        parts.append(
            fit.scored(fit.test).select(F.lit(name).alias("model"), "label", class_one_probability().alias("p1"))
        )
    scored = parts[0].unionByName(parts[1])
    return _set_metrics(scored, "model")


# --- tuning -------------------------------------------------------------------------


@dataclass
class DepositTuning:
    candidates: DataFrame
    best: TuningResult
    holdout_auc: DataFrame


def tune_deposit_logistic(df: DataFrame, parallelism: int = 4) -> DepositTuning:
    """Two-fold cross-validation inside the training rows (folds from a second
    hash of the id) over the twelve-candidate grid; each fit learns its own
    category slots. The best candidate is refitted on all training rows and
    its holdout AUC reported."""
    rows = labelled_rows(df)
    train, test = hash_split(rows, "id", 0.7)
    train = train.withColumn("_fold", fold_of("id", 2, seed=2))
    lr = capped_logistic()
    spec = deposit_spec("keep")
    result = cross_validate(
        lr,
        logistic_grid(lr),
        train,
        "_fold",
        2,
        "label",
        [lr.regParam, lr.fitIntercept, lr.elasticNetParam],
        parallelism=parallelism,
        features=spec.pipeline(),
    )
    holdout = result.best_model.transform(test).select("label", class_one_probability().alias("p1"))
    return DepositTuning(result.candidates, result, roc_auc_table(holdout, "p1", "label").select("n_rows", "auc"))


def deposit_logistic_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean two-fold ROC AUC of each regularisation candidate; best marked."""
    return tune_deposit_logistic(contacts(spark, tables_dir)).candidates


# --- scoring leads awaiting an outcome -----------------------------------------------


def fit_full_deposit_model(contacts_df: DataFrame) -> PipelineModel:
    """Ridge logistic model on all labelled contacts, category slots learned on
    them; leads' unseen values encode as zeros."""
    rows = labelled_rows(contacts_df)
    return deposit_spec("keep").pipeline(ridge_logistic()).fit(rows)


def score_leads(model: PipelineModel, leads: DataFrame) -> DataFrame:
    p1 = class_one_probability()
    return model.transform(leads).select("id", p1.alias("probability"), prediction_above(p1).alias("prediction"))


@dataclass
class LeadScoring:
    scores: DataFrame
    left_out: DataFrame


@tidy
def run_lead_scoring(
    spark: SparkSession, contacts_path: str, leads_path: str, target: str, left_out_target: str
) -> LeadScoring:
    """Entry point: score distinct leads with every numeric input present and
    write them to `target` (fails if it exists); leads left out for a missing
    numeric go to `left_out_target` with the names of what is missing."""
    model = fit_full_deposit_model(read_input(spark, contacts_path, BANK_CONTACTS_SCHEMA))
    leads = distinct_rows(read_input(spark, leads_path, BANK_LEADS_SCHEMA))
    numeric = deposit_spec().numeric
    write_table(score_leads(model, leads.where(all_present(numeric))), target)
    write_table(
        leads.where(~all_present(numeric)).select("id", null_names(numeric).alias("missing")), left_out_target
    )
    return LeadScoring(read_back(spark, target), read_back(spark, left_out_target))


def lead_deposit_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads awaiting an outcome scored by the model fitted on all labelled contacts."""
    run = run_lead_scoring(
        spark,
        table_path(tables_dir, "bank_contacts"),
        table_path(tables_dir, "bank_leads"),
        scratch_path(spark, "lead-scores"),
        scratch_path(spark, "lead-left-out"),
    )
    return run.scores


# --- campaign lift ---------------------------------------------------------------------

DECILES = 10


def deposit_lift_by_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign lift of the quick logistic model on the holdout.

    Holdout contacts are ordered by predicted subscription probability,
    highest first (ties by id), and cut into ten equal-count deciles
    (decile 1 = most likely). Per decile: n_rows, n_subscribed (label 1),
    response_rate, lift = response_rate / overall rate, and cum_capture =
    share of all subscribers found in this and the better deciles. The global
    order comes from a range-partitioned numbering, so no task sorts the
    whole holdout.
    """
    fit = fit_deposit(contacts(spark, tables_dir))
    scored = fit.scored(fit.test).select("id", "label", class_one_probability().alias("p1"))
    ranked = ordered_index(scored, [], [F.col("p1").desc(), F.col("id").asc()], "_rank")
    totals = scored.agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_pos")).first()
    n, positives = int(totals["_n"]), float(totals["_pos"] or 0.0)
    if n == 0:
        return spark.createDataFrame([], LIFT_SCHEMA)
    decile = (F.floor(F.col("_rank") * DECILES / F.lit(n)) + 1).cast("int")
    per = ranked.groupBy(decile.alias("decile")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.sum("label").cast("long").alias("n_subscribed")
    )
    overall = positives / n
    better = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("n_subscribed") / F.col("n_rows")
    return per.select(
        "decile",
        "n_rows",
        "n_subscribed",
        rate.alias("response_rate"),
        (rate / F.lit(overall) if overall > 0 else F.lit(None).cast("double")).alias("lift"),
        (F.sum("n_subscribed").over(better) / F.lit(positives) if positives > 0 else F.lit(None).cast("double")).alias(
            "cum_capture"
        ),
    )


LIFT_SCHEMA = "decile int, n_rows bigint, n_subscribed bigint, response_rate double, lift double, cum_capture double"


# --- what each input is worth -----------------------------------------------------------


def deposit_column_worth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout AUC and log-loss of the ridge model with all inputs (left_out =
    'none') and without each one, on the same training and holdout rows, and
    the AUC that leaving the column out costs."""
    train, test = hash_split(labelled_rows(contacts(spark, tables_dir)), "id", 0.7)
    spec = deposit_spec()
    scored = None
    for left_out in ["none", *spec.features]:
        without = FeatureSpec(*[[c for c in columns if c != left_out] for columns in (spec.categorical, spec.numeric)])
        model = without.pipeline(ridge_logistic()).fit(train)
        own = model.transform(test).select(F.lit(left_out).alias("left_out"), "label", class_one_probability().alias("p1"))
        scored = own if scored is None else scored.union(own)
    scored = materialize(scored)
    truth = F.when(F.col("label") == 1, F.col("p1")).otherwise(1 - F.col("p1"))
    losses = scored.groupBy("left_out").agg(F.avg(-F.log(truth)).alias("log_loss"))
    report = roc_auc_table(scored, "p1", "label", by=["left_out"]).select("left_out", "auc").join(losses, "left_out")
    whole = report.where("left_out = 'none'").select(F.col("auc").alias("whole"))
    return report.join(F.broadcast(whole)).select("left_out", "auc", "log_loss", (F.col("whole") - F.col("auc")).alias("auc_loss"))
