"""Ranked call list for a campaign's callers.

A lead is scored on what is known before the call, so the call's own channel,
date and duration are no inputs. Each lead comes with the inputs that speak
most for it: what an input adds to the lead's log-odds compared with the
average contact.
"""

from __future__ import annotations

from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.checks import all_present, null_names
from fitloom.operators.encode import FeatureSpec, fitted_indexer
from fitloom.operators.models import class_one_probability, ridge_logistic
from fitloom.operators.prepare import materialize
from fitloom.operators.rank import ordered_index
from fitloom.plans.contacts import clean_versions
from fitloom.sources.sinks import read_back, require_absent, write_table
from fitloom.sources.tables import BANK_CONTACTS_SCHEMA, BANK_LEADS_SCHEMA, read_input, table_path
from fitloom.sources.workspace import scratch_path, tidy

KNOWN_BEFORE = FeatureSpec(
    categorical=["job", "marital", "education", "housing", "loan", "poutcome"],
    numeric=["age", "balance", "campaign", "pdays", "previous"],
)
REASONS = 3


def contributions(spec: FeatureSpec, levels: list[int], weights: list[float], means: list[float]) -> list[Column]:
    """Per input, (minus what it adds to the log-odds compared with the average
    contact, name), so that the largest sorts first.

    `levels`: slots of each categorical input; `weights` and `means`: of every
    slot. An input's slots are looked up by its category index, so a row costs
    the same however many levels there are."""
    found, at = [], 0
    for name, index, width in zip(spec.categorical, spec.index_cols, levels):
        own = slice(at, at + width)
        average = sum(w * m for w, m in zip(weights[own], means[own]))
        # The index after the last level stands for null and unseen values.
        weight = F.get(F.lit([*weights[own], 0.0]), F.col(index).cast("int"))
        found.append(F.struct((F.lit(average) - weight).alias("minus"), F.lit(name).alias("name")))
        at += width
    for name, weight, mean in zip(spec.numeric, weights[at:], means[at:]):
        found.append(F.struct((F.lit(weight) * (F.lit(mean) - F.col(name))).alias("minus"), F.lit(name).alias("name")))
    return found


def score_calls(contacts: DataFrame, leads: DataFrame, spec: FeatureSpec = KNOWN_BEFORE) -> DataFrame:
    """id, probability, call_rank (from 1) and reasons of every lead, by the ridge
    model of `contacts`. Both have one clean row per id and all numbers."""
    rows = materialize(contacts.select(*spec.features, (F.col("deposit") == "yes").cast("double").alias("label")))
    encoder = spec.pipeline().fit(rows)
    encoded = encoder.transform(rows)
    model = ridge_logistic().fit(encoded)
    means = encoded.select(Summarizer.mean(F.col("features"))).first()[0].toArray().tolist()
    levels = [len(labels) for labels in fitted_indexer(encoder).labelsArray]
    speaking = F.array_sort(F.array(*contributions(spec, levels, model.coefficients.toArray().tolist(), means)))
    scored = model.transform(encoder.transform(leads)).select(
        "id", class_one_probability().alias("probability"), F.slice(speaking["name"], 1, REASONS).alias("reasons")
    )
    ranked = ordered_index(scored, [], [F.col("probability").desc(), F.col("id").asc()], "place")
    return ranked.select("id", "probability", (F.col("place") + 1).alias("call_rank"), "reasons")


@tidy
def run_lead_calls(
    spark: SparkSession, contacts_path: str, leads_path: str, target: str, review_target: str
) -> DataFrame:
    """Entry point: write the call list to `target`, and every lead that isn't on
    it to `review_target` with the reason: `conflicting versions` of one id, or
    `missing` and the numbers it lacks. Fails without writing if either exists.
    Returns the call list."""
    for path in (target, review_target):
        require_absent(spark, path)
    contacts, _ = clean_versions(read_input(spark, contacts_path, BANK_CONTACTS_SCHEMA))
    leads, conflicting = clean_versions(read_input(spark, leads_path, BANK_LEADS_SCHEMA))
    numbers = KNOWN_BEFORE.numeric
    usable = all_present(numbers)
    write_table(score_calls(contacts.where(usable & F.col("deposit").isNotNull()), leads.where(usable)), target)
    missing = F.concat(F.lit("missing "), F.array_join(null_names(numbers), ", "))
    review = conflicting.withColumn("reason", F.lit("conflicting versions"))
    write_table(review.union(leads.where(~usable).withColumn("reason", missing)), review_target)
    return read_back(spark, target)


def lead_call_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads in the order to call them, with the inputs that speak most for each."""
    tables = [table_path(tables_dir, name) for name in ("bank_contacts", "bank_leads")]
    return run_lead_calls(spark, *tables, scratch_path(spark, "call-list"), scratch_path(spark, "leads-to-review"))
