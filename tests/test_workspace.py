"""Scratch tables end with the job that made them; results stay."""

import glob
import os
import tempfile

import pytest

from fitloom.operators.prepare import materialize
from fitloom.plans import any_table, card, card_refresh, contacts, default, deposit, spend
from fitloom.sources.csv import write_csv
from fitloom.sources.tables import read_table
from fitloom.sources.workspace import own_scratch, scratch_path


@pytest.fixture()
def shared(spark):
    """A shared folder of the test's own."""
    before, own = spark.sparkContext.getCheckpointDir(), tempfile.mkdtemp(prefix="fitloom-test-shared-")
    spark.sparkContext.setCheckpointDir(own)
    yield own
    spark.sparkContext.setCheckpointDir(before)


def left(folder):
    return [f for f in glob.glob(f"{folder}/**", recursive=True) if os.path.isfile(f)]


JOBS = {
    "spend": lambda s, t, out: spend.run_spend_regression(s, f"{t}/shop_customers.parquet", out).predictions,
    "deposit": lambda s, t, out: deposit.run_deposit_logistic(s, f"{t}/bank_contacts.parquet", out).predictions,
    "leads": lambda s, t, out: deposit.run_lead_scoring(s, f"{t}/bank_contacts.parquet", f"{t}/bank_leads.parquet", out, out + "-left").scores,
    "forest": lambda s, t, out: default.run_default_forest_mixed(s, f"{t}/bank_contacts.parquet", out).predictions,
    "fraud": lambda s, t, out: card.run_fraud_scoring(s, f"{t}/card_transactions.parquet", out),
    "tuning": lambda s, t, out: card.run_card_tuning(s, f"{t}/card_transactions.parquet", out, parallelism=2).candidates,
    "refresh": lambda s, t, out: card_refresh.run_model_refresh(s, f"{t}/card_transactions.parquet", out),
    "clean": lambda s, t, out: contacts.run_clean_contacts(s, f"{t}/bank_contacts.parquet", out, out + "-review"),
    "features": lambda s, t, out: contacts.run_contact_feature_table(s, f"{t}/bank_contacts.parquet", out),
}


@pytest.mark.parametrize("name", JOBS)
def test_jobs_leave_nothing_but_results(spark, tables_dir, scratch, shared, name):
    assert JOBS[name](spark, tables_dir, f"{scratch}/result").count() > 0
    assert left(shared) == []


def test_text_file_job_leaves_nothing(spark, tables_dir, scratch, shared):
    path = write_csv(read_table(spark, tables_dir, "bank_contacts"), f"{scratch}/contacts")
    any_table.run_table_classification(spark, path, f"{scratch}/scores", "id", "deposit", ["default"])
    assert left(shared) == []


def test_failed_runs_clean_up_and_others_tables_stay(spark, shared):
    kept = scratch_path(spark, "kept")
    spark.range(3).write.parquet(kept)
    with pytest.raises(RuntimeError), own_scratch(spark):
        assert materialize(spark.range(5)).count() == 5 and left(shared)
        raise RuntimeError("stopped half-way")
    assert {os.path.basename(os.path.dirname(f)) for f in left(shared)} == {os.path.basename(kept)}
