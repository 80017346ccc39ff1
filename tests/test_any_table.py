"""The classifier for any text file: roles from the file, results that equal the
job with declared columns, and targets that are never overwritten."""

import uuid

import pytest

from fitloom.plans.any_table import run_table_classification
from fitloom.plans.deposit import deposit_logistic_converged
from fitloom.sources.csv import write_csv
from fitloom.sources.tables import read_table


def test_equals_the_job_with_declared_columns(spark, tables_dir, scratch):
    path = write_csv(read_table(spark, tables_dir, "bank_contacts"), f"{scratch}/contacts")
    target = f"scored_{uuid.uuid4().hex}"
    args = (path, target, "id", "deposit", ["contact", "day", "month", "default"])
    scored = run_table_classification(spark, *args)
    want = sorted((r.id, r.label, round(r.probability, 5)) for r in deposit_logistic_converged(spark, tables_dir).collect())
    assert sorted((r.id, r.label, round(r.probability, 5)) for r in scored.collect()) == want
    with pytest.raises(FileExistsError):
        run_table_classification(spark, *args)
    assert spark.table(target).count() == len(want)


def test_awkward_files(spark, scratch):
    """Names with dots, quotes and spaces, an empty column, repeats, gaps, and a
    category that only held-out rows have."""
    rows = [(i, "ja" if i % 3 else "nein", "a.b" if i % 2 else "ü", None, i % 3 + 0.5, i % 7) for i in range(300)]
    rows += rows[:20] + [(1000, None, "x", None, 1.0, 1), (1001, "ja", None, None, None, 1), (1002, "ja", None, None, 1.0, 2)]
    table = spark.createDataFrame(rows, "`row id` long, `the.label` string, `a.text` string, `empty` string, `num``ber` double, features int")
    path = write_csv(table, f"{scratch}/odd")
    scored = run_table_classification(spark, path, f"{scratch}/scores", "row id", "the.label").collect()
    assert scored and len({r["row id"] for r in scored}) == len(scored) and 1001 not in {r["row id"] for r in scored}
    assert all(r.prediction == r.label == float(r["row id"] % 3 == 0) for r in scored if r["row id"] < 1000)
    assert {len(r.features) for r in scored} == {4}
    with pytest.raises(FileExistsError):
        run_table_classification(spark, path, f"{scratch}/scores", "row id", "the.label")
    with pytest.raises(ValueError, match="no column"):
        run_table_classification(spark, path, f"{scratch}/other", "row id", "label")
    with pytest.raises(ValueError, match="values"):
        run_table_classification(spark, path, f"{scratch}/other", "row id", "features")
