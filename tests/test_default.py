import pytest

from fitloom.plans import default


def test_numeric_forest_table_and_error(spark, tables_dir, scratch):
    from fitloom.sources.tables import table_path

    run = default.run_default_forest_numeric(spark, table_path(tables_dir, "bank_contacts"), scratch + "/f")
    rows = run.predictions.collect()
    for r in rows:
        assert len(r.features) == 7
        assert sum(r.raw_prediction) == pytest.approx(10.0)
        assert r.probability == pytest.approx([x / 10 for x in r.raw_prediction])
        assert r.prediction == float(max(range(len(r.probability)), key=lambda i: (r.probability[i], -i)))
    report = default.default_forest_test_error(spark, tables_dir).first()
    assert report.n_holdout == len(rows)
    assert report.accuracy >= report.majority_share - 0.02
    assert run.test_error == pytest.approx(report.test_error)
    with pytest.raises(Exception):
        default.run_default_forest_numeric(spark, table_path(tables_dir, "bank_contacts"), scratch + "/f")


def test_confusion_sums_to_label_counts(spark, tables_dir):
    conf = default.default_forest_confusion(spark, tables_dir).collect()
    mixed = default.default_forest_mixed(spark, tables_dir).collect()
    assert sum(r.n for r in conf) == len(mixed)
    for lab in {r.label for r in mixed}:
        assert sum(r.n for r in conf if r.label == lab) == sum(1 for r in mixed if r.label == lab)


def test_mixed_forest_votes_and_accuracy(spark, tables_dir):
    rows = default.default_forest_mixed(spark, tables_dir).collect()
    assert all(sum(r.raw_prediction) == pytest.approx(10.0) for r in rows)
    right = sum(r.prediction == r.label for r in rows)
    assert right >= 0.98 * max(sum(r.label == c for r in rows) for c in (0.0, 1.0))
