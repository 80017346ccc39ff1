import pytest

from fitloom.plans import contacts as c
from fitloom.sources.tables import read_table
from tests.oracle import assert_same, duck

ORACLE_CASES = [
    ("contacts_train_test_split", c.SPLIT_SQL),
    ("contacts_category_vocabulary", c.VOCABULARY_SQL),
    ("deposit_label_index", c.DEPOSIT_LABEL_INDEX_SQL),
    ("default_label_index", c.DEFAULT_LABEL_INDEX_SQL),
    ("default_labeled_vectors", c.DEFAULT_LABELED_VECTORS_SQL),
    ("contacts_not_null_filter", c.NOT_NULL_FILTER_SQL),
    ("contacts_null_quarantine", c.QUARANTINE_SQL),
    ("contacts_preview", c.PREVIEW_SQL),
    ("contacts_dedup", c.DEDUP_SQL),
    ("contacts_null_profile", c.NULL_PROFILE_SQL),
    ("contacts_cardinality_exact", c.CARDINALITY_EXACT_SQL),
    ("contacts_label_balance", c.LABEL_BALANCE_SQL),
    ("contacts_duplicate_report", c.DUPLICATE_REPORT_SQL),
    ("contact_feature_slots", c.FEATURE_SLOTS_SQL),
    ("contact_feature_entries", c.FEATURE_ENTRIES_SQL),
    ("contact_feature_table", c.FEATURE_TABLE_SQL),
    ("contacts_one_hot", c.ONE_HOT_SQL),
    ("contacts_unseen_category_keep", c.UNSEEN_KEEP_SQL),
    ("contacts_category_variants", c.CATEGORY_VARIANTS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[n for n, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, which):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), which)
    assert_same(getattr(c, name)(spark, d), duck(d), sql)


def test_drift_of_empty_tables_has_every_column(spark, tables_dir, scratch):
    for name in ("bank_contacts", "bank_leads"):
        read_table(spark, tables_dir, name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    rows = c.lead_numeric_drift(spark, scratch).collect()
    assert {r.column_name for r in rows} == set(c.DRIFT_NUMBERS) and {r.n_contacts for r in rows} == {0}
