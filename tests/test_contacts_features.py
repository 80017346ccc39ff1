import pytest
from pyspark.sql import functions as F

from fitloom.plans import contacts as c


def test_feature_table_slots_and_entries_agree(spark, odd_dir):
    table = c.contact_feature_table(spark, odd_dir)
    slots = c.contact_feature_slots(spark, odd_dir).orderBy("slot").collect()
    width = len(slots)
    rows = table.collect()
    assert rows and all(len(r.features) == width for r in rows)
    assert [s.slot for s in slots] == list(range(width))
    entries = c.contact_feature_entries(spark, odd_dir)
    nonzero = sum(sum(1 for v in r.features if v != 0.0) for r in rows)
    assert entries.count() == nonzero
    # categorical blocks hold at most one 1.0 each; nulls give all zeros
    cat_cols = [s.source_column for s in slots if s.value is not None]
    for r in rows[:200]:
        for col in set(cat_cols):
            block = [r.features[s.slot] for s in slots if s.source_column == col]
            assert sum(block) == (0.0 if r[col] is None else 1.0)


def test_slot_names_follow_vocabulary_order(spark, tables_dir):
    slots = [s for s in c.contact_feature_slots(spark, tables_dir).collect() if s.source_column == "job"]
    vocab = (
        c.contacts_category_vocabulary(spark, tables_dir)
        .where(F.col("column_name") == "job")
        .orderBy("category_index")
        .collect()
    )
    assert [s.value for s in sorted(slots, key=lambda s: s.slot)] == [v.value for v in vocab]


def test_one_hot_width_is_levels_minus_one(spark, tables_dir):
    out = c.contacts_one_hot(spark, tables_dir)
    k = {r.column_name: r.k for r in out.groupBy("column_name").agg(F.max("category_index").alias("k")).collect()}
    for r in out.limit(500).collect():
        assert len(r.one_hot) == k[r.column_name]
        assert sum(r.one_hot) == (0.0 if r.category_index == k[r.column_name] else 1.0)


def test_unseen_and_missing_get_extra_index(spark, tables_dir):
    out = c.contacts_unseen_category_keep(spark, tables_dir)
    rows = out.collect()
    kmax = {r.column_name: r.m for r in out.groupBy("column_name").agg(F.max("category_index").alias("m")).collect()}
    for r in rows:
        if r.value is None:
            assert r.category_index == kmax[r.column_name]


def test_quarantine_partitions_input(spark, odd_dir):
    out = c.contacts_null_quarantine(spark, odd_dir)
    total = c.contacts(spark, odd_dir).count()
    kept = out.where("kept").count()
    assert kept + out.where("NOT kept").count() == total
    assert out.where("kept AND size(missing) > 0").count() == 0


def test_not_null_filter_law(spark, odd_dir):
    kept = c.contacts_not_null_filter(spark, odd_dir).count()
    df = c.contacts(spark, odd_dir)
    dropped = df.where(" OR ".join(f"`{x}` IS NULL" for x in c.DEFAULT_REQUIRED)).count()
    assert kept + dropped == df.count()


def test_column_roles(spark, tables_dir):
    roles = {r.column_name: r.role for r in c.contacts_column_roles(spark, tables_dir).collect()}
    assert roles["id"] == "excluded" and roles["month"] == "excluded"
    assert roles["deposit"] == "label" and roles["default"] == "categorical" and roles["age"] == "numeric"


def test_category_variants_share_normal_forms(spark, tables_dir):
    rows = c.contacts_category_variants(spark, tables_dir).collect()
    assert rows
    groups = {}
    for r in rows:
        groups.setdefault((r.column_name, r.normal), set()).add(r.value)
        assert r.normal == r.value.strip().lower()
    assert all(len(v) > 1 for v in groups.values())


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_cardinality_estimate_within_bound(spark, which, request):
    d = request.getfixturevalue(which)
    est = {r.column_name: r for r in c.contacts_cardinality_estimate(spark, d).collect()}
    exact = {r.column_name: r.n_distinct for r in c.contacts_cardinality_exact(spark, d).collect()}
    for col, n in exact.items():
        if n <= 100:
            assert est[col].approx_distinct == n
        else:
            assert abs(est[col].approx_distinct - n) <= 0.05 * n


def test_random_split_covers_every_row_once(spark, tables_dir):
    out = c.contacts_random_split(spark, tables_dir)
    n = c.contacts(spark, tables_dir).count()
    assert out.count() == n
    share = out.where("split = 'train'").count() / n
    assert abs(share - 0.7) <= 4 * (0.21 / n) ** 0.5


def test_vocabulary_drift_statuses(spark, tables_dir):
    out = c.contacts_vocabulary_drift(spark, tables_dir).collect()
    assert {r.status for r in out} <= {"both", "contacts_only", "leads_only"}
    for r in out:
        assert (r.n_contacts > 0) == (r.status != "leads_only")
        assert (r.n_leads > 0) == (r.status != "contacts_only")
    for col in {r.column_name for r in out}:
        assert sum(r.share_contacts for r in out if r.column_name == col) == pytest.approx(1.0)


def test_clean_table_has_one_row_per_id(spark, tables_dir, scratch):
    from fitloom.sources.tables import table_path

    path = table_path(tables_dir, "bank_contacts")
    clean = c.run_clean_contacts(spark, path, scratch + "/clean", scratch + "/review")
    review = spark.read.parquet(scratch + "/review")
    ids, to_review = [r.id for r in clean.collect()], {r.id for r in review.collect()}
    assert len(ids) == len(set(ids)) and to_review and not to_review & set(ids)
    assert to_review | set(ids) == {r.id for r in spark.read.parquet(path).select("id").distinct().collect()}
    again = c.run_clean_contacts(spark, scratch + "/clean", scratch + "/clean2", scratch + "/review2")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, clean.collect()))


def test_drift_is_the_largest_gap_between_distributions(spark, tables_dir):
    tables = [spark.read.parquet(f"{tables_dir}/{t}.parquet").distinct() for t in ("bank_contacts", "bank_leads")]
    for row in c.lead_numeric_drift(spark, tables_dir).collect():
        sides = [sorted(r[0] for r in t.select(row.column_name).collect() if r[0] is not None) for t in tables]
        share = lambda side, x: sum(v <= x for v in side) / len(side)
        points = sorted(set(sides[0]) | set(sides[1]))[::7]
        assert row.drift >= max(abs(share(sides[0], x) - share(sides[1], x)) for x in points[:200]) - 1e-12
        assert (row.n_contacts, row.n_leads) == tuple(map(len, sides)) and 0 <= row.drift <= 1
