"""Bank contact preparation, encoding and data-quality reports.

The contact export is dirty: nulls in every column but `id`, exact repeated
rows, corrected re-exports sharing an id, and category spelling variants.
Jobs here count exact repeats once unless they report on raw rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.checks import all_present, null_names
from fitloom.functions.hashing import key_bucket
from fitloom.operators import profile
from fitloom.operators.encode import (
    FeatureSpec,
    category_vocabulary,
    dense_features,
    label_indexer,
    stacked_values,
    value_counts,
    vocabulary_features,
)
from fitloom.operators.models import array_col
from fitloom.operators.prepare import (
    column_roles,
    column_roles_table,
    distinct_rows,
    materialize,
    preview,
    stored,
    where_not_null_sql,
)
from fitloom.operators.profile import normal_form
from fitloom.operators.split import random_split_label, split_label
from fitloom.sources.sinks import read_back, write_table
from fitloom.sources.tables import BANK_CONTACTS_SCHEMA, read_input, read_table, table_path
from fitloom.sources.workspace import scratch_path, tidy

# The text columns of a contact export, in schema order.
TEXT_COLUMNS = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome", "deposit"]
# Columns the numeric default model needs, in the order of its SQL null check.
DEFAULT_REQUIRED = ["default", "age", "duration", "pdays", "previous", "campaign", "balance", "day"]
# The seven numeric fields of the default model's dense vector, in slot order.
DEFAULT_VECTOR_FIELDS = ["age", "duration", "pdays", "previous", "campaign", "balance", "day"]
# Columns a labelled contact must have to be usable for modelling.
QUARANTINE_REQUIRED = ["deposit", "default", "age", "balance", "day", "duration", "campaign", "pdays", "previous"]
# Categorical columns of the one-hot report, in schema order.
ONE_HOT_COLUMNS = ["job", "marital", "education", "housing", "loan", "contact", "poutcome"]
# Categorical columns indexed with a training vocabulary in the unseen-value report.
UNSEEN_KEEP_COLUMNS = ["job", "education", "poutcome"]


def contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_contacts")


# --- splits -----------------------------------------------------------------

SPLIT_SQL = """
SELECT id, b AS bucket, CASE WHEN b < 7000 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT id,
        CAST(CAST('0x' || substr(md5('1:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 AS INTEGER) AS b
      FROM bank_contacts)
"""


def contacts_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """70/30 split of contact ids by hash bucket, one row per distinct id."""
    ids = contacts(spark, tables_dir).select("id").distinct()
    return ids.select("id", key_bucket("id").alias("bucket"), split_label("id", 0.7).alias("split"))


def contacts_random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyless random 70/30 split of every contact row, repeats included."""
    return random_split_label(contacts(spark, tables_dir).select("id"), 0.7, seed=1)


# --- vocabularies and label indexes ------------------------------------------

VOCABULARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_contacts),
s AS (
  SELECT 'job' AS column_name, job AS value FROM d UNION ALL
  SELECT 'marital', marital FROM d UNION ALL SELECT 'education', education FROM d UNION ALL
  SELECT 'default', "default" FROM d UNION ALL SELECT 'housing', housing FROM d UNION ALL
  SELECT 'loan', loan FROM d UNION ALL SELECT 'contact', contact FROM d UNION ALL
  SELECT 'month', month FROM d UNION ALL SELECT 'poutcome', poutcome FROM d UNION ALL
  SELECT 'deposit', deposit FROM d),
c AS (SELECT column_name, value, count(*) AS n FROM s WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, CAST(n AS BIGINT) AS n,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS category_index
FROM c
"""


def contacts_category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text column's values numbered from most to least frequent."""
    return category_vocabulary(distinct_rows(contacts(spark, tables_dir)), TEXT_COLUMNS)


def _label_index(df: DataFrame, label: str) -> DataFrame:
    rows = distinct_rows(df).where(F.col(label).isNotNull()).select("id", label)
    classes = category_vocabulary(rows, [label]).select(F.col("value").alias(label), F.col("category_index").cast("double").alias("label"))
    return rows.join(classes, label).select("id", label, "label")


LABEL_INDEX_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_contacts WHERE {col} IS NOT NULL),
v AS (SELECT {col} AS value, row_number() OVER (ORDER BY count(*) DESC, {col}) - 1 AS r FROM d GROUP BY 1)
SELECT d.id, d.{col}, CAST(v.r AS DOUBLE) AS label FROM d JOIN v ON d.{col} = v.value
"""
DEPOSIT_LABEL_INDEX_SQL = LABEL_INDEX_SQL.format(col="deposit")
DEFAULT_LABEL_INDEX_SQL = LABEL_INDEX_SQL.format(col='"default"')


def deposit_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit answer to class number; the rarer answer gets the higher number."""
    return _label_index(contacts(spark, tables_dir), "deposit")


def default_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit default flag to class number, after removing rows without a flag."""
    return _label_index(contacts(spark, tables_dir), "default")


# --- one-hot encoding and the full feature table ------------------------------


def contacts_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-1 indicator slots per categorical value, least frequent level as baseline."""
    cols = ONE_HOT_COLUMNS
    rows = distinct_rows(contacts(spark, tables_dir)).where(all_present(cols))
    spec = FeatureSpec(categorical=cols, numeric=[], unseen="error")
    stages = spec.stages()[:-1]  # indexer and encoder; no assembly needed
    encoded = Pipeline(stages=stages).fit(rows).transform(rows)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(ix).cast("int").alias("category_index"),
                vector_to_array(oh).alias("one_hot"),
            )
            for c, ix, oh in zip(cols, spec.index_cols, spec.onehot_cols)
        ]
    )
    return encoded.select("id", F.explode(entries).alias("_e")).select("id", "_e.*")


def contact_feature_spec() -> FeatureSpec:
    """All categorical and numeric contact columns but month; id is kept
    beside the vector but is not a model input."""
    roles = column_roles(BANK_CONTACTS_SCHEMA, label=None, exclude=["id", "month"])
    return FeatureSpec(categorical=roles.categorical, numeric=roles.numeric, unseen="keep")


def contact_feature_table_from(df: DataFrame) -> DataFrame:
    """Distinct rows with every number, and their features; category slots come
    from all distinct rows."""
    spec = contact_feature_spec()
    base = distinct_rows(df.drop("month"))
    vocabulary = stored(category_vocabulary(base, spec.categorical), "vocabulary")
    return vocabulary_features(base.where(all_present(spec.numeric)), vocabulary, spec.categorical, spec.numeric)


def contact_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable contact with one numeric feature vector beside its columns."""
    return contact_feature_table_from(contacts(spark, tables_dir))


@tidy
def run_contact_feature_table(spark: SparkSession, input_path: str, target: str) -> DataFrame:
    """Entry point: read contacts (declared schema) from `input_path`, build the
    feature table and write it to `target` (fails if it exists)."""
    df = read_input(spark, input_path, BANK_CONTACTS_SCHEMA)
    write_table(contact_feature_table_from(df), target)
    return read_back(spark, target)


def _feature_slots(df: DataFrame) -> DataFrame:
    """Slot numbers of the feature vector: categories by column and vocabulary
    order, then one slot per numeric column."""
    spec = contact_feature_spec()
    words = category_vocabulary(df, spec.categorical)
    columns = df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(spec.features)], "position int, column_name string")
    widths = columns.join(words.groupBy("column_name").agg(F.count("*").alias("levels")), "column_name", "left")
    levels = F.when(F.col("position") < len(spec.categorical), F.coalesce("levels", F.lit(0))).otherwise(1)
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    first = widths.select("position", "column_name", F.coalesce(F.sum(levels).over(before), F.lit(0)).alias("first"))
    named = first.where(F.col("position") < len(spec.categorical)).join(words, "column_name").select(
        (F.col("first") + F.col("category_index")).cast("int").alias("slot"), "column_name", "value"
    )
    return named.union(
        first.where(F.col("position") >= len(spec.categorical)).select(F.col("first").cast("int"), "column_name", F.lit(None).cast("string"))
    )


def contact_feature_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name of every slot of the contact feature vector."""
    slots = _feature_slots(distinct_rows(contacts(spark, tables_dir).drop("month")))
    return slots.select("slot", F.col("column_name").alias("source_column"), "value", F.concat_ws("_", "column_name", "value").alias("slot_name"))


def contact_feature_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature vectors as (id, slot, value) rows for non-zero entries, made
    from the entries themselves; no vector is ever as wide as the vocabulary."""
    spec = contact_feature_spec()
    rows = distinct_rows(contacts(spark, tables_dir).drop("month"))
    slots = _feature_slots(rows)
    usable = rows.where(all_present(spec.numeric))
    levels = stacked_values(usable, spec.categorical, keep=["id"]).where("value is not null")
    numbers = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("number")) for c in spec.numeric])
    numbers = usable.select("id", F.inline(numbers)).where("number <> 0")
    return levels.join(slots, ["column_name", "value"]).select("id", "slot", F.lit(1.0).alias("value")).union(
        numbers.join(slots.where("value is null"), "column_name").select("id", "slot", "number")
    )


DEFAULT_LABELED_VECTORS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_contacts
  WHERE "default" IS NOT NULL AND age IS NOT NULL AND duration IS NOT NULL AND pdays IS NOT NULL
    AND previous IS NOT NULL AND campaign IS NOT NULL AND balance IS NOT NULL AND day IS NOT NULL),
v AS (SELECT "default" AS value, row_number() OVER (ORDER BY count(*) DESC, "default") - 1 AS r FROM d GROUP BY 1)
SELECT d.id, CAST(v.r AS DOUBLE) AS label,
  [CAST(age AS DOUBLE), CAST(duration AS DOUBLE), CAST(pdays AS DOUBLE), CAST(previous AS DOUBLE),
   CAST(campaign AS DOUBLE), CAST(balance AS DOUBLE), CAST(day AS DOUBLE)] AS features
FROM d JOIN v ON d."default" = v.value
"""


def default_labeled_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """SQL null check over a named view, exact repeats once, then the default
    label index and a dense vector of the seven numeric fields."""
    checked = where_not_null_sql(spark, df, "bank_contacts_checked", DEFAULT_REQUIRED)
    rows = materialize(distinct_rows(checked).select("id", "default", *DEFAULT_VECTOR_FIELDS))
    labelled = label_indexer("default", "label").fit(rows).transform(rows)
    return labelled.withColumn("features", dense_features(DEFAULT_VECTOR_FIELDS))


def default_labeled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, label, dense vector of seven numeric fields), without per-row Python."""
    rows = default_labeled_rows(spark, contacts(spark, tables_dir))
    return rows.select("id", F.col("label").cast("double"), array_col("features"))


def contacts_unseen_category_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout categories indexed with the training vocabulary; null or unseen
    values get the extra index k instead of failing."""
    cols = UNSEEN_KEEP_COLUMNS
    rows = distinct_rows(contacts(spark, tables_dir))
    bucket = key_bucket("id")
    train, test = rows.where(bucket < 7000), rows.where(bucket >= 7000)
    words = category_vocabulary(train, cols).select("column_name", "value", "category_index")
    extra = words.groupBy("column_name").agg(F.count("*").alias("unseen"))
    entries = stacked_values(test, cols, keep=["id"]).join(words, ["column_name", "value"], "left").join(extra, "column_name", "left")
    index = F.coalesce("category_index", "unseen", F.lit(0)).cast("int")
    return entries.select("id", "column_name", "value", index.alias("category_index"))


# --- filters, quarantine, roles, preview, repeats -----------------------------

NOT_NULL_FILTER_SQL = """
SELECT * FROM bank_contacts
WHERE "default" IS NOT NULL AND age IS NOT NULL AND duration IS NOT NULL AND pdays IS NOT NULL
  AND previous IS NOT NULL AND campaign IS NOT NULL AND balance IS NOT NULL AND day IS NOT NULL
"""


def contacts_not_null_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose eight default-model columns are present, through SQL."""
    return where_not_null_sql(spark, contacts(spark, tables_dir), "bank_contacts", DEFAULT_REQUIRED)


QUARANTINE_SQL = """
SELECT id, m AS missing, len(m) = 0 AS kept FROM (
  SELECT id, list_filter([
    CASE WHEN deposit IS NULL THEN 'deposit' END, CASE WHEN "default" IS NULL THEN 'default' END,
    CASE WHEN age IS NULL THEN 'age' END, CASE WHEN balance IS NULL THEN 'balance' END,
    CASE WHEN day IS NULL THEN 'day' END, CASE WHEN duration IS NULL THEN 'duration' END,
    CASE WHEN campaign IS NULL THEN 'campaign' END, CASE WHEN pdays IS NULL THEN 'pdays' END,
    CASE WHEN previous IS NULL THEN 'previous' END], lambda x: x IS NOT NULL) AS m
  FROM bank_contacts)
"""


def quarantine_flags(df: DataFrame, required: list[str] = QUARANTINE_REQUIRED) -> DataFrame:
    return df.withColumn("missing", null_names(required)).withColumn("kept", F.size("missing") == 0)


@tidy
def run_null_quarantine(spark: SparkSession, input_path: str, clean_target: str, quarantine_target: str) -> DataFrame:
    """Entry point: write usable contacts to `clean_target` and the rest, with
    the names of their missing columns, to `quarantine_target`; returns the
    per-row flags. Each write scans the input with its own filter."""
    flagged = quarantine_flags(read_input(spark, input_path, BANK_CONTACTS_SCHEMA))
    write_table(flagged.where("kept").drop("missing", "kept"), clean_target)
    write_table(flagged.where("NOT kept").drop("kept"), quarantine_target)
    clean = read_back(spark, clean_target).select("id", F.array().cast("array<string>").alias("missing"), F.lit(True).alias("kept"))
    held = read_back(spark, quarantine_target).select("id", "missing", F.lit(False).alias("kept"))
    return clean.unionByName(held)


def contacts_null_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact row: which required columns are missing, and whether it is kept."""
    return run_null_quarantine(
        spark,
        table_path(tables_dir, "bank_contacts"),
        scratch_path(spark, "contacts-clean"),
        scratch_path(spark, "contacts-quarantine"),
    )


def contacts_column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of each contact column for feature generation, from the table schema."""
    schema = contacts(spark, tables_dir).schema
    return column_roles_table(spark, schema, label="deposit", exclude=["id", "month"])


PREVIEW_SQL = """
SELECT * FROM bank_contacts ORDER BY id, age NULLS FIRST, job NULLS FIRST, marital NULLS FIRST,
  education NULLS FIRST, "default" NULLS FIRST, balance NULLS FIRST, housing NULLS FIRST, loan NULLS FIRST,
  contact NULLS FIRST, day NULLS FIRST, month NULLS FIRST, duration NULLS FIRST, campaign NULLS FIRST,
  pdays NULLS FIRST, previous NULLS FIRST, poutcome NULLS FIRST, deposit NULLS FIRST LIMIT 5
"""


def contacts_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five contacts in a repeatable order (a distributed top-k)."""
    return preview(contacts(spark, tables_dir), 5, first=["id"])


DEDUP_SQL = "SELECT DISTINCT * FROM bank_contacts"


def contacts_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct contact row once."""
    return distinct_rows(contacts(spark, tables_dir))


# --- data-quality reports ------------------------------------------------------

NULL_PROFILE_SQL = """
SELECT column_name, n_rows, n_null FROM (UNPIVOT (SELECT count(*) AS n_rows,
  count(*) - count(id) AS id, count(*) - count(age) AS age, count(*) - count(job) AS job,
  count(*) - count(marital) AS marital, count(*) - count(education) AS education,
  count(*) - count("default") AS "default", count(*) - count(balance) AS balance,
  count(*) - count(housing) AS housing, count(*) - count(loan) AS loan, count(*) - count(contact) AS contact,
  count(*) - count(day) AS day, count(*) - count(month) AS month, count(*) - count(duration) AS duration,
  count(*) - count(campaign) AS campaign, count(*) - count(pdays) AS pdays,
  count(*) - count(previous) AS previous, count(*) - count(poutcome) AS poutcome,
  count(*) - count(deposit) AS deposit
  FROM bank_contacts)
ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_null)
"""


def contacts_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per contact column, over all rows."""
    return profile.null_profile(contacts(spark, tables_dir))


CARDINALITY_EXACT_SQL = """
UNPIVOT (SELECT count(DISTINCT id) AS id, count(DISTINCT age) AS age, count(DISTINCT job) AS job,
  count(DISTINCT marital) AS marital, count(DISTINCT education) AS education,
  count(DISTINCT "default") AS "default", count(DISTINCT balance) AS balance,
  count(DISTINCT housing) AS housing, count(DISTINCT loan) AS loan, count(DISTINCT contact) AS contact,
  count(DISTINCT day) AS day, count(DISTINCT month) AS month, count(DISTINCT duration) AS duration,
  count(DISTINCT campaign) AS campaign, count(DISTINCT pdays) AS pdays,
  count(DISTINCT previous) AS previous, count(DISTINCT poutcome) AS poutcome,
  count(DISTINCT deposit) AS deposit
  FROM bank_contacts)
ON COLUMNS(*) INTO NAME column_name VALUE n_distinct
"""


def contacts_cardinality_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-null values per contact column."""
    return profile.distinct_counts(contacts(spark, tables_dir))


def contacts_cardinality_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct values per column, flagging identifiers and free text."""
    return profile.estimated_distinct_counts(contacts(spark, tables_dir), threshold=1000)


LABEL_BALANCE_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_contacts),
s AS (SELECT 'deposit' AS label_column, deposit AS value FROM d UNION ALL SELECT 'default', "default" FROM d),
c AS (SELECT label_column, value, count(*) AS n FROM s GROUP BY 1, 2)
SELECT label_column, value, CAST(n AS BIGINT) AS n,
  CASE WHEN value IS NOT NULL THEN n / sum(CASE WHEN value IS NOT NULL THEN n ELSE 0 END) OVER (PARTITION BY label_column) END AS share,
  CASE WHEN value IS NOT NULL THEN CAST(row_number() OVER (PARTITION BY label_column, value IS NULL ORDER BY n DESC, value) - 1 AS INTEGER) END AS label_index
FROM c
"""


def contacts_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class balance of deposit and default over distinct rows."""
    return profile.value_balance(distinct_rows(contacts(spark, tables_dir)), ["deposit", "default"])


DUPLICATE_REPORT_SQL = """
SELECT id, CAST(sum(c) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS c FROM bank_contacts GROUP BY ALL) GROUP BY id HAVING sum(c) > 1
"""


def contacts_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on more than one row, exact repeats told from conflicting versions."""
    return profile.repeated_keys(contacts(spark, tables_dir), "id")


def contacts_category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values that differ only in case or surrounding white space."""
    return profile.category_variants(contacts(spark, tables_dir), TEXT_COLUMNS)


# --- SQL statements of the encodings, for cross-engine checks --------------------

_FEATURE_CATS = ["job", "marital", "education", "default", "housing", "loan", "contact", "poutcome", "deposit"]
_FEATURE_NUMS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
_NUMS_PRESENT = " AND ".join(f"{n} IS NOT NULL" for n in _FEATURE_NUMS)


def _q(c: str) -> str:
    return f'"{c}"'


def _stack_sql(cols: list[str], source: str, keep: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {keep}'{c}' AS c, {i} AS o, {_q(c)} AS v FROM {source}" for i, c in enumerate(cols)
    )


# Vocabulary of every feature column (all distinct rows), with each column's
# slot offset: the number of slots of the columns before it.
_FEATURE_VOCAB_SQL = f"""
d AS (SELECT DISTINCT * FROM bank_contacts),
s AS ({_stack_sql(_FEATURE_CATS, "d")}),
voc AS (SELECT c, o, v, row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, v) - 1 AS idx
        FROM s WHERE v IS NOT NULL GROUP BY c, o, v),
ks AS (SELECT c, o, count(*) AS k FROM voc GROUP BY c, o),
off AS (SELECT c, o, k, CAST(coalesce(sum(k) OVER (ORDER BY o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS base,
               CAST(sum(k) OVER () AS BIGINT) AS width FROM ks),
slots AS (SELECT voc.c, voc.v, CAST(off.base + voc.idx AS INTEGER) AS slot, off.width FROM voc JOIN off ON voc.c = off.c)
"""

_NUM_LIST = ", ".join(f"('{n}', {j})" for j, n in enumerate(_FEATURE_NUMS))

FEATURE_SLOTS_SQL = f"""
WITH {_FEATURE_VOCAB_SQL},
nums AS (SELECT * FROM (VALUES {_NUM_LIST}) t(c, j))
SELECT slot, c AS source_column, v AS value, c || '_' || v AS slot_name FROM slots
UNION ALL
SELECT CAST((SELECT max(width) FROM off) + j AS INTEGER), c, NULL, c FROM nums
"""

_ROW_ENTRIES = " UNION ALL ".join(
    f"SELECT rk, id, {j} AS j, CAST({n} AS DOUBLE) AS x FROM r" for j, n in enumerate(_FEATURE_NUMS)
)

FEATURE_ENTRIES_SQL = f"""
WITH {_FEATURE_VOCAB_SQL},
r AS (SELECT row_number() OVER () AS rk, * FROM d WHERE {_NUMS_PRESENT}),
rs AS ({_stack_sql(_FEATURE_CATS, "r", "rk, id, ")})
SELECT rs.id, slots.slot, 1.0 AS value FROM rs JOIN slots ON rs.c = slots.c AND rs.v = slots.v
UNION ALL
SELECT id, CAST((SELECT max(width) FROM off) + j AS INTEGER), x FROM ({_ROW_ENTRIES}) WHERE x <> 0
"""

_NUM_ARRAY = ", ".join(f"CAST({n} AS DOUBLE)" for n in _FEATURE_NUMS)
_OUT_COLS = ", ".join(_q(c) for c in [f.name for f in BANK_CONTACTS_SCHEMA.fields if f.name != "month"])

FEATURE_TABLE_SQL = f"""
WITH {_FEATURE_VOCAB_SQL},
r AS (SELECT row_number() OVER () AS rk, * FROM d WHERE {_NUMS_PRESENT}),
rs AS ({_stack_sql(_FEATURE_CATS, "r", "rk, ")}),
hot AS (SELECT rk, list(slots.slot) AS hot FROM rs JOIN slots ON rs.c = slots.c AND rs.v = slots.v GROUP BY rk),
w AS (SELECT max(width) AS width FROM off)
SELECT {_OUT_COLS},
  list_transform(range(w.width), lambda i: CASE WHEN list_contains(coalesce(hot.hot, []), i) THEN 1.0 ELSE 0.0 END)
    || [{_NUM_ARRAY}] AS features
FROM r LEFT JOIN hot ON r.rk = hot.rk, w
"""

_ONE_HOT_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in ONE_HOT_COLUMNS)
ONE_HOT_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM bank_contacts WHERE {_ONE_HOT_PRESENT}),
s AS ({_stack_sql(ONE_HOT_COLUMNS, "r", "id, ")}),
voc AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, v) - 1 AS idx,
               count(*) OVER (PARTITION BY c) AS k FROM s GROUP BY c, v)
SELECT s.id, s.c AS column_name, CAST(voc.idx AS INTEGER) AS category_index,
  list_transform(range(voc.k - 1), lambda i: CASE WHEN i = voc.idx THEN 1.0 ELSE 0.0 END) AS one_hot
FROM s JOIN voc ON s.c = voc.c AND s.v = voc.v
"""

_BUCKET_SQL = "CAST('0x' || substr(md5('1:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 10000"
UNSEEN_KEEP_SQL = f"""
WITH b AS (SELECT *, {_BUCKET_SQL} AS bucket FROM (SELECT DISTINCT * FROM bank_contacts)),
tr AS (SELECT * FROM b WHERE bucket < 7000),
te AS (SELECT * FROM b WHERE bucket >= 7000),
s AS ({_stack_sql(UNSEEN_KEEP_COLUMNS, "tr")}),
voc AS (SELECT c, v, row_number() OVER (PARTITION BY c ORDER BY count(*) DESC, v) - 1 AS idx
        FROM s WHERE v IS NOT NULL GROUP BY c, v),
ks AS (SELECT c, count(*) AS k FROM voc GROUP BY c),
h AS ({_stack_sql(UNSEEN_KEEP_COLUMNS, "te", "id, ")})
SELECT h.id, h.c AS column_name, h.v AS value, CAST(coalesce(voc.idx, ks.k) AS INTEGER) AS category_index
FROM h JOIN ks ON h.c = ks.c LEFT JOIN voc ON h.c = voc.c AND h.v = voc.v
"""

CATEGORY_VARIANTS_SQL = f"""
WITH s AS ({_stack_sql(TEXT_COLUMNS, "bank_contacts")}),
g AS (SELECT c, v, count(*) AS n, lower(regexp_replace(v, '^\\s+|\\s+$', '', 'g')) AS nf
      FROM s WHERE v IS NOT NULL GROUP BY c, v)
SELECT c AS column_name, v AS value, nf AS normal, CAST(n AS BIGINT) AS n
FROM (SELECT *, count(*) OVER (PARTITION BY c, nf) AS shared FROM g) WHERE shared > 1
"""


# --- drift between labelled contacts and leads awaiting scoring --------------------

# Text columns shared by contacts and leads (leads have no deposit answer).
DRIFT_COLUMNS = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome"]


def contacts_vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category levels of labelled contacts against leads awaiting an outcome.

    Per text column and value (distinct rows of each table): n and share of
    the column's non-null rows in each table, and status 'both',
    'contacts_only' (a level the leads no longer use) or 'leads_only' (a level
    a model fitted on contacts has never seen and will encode as zeros).
    """
    def vocab(name: str, suffix: str) -> DataFrame:
        v = value_counts(distinct_rows(read_table(spark, tables_dir, name)), DRIFT_COLUMNS)
        totals = v.groupBy("column_name").agg(F.sum("n").alias("total"))
        share = (F.col("n") / F.col("total")).alias(f"share_{suffix}")
        return v.join(totals, "column_name").select("column_name", "value", F.col("n").alias(f"n_{suffix}"), share)

    joined = vocab("bank_contacts", "contacts").join(vocab("bank_leads", "leads"), ["column_name", "value"], "full")
    status = (
        F.when(F.col("n_contacts").isNotNull() & F.col("n_leads").isNotNull(), "both")
        .when(F.col("n_contacts").isNotNull(), "contacts_only")
        .otherwise("leads_only")
    )
    return joined.select(
        "column_name",
        "value",
        F.coalesce(F.col("n_contacts"), F.lit(0)).cast("long").alias("n_contacts"),
        F.coalesce(F.col("n_leads"), F.lit(0)).cast("long").alias("n_leads"),
        F.coalesce(F.col("share_contacts"), F.lit(0.0)).alias("share_contacts"),
        F.coalesce(F.col("share_leads"), F.lit(0.0)).alias("share_leads"),
        status.alias("status"),
    )


# --- one clean row per contact --------------------------------------------------------


def clean_text(value: Column) -> Column:
    """Lower case, no white space around, plain hyphens; null if nothing is left."""
    text = F.translate(normal_form(value), "\u2010\u2011", "--")
    return F.when(text != "", text)


def clean_versions(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unify the spellings of every text column and drop repeats. Returns the rows
    of ids with one version, and all versions of the others."""
    text = {c: clean_text(F.col(c)) for c in TEXT_COLUMNS if c in df.columns}
    rows = materialize(distinct_rows(df.withColumns(text)))
    several = rows.groupBy("id").count().where("count > 1").select("id")
    return tuple(rows.join(several, "id", how).select(df.columns) for how in ("left_anti", "left_semi"))


@tidy
def run_clean_contacts(spark: SparkSession, input_path: str, clean_target: str, review_target: str) -> DataFrame:
    """Entry point: unify spellings, drop repeats, write ids with one version to
    `clean_target` and all versions of the others to `review_target`. Returns
    the clean rows."""
    clean, conflicting = clean_versions(read_input(spark, input_path, BANK_CONTACTS_SCHEMA))
    write_table(clean, clean_target)
    write_table(conflicting, review_target)
    return read_back(spark, clean_target)


def contacts_clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per contact id; conflicting versions are set aside."""
    targets = [scratch_path(spark, name) for name in ("clean-contacts", "contacts-to-review")]
    return run_clean_contacts(spark, table_path(tables_dir, "bank_contacts"), *targets)


# --- drift of numbers between labelled contacts and leads --------------------------------

DRIFT_NUMBERS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]


def lead_numeric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per number column: how far the distribution of leads is from that of
    labelled contacts (largest difference of the shares at most x), and how
    often each table lacks a value.

    Counts per value are summed in two steps, over ranges of 1,024 values and
    within each, so no task holds all values of a column."""

    def counts(name: str, side: int) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")) for c in DRIFT_NUMBERS])
        rows = distinct_rows(read_table(spark, tables_dir, name)).select(F.inline(entries))
        n = [F.count("*").alias("contacts"), F.lit(0).cast("long").alias("leads")]
        return rows.groupBy("column_name", "value").agg(*(n if side == 0 else [n[1].alias("contacts"), n[0].alias("leads")]))

    every = spark.createDataFrame([(c, None, 0, 0) for c in DRIFT_NUMBERS], "column_name string, value long, contacts long, leads long")
    both = every.union(counts("bank_contacts", 0)).union(counts("bank_leads", 1)).groupBy("column_name", "value").agg(
        F.sum("contacts").alias("contacts"), F.sum("leads").alias("leads")
    )
    both = materialize(both.withColumn("range", F.shiftright("value", 10)))
    totals = both.groupBy("column_name").agg(
        *[F.sum(F.when(F.col("value").isNotNull(), F.col(c)).otherwise(0)).alias(f"n_{c}") for c in ("contacts", "leads")],
        *[F.sum(c).alias(f"all_{c}") for c in ("contacts", "leads")],
    )
    values = both.where("value is not null")
    earlier = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = values.groupBy("column_name", "range").agg(F.sum("contacts").alias("c"), F.sum("leads").alias("l")).select(
        "column_name", "range", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"before_{n}") for n in "cl"]
    )
    upto = Window.partitionBy("column_name", "range").orderBy("value")
    shares = values.join(ranges, ["column_name", "range"]).join(totals, "column_name").select(
        "column_name",
        ((F.col("before_c") + F.sum("contacts").over(upto)) / F.nullif(F.col("n_contacts"), F.lit(0))).alias("share_contacts"),
        ((F.col("before_l") + F.sum("leads").over(upto)) / F.nullif(F.col("n_leads"), F.lit(0))).alias("share_leads"),
    )
    drift = shares.groupBy("column_name").agg(F.max(F.abs(F.col("share_contacts") - F.col("share_leads"))).alias("drift"))
    missing = [((F.col(f"all_{c}") - F.col(f"n_{c}")) / F.nullif(F.col(f"all_{c}"), F.lit(0))).alias(f"null_share_{c}") for c in ("contacts", "leads")]
    return totals.join(drift, "column_name", "left").select("column_name", "n_contacts", "n_leads", *missing, "drift")
