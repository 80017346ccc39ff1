"""A classifier for any header-row text file.

Nothing about the file is declared: its column types are inferred from its
cells, text columns become categories and numbers stay numbers. The caller names
the key, the label and what to leave out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.checks import all_present
from fitloom.operators.encode import FeatureSpec, label_indexer
from fitloom.operators.models import prediction_above, ridge_logistic, class_one_probability
from fitloom.operators.prepare import column_roles, distinct_rows, materialize
from fitloom.operators.split import hash_split
from fitloom.sources.csv import read_csv
from fitloom.sources.sinks import read_back, require_absent, write_table
from fitloom.sources.workspace import tidy


@tidy
def run_table_classification(
    spark: SparkSession, path: str, target: str, key: str, label: str, left_out: Sequence[str] = (), multi_line: bool = False
) -> DataFrame:
    """Fit a ridge logistic model on 70% of the file's rows, by a hash of their
    key, and write the others with their scores to `target` (a table's name, or
    a path): key, label, features, probability of class 1, prediction.

    Equal rows count once; rows without a label or a number are left out. Of the
    label's two values the rarer one is class 1. Fails without reading the file
    if `target` exists, and before writing if the label hasn't two values."""
    require_absent(spark, target)
    table = read_csv(spark, path, multi_line=multi_line)
    missing = {key, label, *left_out} - set(table.columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    roles = column_roles(table.schema, label=label, exclude=[key, *left_out])
    # Any name may stand in the header, so columns go by numbers from here on.
    plain = {name: f"c{i}" for i, name in enumerate(table.columns)}
    rows = distinct_rows(table.toDF(*plain.values()))
    numeric = [plain[c] for c in roles.numeric]
    rows = rows.where(F.col(plain[label]).isNotNull() & all_present(numeric, nan_is_missing=True))
    rows = materialize(rows.select(plain[key], plain[label], *[plain[c] for c in roles.features]))
    classes: StringIndexerModel = label_indexer(plain[label], "label").fit(rows)
    if len(classes.labels) != 2:
        raise ValueError(f"{label} has {len(classes.labels)} values; a classifier needs two")
    train, test = hash_split(classes.transform(rows), plain[key], 0.7)

    texts = [plain[c] for c in roles.categorical]
    filled = train.agg(*[F.count(c).alias(c) for c in texts]).first().asDict() if texts else {}
    spec = FeatureSpec(categorical=[c for c in texts if filled[c]], numeric=numeric)  # an empty column says nothing
    scored = spec.pipeline(ridge_logistic()).fit(train).transform(test)
    p1 = class_one_probability()
    write_table(
        scored.select(F.col(plain[key]).alias(key), "label", "features", p1.alias("probability"), prediction_above(p1).alias("prediction")),
        target,
    )
    return read_back(spark, target)
