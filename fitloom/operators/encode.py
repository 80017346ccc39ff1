"""Category encoding and feature-vector assembly.

Vocabularies are ordered by row count descending, ties by value ascending,
values compared exactly (case, spaces and Unicode forms distinguish them);
null never forms a value. A column's k levels become indicator slots:

* ``unseen="keep"``:  k slots; null or a value unseen at fit time gives zeros.
* ``unseen="error"``: k-1 slots; the last (least frequent) level is the
  all-zero baseline, and null or unseen values fail the job.

Slot order is every categorical block in column order, then the numeric
columns in order. The stages are plain Spark ML estimators, so they fit on
training rows only and apply to any later rows, batch or streaming.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.operators.rank import ordered_index

FREQUENCY_ORDER = "frequencyDesc"


def stacked_values(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """Long form of text columns: one row per input row and column, with
    ``column_name`` and ``value`` (as string), plus the `keep` columns."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]
    )
    return df.select(*keep, F.explode(entries).alias("_e")).select(*keep, "_e.column_name", "_e.value")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows ``n`` per column and distinct non-null value."""
    values = stacked_values(df, cols).where(F.col("value").isNotNull())
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def category_vocabulary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each column's distinct non-null values with their row count ``n`` and
    ``category_index`` (0-based rank by n descending, ties by value ascending).

    Counting is one aggregation over all columns at once, partially combined
    map-side; ranking runs over distinct values, range-partitioned so a
    column with very many values is spread over many tasks.
    """
    ranked = ordered_index(value_counts(df, cols), ["column_name"], [F.col("n").desc(), F.col("value").asc()], "category_index")
    return ranked.withColumn("category_index", F.col("category_index").cast("int"))


def vocabulary_features(rows: DataFrame, vocabulary: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """Add `features`, an array of doubles: a block of indicators per categorical
    column, then the numbers. A value outside its column's `vocabulary` (a stored
    table as :func:`category_vocabulary` gives it) and null have zeros.

    Values find their slots by a join per column, broadcast by Spark where the
    vocabulary is small. Only the number of levels per column reaches the driver."""
    levels = {r["column_name"]: r["count"] for r in vocabulary.groupBy("column_name").count().collect()}
    blocks, columns = [], rows.columns
    for i, column in enumerate(categorical):
        own = vocabulary.where(F.col("column_name") == column).select(F.col("value").alias(f"_value{i}"), F.col("category_index").alias(f"_slot{i}"))
        rows = rows.join(own, F.col(column) == F.col(f"_value{i}"), "left")
        width, slot = F.lit(levels.get(column, 0)), F.col(f"_slot{i}")
        zero = F.lit(0.0)
        one_hot = F.concat(F.array_repeat(zero, slot), F.array(F.lit(1.0)), F.array_repeat(zero, width - slot - 1))
        blocks.append(F.coalesce(one_hot, F.array_repeat(zero, width)))
    numbers = F.array(*[F.col(c).cast("double") for c in numeric])
    return rows.select(*columns, F.concat(*blocks, numbers).alias("features"))


def label_indexer(label: str, output: str = "label") -> StringIndexer:
    """Class numbers for a text label: most frequent class 0, so with two
    classes class 1 is the rarer one."""
    return StringIndexer(inputCol=label, outputCol=output, stringOrderType=FREQUENCY_ORDER, handleInvalid="error")


def category_indexer(cols: list[str], outputs: list[str], unseen: str = "keep") -> StringIndexer:
    """One indexer for many columns: a single pass learns all vocabularies."""
    return StringIndexer(
        inputCols=cols, outputCols=outputs, stringOrderType=FREQUENCY_ORDER, handleInvalid=unseen
    )


def _safe(prefix: str, i: int) -> str:
    return f"_{prefix}{i}"


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the feature vector, and how categories are encoded."""

    categorical: list[str]
    numeric: list[str]
    unseen: str = "keep"
    output: str = "features"

    @property
    def features(self) -> list[str]:
        """Input columns, categorical first."""
        return self.categorical + self.numeric

    @property
    def index_cols(self) -> list[str]:
        return [_safe("ix", i) for i in range(len(self.categorical))]

    @property
    def onehot_cols(self) -> list[str]:
        return [_safe("oh", i) for i in range(len(self.categorical))]

    @property
    def numeric_inputs(self) -> list[str]:
        # Names with dots or backticks cannot be vector inputs; use stand-ins.
        return [c if ("." not in c and "`" not in c) else _safe("nu", i) for i, c in enumerate(self.numeric)]

    def stages(self) -> list:
        """Indexer, one-hot encoder and assembler for this spec (unfitted)."""
        stages: list = []
        renames = [(c, n) for c, n in zip(self.numeric, self.numeric_inputs) if c != n]
        if renames:
            extra = ", ".join(f"`{c.replace('`', '``')}` AS {n}" for c, n in renames)
            stages.append(SQLTransformer(statement=f"SELECT *, {extra} FROM __THIS__"))
        if self.categorical:
            stages.append(category_indexer(self.categorical, self.index_cols, self.unseen))
            stages.append(
                OneHotEncoder(
                    inputCols=self.index_cols,
                    outputCols=self.onehot_cols,
                    dropLast=True,
                    handleInvalid="error",
                )
            )
        stages.append(
            VectorAssembler(
                inputCols=self.onehot_cols + self.numeric_inputs,
                outputCol=self.output,
                handleInvalid="error",
            )
        )
        return stages

    def pipeline(self, *more: Transformer) -> Pipeline:
        return Pipeline(stages=self.stages() + list(more))


def fitted_indexer(model: PipelineModel) -> StringIndexerModel | None:
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and stage.getOrDefault("inputCols"):
            return stage
    return None


def slot_table_rows(spec: FeatureSpec, model: PipelineModel) -> list[tuple[int, str, str | None, str]]:
    """(slot, source_column, value, slot_name) for every slot of the vector."""
    rows: list[tuple[int, str, str | None, str]] = []
    indexer = fitted_indexer(model)
    labels = indexer.labelsArray if indexer is not None else []
    for col, levels in zip(spec.categorical, labels):
        kept = list(levels) if spec.unseen == "keep" else list(levels)[:-1]
        for value in kept:
            rows.append((len(rows), col, value, f"{col}_{value}"))
    for col in spec.numeric:
        rows.append((len(rows), col, None, col))
    return rows


def slot_names(spec: FeatureSpec, model: PipelineModel) -> list[str]:
    return [r[3] for r in slot_table_rows(spec, model)]


def dense_features(cols: list[str]) -> Column:
    """A dense vector of the given numeric columns as doubles, built from
    columns inside the JVM (no per-row Python)."""
    return array_to_vector(F.array(*[F.col(c).cast("double") for c in cols]))
