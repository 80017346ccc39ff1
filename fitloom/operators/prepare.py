"""Table preparation: repeats, casts, null filters, column roles and previews."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitloom.sources.workspace import in_run, scratch_path, shared_dir


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, null equal to null.

    A hash aggregation on every column: repeats collapse map-side before the
    shuffle, so even a group of copies holding a large share of the table
    reaches the reducer as one row per input partition.
    """
    return df.dropDuplicates()


def stored(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write `df` once below the session's shared folder and read it back: what
    follows neither repeats the work nor loses it with an executor, and Spark
    knows its size."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage: with a table that ends with the
    run, or outside of one with a reliable checkpoint in the shared folder.

    Model fitting reads its input many times (vocabularies, summaries,
    optimiser passes, scoring); reading the copy instead of repeating
    the scan and the repeat-removal shuffle saves those passes, and a lost
    executor costs a re-read of files rather than a recomputation.
    """
    if in_run():
        return stored(df)
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies."""
    return df.dropDuplicates(keys)


def cast_columns(df: DataFrame, cols: list[str], to: str = "float", strict: bool = True) -> DataFrame:
    """Cast many columns in one projection.

    Strict casting fails the job on a value that cannot be converted (ANSI
    cast); lenient casting turns such a value into null. Null stays null and
    NaN stays NaN.
    """
    conv = (lambda c: F.col(c).cast(to)) if strict else (lambda c: F.col(c).try_cast(to))
    return df.withColumns({c: conv(c) for c in cols})


def quote_name(name: str) -> str:
    """Quote a column name for SQL text: keywords, spaces and dots are allowed."""
    return "`" + name.replace("`", "``") + "`"


def where_not_null_sql(spark: SparkSession, df: DataFrame, view: str, cols: list[str]) -> DataFrame:
    """Register `df` as the temporary view `view` and keep, through SQL, the
    rows where every listed column is non-null. NaN is not null and passes."""
    df.createOrReplaceTempView(view)
    cond = " AND ".join(f"{quote_name(c)} IS NOT NULL" for c in cols) or "TRUE"
    return spark.sql(f"SELECT * FROM {quote_name(view)} WHERE {cond}")


@dataclass(frozen=True)
class ColumnRoles:
    """Columns of a table split by their role in feature generation."""

    categorical: list[str]
    numeric: list[str]
    label: str | None
    excluded: list[str]

    @property
    def features(self) -> list[str]:
        return self.categorical + self.numeric


def _role(field: T.StructField, label: str | None, exclude: set[str]) -> str:
    if field.name == label:
        return "label"
    if field.name in exclude:
        return "excluded"
    if isinstance(field.dataType, (T.StringType, T.CharType, T.VarcharType)):
        return "categorical"
    if isinstance(field.dataType, (T.NumericType, T.BooleanType)):
        return "numeric"
    return "excluded"


def column_roles(schema: T.StructType, label: str | None = None, exclude: list[str] = ()) -> ColumnRoles:
    """Classify columns by type, in schema order: text is categorical, any
    numeric or boolean type is numeric, anything else is excluded and reported.
    Names are matched exactly."""
    excl = set(exclude)
    roles = {f.name: _role(f, label, excl) for f in schema.fields}
    return ColumnRoles(
        categorical=[n for n, r in roles.items() if r == "categorical"],
        numeric=[n for n, r in roles.items() if r == "numeric"],
        label=label if label in roles else None,
        excluded=[n for n, r in roles.items() if r == "excluded"],
    )


def column_roles_table(spark: SparkSession, schema: T.StructType, label: str | None, exclude: list[str]) -> DataFrame:
    """One row per column: position, column_name, data_type (SQL name), role."""
    excl = set(exclude)
    rows = [(i, f.name, f.dataType.simpleString(), _role(f, label, excl)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, data_type string, role string"
    )


def preview(df: DataFrame, n: int = 5, first: list[str] = ()) -> DataFrame:
    """The first `n` rows in a repeatable order: the `first` columns, then every
    other column in schema order, ascending with nulls first. Planned as a
    distributed top-k, so only `n` rows per partition reach the final merge."""
    order = list(first) + [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
