"""Writing result tables.

Prediction tables keep their row key and store vectors as arrays of doubles
in slot order, so any engine can read them. The default save mode refuses to
overwrite an existing target: a second write fails and leaves the first intact.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession


def vectors_as_arrays(df: DataFrame) -> DataFrame:
    """Replace every ML vector column by an ``array<double>`` of the same name."""
    vector_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, VectorUDT)]
    if not vector_cols:
        return df
    return df.withColumns({c: vector_to_array(c) for c in vector_cols})


def write_table(
    df: DataFrame,
    target: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    **options: str,
) -> str:
    """Write `df` to `target`, a path if it has a slash and else the name of a
    table in the catalog; vectors become arrays. Returns `target`."""
    writer = vectors_as_arrays(df).write.format(fmt).mode(mode).options(**options)
    writer.save(target) if "/" in target else writer.saveAsTable(target)
    return target


def require_absent(spark: SparkSession, target: str, fmt: str = "parquet") -> None:
    """Raise FileExistsError if there is a table at `target` already, before any
    work is done for it. Writing checks once more."""
    if "/" in target:
        try:
            spark.read.format(fmt).load(target)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return
    elif not spark.catalog.tableExists(target):
        return
    raise FileExistsError(f"{target} exists already")


def read_back(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table`."""
    return spark.read.format(fmt).load(target) if "/" in target else spark.table(target)
