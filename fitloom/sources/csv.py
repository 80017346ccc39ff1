"""CSV ingest: header-row text exports read with inferred or declared types.

Type inference is a full pass over the text, so it is done once and the
resulting schema is reused for the real read (and can be saved for later
runs). Quoted fields may hold commas and quotes. A large file is read by many
tasks; only where fields hold line breaks (`multi_line`) is each file read by
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nanValue": "NaN",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# Types a text cell can be inferred as; anything else Spark might infer
# (boolean, date, timestamp, decimal) is read as text.
INFERRED_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.StringType)


def infer_csv_schema(spark: SparkSession, path: str, multi_line: bool = False) -> T.StructType:
    """Infer column types from the cells: int when every value fits 32 bits,
    else bigint; double for numbers with decimals (or NaN); string for
    anything else and for all-empty columns. One pass over the text."""
    inferred = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("inferSchema", "true")
        .option("preferDate", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .csv(path)
        .schema
    )
    return T.StructType(
        [
            f if isinstance(f.dataType, INFERRED_TYPES) else T.StructField(f.name, T.StringType(), f.nullable)
            for f in inferred.fields
        ]
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read a header-row CSV export; infer the schema once when none is given."""
    if schema is None:
        schema = infer_csv_schema(spark, path, multi_line)
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, target: str, mode: str = "errorifexists") -> str:
    """Write a header-row CSV export: nulls as empty cells, NaN as ``NaN``,
    strings quoted where they hold commas, quotes or line breaks."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
        .csv(target)
    )
    return target
