"""Bank contact export files ingested as they land.

Files are header-row CSV read with the declared contact schema (no
inference). A line that does not fit the schema, or has no id, goes to a
quarantine table with its file name and raw text; valid rows are written
once per distinct row, repeats across or within files skipped.

Exact-repeat removal keeps every distinct row seen so far in the streaming
state store, partitioned by the row's hash; use the RocksDB state store
provider for large volumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fitloom.sources.tables import BANK_CONTACTS_SCHEMA
from fitloom.streaming import run_until_caught_up

CORRUPT = "_corrupt_record"


def landing_contacts(spark: SparkSession, landing_dir: str, schema: T.StructType = BANK_CONTACTS_SCHEMA) -> DataFrame:
    """Parsed contact lines with their raw text and file name; CORRUPT is null
    where a line fits the schema. Each file's header line is left out."""
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
    }
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in with_corrupt.fields)
    header = ",".join(f.name for f in schema.fields)
    lines = spark.readStream.text(landing_dir).where((F.col("value") != header) & (F.col("value") != ""))
    parsed = F.from_csv("value", fields, options).alias("row")
    return lines.select(parsed, F.col("value").alias("raw_text"), F.col("_metadata.file_path").alias("file_name")).select(
        "row.*", "raw_text", "file_name"
    )


def _valid(schema: T.StructType) -> F.Column:
    return F.col(CORRUPT).isNull() & F.col(schema.fields[0].name).isNotNull()


def ingest_contacts(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    quarantine_target: str,
    checkpoint: str,
    schema: T.StructType = BANK_CONTACTS_SCHEMA,
) -> None:
    """Run the valid-row and quarantine streams until every landed file is processed."""
    parsed = landing_contacts(spark, landing_dir, schema)
    cols = [f.name for f in schema.fields]
    valid = parsed.where(_valid(schema)).select(*cols).dropDuplicates()
    run_until_caught_up(
        valid.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/valid"),
        target,
    )
    bad = parsed.where(~_valid(schema)).select("file_name", "raw_text")
    run_until_caught_up(
        bad.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/quarantine"),
        quarantine_target,
    )
