"""Declared schemas of the four modelling tables and a typed reader.

Reading with a declared schema (instead of inferring it) keeps types stable
across files and lets the scan prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fitloom.sources.csv import read_csv

# One row per call of a term-deposit campaign. `deposit` is the main label,
# `default` a second one.
BANK_CONTACTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
        T.StructField("marital", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("default", T.StringType()),
        T.StructField("balance", T.IntegerType()),
        T.StructField("housing", T.StringType()),
        T.StructField("loan", T.StringType()),
        T.StructField("contact", T.StringType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("campaign", T.IntegerType()),
        T.StructField("pdays", T.IntegerType()),
        T.StructField("previous", T.IntegerType()),
        T.StructField("poutcome", T.StringType()),
        T.StructField("deposit", T.StringType()),
    ]
)

# Contacts of a newer campaign whose outcome is not known yet: no `deposit`.
BANK_LEADS_SCHEMA = T.StructType([f for f in BANK_CONTACTS_SCHEMA.fields if f.name != "deposit"])

# Model inputs of the card table, in slot order: v1 .. v28, then amount.
CARD_FEATURES = [f"v{i}" for i in range(1, 29)] + ["amount"]

# Card payments in arrival order with a rare fraud label `class`.
CARD_TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("time", T.DoubleType()),
    ]
    + [T.StructField(f"v{i}", T.FloatType()) for i in range(1, 29)]
    + [
        T.StructField("amount", T.DoubleType()),
        T.StructField("class", T.IntegerType()),
    ]
)

# Online shop customers; `yearly_amount_spent` is the regression label.
SHOP_CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("avatar", T.StringType()),
        T.StructField("avg_session_length", T.DoubleType()),
        T.StructField("time_on_app", T.DoubleType()),
        T.StructField("time_on_website", T.DoubleType()),
        T.StructField("length_of_membership", T.DoubleType()),
        T.StructField("yearly_amount_spent", T.DoubleType()),
    ]
)

SCHEMAS = {
    "bank_contacts": BANK_CONTACTS_SCHEMA,
    "bank_leads": BANK_LEADS_SCHEMA,
    "card_transactions": CARD_TRANSACTIONS_SCHEMA,
    "shop_customers": SHOP_CUSTOMERS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` stored as `<name>.parquet` inside `tables_dir`."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one Parquet table, with its declared schema when one is known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_input(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Rows of a job's input with its declared schema: a header-row text export
    if `path` ends in ``.csv`` (also compressed), else Parquet. `multi_line`:
    fields of the export hold line breaks."""
    if path.rstrip("/").removesuffix(".gz").endswith(".csv"):
        return read_csv(spark, path, schema, multi_line)
    return spark.read.schema(schema).parquet(path)
