"""Clean a corpus and pack it for training, stage by stage.

Every stage is written as Parquet and the next one reads it, so a lost executor
or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.decontamination import benchmark_matches, index_postings
from fitloom.llm.near_duplicates import near_duplicates
from fitloom.llm.packing import pack_documents
from fitloom.llm.quality import quality_verdicts
from fitloom.llm.substrings import remove_repeats
from fitloom.llm.tables import partitions, stored
from fitloom.sources.tables import read_table
from fitloom.sources.workspace import own_scratch, scratch_path


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a `row_key` of their own, in the order of doc_id: the
    doc_id itself or, where some are null or on several rows, a number."""
    repeated = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
    if repeated.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    ordered = docs.repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
    return stored(ordered.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def by_key(rows: DataFrame) -> DataFrame:
    """Keyed documents under their keys, as the operators read them."""
    return rows.withColumn("doc_id", F.col("row_key")).drop("row_key")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Keyed documents whose key isn't among the rejected ones, keys dropped."""
    keys = rejected.select(F.col("doc_id").alias("row_key"))
    return rows.join(keys, "row_key", "left_anti").select([c for c in rows.columns if c != "row_key"])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = keyed(docs)
    return without(rows, quality_verdicts(by_key(rows)).where("not kept"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the one with the smallest doc_id."""
    rows = keyed(docs)
    return without(rows, near_duplicates(by_key(rows)).where("component_id <> doc_id"))


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop what is left empty."""
    rows = keyed(docs)
    left = remove_repeats(by_key(rows)).where("n_removed < n_words").select(F.col("doc_id").alias("row_key"), F.col("text").alias("left_text"))
    text = F.struct(F.col("left_text").alias("text"), F.char_length("left_text").cast("long").alias("n_chars"))
    changed = rows.drop("text", "n_chars").join(left.select("row_key", text.alias("new")), "row_key")
    return changed.select("*", "new.*").select(docs.columns)


def unseen_in_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    rows = keyed(docs)
    found = benchmark_matches(index_postings(by_key(rows)), read_table(spark, sf_dir, "benchmark"))
    return without(rows, found.where(F.size("hits") > 0))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every token of what is left goes in sequences of 4096."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("benchmarks", unseen_in_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces. What a
    stage stores for itself is deleted when it ends, its result when all do."""
    result = scratch_path(spark, "packed-corpus")
    with own_scratch(spark):
        docs = read_table(spark, sf_dir, "documents")
        for name, stage in STAGES:
            target = result if stage is STAGES[-1][1] else scratch_path(spark, name.replace(" ", "-"))
            with own_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(target)
            docs = spark.read.parquet(target)
    return docs
