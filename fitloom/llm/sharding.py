"""Spread records over shards through a fixed number of virtual slots.

A record's key hashes to one of thousands of slots, for good. Which shard
holds a slot is written in a small versioned map. Rebalancing edits only that
map: shards give up slots they have no room for, and the shard with the least
data takes each next largest slot. All of it is DataFrame operations; what
grows with the records is summed per slot before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.llm.tables import stored, texts
from fitloom.sources.tables import read_table

SLOTS = 4096


def record_sizes(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """One row per document: its UTF-8 bytes plus 1, the CRC32 of its text
    (null counts as empty) and its virtual slot. Rows without a key are spread
    by their text."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    crc = F.crc32(text)
    return texts(docs).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        crc.alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce("doc_id", crc), F.col("doc_id").isNull()), F.lit(slots)).alias("virtual_slot"),
    )


def slot_bytes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes in every virtual slot, empty ones included."""
    every = records.sparkSession.range(slots).withColumnRenamed("id", "virtual_slot")
    held = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    return every.join(held, "virtual_slot", "left").select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def _place(slots: Column, loads: Column) -> Column:
    """Give each slot, in order, to the shard with the least bytes so far."""
    start = F.struct(loads.alias("loads"), F.expr("cast(array() as array<int>)").alias("shards"))

    def step(state: Column, slot: Column) -> Column:
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        more = F.transform(state["loads"], lambda load, i: load + F.when(i == least, slot["bytes"]).otherwise(0))
        return F.struct(more.alias("loads"), F.concat(state["shards"], F.array(least)).alias("shards"))

    return F.aggregate(slots, start, step)["shards"]


def edit_slot_map(sizes: DataFrame, shards: int, old: DataFrame | None = None) -> DataFrame:
    """The next version of the slot-to-shard map, for `shards` shards.

    A slot stays where it is while its shard's larger slots and it fit in an
    even share; slots that don't fit, are new, or lie on a shard that is gone
    move. The map has one row per slot, so its length is fixed."""
    now = sizes.withColumn("shard", F.lit(None).cast("int")).withColumn("version", F.lit(0))
    if old is not None:
        now = sizes.join(old.select("virtual_slot", "shard", "version"), "virtual_slot", "left")
    whole = Window.partitionBy(F.lit(0))
    share = F.ceil(F.sum("bytes").over(whole) / shards)
    before = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    now = now.select(
        "virtual_slot", "bytes", "shard",
        (F.coalesce(F.max("version").over(whole), F.lit(0)) + 1).alias("version"),
        ((F.col("shard") < shards) & ((F.sum("bytes").over(before) <= share) | (F.col("bytes") == 0))).alias("stays"),
    )
    stays = F.coalesce("stays", F.lit(False))
    moving = F.sort_array(F.collect_list(F.when(~stays, F.struct("bytes", "virtual_slot"))), asc=False)
    loads = F.array(*[F.sum(F.when(stays & (F.col("shard") == i), F.col("bytes")).otherwise(0)) for i in range(shards)])
    moved = now.agg(moving.alias("slots"), loads.alias("loads")).select(
        F.explode(F.arrays_zip("slots", _place(F.col("slots"), F.col("loads")).alias("to"))).alias("move")
    )
    moved = moved.select(F.col("move.slots.virtual_slot").alias("virtual_slot"), F.col("move.to").alias("to"))
    return now.join(moved, "virtual_slot", "left").select(
        "version", "virtual_slot", F.coalesce("to", "shard").alias("shard"), "bytes"
    )


def assign(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Every record's shard and its gapless place there: places before its
    virtual slot, then its rank within the slot. Only one slot's rows, a
    fixed small share, are ranked in one task."""
    order = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    counts = records.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    base = slot_map.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base")
    )
    ranked = records.withColumn("rank", F.row_number().over(order))
    return ranked.join(base, "virtual_slot").withColumn("slot", F.col("base") + F.col("rank") - 1)


def document_shards(spark: SparkSession, tables: str, shards: int = 8) -> DataFrame:
    """Put the whole corpus into shards of near equal bytes."""
    records = stored(record_sizes(read_table(spark, tables, "documents")), "record-sizes")
    slot_map = stored(edit_slot_map(slot_bytes(records), shards), "slot-map")
    return assign(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
