"""Virtual slots: near equal shards, gapless places, few moves."""

import zlib

from pyspark.sql import functions as F

from fitloom.llm.sharding import assign, edit_slot_map, record_sizes, slot_bytes
from fitloom.llm.tables import stored


def test_shards(docs, rows):
    records = record_sizes(docs)
    placed = assign(records, edit_slot_map(slot_bytes(records), 4)).collect()
    want = sorted((repr(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((repr(r.doc_id), r["size"], r.text_crc32) for r in placed) == want
    for shard in range(4):
        places = sorted(r.slot for r in placed if r.shard == shard)
        assert places == list(range(len(places)))


def test_sizes_are_near_equal_and_growing_moves_little(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.hash("id") % 50 + 50).cast("int")).alias("text"))
    sizes = stored(slot_bytes(record_sizes(docs)), "sizes")
    first = stored(edit_slot_map(sizes, 8), "map")
    again, grown = edit_slot_map(sizes, 8, first), stored(edit_slot_map(sizes, 9, first), "map")
    for slot_map in (first, grown):
        loads = [r.load for r in slot_map.groupBy("shard").agg(F.sum("bytes").alias("load")).collect()]
        assert max(loads) < 1.01 * min(loads)
    moved = first.alias("a").join(grown.alias("b"), "virtual_slot").where("a.shard <> b.shard")
    assert moved.agg(F.sum("a.bytes")).first()[0] < 1.1 * sizes.agg(F.sum("bytes")).first()[0] / 9
    assert grown.select("version").distinct().collect() == [(2,)]
    assert first.alias("a").join(again.alias("b"), "virtual_slot").where("a.shard <> b.shard").count() < 100


def test_empty_table(empty):
    records = record_sizes(empty)
    assert assign(records, edit_slot_map(slot_bytes(records), 4)).collect() == []
