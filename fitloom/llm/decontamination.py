"""Find benchmark passages in training text with a positional inverted index.

Training text is indexed in segments, each a row of the stored index: the
segment's distinct terms, and for every term the places where it stands. A
phrase is looked up term by term, rarest first, each term's places shifted by
its offset in the phrase and intersected with what is left; most phrases end
at a term that the segment lacks. Segments are searched where they lie, so no
posting is shuffled, and a frequent term or large source is spread over all
segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.tables import stored, texts
from fitloom.llm.words import ALNUM_WORD, blocks, texts_of, words_of
from fitloom.sources.tables import read_table

#: Unused places between two documents of a segment, so that no phrase spans them.
GAP = 64
SEGMENT_BYTES = 2 << 20
INDEX = "doc_ids array<bigint>, n_words array<int>, terms binary, starts binary, places binary"
PARTS = "items array<string>, counts binary, keys binary"
FOUND = "segment long, row int, doc_id long, n_words long, hits array<int>, items array<string>"


def index_postings(docs: DataFrame) -> DataFrame:
    """Index every term of every document: lower-cased runs of ASCII letters,
    digits and characters beyond ASCII. Null text has no terms."""

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", SEGMENT_BYTES):
            words = words_of(texts_of(block.column("text")), ALNUM_WORD, lower=True)
            order = np.argsort(words.key, kind="stable")
            terms, starts = np.unique(words.key[order], return_index=True)
            places = (np.arange(len(words.key)) + words.text_of * GAP)[order].astype(np.uint32)
            columns = [[block.column("doc_id")], [pa.array(words.counts, pa.int32())]]
            lists = [pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), c[0]) for c in columns]
            packed = [terms, np.append(starts, len(order)).astype(np.uint32), places]
            yield pa.RecordBatch.from_arrays(
                lists + [pa.array([a.tobytes()], pa.binary()) for a in packed],
                names=["doc_ids", "n_words", "terms", "starts", "places"],
            )

    index = texts(docs).mapInArrow(segment, INDEX).withColumn("segment", F.monotonically_increasing_id())
    return stored(index, "postings")


def phrase_parts(benchmark: DataFrame, part_bytes: int) -> DataFrame:
    """The words of all benchmark items as rows of PARTS, each of about
    `part_bytes` of text; one row without items if there are none."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", part_bytes):
            own = words_of(texts_of(block.column("text")), ALNUM_WORD, lower=True)
            items = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column("item_id"))
            packed = [own.counts.astype(np.int64).tobytes(), own.key.tobytes()]
            yield pa.RecordBatch.from_arrays([items, *(pa.array([p], pa.binary()) for p in packed)], names=["items", "counts", "keys"])

    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0]
    if not size:
        return rows.sparkSession.createDataFrame([([], b"", b"")], PARTS).withColumn("part", F.lit(0).cast("long"))
    parts = rows.repartition(size // part_bytes + 1).mapInArrow(words, PARTS)
    return stored(parts.withColumn("part", F.monotonically_increasing_id()), "benchmark-phrases")


class Phrases:
    """Phrases to look up: their terms, padded with -1, and their items."""

    def __init__(self, items: list[str | None], counts: np.ndarray, keys: np.ndarray, size: int):
        found: dict[bytes, set[str | None]] = {}
        for item, end, count in zip(items, np.cumsum(counts).tolist(), counts.tolist()):
            own = keys[end - count : end]
            for at in range(max(1, count - size + 1) if count else 0):
                found.setdefault(own[at : at + size].tobytes(), set()).add(item)
        self.items = list(found.values())
        self.size = np.array([len(p) // 8 for p in found], np.int64)
        self.terms, which = np.unique(np.frombuffer(b"".join(found), np.uint64), return_inverse=True)
        self.term = np.full((len(found), size), -1)
        self.term[np.arange(size) < self.size[:, None]] = which


def look_up(phrases: Phrases, terms: np.ndarray, starts: np.ndarray, places: np.ndarray, slop: int):
    """Yield (phrase, places where it begins) for every phrase of a segment. A
    term may stand up to `slop` places from where the phrase has it."""
    if not len(terms) or not len(phrases.terms):
        return
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    count = np.where(terms[at] == phrases.terms, starts[at + 1] - starts[at], 0)
    counts = np.where(phrases.term >= 0, count[phrases.term], np.iinfo(np.int64).max)
    for p in np.flatnonzero(counts.min(axis=1) > 0).tolist():
        left = None
        for offset in np.argsort(counts[p], kind="stable")[: phrases.size[p]].tolist():
            term = at[phrases.term[p, offset]]
            shifted = places[starts[term] : starts[term + 1]].astype(np.int64) - offset
            if left is None:
                left = shifted
                continue
            near = np.searchsorted(shifted, left - slop)
            left = left[(near < len(shifted)) & (shifted[np.minimum(near, len(shifted) - 1)] <= left + slop)]
            if not len(left):
                break
        if len(left):
            yield p, left


def search(index: DataFrame, parts: DataFrame, size: int, slop: int = 0) -> DataFrame:
    """Every indexed document and part of the benchmark, with the document's
    words inside a match of any of the part's phrases and the items whose
    phrases match. slop=0: exact phrases; more: proximity."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, phrases = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch.column(name)[row] for name in batch.schema.names}
                if own["part"] != part:
                    packed = [np.frombuffer(own[c].as_py(), t) for c, t in (("counts", np.int64), ("keys", np.uint64))]
                    part, phrases = own["part"], Phrases(own["items"].as_py(), *packed, size)
                n_words = own["n_words"].values.to_numpy()
                first = np.cumsum(n_words, dtype=np.int64) - n_words
                begin = first + np.arange(len(first)) * GAP
                terms, starts, places = (
                    np.frombuffer(own[c].as_py(), t) for c, t in (("terms", np.uint64), ("starts", np.uint32), ("places", np.uint32))
                )
                hits: dict[int, set[int]] = {}
                items: dict[int, set[str | None]] = {}
                for p, left in look_up(phrases, terms, starts.astype(np.int64), places, slop):
                    for doc, place in zip(np.searchsorted(begin, left, "right") - 1, left.tolist()):
                        word = place - int(begin[doc])
                        until = min(word + int(phrases.size[p]), int(n_words[doc]))
                        hits.setdefault(int(doc), set()).update(range(max(word, 0), until))
                        items.setdefault(int(doc), set()).update(phrases.items[p])
                docs = range(len(n_words))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([own["segment"].as_py()] * len(n_words), pa.int64()),
                        pa.array(docs, pa.int32()),
                        own["doc_ids"].values,
                        pa.array(n_words, pa.int64()),
                        pa.array([list(hits.get(d, ())) for d in docs], pa.list_(pa.int32())),
                        pa.array([[i for i in items.get(d, ()) if i is not None] for d in docs], pa.list_(pa.string())),
                    ],
                    names=["segment", "row", "doc_id", "n_words", "hits", "items"],
                )

    # Spark broadcasts the parts if they are small; else segments and parts meet in blocks.
    return index.crossJoin(parts).mapInArrow(find, FOUND)


def benchmark_matches(
    index: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 0, part_bytes: int = 4 << 20
) -> DataFrame:
    """Match all runs of `size` words of every benchmark item; an item of fewer
    words is one phrase. Returns a row per indexed document: doc_id, n_words,
    hits (places of matched words) and items (sorted ids; items without an id
    count for hits alone).

    The benchmark is stored in parts of `part_bytes` of text, so however large
    it is, a task holds one part's phrases."""
    found = search(index, phrase_parts(benchmark, part_bytes), size, slop)
    merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items")]
    return found.groupBy("segment", "row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *merged).select(
        "doc_id", "n_words", F.array_sort("hits").alias("hits"), F.array_sort("items").alias("items")
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat ten words in a row of a benchmark item."""
    index = index_postings(read_table(spark, tables, "documents"))
    return benchmark_matches(index, read_table(spark, tables, "benchmark")).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
