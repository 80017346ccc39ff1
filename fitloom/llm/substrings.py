"""Remove long passages that an earlier document already has.

Every document is a reference for those after it, so the reference is cut into
shards and documents meet only the shards they share something with: a shuffle
of hashed word windows tells, for every window that occurs again, the earliest
document with it. Documents with the same earliest source are matched in one
task, against a suffix automaton of the passages of its sources. Streaming a
document through the automaton gives, at every word, the longest passage
ending there that a source has; what reaches the window's length is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.exchange import PACKED, bits_for, joined, packed, unpacked
from fitloom.llm.tables import partitions, stored, texts
from fitloom.llm.tokens import ranges, release_vocabularies
from fitloom.llm.words import Words, blocks, texts_of, words_of
from fitloom.sources.tables import read_table

WINDOW = 13
#: Bytes of the documents matched in one task and of their sources, on average
#: at most; an automaton takes some sixty times that. A document isn't divided,
#: nor are its sources.
SHARD_BYTES = 1 << 20
REST = "doc_id long, n_words long, n_removed long, text string"


class SuffixAutomaton:
    """All substrings of some passages of symbols, added in order of their
    documents. Every state knows the first document that has its strings."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.doc = [-1], [0], [-1]
        self.last, self.passages = 0, 0

    def add(self, passage: list[int], doc: int) -> None:
        """Add a passage of symbols from 0 up, fenced off from the one before."""
        self.passages += 1
        for symbol in [-self.passages - 1, *passage]:
            self._extend(symbol, doc)

    def _extend(self, symbol: int, doc: int) -> None:
        step, link, length = self.next, self.link, self.length
        new, at = len(step), self.last
        step.append({})
        length.append(length[at] + 1)
        link.append(0)
        self.doc.append(doc)
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = step[at][symbol]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(step)
                step.append(dict(step[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                self.doc.append(self.doc[old])
                while at >= 0 and step[at].get(symbol) == old:
                    step[at][symbol] = copy
                    at = link[at]
                link[old] = link[new] = copy
        self.last = new

    def matches(self, symbols: list[int], size: int, before: int) -> list[int]:
        """Where `size` symbols end that a document below `before` has in a row."""
        step, link, length, doc = self.next, self.link, self.length, self.doc
        at, matched, found = 0, 0, []
        for i, symbol in enumerate(symbols):
            while at and symbol not in step[at]:
                at = link[at]
                matched = length[at]
            if symbol in step[at]:
                at = step[at][symbol]
                matched += 1
            if matched >= size:
                while length[link[at]] >= size:
                    at = link[at]
                matched = min(matched, length[at])
                if doc[at] < before:
                    found.append(i)
        return found


def first_owners(key: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key's smallest owner has it, and every two owners (later,
    smallest) of a common key as rows of an array."""
    names, rank = np.unique(owner, return_inverse=True)
    order = np.lexsort((rank, key))
    sorted_key, rank = key[order], rank[order].astype(np.int64)
    head = np.ones(len(key), bool)
    head[1:] = sorted_key[1:] != sorted_key[:-1]
    first = np.repeat(rank[head], np.diff(np.append(np.flatnonzero(head), len(key))))
    both = np.unique((rank * len(names) + first)[rank > first])
    return np.sort(order[head]), names[np.stack((both // max(1, len(names)), both % max(1, len(names))), axis=1)]


def earliest_sources(docs: DataFrame, size: int) -> DataFrame:
    """Rows (late, early): `late` has a window whose first document is `early`,
    or, where blocks settled that between themselves, a document before it."""
    characters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = bits_for(partitions(docs.sparkSession), characters // 4)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_vocabularies()
        for block in blocks(batches, "text", 4 << 20):
            words = words_of(texts_of(block.column("text")))
            at, key = words.runs(size)
            owner, ids = words.text_of[at], block.column("doc_id").to_numpy()
            first, pairs = first_owners(key, ids[owner])
            rows = packed(key[first], owner[first], ids, bits)
            own = [pairs.astype(np.int64).tobytes()] + [None] * len(rows[0])
            yield pa.RecordBatch.from_arrays([*rows, pa.array(own[: len(rows[0])], pa.binary())], names=[*NAMES, "pairs"])

    def settle(rows: pa.Table) -> pa.Table:
        pairs = np.concatenate((first_owners(*unpacked(rows))[1], joined(rows.column("pairs"), np.int64).reshape(-1, 2)))
        bucket = pairs[:, 0] % (1 << max(3, bits - 3))  # what buckets found meets in fewer parts
        order = np.argsort(bucket, kind="stable")
        present, first = np.unique(bucket[order], return_index=True)
        ends = np.append(first, len(order))
        cut = [pairs[order[i:j]].tobytes() for i, j in zip(ends[:-1], ends[1:])]
        return pa.table([pa.array(present, pa.int64()), pa.array(cut, pa.binary())], names=["part", "pairs"])

    def unite(rows: pa.Table) -> pa.Table:
        pairs = joined(rows.column("pairs"), np.int64).reshape(-1, 2)
        order = np.lexsort(pairs.T)
        pairs = pairs[order][np.append(True, np.diff(pairs[order], axis=0).any(axis=1))[: len(pairs)]]
        return pa.table([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["late", "early"])

    dealt = docs.where("doc_id is not null").mapInArrow(deal, PACKED + ", pairs binary")
    settled = dealt.groupBy("bucket").applyInArrow(settle, "part long, pairs binary")
    return settled.groupBy("part").applyInArrow(unite, "late long, early long")


NAMES = ["bucket", "keys", "owners", "counts"]


def covered(at: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window that begins at one of `at`."""
    edge = np.zeros(n + size + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + size, -1)
    return np.cumsum(edge)[:n] > 0


def passages(words: Words, inside: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(text, first word, end) of every run of words for which `inside` holds."""
    owner = words.text_of
    edge = np.ones(len(owner) + 1, bool)
    edge[1:-1] = (inside[1:] != inside[:-1]) | (owner[1:] != owner[:-1])
    ends = np.flatnonzero(edge)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if inside[a]:
            yield int(owner[a]), a, b


def repeated_words(late: Words, late_ids: np.ndarray, early: Words, early_ids: np.ndarray, size: int) -> np.ndarray:
    """Which words of the late texts lie in a window that an early text with a
    smaller id has. `early_ids` ascend."""
    at, key = late.runs(size)
    source_at, source_key = early.runs(size)
    useful = np.flatnonzero(np.isin(source_key, key))
    useful = useful[np.unique(source_key[useful], return_index=True)[1]]
    symbols, early_symbol = np.unique(early.key, return_inverse=True)
    automaton = SuffixAutomaton()
    for text, a, b in passages(early, covered(source_at[useful], size, len(early.key))):
        automaton.add(early_symbol[a:b].tolist(), int(early_ids[text]))
    place = np.minimum(np.searchsorted(symbols, late.key), max(0, len(symbols) - 1))
    late_symbol = np.where(symbols[place] == late.key, place, -1) if len(symbols) else np.full(len(late.key), -1)
    ends: list[int] = []
    for text, a, b in passages(late, covered(at[np.isin(key, source_key)], size, len(late.key))):
        ends += [a + i for i in automaton.matches(late_symbol[a:b].tolist(), size, int(late_ids[text]))]
    return covered(np.array(ends, np.int64) - size + 1, size, len(late.key))


def without(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the white space after each."""
    texts_, at = words.texts, np.flatnonzero(removed)
    until = texts_.bounds[1:][words.text_of[at]]
    follows = np.minimum(at + 1, len(words.start) - 1)
    until = np.where(words.start[follows] > words.start[at], np.minimum(until, words.start[follows]), until)
    keep = np.ones(len(texts_.data), bool)
    keep[ranges(words.start[at], until - words.start[at])] = False
    offsets = np.concatenate(([0], np.cumsum(texts_.per_text(keep)))).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts_), pa.py_buffer(offsets), pa.py_buffer(texts_.data[keep]))


def rest(ids: pa.Array, words: Words, removed: np.ndarray) -> list[pa.Array]:
    """Columns of REST."""
    total = np.concatenate(([0], np.cumsum(removed)))
    return [ids, pa.array(words.counts, pa.int64()), pa.array(np.diff(total[words.first]), pa.int64()), without(words, removed)]


def with_weights(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per document with a source: its earliest one as `home`, and as `weight` the
    bytes that matching it takes, its own and those of all its sources."""
    sizes = docs.where("doc_id is not null").groupBy("doc_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    sizes = stored(sizes, "text-sizes")
    sources = pairs.join(sizes, pairs["early"] == sizes["doc_id"]).groupBy("late").agg(F.min("early").alias("home"), F.sum("bytes").alias("others"))
    return sources.join(sizes, sources["late"] == sizes["doc_id"]).select("late", "home", (F.col("bytes") + F.col("others")).alias("weight"))


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove every word inside `size` words in a row that a document with a
    smaller doc_id has as well, all judged on the texts as given.

    Per document: doc_id, n_words, n_removed and the text that is left (null
    text: empty). Documents without an id, or with the same one, take nothing
    from each other."""
    docs = texts(docs)
    pairs = stored(earliest_sources(docs, size), "repeat-sources")
    late = stored(with_weights(docs, pairs), "repeat-homes")
    shards = (late.agg(F.sum("weight")).first()[0] or 0) // SHARD_BYTES + 1
    parts = late.groupBy("home").agg(F.ceil(F.sum("weight") / SHARD_BYTES).alias("parts"))
    shard = F.pmod(F.xxhash64("home", F.pmod(F.hash("late"), "parts")), F.lit(shards))
    late = late.join(parts, "home").select("late", shard.alias("shard"))
    none = F.lit(None).cast("long")
    sources = pairs.join(late, "late").select(F.col("early").alias("id"), none.alias("own"), F.col("shard").alias("serves"))
    routes = sources.distinct().union(late.select("late", "shard", none))
    routes = routes.groupBy("id").agg(F.max("own").alias("own"), F.collect_set("serves").alias("serves"))
    routed = docs.join(routes, docs["doc_id"] == routes["id"], "left").drop("id")

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            words = words_of(texts_of(block.column("text")))
            columns = rest(block.column("doc_id"), words, np.zeros(len(words.key), bool))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "text"])

    def match(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id").combine_chunks()
        sides = [rows.filter(rows.column("source")), rows.filter(pc.invert(rows.column("source")))]
        (early, early_ids), (late, late_ids) = (
            (words_of(texts_of(r.column("text").combine_chunks())), r.column("doc_id").to_numpy()) for r in sides
        )
        removed = repeated_words(late, late_ids, early, early_ids, size)
        return pa.table(rest(pa.array(late_ids), late, removed), names=["doc_id", "n_words", "n_removed", "text"])

    own = F.array(F.struct(F.col("own").alias("shard"), F.lit(False).alias("source")))
    serves = F.transform("serves", lambda s: F.struct(s.alias("shard"), F.lit(True).alias("source")))
    meeting = routed.select("doc_id", "text", F.inline(F.concat(own, F.coalesce(serves, F.array())))).where("shard is not null")
    clean = routed.where("own is null").select("doc_id", "text").mapInArrow(untouched, REST)
    return clean.union(meeting.groupBy("shard").applyInArrow(match, REST))


def substring_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document of the corpus, as word counts and a
    digest of its words joined by single spaces."""
    left = remove_repeats(read_table(spark, tables, "documents"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
