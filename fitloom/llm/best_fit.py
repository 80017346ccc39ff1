"""Pack whole documents into as few short sequences as possible.

Token counts are small numbers, so what decides the packing is how many pieces
there are of each length. That table has at most one row per length however
large the corpus is, and a plan for all sequences is made from it at once:

1. Pieces of more than a third of a sequence are matched, since no three of
   them fit together: the longest with the longest that still fits beside it.
2. Shorter pieces, longest first, go where they leave the least room.

The plan consists of runs: "pieces 500 to 899 of length 90 lie two to a
sequence, in sequences 40 to 239, from token 800 on". Pieces are numbered within
their length by a distributed sort and look up their own place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.packing import token_pieces
from fitloom.llm.tables import stored
from fitloom.llm.tokens import vocabulary_path
from fitloom.operators.rank import ordered_index
from fitloom.sources.tables import read_table

#: A run of pieces: their length, the number of the first one, how many lie in
#: each sequence, the first of these sequences, and the place in a sequence.
Run = tuple[int, int, int, int, int]


class Plan:
    """Sequences so far: `runs` of pieces placed, and `free`, which tells for
    every amount of free space the ranges (first, count) of sequences with it."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity, self.left = capacity, Counter(counts)
        self.placed: Counter[int] = Counter()
        self.runs: list[Run] = []
        self.free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.sequences = 0

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def put(self, length: int, each: int, first: int, count: int, offset: int) -> None:
        """Put the next `each` times `count` pieces of a length into sequences."""
        self.runs.append((length, self.placed[length], each, first, offset))
        self.placed[length] += each * count
        self.left[length] -= each * count

    def match_large(self) -> None:
        """Give every piece over a third of the capacity a sequence, two to one
        where they fit."""
        large = sorted((n for n in self.left if 3 * n > self.capacity), reverse=True)
        for length in large:
            while self.left[length]:
                fits = (n for n in large if n <= self.capacity - length and self.left[n] > (n == length))
                other = next(fits, None)
                if other == length:
                    count, used = self.left[length] // 2, 2 * length
                    first = self.open(count)
                    self.put(length, 2, first, count, 0)
                else:
                    count, used = min(self.left[length], self.left[other] if other else self.left[length]), length + (other or 0)
                    first = self.open(count)
                    self.put(length, 1, first, count, 0)
                    if other:
                        self.put(other, 1, first, count, length)
                self.free[self.capacity - used].append((first, count))

    def fill_gaps(self) -> None:
        """Put every other piece where it leaves the least room. A sequence that
        takes one piece and has room for another of that length is then the
        tightest, so it takes as many as fit."""
        for length in sorted((n for n, left in self.left.items() if left), reverse=True):
            gap = length
            while self.left[length]:
                while gap < self.capacity and not self.free[gap]:
                    gap += 1
                each = gap // length
                if self.free[gap]:
                    first, count = self.free[gap].pop()
                else:
                    count = -(-self.left[length] // each)
                    first = self.open(count)
                whole = min(count, self.left[length] // each)
                rest = self.left[length] - whole * each if whole < count else 0
                for at, n, pieces in ((first, whole, each), (first + whole, int(rest > 0), rest)):
                    if n:
                        self.put(length, pieces, at, n, self.capacity - gap)
                        self.free[gap - pieces * length].append((at, n))
                        first, count = at + n, count - n
                if count:
                    self.free[gap].append((first, count))


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Where to put `counts[length]` pieces of every length."""
    plan = Plan(counts, capacity)
    plan.match_large()
    plan.fill_gaps()
    return sorted(plan.runs)


def pack_tightly(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece (doc_id, start, length from 1 to `capacity`, ...) a
    sequence_id and an offset in that sequence. No piece: no row."""
    drawn = pieces.withColumn("_draw", F.rand(7))  # spreads copies, which all have one length
    numbered = ordered_index(drawn, ["length"], [F.col("_draw")], "number").drop("_draw")
    runs = plan_sequences({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)
    length, first, each, sequence, offset = np.array(runs, np.int64).reshape(-1, 5).T
    keys = (length << 44) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            run = np.searchsorted(keys, (own << 44) + number, "right") - 1
            into, nth = np.divmod(number - first[run], each[run])
            rows = batch.drop_columns(["number"])
            rows = rows.append_column("sequence_id", pa.array(sequence[run] + into))
            yield rows.append_column("offset", pa.array(offset[run] + nth * own))

    return numbered.mapInArrow(place, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def pack_whole_documents(
    docs: DataFrame, length: int = 1024, vocabulary: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Pack documents into sequences of at most `length` tokens, cutting only
    those that are longer: one row per piece, with its ids if `with_ids`. Null
    text counts as empty; documents may repeat and may lack a doc_id."""
    vocabulary = vocabulary_path(vocabulary, "byte_bpe_50k.json")
    pieces = stored(token_pieces(docs, length, vocabulary, with_ids, short_first=True), "whole-documents")
    return pack_tightly(pieces, length).withColumn("piece", F.ceil(F.col("start") / length).cast("int"))


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Plan short training sequences that leave the corpus's documents whole."""
    return pack_whole_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
