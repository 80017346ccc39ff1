"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised whole and cut where they exceed a sequence. The pieces
are dealt at random into groups of a set size; each group is packed on its own
by first-fit decreasing, a tournament tree over the bins' free space finding
the first bin that fits in logarithmic time. Groups share nothing, so packing
scales with the number of tasks, and within a group of thousands of pieces
hardly any space stays empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.tables import stored, texts
from fitloom.llm.tokens import vocabulary_path, word_ids
from fitloom.llm.words import blocks, texts_of
from fitloom.sources.tables import read_table

END_OF_DOCUMENT = 2
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(
    docs: DataFrame, length: int, vocabulary: str, with_ids: bool = False, short_first: bool = False
) -> DataFrame:
    """Cut every document's ids, with an end mark, into pieces of `length`, the
    last or, with `short_first`, the first one being shorter if need be. Null
    text counts as empty: one piece that holds the end mark."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            known = word_ids(vocabulary)
            words = known.vocabulary.words(texts_of(block.column("text")))
            ids, count = known.of(words)
            ends = np.concatenate(([0], np.cumsum(count)))[words.first]
            rows: dict[str, list] = {k: [] for k in ("row", "start", "length", "crc", "tokens", "ids")}
            for row in range(block.num_rows):
                own = np.append(ids[ends[row] : ends[row + 1]], END_OF_DOCUMENT).astype("<u4")
                first = (len(own) - 1) % length + 1 if short_first else length
                for at in (0, *range(first, len(own), length)):
                    piece = own[at : at + length if at else first]
                    values = (row, at, len(piece), zlib.crc32(piece.tobytes()), len(own), piece if with_ids else None)
                    for column, value in zip(rows.values(), values):
                        column.append(value)
            own = [block.column("doc_id").take(pa.array(rows["row"], pa.int64()))]
            own += [pa.array(rows[k], pa.int64()) for k in ("start", "length", "crc", "tokens")]
            own += [pa.array(rows["ids"], pa.list_(pa.int32()))] if with_ids else []
            yield pa.RecordBatch.from_arrays(own, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: len(own)])

    return texts(docs).mapInArrow(cut, PIECES + ", ids array<int>" * with_ids)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece. Larger pieces first, ties in the order
    given; each goes to the first bin with room. `free` is a tournament tree:
    leaves hold the bins' free space, every node its children's maximum."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[piece]), 1
        while node < leaves:
            node *= 2
            node += free[node] < size
        bins[piece], offsets[piece] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, group_pieces: int = 8192, seed: int = 7) -> DataFrame:
    """Give every piece (a row with its `length`) a sequence_id and an offset
    in that sequence. Groups are drawn once and stored, so a repeated task
    packs the same pieces again. No piece: no row."""
    dealt = stored(pieces.withColumn("_draw", F.rand(seed)), "token-pieces")
    groups = -(-max(1, dealt.count()) // group_pieces)
    schema = dealt.drop("_draw").schema.add("sequence_id", "long").add("offset", "long")

    def packed(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_draw")
        bins, offsets = first_fit_decreasing(rows.column("length").to_numpy(), capacity)
        rows = rows.drop_columns(["_draw", "_group"])
        rows = rows.append_column("sequence_id", pa.array((key[0].as_py() << 32) + bins))
        return rows.append_column("offset", pa.array(offsets))

    return dealt.withColumn("_group", (F.col("_draw") * groups).cast("long")).groupBy("_group").applyInArrow(packed, schema)


def packed_sequences(pieces: DataFrame, capacity: int, padding: int = 0) -> DataFrame:
    """The sequences themselves, from packed pieces that carry their `ids`:
    ids in order of offset, padded to `capacity`."""
    own = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.flatten(F.transform(own, lambda p: p["ids"]))
    return pieces.groupBy("sequence_id").agg(ids.alias("ids")).select(
        "sequence_id", F.concat("ids", F.array_repeat(F.lit(padding), capacity - F.size("ids"))).alias("ids")
    )


def pack_documents(
    docs: DataFrame, length: int = 4096, vocabulary: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Where every token of every document goes: one row per piece, with the
    piece's ids as well if `with_ids`."""
    return pack(token_pieces(docs, length, vocabulary_path(vocabulary, "word_bpe_49k.json"), with_ids), length)


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Plan the training sequences of the whole corpus: 4096 tokens each."""
    return pack_documents(read_table(spark, tables, "documents"))
