"""Compress vectors to short codes, with exact integer arithmetic.

Every vector is cut into equal parts. Each part position has a small codebook,
made by k-means over that part of all vectors, and a vector's code is the
nearest entry of every part.

Most distances are never computed. The parts that belong to an entry form a
ball around it. Entries more than twice the ball's radius away can't be nearer
to any part in it; the others are its neighbours. Parts closer to their entry
than half the way to the nearest neighbour are a stable core and keep it. The
rest lie in rings: a part is compared only with neighbours less than twice its
own distance away.

The assignment is stored after every round beside the vectors, with the sums of
each batch in its first row. Summing those is all that a new codebook takes, and
the codebook is all that reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.tables import stored
from fitloom.sources.tables import read_table

SCALE = 4096
#: Larger components count as this large, which keeps squares in 64 bits.
LIMIT = 1 << 26
STATE = "vec_id long, label string, vector array<int>, code binary, error long, sums array<long>"


def whole_numbers(vector: Column) -> Column:
    """floor(4096 * x) of every component."""
    scaled = F.transform(vector, lambda x: F.greatest(F.least(x.cast("double") * SCALE, F.lit(LIMIT)), F.lit(-LIMIT)))
    return F.transform(scaled, lambda x: F.floor(x).cast("int"))


def usable(vectors: DataFrame, vector: str, key: str, label: str, parts: int) -> DataFrame:
    """Vectors without missing or infinite components, as whole numbers. Those
    of another length than most are left out, as are empty ones."""
    finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))  # not true of null; NaN is the largest
    kept = vectors.where(finite & (F.size(vector) > 0))
    usual = kept.agg(F.mode(F.size(vector), True)).first()[0]
    if usual and usual % parts:
        raise ValueError(f"vectors of {usual} components can't be cut into {parts} equal parts")
    return kept.where(F.size(vector) == (usual or 0)).select(
        F.col(key).cast("long").alias("vec_id"), F.col(label).cast("string").alias("label"), whole_numbers(F.col(vector)).alias("vector")
    )


def reassign(points: np.ndarray, codes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of `entries` to each point, the first of several, and its
    squared distance; `codes` tells the entry whose ball each point is in."""
    apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    own = ((points - entries[codes]) ** 2).sum(axis=1)
    codes, best = codes.copy(), own.copy()
    for ball, members in enumerate([np.flatnonzero(codes == i) for i in range(len(entries))]):
        if not len(members):
            continue
        near = np.argsort(apart[ball], kind="stable")
        near = near[(apart[ball, near] <= 4 * own[members].max()) & (near != ball)]
        rings = np.searchsorted(apart[ball, near], 4 * own[members], "right")
        for ring, other in enumerate(near.tolist()):
            rest = members[rings > ring]
            distance = ((points[rest] - entries[other]) ** 2).sum(axis=1)
            nearer = (distance < best[rest]) | ((distance == best[rest]) & (other < codes[rest]))
            codes[rest[nearer]], best[rest[nearer]] = other, distance[nearer]
    return codes, best


def assigned(state: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Rows of STATE with every part's entry in `codebooks` (part, entry,
    component), starting from the entries in `code`."""
    parts, size, width = codebooks.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, parts, width)
            old = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
            codes, errors, sums = np.zeros_like(old), np.zeros(len(old), np.int64), []
            for part, entries in enumerate(codebooks):
                points = vectors[:, part].astype(np.int64)
                codes[:, part], error = reassign(points, old[:, part], entries)
                errors += error
                total = np.zeros((size, width + 1), np.int64)
                np.add.at(total, codes[:, part], np.column_stack((np.ones(len(points), np.int64), points)))
                sums.append(total)
            columns = [batch.column("vec_id"), batch.column("label"), batch.column("vector")]
            columns += [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)]
            columns += [pa.array([np.concatenate(sums).ravel()] + [None] * (len(old) - 1), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "vector", "code", "error", "sums"])

    return state.mapInArrow(assign, STATE)


def moved(codebooks: np.ndarray, state: DataFrame) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; unused ones stay."""
    parts, size, width = codebooks.shape
    sums = state.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total"))
    total = np.zeros(parts * size * (width + 1), np.int64)
    for row in sums.collect():
        total[row["pos"]] = row["total"]
    total = total.reshape(parts, size, width + 1)
    count = total[..., :1]
    return np.where(count > 0, total[..., 1:] // np.maximum(count, 1), codebooks)


def compress(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component).

    Rows: vec_id, label, code (a byte per part) and error, the squared distance
    to what the code stands for. Codebooks start as the vectors with the
    smallest keys, null last; with fewer vectors they have fewer entries, and
    without any there are no rows."""
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    kept = usable(vectors, vector, key, label, parts)
    first = [r["vector"] for r in kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()]
    none = [F.lit(bytes(parts)).alias("code"), F.lit(0).cast("long").alias("error"), F.lit(None).cast("array<long>").alias("sums")]
    state = kept.select("*", *none)
    if not first:
        return state.select("vec_id", "label", "code", "error"), np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        state = stored(assigned(state, codebooks), "vector-codes")
        codebooks = moved(codebooks, state)
    return stored(assigned(state, codebooks).select("vec_id", "label", "code", "error"), "vector-codes"), codebooks


def decoded(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[i] for book, i in zip(codebooks, code)]) / SCALE


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Compress all embeddings to eight bytes each, and report the error of each
    and of its label."""
    codes, codebooks = compress(read_table(spark, tables, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    labels = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    same = codes["label"].eqNullSafe(labels["label"])
    return codes.join(labels, same).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
