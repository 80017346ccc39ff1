"""Vector codes against plain k-means that computes every distance."""

import math
import random

import numpy as np
import pytest

from fitloom.llm.vector_codes import compress, decoded, embedding_codes, reassign

COLUMNS = "vec_id long, embedding array<float>, label int, code string, sums int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    kept = [(i, v, label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    kept = sorted((math.inf if i is None else i, [math.floor(4096 * float(np.float32(x))) for x in v], str(label)) for i, v, label in kept)
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[list(row[p]) for row in cut[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = [[] for _ in books[p]]
            for row in cut:
                members[nearest(row[p], books[p])[1]].append(row[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[p])]
    found = [[nearest(row[p], books[p]) for p in range(parts)] for row in cut]
    return [(i, bytes(e for _, e in f), sum(d for d, _ in f)) for (i, _, _), f in zip(kept, found)], books


def vectors(seed=3, n=700, width=24):
    """Clustered vectors with ties, copies and every kind of unusable row."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(9)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)], rng.choice([None, 0, 1])) for i in range(n)]
    rows += [(n + i, [rng.choice([0.0, 0.25, -0.25]) for _ in range(width)], 2) for i in range(200)]
    rows += [(n + 300 + i, rows[5][1], 1) for i in range(150)]
    rows += [(2, None, 1), (3, [None] * width, 1), (4, [0.5] * (width - 1) + [math.nan], 1), (5, [math.inf] * width, 1), (6, [], 1)]
    rows += [(None, [0.125] * width, None), rows[7], rows[7]]
    rng.shuffle(rows)
    return rows


def test_codes_equal_plain_kmeans(spark):
    rows = vectors()
    found, books = compress(spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS).repartition(4))
    want, want_books = plain_codes(rows)
    assert books.tolist() == want_books
    got = sorted((math.inf if r.vec_id is None else r.vec_id, bytes(r.code), r.error) for r in found.collect())
    assert got == sorted(want)


def test_few_vectors_and_none(spark):
    rows = [(i, [float(i)] * 8, None) for i in range(3)]
    found, books = compress(spark.createDataFrame([(*r, "x", 1) for r in rows], COLUMNS))
    assert books.shape == (8, 3, 1) and {r.error for r in found.collect()} == {0}
    assert decoded(bytes([2] * 8), books).tolist() == [2.0] * 8
    assert compress(spark.createDataFrame([], COLUMNS))[0].collect() == []
    with pytest.raises(ValueError):
        compress(spark.createDataFrame([(1, [0.5] * 9, 1, "x", 1)], COLUMNS))


@pytest.mark.parametrize("spread", [1, 50, 4000])
def test_balls_find_the_nearest_entry_from_any_start(spread):
    rng = np.random.default_rng(spread)
    points, entries = rng.integers(-spread, spread, (3000, 4)), rng.integers(-spread, spread, (16, 4))
    distance = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    codes, best = reassign(points, rng.integers(0, 16, 3000), entries)
    assert (codes == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def test_errors_add_up_by_label(spark, odd_dir):
    rows = embedding_codes(spark, odd_dir).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()}
    total = {}
    for r in rows:
        total[labels[r.vec_id]] = total.get(labels[r.vec_id], 0) + r.error
    assert rows and all(r.label_error == total[labels[r.vec_id]] and len(r.code) == 16 for r in rows)
