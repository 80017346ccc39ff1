"""The manifest against a hash tree built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fitloom.llm.manifest import folded, manifest, proof_digest, row_digest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves, fan):
    """The root, and every leaf's proof: what lies before and after it."""
    paths, above = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(at, min(at + fan, len(leaves))) for at in range(0, len(leaves), fan)]
        for run in runs:
            for i in run:
                for leaf in above[i]:
                    paths[leaf].append(("".join(leaves[run.start : i]), "".join(leaves[i + 1 : run.stop])))
        above = [[leaf for i in run for leaf in above[i]] for run in runs]
        leaves = [sha("".join(leaves[run.start : run.stop])) for run in runs]
    return leaves[0], paths


def plain_manifest(rows, fan):
    parts = {}
    for part, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        parts.setdefault(part, []).append((key, leaf))
    trees = {part: plain_tree([leaf for _, leaf in own], fan) for part, own in parts.items()}
    root, ends = plain_tree([subroot for subroot, _ in trees.values()], fan)
    return [
        (str(part), str(key), leaf, trees[part][0], root, path + end)
        for (part, own), end in zip(parts.items(), ends) for (key, leaf), path in zip(own, trees[part][1])
    ]


@pytest.mark.parametrize("fan,most", [(8, 700), (2, 60)])
def test_proofs_equal_a_plain_tree(spark, fan, most):
    rng = random.Random(fan)
    sizes = {None: 9, "": 1, "a": most, "b": fan, "é": fan + 1, "z": fan * fan, **{f"part {i}": rng.randint(1, 5) for i in range(12)}}
    rows = [(part, i, sha(f"{part}{i}")) for part, n in sizes.items() for i in range(n)]
    rows += [("a", None, sha("no key")), ("a", None, sha("no key")), ("a", 7, sha("again"))]
    rng.shuffle(rows)
    # A column named like one that the manifest uses itself must come through.
    table = spark.createDataFrame([(*r, "kept") for r in rows], "part string, key long, leaf string, place string").repartition(5)
    found = manifest(table, "part", "key", fan=fan).withColumn("folded", folded(F.col("leaf"), F.col("path"))).withColumn(
        "wrong", folded(F.sha2("leaf", 256), F.col("path"))).withColumn("proof", proof_digest(F.col("path"))).collect()
    got = sorted((str(r.part), str(r.key), r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found)
    assert got == sorted(plain_manifest(rows, fan))
    assert all(r.folded == r.root != r.wrong and r.place == "kept" for r in found)
    assert all(r.proof == sha("".join(a + b for a, b in r.path)) for r in found)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([("x", 1, sha("x"))], "part string, key long, leaf string")
    row = manifest(one, "part", "key").first()
    assert row.root == row.subroot == row.leaf and row.path == []
    assert manifest(one.limit(0), "part", "key").collect() == []


def test_row_digests_tell_nulls_and_borders_apart(spark):
    rows = [(1, "ab", "c"), (2, "a", "bc"), (3, None, "abc"), (4, "", "abc"), (5, "-", "é" * 5000)]
    found = spark.createDataFrame(rows, "id long, a string, b string").select(row_digest(F.col("id"), F.col("a"), F.col("b")).alias("d"))

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    assert [r.d for r in found.collect()] == [sha("".join(map(field, row))) for row in rows]
