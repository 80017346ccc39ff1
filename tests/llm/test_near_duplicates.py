"""The join against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from fitloom.llm.exchange import BUCKET_KEYS, bits_for
from fitloom.llm.graph import components
from fitloom.llm.near_duplicates import dealt_shingles, meetings, near_duplicates, set_sizes, shared_shingles, tiled, verified_links
from tests.llm.texts import prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group, links = list(range(len(sets))), Counter()
    for x, (_, a) in enumerate(sets):
        for y in range(x):
            b = sets[y][1]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                links[x] += 1
                links[y] += 1
                old, new = group[x], group[y]
                group = [new if g == old else g for g in group]
    names = {g: min((sets[i][0] for i, h in enumerate(group) if h == g and sets[i][0] is not None), default=None) for g in group}
    return sorted(((i, len(s), names[group[x]], links[x]) for x, (i, s) in enumerate(sets)), key=repr)


def test_equals_all_pairs(docs, rows):
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == all_pairs(rows)


def test_tiles_find_the_same_links(docs, rows, monkeypatch):
    monkeypatch.setattr("fitloom.llm.near_duplicates.verified_links", lambda c, p: verified_links(c, p, tile=2))
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == all_pairs(rows)


@pytest.mark.parametrize("bits", [3, 18])
def test_number_of_buckets_changes_nothing(docs, rows, monkeypatch, bits):
    monkeypatch.setattr("fitloom.llm.near_duplicates.bits_for", lambda tasks, keys: bits)
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == all_pairs(rows)


def test_buckets_stay_small_however_many_keys():
    for keys in (0, 10**6, 10**12, 10**15):
        assert keys / 2 ** bits_for(200, keys) <= BUCKET_KEYS and 2 ** bits_for(200, keys) >= 400


def test_stock_sentences_meet_only_their_candidates(spark):
    """Texts that a chain of common sentences connects aren't all compared."""
    rng = random.Random(3)
    stock = [prose(rng, 30, 10**6) for _ in range(120)]
    rows = [(i, " ".join(rng.sample(stock, 3))) for i in range(400)]
    rows += [(i, rows[i - 400][1] + "end") for i in range(400, 420)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == all_pairs(rows)

    sets = set_sizes(docs, 5).groupBy("class", "n_shingles").count()
    classes = shared_shingles(docs, 5, 10**5).join(sets, "class").where("100 * n_shared >= 75 * n_shingles")
    n = classes.count()
    assert 0 < meetings(tiled(classes, 4), 75).count() < n * (n // 4) / 4


def test_empty_table(empty):
    assert near_duplicates(empty).collect() == []


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], [(7, i) for i in range(30)]])
def test_components(spark, edges):
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in edges:
        for a, b in edges:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    assert found == want


def test_shingles_name_their_documents_in_two_bytes(spark):
    """With many buckets nearly every shingle is sent with its document's name."""
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, prose(rng, 200, 10**6)) for i in range(50)], "doc_id long, text string")
    sent = dealt_shingles(docs, 5, 12).where("keys is not null").selectExpr("sum(length(keys)) / 6 AS keys", "sum(length(owners)) AS owners").first()
    assert sent.keys == 50 * 196 and sent.owners <= 2 * sent.keys


def test_copies_in_many_blocks_share_nothing_with_others(spark):
    rng = random.Random(6)
    text = prose(rng, 100, 10**6)
    rows = [(i, text) for i in range(64)] + [(i, prose(rng, 100, 10**6)) for i in range(64, 80)] + [(80, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(16)
    assert shared_shingles(docs.where("doc_id < 80"), 5, 10**4).count() == 0
    assert [r.n_shared for r in shared_shingles(docs, 5, 10**4, 75).collect()] == [96, 96]
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=repr) == all_pairs(rows)
