"""The index search against a look at every place of every text."""

import re

from fitloom.llm.decontamination import benchmark_matches, index_postings


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_place(rows, items, size=10):
    phrases = {}
    for item, text in items:
        own = words(text)
        for at in range(max(1, len(own) - size + 1) if own else 0):
            phrases.setdefault(tuple(own[at : at + size]), set()).add(item)
    found = []
    for i, text in rows:
        own, hits, names = words(text), set(), set()
        for phrase, who in phrases.items():
            for at in range(len(own) - len(phrase) + 1):
                if tuple(own[at : at + len(phrase)]) == phrase:
                    hits.update(range(at, at + len(phrase)))
                    names |= who
        found.append((i, len(own), sorted(hits), sorted(str(n) for n in names if n is not None)))
    return sorted(found, key=repr)


def items_of(rows):
    texts = [t for _, t in rows if t and 10 < len(t.split()) < 300]
    cut = [(i, " ".join(texts[i].split()[3:17]).upper()) for i in range(6)]
    return cut + [(7, "the same short"), (7, "the same short"), (8, None), (9, " !"), (None, "w1 w2"), (10, "not to be found anywhere at all in this corpus of words")]


def test_equals_every_place(spark, docs, rows):
    items = items_of(rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    index = index_postings(docs)
    want = every_place(rows, items)
    assert any(hits for _, _, hits, _ in want)
    for part_bytes in (4 << 20, 60):
        assert sorted(map(tuple, benchmark_matches(index, benchmark, part_bytes=part_bytes).collect()), key=repr) == want


def test_proximity(spark):
    docs = spark.createDataFrame([(1, "alpha so beta gamma"), (2, "alpha so it is beta gamma"), (3, "alpha beta gamma")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    index = index_postings(docs)
    near = {slop: {r.doc_id for r in benchmark_matches(index, item, slop=slop).collect() if r["hits"]} for slop in (0, 1)}
    assert near == {0: {3}, 1: {1, 3}}


def test_empty_tables(spark, docs, empty):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert not any(r["hits"] for r in benchmark_matches(index_postings(docs), nothing).collect())
    assert benchmark_matches(index_postings(empty), nothing).collect() == []
