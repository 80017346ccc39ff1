"""The draw prefers what resembles the target, and has the size asked for."""

import os
import random

import numpy as np
import pyarrow as pa

from fitloom.llm.resampling import GRAMS, STRETCH, document_resampling, resample, word_grams, worst_stretches
from fitloom.llm.words import texts_of


def test_prefers_the_target(spark, empty):
    rng = random.Random(6)
    text = lambda words: " ".join(rng.choice(words) for _ in range(60))
    good, bad = [f"g{i}" for i in range(50)], [f"b{i}" for i in range(50)]
    docs = spark.createDataFrame([(i, text(good if i % 2 else bad)) for i in range(400)] + [(400, None)], "doc_id long, text string")
    target = spark.createDataFrame([(text(good),) for _ in range(50)], "text string")
    found = resample(docs, target, share=0.5).collect()
    kept = {r.doc_id for r in found if r.kept}
    assert len(found) == 401 and abs(len(kept) - 200) <= 2 and sum(i % 2 for i in kept) > 190
    assert kept == {r.doc_id for r in resample(docs.repartition(7), target, share=0.5).collect() if r.kept}
    assert resample(empty, target).collect() == []
    assert len(resample(docs, target.limit(0)).collect()) == 401


def test_worst_stretch_equals_every_stretch():
    rng = random.Random(9)
    texts = [None, "", " ", *(" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in (1, 5, 19, 20, 21, 80, 3000))]
    ratio = np.random.default_rng(1).normal(size=GRAMS)
    value = {letter: ratio[word_grams(texts_of(pa.array([letter])))[0][0]] for letter in "abcdefgh"}
    for text, found in zip(texts, worst_stretches(texts_of(pa.array(texts)), ratio)):
        own = [value[w] for w in (text or "").split()]
        means = [np.mean(own[i : i + STRETCH]) for i in range(max(1, len(own) - STRETCH + 1))] if own else [0.0]
        assert abs(found - min(means)) < 1e-9


def test_odd_rows(spark, docs, rows):
    """Ties, long texts, repeated and missing ids, and columns named like the job's own."""
    found = resample(docs, docs.select("text"), share=0.5).collect()
    assert sorted(repr(r.doc_id) for r in found) == sorted(repr(i) for i, _ in rows)
    assert all(r.kept for r in resample(docs, docs.select("text"), share=1.0).collect())


def test_most_toxic_and_bad_documents_go(spark):
    """Toxic words are rare, so the model needs some thousand documents."""
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    kept = {kind: [] for kind in labels.values()}
    for r in document_resampling(spark, tables_dir).collect():
        if r.doc_id in labels:
            kept[labels[r.doc_id]].append(r.kept)
    share = {kind: sum(own) / max(1, len(own)) for kind, own in kept.items()}
    assert share[1, 0] > 0.95 and share[1, 1] < 0.5 and share[0, 0] < 0.1
