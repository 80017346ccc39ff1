"""Counts against plain Python; bands on a corpus with junk in it."""

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fitloom.llm.quality import quality_verdicts


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line))
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(inside), failed


def test_counts(docs, rows):
    found = sorted((repr(r.doc_id), *r[1:7]) for r in quality_verdicts(docs).collect())
    assert found == sorted((repr(i), *counts(t)) for i, t in rows)


def test_junk_leaves_its_band(spark):
    rng = random.Random(2)
    common = "the of and to in is that it was for on are with as his they be at one have this from or had by but what some we".split()
    prose = lambda: " ".join(rng.choice(common) for _ in range(200))
    # Ciphered text stands for junk; made up for the test.
    junk = lambda: " ".join("".join(rng.choice("qxzjkvw#%") for _ in range(7)) for _ in range(200))
    rows = [(i, junk() if i % 20 == 0 else prose()) for i in range(200)]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if not r.base_failed and not r.kept} == {i for i in range(200) if i % 20 == 0}


def test_labelled_junk_is_found_in_every_language(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(tables, f"{name}.parquet")) for name in ("documents", "labels"))
    found = quality_verdicts(docs).where("not base_failed").join(labels.select("doc_id", "quality").distinct(), "doc_id")
    kept = {(r.band, r.quality): r.share for r in found.groupBy("band", "quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert {lang for lang, _ in kept} == {"de", "en", "es", "fr"}
    assert all(share > 0.97 if good else share < 0.5 for (_, good), share in kept.items()), kept


def test_empty_table(empty):
    assert quality_verdicts(empty).collect() == []
