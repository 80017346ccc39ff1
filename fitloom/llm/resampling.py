"""Importance resampling: draw from raw text so that it resembles good text.

Two generative models over hashed words and word pairs, one of the documents
labelled as good and one of all documents, give every document a log weight:
that of the whole text and that of its worst stretch of words, as a few bad lines
spoil a long text.
Adding Gumbel noise and taking the highest sums draws without replacement, in
proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.grams import collected, gram_counts
from fitloom.llm.tables import stored, texts
from fitloom.llm.words import ALNUM_WORD, Texts, blocks, texts_of, words_of
from fitloom.sources.tables import read_table

GRAMS = 1 << 18
#: Occurrences that each gram is given as expected: rare ones then tell little.
PRIOR = 1.0
#: Words in a row that are judged together.
STRETCH = 20


def word_grams(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, word pairs and marks between words, with their texts."""
    found, owner = [], []
    for size, words in ((1, words_of(block, ALNUM_WORD, lower=True)), (2, words_of(block, ALNUM_WORD, lower=True)), (1, words_of(block, MARKS))):
        at, key = words.runs(size)
        found.append((key >> np.uint64(46)).astype(np.int64))
        owner.append(words.text_of[at])
    return np.concatenate(found), np.concatenate(owner)


MARKS = ~ALNUM_WORD
MARKS[[0x20, *range(0x09, 0x0E)]] = False


def worst_stretches(block: Texts, ratio: np.ndarray) -> np.ndarray:
    """Per text, the least mean log ratio of STRETCH words in a row, or of all its
    words if it has fewer; 0 without words."""
    words = words_of(block, ALNUM_WORD, lower=True)
    total = np.concatenate(([0.0], np.cumsum(ratio[(words.runs(1)[1] >> np.uint64(46)).astype(np.int64)])))
    worst = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(words.counts, 1)
    at, _ = words.runs(STRETCH)
    if len(at):
        texts_, first = np.unique(words.text_of[at], return_index=True)
        worst[texts_] = np.minimum.reduceat((total[at + STRETCH] - total[at]) / STRETCH, first)
    return worst


def log_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Every document's log ratio of the model of `target` (column text) to that
    of all documents: the mean over its grams plus the mean over its worst
    stretch of words. Texts without grams have 0."""
    labelled = texts(docs).select("text", F.lit("raw").alias("label")).union(target.select("text", F.lit("target")))
    labels, counts = collected(gram_counts(labelled, word_grams, GRAMS), GRAMS)
    ratio = np.zeros(GRAMS)
    if len(labels) == 2:
        raw, good = counts
        expected = raw * good.sum() / raw.sum()
        ratio = np.log((good + PRIOR) / (expected + PRIOR))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts_ = texts_of(block.column("text"))
            found, owner = word_grams(texts_)
            total, count = np.bincount(owner, ratio[found], block.num_rows), np.bincount(owner, minlength=block.num_rows)
            weight = total / np.maximum(count, 1) + worst_stretches(texts_, ratio)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(weight), pa.array(count, pa.int64())], names=["doc_id", "log_weight", "n_grams"]
            )

    return texts(docs).mapInArrow(weigh, "doc_id long, log_weight double, n_grams long")


def resample(docs: DataFrame, target: DataFrame, share: float = 0.85, strength: float = 30.0, seed: int = 11) -> DataFrame:
    """Draw `share` of the documents (to a hundred-thousandth), without
    replacement, in proportion to exp(strength * log_weight).

    One row per document: doc_id, log_weight, n_grams, key (log weight plus
    Gumbel noise, a hash of the document) and kept. Documents without words
    have weight 1; without a target sample all have."""
    bits = F.xxhash64("doc_id", "n_grams", "log_weight", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))
    noise = -F.log(-F.log((bits + 0.5) / float(1 << 52)))
    drawn = stored(log_weights(docs, target).withColumn("key", strength * F.col("log_weight") + noise), "resampling-keys")
    least = drawn.agg(F.percentile_approx("key", 1 - share, 100_000).alias("least"))
    kept = (F.col("key") > F.col("least")) | F.lit(share >= 1)
    return drawn.join(F.broadcast(least)).withColumn("kept", kept).drop("least")


def document_resampling(spark: SparkSession, tables: str, sample: int = 20_000) -> DataFrame:
    """Draw training documents that resemble those labelled good and harmless.
    The model of good text learns from `sample` of them at most, drawn by a
    hash of their ids; that bounds what is broadcast to pick out their texts.
    The model of raw text covers all documents. As large a share is kept as is
    good and harmless among all labelled documents; without any labels, all."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    wanted = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(wanted.cast("double"))).first()[0]
    good = labels.where(wanted).select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return resample(docs, docs.join(F.broadcast(good), "doc_id").select("text"), 1.0 if share is None else share)
