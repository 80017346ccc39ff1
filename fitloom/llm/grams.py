"""Hashed byte n-grams of words: counts over a corpus, and models from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.words import Texts, blocks, texts_of


def gram_counts(labelled: DataFrame, grams: Callable[[Texts], tuple[np.ndarray, np.ndarray]], size: int) -> DataFrame:
    """How often each gram occurs under each label: rows (label, gram, count).

    `labelled` has columns text and label; `grams` gives the grams (below
    `size`) of a block of texts and the text of each. A task sums up what it
    has read before it sends anything."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in blocks(batches, "text"):
            found, owner = grams(texts_of(block.column("text")))
            labels, which = np.unique(np.array(block.column("label").to_pylist(), object), return_inverse=True)
            for i, label in enumerate(labels):
                own = np.bincount(found[which[owner] == i], minlength=size)
                totals[label] = totals.get(label, 0) + own
        for label, total in totals.items():
            seen = np.flatnonzero(total)
            columns = [pa.array([label] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "gram", "count"])

    counted = labelled.where("label is not null").select("text", "label").mapInArrow(count, "label string, gram int, count long")
    return counted.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def collected(counts: DataFrame, size: int) -> tuple[list[str], np.ndarray]:
    """The labels, and a row of `size` counts for each. Its size depends on the
    labels alone, not on the corpus."""
    rows = counts.toPandas()
    labels = sorted(rows["label"].unique())
    table = np.zeros((len(labels), size))
    table[np.searchsorted(labels, rows["label"]) if labels else [], rows["gram"]] = rows["count"]
    return labels, table
