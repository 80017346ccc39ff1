"""Language of every stretch of a text.

Each word is scored by every language that uses its script, from hashed byte
n-grams counted over labelled texts. The best path through a text, where every
change of language costs a penalty, labels its words; a word of its own can't
pay for two changes, a sentence can.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.grams import collected, gram_counts
from fitloom.llm.quality import SCRIPTS
from fitloom.llm.tables import texts
from fitloom.llm.words import Texts, blocks, texts_of
from fitloom.sources.tables import read_table

GRAMS = 1 << 16
SWITCH = 12.0
UNKNOWN = "und"

#: Letters in lower case; everything that is no part of a word becomes a space.
_FOLDED = np.full(256, 0x20, np.uint32)
_FOLDED[0x61:0x7B] = _FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLDED[0x80:] = np.arange(0x80, 0x100)
#: Script of a character by its first byte; 0: none that is listed.
_SCRIPT = np.zeros(256, np.uint8)
for _number, _spans in enumerate(SCRIPTS.values(), 1):
    for _first, _last in _spans:
        _SCRIPT[_first : _last + 1] = _number


def _grams(block: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed gram of four bytes that ends at each byte, and where every
    word begins and ends."""
    folded = _FOLDED[block.data]
    start, end = block.spans(folded != 0x20)
    padded = np.concatenate((np.full(3, 0x20, np.uint32), folded))
    mixed = np.zeros(len(folded), np.uint32)
    for i in range(4):
        mixed = mixed * np.uint32(0x01000193) ^ padded[i : i + len(folded)]
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(16), start, end


def letter_grams(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Grams of the words, then the script of each letter, and their texts."""
    grams, start, end = _grams(block)
    script = _SCRIPT[block.data]
    inside = np.flatnonzero(_FOLDED[block.data] != 0x20)
    letters = np.flatnonzero(script)
    at = np.concatenate((inside, letters))
    values = np.concatenate((grams[inside].astype(np.int64), GRAMS + script[letters].astype(np.int64)))
    return values, np.searchsorted(block.bounds, at, "right") - 1


class LanguageModel:
    """Log-probabilities of grams per language, and the scripts each uses."""

    def __init__(self, labelled: DataFrame):
        """Learn from columns text and label. Every labelled text counts."""
        size = GRAMS + len(SCRIPTS) + 1
        self.languages, counts = collected(gram_counts(labelled, letter_grams, size), size)
        grams, scripts = counts[:, :GRAMS] + 0.5, counts[:, GRAMS:]
        self.log = np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32)
        self.uses = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        self.uses[:, 0] = True
        self.uses[:, ~self.uses.any(axis=0)] = True  # a script that nobody uses rules out nobody

    def word_scores(self, block: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per word: its score under every language, its begin and its end."""
        grams, start, end = _grams(block)
        scores = np.zeros((len(start), len(self.languages)))
        for i, log in enumerate(self.log):
            total = np.concatenate(([0.0], np.cumsum(log[grams], dtype=np.float64)))
            scores[:, i] = total[end] - total[start]
        script = np.zeros(len(start), np.uint8)
        if len(start):
            script = np.maximum.reduceat(np.append(_SCRIPT[block.data], 0), np.stack((start, end), axis=1).ravel())[::2]
        return np.where(self.uses[:, script].T, scores, scores - 100), start, end


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """The language of every word on the best path (Viterbi)."""
    best = int(scores.sum(axis=0).argmax())
    others = np.delete(scores, best, axis=1)
    if not others.shape[1]:
        return np.zeros(len(scores), np.int64)
    gain = np.concatenate(([0.0], np.cumsum(others.max(axis=1) - scores[:, best])))
    if (gain - np.minimum.accumulate(gain)).max() <= switch:
        return np.full(len(scores), best)  # no stretch gains what leaving the best language costs
    came = np.zeros(scores.shape, np.int64)
    value = scores[0]
    for i in range(1, len(scores)):
        top = int(value.argmax())
        stays = value >= value[top] - switch
        came[i] = np.where(stays, np.arange(len(value)), top)
        value = np.maximum(value, value[top] - switch) + scores[i]
    path = np.zeros(len(scores), np.int64)
    path[-1] = value.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = came[i, path[i]]
    return path


def identify_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH) -> DataFrame:
    """Label every document: doc_id, lang_pred (the language with most bytes of
    words), score (its share of them) and spans, one for each stretch of one
    language, in bytes of the UTF-8 text. A text that is null or has no letter
    is `und` with score 0 and no spans."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            own = texts_of(block.column("text"))
            scores, start, end = model.word_scores(own)
            first = np.searchsorted(start, own.bounds)
            names, shares, spans = [], [], []
            for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                letters = a < b and model.languages and (
                    _SCRIPT[own.data[own.bounds[row] : own.bounds[row + 1]]].any() or any(map(str.isalpha, block.column("text")[row].as_py()))
                )
                if not letters:
                    names.append(UNKNOWN), shares.append(0.0), spans.append([])
                    continue
                path = best_path(scores[a:b], switch)
                weight = np.bincount(path, end[a:b] - start[a:b], len(model.languages))
                cut = np.concatenate(([0], np.flatnonzero(np.diff(path)) + 1, [b - a]))
                spans.append([
                    {"lang": model.languages[path[i]], "start": int(start[a + i] - own.bounds[row]), "end": int(end[a + j - 1] - own.bounds[row])}
                    for i, j in zip(cut[:-1], cut[1:])
                ])
                names.append(model.languages[weight.argmax()]), shares.append(float(weight.max() / weight.sum()))
            kind = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            columns = [block.column("doc_id"), pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "spans"])

    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: int, end: int>>"
    return texts(docs).mapInArrow(label, schema)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the labelled three quarters of
    the corpus; the rest, drawn by a checksum of the id, is held out."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = LanguageModel(docs.where(~held_out).select("text", F.col("lang").alias("label")))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
