"""Quality rules on words and on how well public vocabularies fit a text.

A tokenizer trained on ordinary text spends few tokens on ordinary text. Junk
shows in short tokens, in characters that fall back to bytes, and in tokens
that are all alike or all different. What is ordinary differs by language and
by length, so each language, or script where no language is given, has its own
bands for each length of text, taken from the spread over all such documents.
Two vocabularies are asked, as one trained mostly on English tells little about
other languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.tables import stored
from fitloom.llm.tokens import vocabulary_path, word_ids
from fitloom.llm.words import SPACED_WORD, Texts, Words, blocks, texts_of, words_of
from fitloom.sources.tables import read_table

#: First bytes of the UTF-8 characters of each script, ends included.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)],
    "greek": [(0xCD, 0xCF)],
    "cyrillic": [(0xD0, 0xD4)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDB)],
    "south asian": [(0xE0, 0xE1)],
    "east asian": [(0xE3, 0xED)],
}
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
LETTER_STARTS = np.ones(256, bool)
LETTER_STARTS[0x80:0xC0] = False  # the second and later bytes of a character

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FIT = ["chars_per_token", "byte_share", "token_entropy"]
VOCABULARIES = ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"]


def fit_names(vocabularies: int) -> list[str]:
    """Columns of the measures: those of the second vocabulary end in _2."""
    return [name + (f"_{i + 1}" if i else "") for i in range(vocabularies) for name in FIT]


def script_of(texts: Texts) -> list[str | None]:
    """The script with most characters in each text; null without letters."""
    totals = []
    for spans in SCRIPTS.values():
        own = np.zeros(256, bool)
        for first, last in spans:
            own[first : last + 1] = True
        totals.append(texts.per_text(own[texts.data]))
    names = [*SCRIPTS]
    return [names[i] if n else None for i, n in zip(np.argmax(totals, axis=0), np.max(totals, axis=0))]


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """Per text: words inside runs of `size` words that it has twice or more."""
    at, key = words.runs(size)
    owner = words.text_of
    _, which, count = np.unique(key ^ (owner[at].astype(np.uint64) << np.uint64(40)), return_inverse=True, return_counts=True)
    inside = np.zeros(len(owner) + size, bool)
    for i in range(size):
        inside[at[count[which] > 1] + i] = True
    return np.bincount(owner[inside[: len(owner)]], minlength=len(words.texts))


def repeated_lines(texts: Texts) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line."""
    start, end = texts.spans(texts.data != 0x0A)
    letters = np.concatenate(([0], np.cumsum(SPACED_WORD[texts.data])))
    filled = letters[end] > letters[start]
    start, end = start[filled], end[filled]
    owner = np.searchsorted(texts.bounds, start, "right") - 1
    key = texts.span_keys(start, end) ^ (owner.astype(np.uint64) << np.uint64(40))
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False
    return np.bincount(owner[again], minlength=len(texts))


def vocabulary_fit(words: Words, vocabulary: str) -> np.ndarray:
    """Per text: characters in words per token, share of tokens that are bytes,
    and entropy of the tokens as a share of what as many tokens can have. NaN
    without words."""
    known = word_ids(vocabulary)
    ids, count = known.of(words)
    ends = np.concatenate(([0], np.cumsum(count)))[words.first]
    chars = words.texts.per_text(LETTER_STARTS[words.texts.data] & SPACED_WORD[words.texts.data])
    fit = np.full((3, len(words.texts)), np.nan)
    for text in np.flatnonzero(np.diff(ends)).tolist():
        own = ids[ends[text] : ends[text + 1]]
        seen = np.bincount(own)
        seen = seen[seen > 0]
        entropy = np.log(len(own)) - (seen * np.log(seen)).sum() / len(own)
        fit[:, text] = chars[text] / len(own), known.vocabulary.is_byte[own].mean(), entropy / max(np.log(len(own)), 1e-9)
    return fit


def measures(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """All counts of every document, and its measures under the vocabulary files
    given. `lang` is the document's language or else its script."""
    names = fit_names(len(vocabularies))
    schema = ", ".join(["doc_id long", "lang string", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in names)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = texts_of(block.column("text"))
            words = words_of(texts)
            chars = texts.per_text(LETTER_STARTS[texts.data] & SPACED_WORD[texts.data])
            counts = [words.counts, chars, texts.per_text(SYMBOLS[texts.data]), repeated_lines(texts), repeated_words(words)]
            lang = [given or script for given, script in zip(block.column("lang").to_pylist(), script_of(texts))]
            columns = [block.column("doc_id"), pa.array(lang, pa.string())]
            columns += [pa.array(c, pa.int64()) for c in counts]
            columns += [pa.array(f, pa.float64(), from_pandas=True) for v in vocabularies for f in vocabulary_fit(words, v)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", *COUNTS, *names])

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lang.cast("string").alias("lang")).mapInArrow(
        measure, schema
    )


def base_failed() -> Column:
    """Too short, or half of it repeated phrases."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def bands(measured: DataFrame, names: list[str], least: int) -> DataFrame:
    """Per language and length class: `band`, the quartiles of each measure over
    all such documents that pass the base rules, `room` being the distance
    between the outer two (a hundredth of the median at least). A class of fewer
    than `least` documents has the band of its whole language, with the median
    word count there; a language of fewer has none."""
    quartiles = []
    for name in names:
        low, middle, high = (F.percentile_approx(name, q, 10_000) for q in (0.25, 0.5, 0.75))
        room = F.greatest(high - low, middle / 100, F.lit(0.01))
        quartiles += [low.alias(f"{name}_low"), high.alias(f"{name}_high"), room.alias(f"{name}_room")]
    usual = F.percentile_approx("n_words", 0.5, 10_000)
    passed = measured.where(~base_failed())
    own = F.struct(F.lit(0).cast("long").alias("usual_words"), *quartiles).alias("own")
    whole = F.struct(usual.alias("usual_words"), *quartiles).alias("whole")
    classes = passed.groupBy("lang", "length").agg(F.count("*").alias("n"), own)
    languages = passed.groupBy(F.col("lang").alias("language")).agg(F.count("*").alias("n_whole"), whole)
    band = F.when(F.col("n") >= least, F.col("own")).when(F.col("n_whole") >= least, F.col("whole"))
    return classes.join(languages, F.col("lang").eqNullSafe(F.col("language"))).select(
        "language", F.col("length").alias("class"), band.alias("limits")
    )


def quality_verdicts(
    docs: DataFrame, vocabularies: Sequence[str] | None = None, width: float = 2.0, least: int = 30
) -> DataFrame:
    """Judge every document: its counts, `base_failed`, the vocabulary measures
    and `kept`, false if a base rule fails or a measure leaves its band. A band
    reaches `width` times its room beyond the outer quartiles. Where it spans
    all lengths it reaches further for short texts, whose measures scatter more.
    Null text has no words and fails; documents of a language without a band are
    judged by the base rules."""
    vocabularies = vocabularies or [vocabulary_path(None, name) for name in VOCABULARIES]
    names = fit_names(len(vocabularies))
    measured = stored(measures(docs, vocabularies), "quality-measures")
    measured = measured.withColumn("length", F.char_length(F.bin("n_words")))  # one class per power of two
    scatter = width * F.greatest(F.lit(1.0), F.sqrt(F.col("limits.usual_words") / F.greatest("n_words", F.lit(1))))
    inside = F.lit(True)
    for name in names:
        room = scatter * F.col(f"limits.{name}_room")
        inside &= F.col(name).between(F.col(f"limits.{name}_low") - room, F.col(f"limits.{name}_high") + room)
    same = F.col("lang").eqNullSafe(F.col("language")) & (F.col("length") == F.col("class"))
    return measured.join(bands(measured, names, least), same, "left").select(
        "doc_id", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & F.coalesce(inside, F.lit(True))).alias("kept"),
        F.col("lang").alias("band"), *names,
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality verdicts on the whole corpus."""
    return quality_verdicts(read_table(spark, tables, "documents"))
