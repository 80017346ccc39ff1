"""Removal of repeats against a look at every window."""

import re

import pytest

from fitloom.llm.substrings import SuffixAutomaton, remove_repeats, with_weights


def kept_words(rows, size):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows if i is not None}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at : at + size]), i)
    kept = {}
    for i, own in words.items():
        starts = [at for at in range(len(own) - size + 1) if first[tuple(own[at : at + size])] < i]
        gone = {at + k for at in starts for k in range(size)}
        kept[i] = [w for at, w in enumerate(own) if at not in gone]
    return words, kept


@pytest.mark.parametrize("size", [3, 13])
def test_equals_every_window(docs, rows, size):
    words, kept = kept_words(rows, size)
    found = {r.doc_id: r for r in remove_repeats(docs, size).collect()}
    assert len(found) == len(rows)
    for i, own in words.items():
        row = found[i]
        assert re.findall(r"[^\x20\x09-\x0D]+", row.text) == kept[i]
        assert (row.n_words, row.n_removed) == (len(own), len(own) - len(kept[i]))
    assert found[None].n_removed == 0


def test_number_of_buckets_changes_nothing(docs, monkeypatch):
    found = []
    for bits in (3, 18):
        monkeypatch.setattr("fitloom.llm.substrings.bits_for", lambda tasks, keys: bits)
        found.append(sorted(map(tuple, remove_repeats(docs).collect()), key=repr))
    assert found[0] == found[1]


def test_size_of_shards_changes_nothing(docs, monkeypatch):
    found = []
    for size in (500, 1 << 30):
        monkeypatch.setattr("fitloom.llm.substrings.SHARD_BYTES", size)
        found.append(sorted(map(tuple, remove_repeats(docs).collect()), key=repr))
    assert found[0] == found[1]


def test_weight_counts_a_document_and_its_sources(spark):
    docs = spark.createDataFrame([(1, "a" * 9), (2, "b" * 99), (3, "c" * 999), (4, None)], "doc_id long, text string")
    pairs = spark.createDataFrame([(3, 1), (3, 2), (4, 2)], "late long, early long")
    assert sorted(map(tuple, with_weights(docs, pairs).collect())) == [(3, 1, 1110), (4, 2, 101)]


def test_untouched_text_keeps_its_spacing(spark):
    text = " a  b\n\nc\t"
    assert remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text == text


def test_empty_table(empty):
    assert remove_repeats(empty).collect() == []


def test_automaton_names_the_first_document():
    automaton = SuffixAutomaton()
    automaton.add([1, 2, 3, 1, 2], 5)
    automaton.add([2, 3, 4, 4, 4], 8)
    assert automaton.matches([1, 2, 3, 4, 4], 2, 6) == [1, 2]
    assert automaton.matches([1, 2, 3, 4, 4], 2, 9) == [1, 2, 3, 4]
    assert automaton.matches([1, 2, 3, 4, 4], 3, 9) == [2, 3, 4]
    assert automaton.matches([1, 2], 2, 5) == []
