"""Whole documents in short sequences: ids against the tokenizer's own, and the
number of sequences against packing piece by piece."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fitloom.llm.best_fit import pack_whole_documents, plan_sequences
from fitloom.llm.packing import END_OF_DOCUMENT
from fitloom.llm.tokens import word_ids
from fitloom.llm.words import texts_of


@pytest.mark.parametrize("length", [50, 1024])
def test_ids_are_the_tokenizers_own(docs, rows, tokenizers_dir, length):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    want = sorted((repr(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [END_OF_DOCUMENT]) for i, t in rows)
    whole, lengths, sequences = defaultdict(list), defaultdict(list), defaultdict(list)
    for p in sorted(pack_whole_documents(docs, length, with_ids=True).collect(), key=lambda p: p.start):
        assert p.start == len(whole[p.doc_id]) and p.piece == len(lengths[p.doc_id])
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        whole[p.doc_id] += p.ids
        lengths[p.doc_id].append(p.length)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert sorted((repr(i), ids) for i, ids in whole.items()) == want
    assert all(own[0] <= length and set(own[1:]) <= {length} for own in lengths.values())
    for own in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= length


def test_words_are_encoded_as_in_their_texts(tokenizers_dir):
    """Letters, marks, white space and control strings in every combination."""
    path, rng = os.path.join(tokenizers_dir, "byte_bpe_50k.json"), random.Random(2)
    parts = [" ", " ", " ", "\n", "\t", "\u00a0", "\u2003", "\u0085", "\x1c", "été", "Łódź", "word", "ªº", "I'll", "漢字", "🚀", "12", ".", "?!", ",", "'s", "<|endoftext|>", "ʰ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(4000)]
    known = word_ids(path)
    words = known.vocabulary.words(texts_of(pa.array(texts)))
    ids, count = known.of(words)
    ends = np.concatenate(([0], np.cumsum(count)))[words.first]
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [e.ids for e in want]


def laid_out(counts, capacity):
    """Every sequence's pieces (offset, length), as the runs have them."""
    runs, sequences, placed = plan_sequences(counts, capacity), defaultdict(list), Counter()
    for (length, first, each, at, offset), following in zip(runs, runs[1:] + [(0, 0, 0, 0, 0)]):
        end = following[1] if following[0] == length else counts[length]
        assert first == placed[length]
        for i in range(end - first):
            sequences[at + i // each].append((offset + i % each * length, length))
        placed[length] = end
    assert placed == Counter(counts)
    return sequences


def best_fit_decreasing(counts, capacity):
    free = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        room = min((f for f in free if f >= length), default=None)
        if room is None:
            free.append(capacity - length)
        else:
            free[free.index(room)] -= length
    return len(free)


def test_plan_needs_no_more_sequences_than_piece_by_piece():
    rng = random.Random(8)
    for _ in range(60):
        capacity = rng.choice([10, 64, 300])
        counts = {n: rng.choice([1, 2, 3, 50]) for n in rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 40)))}
        sequences = laid_out(counts, capacity)
        for own in sequences.values():
            ends = np.cumsum([0] + [n for _, n in sorted(own)])
            assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= capacity
        assert len(sequences) <= best_fit_decreasing(counts, capacity)


def test_large_pieces_are_matched():
    assert len(laid_out({6: 4, 5: 5, 4: 4}, 10)) == 4 + 3
    assert plan_sequences({}, 10) == []


def test_empty_table(empty):
    assert pack_whole_documents(empty).collect() == []
