"""Tokens and packing: exact round trips through the tokenizer's own ids."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fitloom.llm.packing import END_OF_DOCUMENT, first_fit_decreasing, pack_documents, packed_sequences


@pytest.mark.parametrize("length", [64, 4096])
def test_every_id_lies_in_one_piece(docs, rows, tokenizers_dir, length):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    want = sorted((repr(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [END_OF_DOCUMENT]) for i, t in rows)
    pieces = pack_documents(docs, length, with_ids=True).collect()
    whole, bins = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        own = whole.setdefault(p.doc_id, [])
        assert p.start == len(own) and p.length == len(p.ids) <= length
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        own += p.ids
        bins.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sorted((repr(i), ids) for i, ids in whole.items()) == want
    for own in bins.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= length


def test_first_fit_decreasing_is_first_fit():
    rng = random.Random(4)
    sizes = np.array([rng.randint(1, 100) for _ in range(500)])
    free, want = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = next((b for b, room in enumerate(free) if room >= sizes[i]), len(free))
        free += [100] * (at == len(free))
        want[i] = (at, 100 - free[at])
        free[at] -= sizes[i]
    bins, offsets = first_fit_decreasing(sizes, 100)
    assert [(b, o) for b, o in zip(bins.tolist(), offsets.tolist())] == [want[i] for i in range(len(sizes))]


def test_sequences_are_padded(docs):
    pieces = pack_documents(docs, 128, with_ids=True)
    assert {len(r.ids) for r in packed_sequences(pieces, 128).collect()} == {128}


def test_empty_table(empty):
    assert pack_documents(empty).collect() == []
