"""Token ids of whole texts under a public vocabulary.

These vocabularies never merge across the end of a word, so a text's ids are
its words' ids in a row. Each worker process keeps the ids of words it has met,
in a few sorted arrays of bounded size; only new words go through the tokenizer
library.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import chain

import numpy as np

from fitloom.llm.words import SPACE, SPACED_WORD, Texts, Words, words_of

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = ~_LETTER
_MARK[0x80:] = False


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for length[0] numbers, then the next range."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and how many each list has."""
    count = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.uint32, int(count.sum())), count


class JsonVocabulary:
    """A vocabulary file of the ``tokenizers`` library that folds case and
    keeps letters apart from other characters."""

    def words(self, texts: Texts) -> Words:
        """Words, also cut between an ASCII letter and a digit or mark: no
        token of this kind of vocabulary spans those, but its control strings
        do, so texts that hold their opening are cut at white space only."""
        if b"<|" in texts.data.tobytes():
            return words_of(texts)
        return words_of(texts, SPACED_WORD, True, cut=(_LETTER, _MARK))

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in a row, and how many each word has."""
        found = [[]] * len(words)
        other = []
        for i, word in enumerate(words):
            if word.isascii() and word.isalpha():  # one run of letters: straight to the merges
                found[i] = [t.id for t in self.tokenizer.model.tokenize(word.lower())]
            else:
                other.append(i)
        for i, e in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)):
            found[i] = e.ids
        return flat(found)


#: How byte-level vocabularies write bytes: visible characters of Latin-1 as
#: they are, the others as characters from U+0100 up.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(0x100) if b not in _VISIBLE)}


class ByteVocabulary:
    """A byte-level vocabulary file of the ``tokenizers`` library: white space
    has tokens too."""

    #: Bytes that end a character other than white space, ASCII ones and those
    #: after the first byte of a two-byte letter.
    SOLID = np.zeros(256, bool)
    SOLID[0x21:0x7F] = True
    PAIR = np.zeros(256, bool)
    PAIR[0xC3:0xE0] = True

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def words(self, texts: Texts) -> Words:
        """Words with the white space before them. Nothing is left out: what
        ends a text, or isn't surely the end of a word, stays with its word."""
        data = texts.data
        solid = self.SOLID[data]
        solid[1:] |= self.PAIR[data[:-1]]
        begins = np.zeros(len(data), bool)
        begins[1:] = solid[:-1] & SPACE[data[1:]]
        begins[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))[: len(start)]
        return Words(texts, start, end, texts.span_keys(start, end), np.searchsorted(start, texts.bounds))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A space, Latin letters and marks after them go straight to the merges."""
        found, other, merge = [[]] * len(words), [], self.tokenizer.model.tokenize
        marks_ids: dict[str, list[int]] = {"": []}
        for i, word in enumerate(words):
            letters = word.rstrip(".,;:!?")
            if word[0] == " " and letters[1:].isalpha() and max(letters) < "\u0250":
                marks = word[len(letters) :]
                if marks not in marks_ids:
                    marks_ids[marks] = [t.id for t in merge(marks)]
                spelled = letters[1:] if letters.isascii() else letters[1:].encode().decode("latin-1").translate(BYTE_LETTERS)
                found[i] = [t.id for t in merge("\u0120" + spelled)] + marks_ids[marks]
            else:
                other.append(i)
        for i, e in zip(other, self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)):
            found[i] = e.ids
        return flat(found)


def json_vocabulary(path: str) -> JsonVocabulary | ByteVocabulary:
    """The kind that fits a ``tokenizers`` file: one that normalises texts drops
    their white space, one that doesn't keeps every byte."""
    vocabulary = JsonVocabulary(path)
    return vocabulary if vocabulary.tokenizer.normalizer else ByteVocabulary(vocabulary.tokenizer)


class PieceVocabulary:
    """A ``sentencepiece`` model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.size = self.model.vocab_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.size)])

    def words(self, texts: Texts) -> Words:
        return words_of(texts)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat(self.model.encode(words, num_threads=1))


class RankVocabulary:
    """A ``tiktoken`` file of byte pairs and their ranks. Words are encoded with
    the space before them, as they stand in a text."""

    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.is_byte = np.zeros(max(ranks.values()) + 1, bool)
        self.is_byte[[rank for token, rank in ranks.items() if len(token) == 1 and token[0] >= 0x80]] = True

    def words(self, texts: Texts) -> Words:
        return words_of(texts)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return flat([self.encoding.encode_ordinary(" " + word) for word in words])


class WordIds:
    """Ids of the words met so far, in about `room` bytes."""

    def __init__(self, vocabulary, room: int = 32 << 20):
        self.vocabulary, self.room = vocabulary, room
        self._forget()

    def _forget(self) -> None:
        self.keys, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many ids each word has."""
        keys, first, which = np.unique(words.key, return_index=True, return_inverse=True)
        if sum(a.nbytes for a in (self.keys, self.count, self.start, self.ids)) > self.room:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[at] == keys
        known &= at < len(self.keys)
        if not known.all():
            new = np.flatnonzero(~known)
            data, start, end = words.texts.data.tobytes(), words.start[first[new]].tolist(), words.end[first[new]].tolist()
            ids, count = self.vocabulary.encode([data[a:b].decode("utf-8", "replace") for a, b in zip(start, end)])
            self.start = np.insert(self.start, at[new], len(self.ids) + np.cumsum(count) - count)
            self.count = np.insert(self.count, at[new], count)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.ids = np.concatenate((self.ids, ids))
            at = np.searchsorted(self.keys, keys)
        at = at[which]
        count = self.count[at]
        return self.ids[ranges(self.start[at], count)], count


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The process's word ids under the vocabulary file at `path`. Two files are
    kept at a time, as no operator reads more at once."""
    kinds = {".model": PieceVocabulary, ".tiktoken": RankVocabulary}
    return WordIds(kinds.get(os.path.splitext(path)[1], json_vocabulary)(path))


def release_vocabularies() -> None:
    """Give back the room of vocabularies that an earlier stage left in this
    process. Spark reuses workers, so tasks that need room and no vocabulary
    call this first."""
    word_ids.cache_clear()


def vocabulary_path(path: str | None, name: str) -> str:
    """`path`, or the file `name` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
