"""Whole texts to token ids, remembering the ids of spans of text met before.

The memory is a few NumPy arrays sorted by hash, so a hundred thousand spans take
megabytes, and a batch of texts is looked up at once.  It is bounded by bytes: when
it is full, spans that were met only once make room.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np

from tidewater.llm.words import BYTE_VALUES, Texts, WordRule, span_hashes, texts_of_strings, word_spans

#: What one worker remembers at most; two tokenizers used together share it by halves.
REMEMBERED_BYTES = 64 << 20
#: Pieces of new words kept beside it, in a dictionary of about 150 bytes each.
REMEMBERED_PIECES = 100_000
#: Spaces and line feeds end a word; other white space is left to the tokenizer.
WORDS = WordRule.of(b" \n", fold_case=False)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every range, one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class SpanMemory:
    """The ids of spans of UTF-8 text, each encoded when it is first met.

    Two different spans share a hash with a chance of about 2^-64.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], dtype: np.dtype, limit: int = REMEMBERED_BYTES):
        self._encode, self._limit = encode, limit
        self._hashes, self._at = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._counts, self._met = np.empty(0, np.int32), np.empty(0, bool)
        self._ids = np.empty(0, dtype)

    def ids(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans in order, and how many each span has."""
        self._make_room()
        hashes = span_hashes(data, begins, ends, BYTE_VALUES)
        places = self._find(hashes)
        new = places < 0
        self._met[places[~new]] = True
        if new.any():
            fresh, first = np.unique(hashes[new], return_index=True)
            at = np.flatnonzero(new)[first]
            raw = data.tobytes()
            found = self._encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(begins[at].tolist(), ends[at].tolist())])
            counts = np.fromiter(map(len, found), np.int32, len(found))
            starts = len(self._ids) + np.cumsum(counts, dtype=np.int64) - counts
            self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), self._ids.dtype, int(counts.sum()))])
            into = np.searchsorted(self._hashes, fresh)
            self._hashes, self._at = np.insert(self._hashes, into, fresh), np.insert(self._at, into, starts)
            self._counts, self._met = np.insert(self._counts, into, counts), np.insert(self._met, into, False)
            places = self._find(hashes)
        counts = self._counts[places]
        return self._ids[ranges(self._at[places], counts)], counts

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The places of known hashes, -1 for others."""
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[at] == hashes, at, -1)

    def _make_room(self) -> None:
        """Forgets spans met once when the memory is full, and then all others if that isn't enough."""
        size = lambda: self._ids.nbytes + 21 * len(self._hashes)
        if size() <= self._limit:
            return
        kept = np.flatnonzero(self._met)
        counts = self._counts[kept]
        if self._ids.itemsize * int(counts.sum()) + 21 * len(kept) > self._limit // 2:
            kept, counts = kept[:0], counts[:0]
        self._ids = self._ids[ranges(self._at[kept], counts)]
        self._hashes, self._counts = self._hashes[kept], counts
        self._at, self._met = np.cumsum(counts, dtype=np.int64) - counts, np.zeros(len(kept), bool)


class TextEncoder:
    """Ids of whole texts as the tokenizer file gives them, without added special tokens.

    A tokenizer that drops white space encodes each word on its own, so a text's
    ids are its words' ids joined and every distinct word is encoded once.  Any
    other tokenizer gets whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("H" if size <= 1 << 16 else "I")
        self._by_word = self._one(" a\n\n b ") == self._one("a") + self._one("b")
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = SpanMemory(self._learn, self.dtype)
        self._pieces: dict[str, list[int]] = {}

    def _one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: list[str]) -> list[list[int]]:
        """The ids of new words: split all at once, then run the model once per distinct piece."""
        joined, split = " ".join(words), self._tokenizer.pre_tokenizer
        plain = joined.split() == words and not any(s in joined for s in self._special)
        if self._tokenizer.normalizer is not None:
            joined = self._tokenizer.normalizer.normalize_str(joined)
        if not plain or split is None or joined.count(" ") != len(words) - 1:
            return [self._one(word) for word in words]
        if len(self._pieces) > REMEMBERED_PIECES:
            self._pieces = {}
        ends = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le"), "<u4") == ord(" ")).tolist() + [len(joined)]
        tokenize, known, at = self._tokenizer.model.tokenize, self._pieces, 0
        found: list[list[int]] = [[] for _ in words]
        for piece, (begin, _) in split.pre_tokenize_str(joined):
            while begin > ends[at]:
                at += 1
            ids = known.get(piece)
            if ids is None:
                ids = known[piece] = [t.id for t in tokenize(piece)]
            found[at] += ids
        return found

    def encode_all(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order; those of text ``i`` are ``ids[first[i]:first[i + 1]]``."""
        if not self._by_word:
            raw = texts.data.tobytes()
            found = [self._one(raw[a:b].decode("utf-8", "replace")) for a, b in zip(texts.bounds.tolist(), texts.bounds[1:].tolist())]
            first = np.concatenate([[0], np.cumsum([len(ids) for ids in found], dtype=np.int64)])
            return np.fromiter(chain.from_iterable(found), self.dtype, int(first[-1])), first
        begins, ends = word_spans(texts, WORDS)
        ids, counts = self._words.ids(texts.data, begins, ends)
        before = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return ids, before[np.searchsorted(begins, texts.bounds)]

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for null and empty texts."""
        return self.encode_all(texts_of_strings([text or ""]))[0]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def tokenizer_file(name: str) -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
