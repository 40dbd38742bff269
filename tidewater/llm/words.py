"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

The bytes of a batch's texts are scanned as one array, so no Python object is
made per word.  Two different words, or runs of words, share a hash with a
chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in stretches of about this many bytes, which bounds memory.
STRETCH_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@dataclass(frozen=True)
class WordRule:
    """Which bytes of UTF-8 text make up words, and whether A-Z count as a-z."""

    in_word: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(separators: bytes, fold_case: bool) -> WordRule:
        in_word = np.ones(256, bool)
        in_word[list(separators)] = False
        values = BYTE_VALUES.copy()
        if fold_case:
            values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        return WordRule(in_word, values)


BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"
BLANK_SEPARATED = WordRule.of(BLANKS, fold_case=False)
BLANK_SEPARATED_FOLDED = WordRule.of(BLANKS, fold_case=True)
#: Runs of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC_FOLDED = WordRule.of(bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True)


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of consecutive texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes in each text."""
        total = np.concatenate([[0], np.cumsum(marked, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


@dataclass(frozen=True)
class Words:
    """Hashes of all words in order; those of text ``i`` are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for every run of ``size`` words within one text, and the place of its first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        texts = self.texts()
        at = np.flatnonzero(texts[:n] == texts[size - 1 :])
        total = np.full(len(at), size, np.uint64)
        for k in range(size):
            total = total * np.uint64(BASE) + self.hashes[at + k]
        return mixed(total), at


def texts_of(column: pa.Array, max_bytes: int = 4 * STRETCH_BYTES) -> Iterator[tuple[int, Texts]]:
    """The texts of an Arrow string column without nulls, in groups of about ``max_bytes``, with the row each starts at."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + max_bytes, "right")) - 1)
        yield row, Texts(data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash for each of the ascending, disjoint byte spans."""
    out = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        origin = begins[at]
        to = max(at + 1, int(np.searchsorted(ends, origin + STRETCH_BYTES, "right")))
        b, e = begins[at:to] - origin, ends[at:to] - origin
        size = 1 << max(20, int(e[-1]).bit_length())
        sums = np.zeros(e[-1] + 1, np.uint64)
        np.cumsum(values[data[origin : ends[to - 1]]] * _powers(BASE, size)[: e[-1]], out=sums[1:])
        out[at:to] = mixed((sums[e] - sums[b]) * _powers(BASE_INVERSE, size)[b] + (e - b).astype(np.uint64))
        at = to
    return out


def texts_of_strings(strings: list[str]) -> Texts:
    """Python strings as one run of bytes."""
    return next((texts for _, texts in texts_of(pa.array(strings, pa.large_string()), 1 << 62)), Texts(np.empty(0, np.uint8), np.zeros(1, np.int64)))


def word_spans(texts: Texts, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Where the bytes of every word under ``rule`` begin and end."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = rule.in_word[texts.data]
    starts, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(texts.data))]
    starts[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    return np.flatnonzero(starts), np.flatnonzero(stops) + 1


def words_of(texts: Texts, rule: WordRule) -> Words:
    """The words of every text under ``rule``."""
    begins, ends = word_spans(texts, rule)
    return Words(span_hashes(texts.data, begins, ends, rule.values), np.searchsorted(begins, texts.bounds))
