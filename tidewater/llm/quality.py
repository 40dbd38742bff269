"""Quality rules for documents: too little text, and text that repeats itself.

Repetition is measured on the suffix array of each document's words.  Suffixes
that stand next to each other in it and share their beginning form the
longest-common-prefix intervals, whose prefixes are the document's repeated
substrings.  The union of their spans and the longest of them are limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import BASE, BASE_INVERSE, BLANK_SEPARATED, Texts, Words, _powers, span_hashes, texts_of, words_of
from tidewater.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
#: Percent of the words that may lie in three-word windows found twice or more.
MAX_REPEATED_WINDOWS_PERCENT = 50


@dataclass(frozen=True)
class RepetitionLimits:
    """Repeats count from ``min_words`` on; a document fails beyond either limit, as percents of its words.

    Words in long repeats also lie in repeated three-word windows, so a cover limit
    decides only below ``MAX_REPEATED_WINDOWS_PERCENT``.  Two copies of a passage
    cover twice its length; the limit on the longest one is for passages that
    overlap themselves, as where a phrase is said over and over.
    """

    min_words: int = 10
    max_covered_percent: int = 20
    max_longest_percent: int = 10


def suffix_order(words: Words) -> np.ndarray:
    """The places of all words, ordered by text and then by the suffix of the text that starts there.

    Each pass doubles the number of words by which suffixes are told apart and
    sorts only those that still tie.
    """
    n = len(words.hashes)
    texts = words.texts()
    ends = words.first[texts + 1]
    order = np.lexsort((words.hashes, texts))
    ties = np.ones(n, bool)
    ties[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (texts[order][1:] != texts[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(ties, np.arange(n), 0))
    step = 1
    while True:
        heads = rank[order]
        shared = np.zeros(n + 1, bool)
        shared[1:-1] = heads[1:] == heads[:-1]
        slots = np.flatnonzero(shared[1:] | shared[:-1])
        if not len(slots):
            return order
        at = order[slots]
        after = at + step
        following = np.where(after < ends[at], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + following
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[slots] = at
        new = np.ones(len(at), bool)
        new[1:] = key[1:] != key[:-1]
        rank[at] = np.maximum.accumulate(np.where(new, slots, 0))
        step *= 2


def repeats_from(words: Words, min_words: int) -> np.ndarray:
    """For each word, how long the longest repeated substring from there on is; 0 below ``min_words``."""
    n = len(words.hashes)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    order = suffix_order(words)
    texts = words.texts()
    room = words.first[texts + 1] - np.arange(n)
    size = 1 << n.bit_length()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * _powers(BASE, size)[:n])])
    back = _powers(BASE_INVERSE, size)

    def alike(a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (sums[a + length] - sums[a]) * back[a] == (sums[b + length] - sums[b]) * back[b]

    a, b = order[:-1], order[1:]
    close = (texts[a] == texts[b]) & (np.minimum(room[a], room[b]) >= min_words)
    a, b = a[close], b[close]
    close = alike(a, b, np.full(len(a), min_words))
    a, b = a[close], b[close]
    low, high = np.full(len(a), min_words), np.minimum(room[a], room[b])
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = alike(a, b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    np.maximum.at(longest, a, low)
    np.maximum.at(longest, b, low)
    return longest


def covered(lengths: np.ndarray, words: Words) -> np.ndarray:
    """Words of each text inside the union of the spans that start at each word with the given length."""
    reach = np.maximum.accumulate(np.arange(len(lengths)) + lengths) if len(lengths) else lengths
    inside = np.concatenate([[0], np.cumsum(reach > np.arange(len(lengths)))])
    return inside[words.first[1:]] - inside[words.first[:-1]]


def repeated_window_words(words: Words, size: int = 3) -> np.ndarray:
    """Words of each text inside windows of ``size`` words that the text has twice or more."""
    values, at = words.windows(size)
    texts = words.texts()[at]
    by = np.lexsort((values, texts))
    same = np.zeros(len(at) + 1, bool)
    same[1:-1] = (values[by][1:] == values[by][:-1]) & (texts[by][1:] == texts[by][:-1])
    lengths = np.zeros(len(words.hashes), np.int64)
    lengths[at[by[same[1:] | same[:-1]]]] = size
    return covered(lengths, words)


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(texts.data == ord("\n"))
    begins = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, texts.bounds[1:]]))
    word_bytes = np.concatenate([[0], np.cumsum(BLANK_SEPARATED.in_word[texts.data])])
    full = word_bytes[ends] > word_bytes[begins]
    begins, ends = begins[full], ends[full]
    hashes = span_hashes(texts.data, begins, ends, BLANK_SEPARATED.values)
    owner = np.searchsorted(texts.bounds, begins, "right") - 1
    by = np.lexsort((hashes, owner))
    again = (hashes[by][1:] == hashes[by][:-1]) & (owner[by][1:] == owner[by][:-1])
    return np.bincount(owner[by][1:][again], minlength=len(texts))


RESULT_SCHEMA = """
    doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_covered_words long, longest_repeat long, base_failed boolean, kept boolean
"""


def quality_rows(texts: Texts, limits: RepetitionLimits) -> dict[str, np.ndarray]:
    """The measures and verdicts of each text, as columns."""
    words = words_of(texts, BLANK_SEPARATED)
    n = words.counts()
    code_points = BLANK_SEPARATED.in_word & ((np.arange(256) & 0xC0) != 0x80)
    repeat_words = repeated_window_words(words)
    repeats = repeats_from(words, limits.min_words)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, words.texts(), repeats)
    n_covered = covered(repeats, words)
    failed = (n < MIN_WORDS) | (100 * repeat_words > MAX_REPEATED_WINDOWS_PERCENT * n)
    repetitive = (100 * n_covered > limits.max_covered_percent * n) | (100 * longest > limits.max_longest_percent * n)
    return {
        "n_words": n,
        "word_chars": texts.counts(code_points[texts.data]),
        "n_symbols": texts.counts(np.isin(texts.data, list(SYMBOLS))),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeat_words,
        "n_covered_words": n_covered,
        "longest_repeat": longest,
        "base_failed": failed,
        "kept": ~failed & ~repetitive,
    }


def judge_quality(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its measures and whether to keep it.

    Null and empty texts have no words and fail.  Repeated rows are judged each
    on its own; an empty table gives an empty result; other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in texts_of(batch["text"]):
                columns = quality_rows(texts, limits)
                yield pa.record_batch({"doc_id": batch["doc_id"].slice(row, len(texts))} | {k: pa.array(v) for k, v in columns.items()})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(judge, RESULT_SCHEMA)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return judge_quality(read_table(spark, root, "documents"))
