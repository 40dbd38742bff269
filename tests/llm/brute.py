"""Plain-Python readings of what the corpus operators compute."""

from __future__ import annotations

import itertools
import re
from collections import Counter

BLANK_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def repeated_words(words: list[str], size: int) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    times = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(size)})


def longest_repeat(words: list[str]) -> int:
    return max((n for n in range(1, len(words)) if repeated_words(words, n)), default=0)


def similar(rows: list[tuple[int, str | None]], size: int, percent: int) -> list[tuple[int, int, int, int]]:
    """(doc_id, shingles, smallest linked doc_id, links) by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = BLANK_WORD.findall(folded(text))
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set())
    root, links = list(range(len(rows))), [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return sorted((rows[i][0], len(sets[i]), least[root[i]], links[i]) for i in range(len(rows)))


def contamination(docs: list[tuple[int, str | None]], items: list[tuple[int, str | None]], window: int) -> list[tuple]:
    """(doc_id, words, hit words, items) with every window of every item looked up in every document."""
    wanted: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = ALNUM_WORD.findall(folded(text))
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            wanted.setdefault(tuple(words[i : i + n]), set()).add(str(item_id))
    out = []
    for doc_id, text in docs:
        words, hit, found = ALNUM_WORD.findall(folded(text)), set(), set()
        for n in {len(w) for w in wanted}:
            for i in range(len(words) - n + 1):
                if items_here := wanted.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= items_here
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)
