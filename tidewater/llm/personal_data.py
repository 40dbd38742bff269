"""Personal data in texts, found by patterns and by a classifier trained without labelled spans.

Exact patterns give the base spans.  Looser patterns propose further candidates,
such as phone numbers without a country code.  Labelers look at every candidate's
form (patterns), at lists of known prefixes and hosts (gazetteers) and at the
words around it (context), and vote for or against it or abstain.
Expectation-maximisation estimates how reliable each labeler is from how they
agree over the whole corpus, and the resulting soft labels train a logistic
classifier that decides about the candidates.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

BASE_KINDS = ["email", "ip", "card", "phone"]
#: The kind of the spans that only the classifier finds.
ADDED_KIND = "contact"
CONTEXT = 30

# A run of characters that may begin a match is entered at its start only, which keeps long runs linear.
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
CANDIDATE = re.compile(
    r"(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9])"
    r"|(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]+(?:(?:\x20?[(\[]dot[)\]]\x20?|\.)[A-Za-z0-9-]+)+"
)

CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
RESERVED_HOSTS = ("0.", "10.", "127.", "192.168.", "255.")
CONTACT_WORDS = re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile|e-?mail|contact|card|visa|telefon|anruf|appeler|llamar|correo|tarjeta|karte|carte)\b")
RECORD_WORDS = re.compile(r"(?i)\b(?:token|key|secret|password|sha|hash|order|invoice|version|isbn|doi|build|page|id)\b")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def _emails(text: str) -> Iterator[re.Match]:
    match = EMAIL.search(text)
    while match:
        yield match
        match = EMAIL_HERE.match(text, match.end()) or EMAIL.search(text, match.end())


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four exact kinds, by kind and then by start."""
    spans = [("email", *m.span()) for m in _emails(text)] if "@" in text else []
    if DIGIT.search(text) is None:
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


@dataclass(frozen=True)
class Candidate:
    """A span with what the labelers and the classifier look at."""

    kind: str
    start: int
    end: int
    text: str
    before: str
    after: str

    @property
    def digits(self) -> str:
        return _digits(self.text)


def candidates(text: str, base: list[tuple[str, int, int]]) -> list[Candidate]:
    """The base spans, and looser matches that touch none of them (kind ADDED_KIND)."""
    spans, taken = list(base), sorted((start, end) for _, start, end in base)
    if DIGIT.search(text) or "at)" in text or "at]" in text:
        at = 0
        for match in CANDIDATE.finditer(text):
            while at < len(taken) and taken[at][1] <= match.start():
                at += 1
            if at == len(taken) or taken[at][0] >= match.end():
                spans.append((ADDED_KIND, *match.span()))
    return [Candidate(k, a, b, text[a:b], text[max(0, a - CONTEXT) : a], text[b : b + CONTEXT]) for k, a, b in spans]


def _vote(for_it: bool, against: bool) -> int:
    return 1 if for_it else -1 if against else 0


LABELERS: list[Callable[[Candidate], int]] = [
    # Patterns: the exact forms, and a number that is part of a longer word.
    lambda c: _vote(c.kind != ADDED_KIND, False),
    lambda c: _vote(False, c.before[-1:].isalnum() or c.after[:1].isalnum()),
    lambda c: _vote(len(c.digits) >= 13 and passes_luhn(c.digits), len(c.digits) >= 13),
    lambda c: _vote(7 <= len(c.digits) <= 15 and bool(re.search(r"[0-9][\x20).-]+[0-9]", c.text)), c.text.isdigit() and len(c.text) < 13),
    # Gazetteers: issuers of cards, and hosts that name no person.
    lambda c: _vote(len(c.digits) >= 13 and c.digits.startswith(CARD_PREFIXES), len(c.digits) >= 13 or c.text.startswith(RESERVED_HOSTS)),
    # Context: what the words before are about.
    lambda c: _vote(bool(CONTACT_WORDS.search(c.before)), bool(RECORD_WORDS.search(c.before))),
]


def features(c: Candidate) -> tuple[int, ...]:
    """What the classifier sees: small whole numbers, so that a corpus has few distinct rows."""
    edge = lambda x: 0 if not x or x.isspace() else 1 if not x.isalnum() else 2
    separated = bool(re.search(r"[\x20().-]", c.text))
    return (
        min(len(c.digits) // 3, 7), edge(c.before[-1:]), edge(c.after[:1]), int(separated), int("@" in c.text or "at" in c.text),
        int(bool(CONTACT_WORDS.search(c.before))), int(bool(RECORD_WORDS.search(c.before))),
        0 if len(c.digits) < 13 else 1 + passes_luhn(c.digits),
    )


FEATURE_SIZES = (8, 3, 3, 2, 2, 2, 2, 3)


def one_hot(rows: np.ndarray) -> np.ndarray:
    """Feature rows as 0/1 columns with a constant."""
    return np.hstack([np.ones((len(rows), 1)), *(np.eye(size)[rows[:, i]] for i, size in enumerate(FEATURE_SIZES))])


#: Votes against, none and for that every labeler starts with, on spans that are not personal data and on those that are.
PRIOR_VOTES = np.array([[16.0, 20.0, 4.0], [4.0, 20.0, 16.0]])


def label_by_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The chance that each row of votes is about personal data.

    Starts from the majority and alternates between each labeler's rates of
    votes in either class and the classes' chances given those rates.
    """
    chance = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1)))
    for _ in range(rounds):
        log = np.zeros((len(votes), 2))
        for side, weight in enumerate((counts * (1 - chance), counts * chance)):
            log[:, side] = np.log(weight.sum() + 1)
            for labeler in votes.T:
                rates = PRIOR_VOTES[side] + [weight[labeler == v].sum() for v in (-1, 0, 1)]
                log[:, side] += np.log(rates / rates.sum())[labeler + 1]
        chance = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return chance


def fit_logistic(x: np.ndarray, chance: np.ndarray, counts: np.ndarray, rounds: int = 30, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (chance - guess)) - ridge * weights
        curve = (x * (counts * guess * (1 - guess))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def train_span_classifier(docs: DataFrame) -> np.ndarray:
    """Classifier weights from all candidates of ``docs``; zero, which adds nothing, where there are none."""
    width = len(LABELERS)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                text = text.as_py()
                seen.update((*(label(c) for label in LABELERS), *features(c)) for c in candidates(text, base_spans(text)))
        yield pa.record_batch({"row": pa.array(map(list, seen), pa.list_(pa.int32())), "n": pa.array(seen.values(), pa.int64())})

    counted = _texts(docs).mapInArrow(tally, "row array<int>, n long").groupBy("row").agg(F.sum("n").alias("n")).toPandas()
    if counted.empty:
        return np.zeros(1 + sum(FEATURE_SIZES))
    rows, counts = np.array(counted["row"].tolist()), counted["n"].to_numpy(float)
    return fit_logistic(one_hot(rows[:, width:]), label_by_votes(rows[:, :width], counts), counts)


def personal_spans(text: str, weights: np.ndarray) -> list[tuple[str, int, int]]:
    """The base spans and the further candidates that the classifier takes for personal data."""
    base = base_spans(text)
    further = [c for c in candidates(text, base) if c.kind == ADDED_KIND]
    if further:
        accepted = one_hot(np.array([features(c) for c in further])) @ weights > 0
        base = base + [(c.kind, c.start, c.end) for c, yes in zip(further, accepted) if yes]
    return base


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("text", F.lit("")).alias("text"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its ``spans`` (kind, start, end) in code points, end exclusive.

    Spans are ordered by kind, the exact ones first, and then by start.  Null and
    empty texts have none; repeated rows are read each on its own; an empty table
    gives an empty result; other columns are ignored.
    """
    weights = train_span_classifier(docs)
    span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t.as_py(), weights)] for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(found, pa.list_(span))})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(find, "doc_id long, spans array<struct<kind:string,start:int,end:int>>")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; null texts stay null, other columns as they are."""
    weights = train_span_classifier(docs)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and redacted(t, personal_spans(t, weights)) for t in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the exact matches, and all spans."""
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_table(spark, root, "documents")).select(
        "doc_id", *(of_kind(kind) for kind in BASE_KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != ADDED_KIND)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
