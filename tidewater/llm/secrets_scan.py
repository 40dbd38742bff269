"""Secrets in texts: assigned credentials, access keys, hex digests and strings of high entropy.

Everything is built from SQL expressions.  A candidate string is scanned with a
window that moves by one character: the counts of the entering and the leaving
character change by one, and the window's Shannon entropy with them.  The limit
depends on the characters the string is made of.  Filler, such as long runs of one
character and the word "example", is taken out before and doesn't excuse the rest.
"""

from __future__ import annotations

from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

#: Kinds in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN_VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""" + ASSIGN_VALUE + "+"
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
WINDOW = 20
#: Windows that are measured one after the other.
STRETCH = 108
#: Least bits per character in some window, by the characters of the whole string.
HEX_BITS, MIXED_BITS = 3.0, 3.8
#: Strings that look random or long but are not secrets: plain words, numbers, UUIDs and the sample keys of cloud manuals.
ALLOWED = [
    r"^[A-Za-z]?[a-z]+$", r"^[A-Z_=-]+$", r"^[0-9_=+/-]+$", r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^[a-z]+([_/-][a-z]+)+$", r"^[A-Za-z0-9+/]{29}[A-Za-z0-9]EXAMPLEKEY$",
]
#: The alphabet as far as it goes on; some encodings leave out I, L and O.
ALPHABET = "abcdefghi?j" + "".join(f"{letter}?" for letter in ascii_lowercase[10:])
#: Parts of a string that say nothing about the rest of it: placeholders with what joins them, rulers, and runs of one character.
FILLER = f"[/_-]*(?i:example|placeholder|changeme)[/_-]*|(?i:{ALPHABET})|0123456789|(.)\\1{{7,}}"

#: Set around matches; texts have it replaced before by another character that no pattern matches.
MARK, STAND_IN = "￿", "￾"
SPAN = "struct<start:int,end:int,text:string>"


def find_spans(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches with their code-point positions, end exclusive."""
    parts = F.split(F.regexp_replace(F.translate(text, MARK, STAND_IN), f"({pattern})", f"{MARK}$1{MARK}"), MARK)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"), F.lit(False).alias("match"))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("text"))
        return F.struct(
            end.alias("at"), F.when(state["match"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
            (~state["match"]).alias("match"),
        )

    return F.when(F.size(parts) > 1, F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of an ASCII string.

    Long strings are read in stretches that overlap by all but one character of a window,
    so the time grows with the length alone.
    """
    stretch = F.lit(f"(?=(.{{{window},{STRETCH + window - 1}}})).{{1,{STRETCH}}}")
    return F.coalesce(F.array_max(F.transform(F.regexp_extract_all(text, stretch, F.lit(1)), lambda part: _highest_entropy(part, window))), F.lit(0.0))


def _highest_entropy(text: Column, window: int) -> Column:
    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))

    def step(state: Column, entering: Column) -> Column:
        recent = state["recent"]
        full, leaving = F.char_length(recent) == window, F.substring(recent, 1, 1)
        count = lambda sign: F.char_length(recent) - F.char_length(F.replace(recent, sign, F.lit("")))
        gained = weight(count(entering) + 1) - weight(count(entering))
        lost = F.when(full, weight(count(leaving) - 1) - weight(count(leaving))).otherwise(F.lit(0.0))
        total = state["total"] + F.when(full & (entering == leaving), F.lit(0.0)).otherwise(gained + lost)
        bits = F.log2(F.lit(float(window))) - total / window
        return F.struct(
            F.concat(F.when(full, F.substring(recent, 2, window)).otherwise(recent), entering).alias("recent"), total.alias("total"),
            F.when(F.char_length(recent) >= window - 1, F.greatest(state["bits"], bits)).otherwise(state["bits"]).alias("bits"),
        )

    start = F.struct(F.lit("").alias("recent"), F.lit(0.0).alias("total"), F.lit(0.0).alias("bits"))
    return F.aggregate(F.split(text, ""), start, step, lambda s: s["bits"])


def is_allowed(text: Column) -> Column:
    """Whether a whole string is on the allow-list."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return allowed


def is_random(text: Column) -> Column:
    """Whether a candidate string is on no allow-list and, without its filler, random enough for its characters."""

    def random(rest: Column) -> Column:
        limit = F.when(rest.rlike("^[0-9a-fA-F]+$"), F.lit(HEX_BITS)).otherwise(F.lit(MIXED_BITS))
        return F.when((F.char_length(rest) < WINDOW) | is_allowed(rest), F.lit(False)).otherwise(highest_entropy(rest) >= limit)

    return F.when(is_allowed(text), F.lit(False)).otherwise(F.exists(F.array(F.regexp_replace(text, FILLER, "")), random))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with ``assign``, ``access``, ``hex`` and ``entropy``: arrays of spans.

    An entropy span is the random string alone and may lie inside another span.
    Null and empty texts have no spans; repeated rows are scanned each on its own;
    an empty table gives an empty result; other columns are ignored.  Long strings, such as
    embedded files, are measured whole.
    """
    text = F.coalesce("text", F.lit(""))
    value = F.regexp_extract
    return docs.select(
        F.col("doc_id").cast("long"),
        F.filter(find_spans(text, ASSIGN), lambda s: F.char_length(value(s["text"], f"""[:=]\\x20*["']?({ASSIGN_VALUE}+)$""", 1)) >= 8).alias("assign"),
        F.filter(find_spans(text, ACCESS), lambda s: s["end"] - s["start"] >= 16).alias("access"),
        find_spans(text, f"(?<![0-9a-f]){HEX[:-1]}{{32,}}+").alias("hex"),
        F.filter(find_spans(text, CANDIDATE), lambda s: is_random(s["text"])).alias("entropy"),
    )


def listed(kinds: list[str]) -> Column:
    """The spans of the named columns as ``kind:start:end``, by start and then by kind, comma-joined."""
    def labelled(number: int, kind: str) -> Column:
        label = lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])
        return F.transform(kind, lambda s: F.struct(s["start"], F.lit(number).alias("kind"), label(s).alias("label")))

    keyed = F.concat(*(labelled(number, kind) for number, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["label"]), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the pattern matches, and all spans."""
    return find_secrets(read_table(spark, root, "documents")).select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(KINDS[:3]), 256).alias("base_sha256"), listed(KINDS).alias("spans"),
    )
