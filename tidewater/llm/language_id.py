"""The language of a text: the one whose sample text helps most to compress it.

Every language has a Zstandard dictionary of raw content, a bounded sample of labelled
texts.  A text is compressed in short stretches with each dictionary in turn, and the
one that gives the fewest bytes wins.  Where the second is nearly as small the answer
is rejected.  Only letters count, and capital letters count as small ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

#: About this many labelled rows per language are read, and this many characters of each, up to the dictionary's size.
SAMPLE_ROWS, SAMPLE_CHARACTERS, DICTIONARY_BYTES = 1000, 400, 112_000
LEVEL = 6
#: Bytes compressed at a time; longer stretches would learn from the text itself instead of from the dictionary.
STRETCH = 4096
#: By how much the second language has to be larger than the first for a clear answer.
LEAST_MARGIN = 0.01
UNKNOWN = "und"


def letters(text: Column) -> Column:
    """The text in small letters, with one space for everything between words."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " ")


def learn_languages(labelled: DataFrame) -> dict[str, tuple[float, bytes]]:
    """Per language of ``labelled`` (text, lang) its share of the rows and its sample text.

    Rows are sampled by a hash of their text, so copies of one text count once; the
    driver gets at most some hundred kilobytes per language.  Null languages and texts
    without letters are left out.
    """
    usable = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_ROWS / n))))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    sample = usable.where(place < share[F.col("lang")] * (1 << 30)).select("lang", place.alias("place"), letters(F.substring("text", 1, SAMPLE_CHARACTERS)).alias("text"))
    texts: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in sorted(sample.distinct().collect()):
        texts[row["lang"]].append(row["text"])
    return {lang: (n / sum(counts.values()), "\n".join(texts[lang]).encode()[:DICTIONARY_BYTES]) for lang, n in counts.items()}


class _Judge:
    """Compressors for all languages."""

    def __init__(self, learned: dict[str, tuple[float, bytes]]):
        import zstandard

        self.languages, self._compress = sorted(learned), []
        #: What it takes to name the language itself, in bytes.
        self._before = np.array([-math.log2(learned[lang][0]) / 8 for lang in self.languages])
        for lang in self.languages:
            content = zstandard.ZstdCompressionDict(learned[lang][1].ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            self._compress.append(zstandard.ZstdCompressor(LEVEL, dict_data=content, write_checksum=False, write_content_size=False, write_dict_id=False).compress)

    def __call__(self, text: str) -> tuple[str, float]:
        """The closest language, and by what share the text is smaller with it than with any other.

        Of languages that are all but equal the more frequent one is the closest.
        """
        if text.isspace() or not text or not self.languages:
            return UNKNOWN, 0.0
        data = text.encode()
        parts = [data[at : at + STRETCH] for at in range(0, len(data), STRETCH)]
        sizes = np.array([sum(len(compress(part)) for part in parts) for compress in self._compress])
        first = int(np.argmin(sizes + self._before))
        second = np.delete(sizes, first).min(initial=1 << 62)
        return self.languages[first], max(0.0, float(1 - sizes[first] / second))


def identify_languages(docs: DataFrame, learned: dict[str, tuple[float, bytes]], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its ``closest`` language, the ``margin`` and the ``language``, null if that is narrow.

    ``learned`` comes from :func:`learn_languages`; its size follows the number of languages, not of
    rows.  Null and empty texts, texts without a letter and all texts when nothing was learned are
    ``und`` with margin 0.  Very long texts are read whole; repeated rows are judged alike; an empty
    table gives an empty result; other columns are ignored.
    """
    known = docs.sparkSession.sparkContext.broadcast(learned)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        closest = _Judge(known.value)
        for batch in batches:
            found = [closest(text.as_py()) for text in batch["text"]]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "closest": pa.array([lang for lang, _ in found], pa.string()), "margin": pa.array([m for _, m in found], pa.float64()),
            })

    text = F.when(F.col("text").rlike(r"\p{L}"), letters(F.col("text"))).otherwise("")
    judged = docs.select(F.col("doc_id").cast("long"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(judge, "doc_id long, closest string, margin double")
    clear = (F.col("margin") >= least_margin) & (F.col("closest") != UNKNOWN)
    return judged.withColumn("language", F.when(clear, F.col("closest")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; the rest can test it."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("closest").alias("lang_pred"), F.col("margin").alias("score"), F.col("language").isNotNull().alias("clear"))
