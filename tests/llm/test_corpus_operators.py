"""Each corpus operator against a plain reading of what it computes, on small invented texts."""

import random
import zlib

import brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import decontamination, packing, quality, sharding, similarity_join, token_counts, token_files
from tidewater.llm.encoding import TextEncoder, tokenizer_file
from tidewater.llm.words import texts_of

WORDS = "the of river Stone café über naïve 漢字 tide, water. don't 42 x".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: prose of all lengths, exact and near copies, repeats, blanks, nulls and a repeated row."""
    rng = random.Random(7)
    texts = [prose(rng, n) for n in (1, 3, 4, 12, 60, 200, 3000)]
    near = texts[5].split()
    near[100] = "other"
    texts += [texts[5], " ".join(near), "", None, " \n\t", "one line here\n" * 30, "é\n\né\r\n a", "<|endoftext|> a<|endoftext|>b"]
    return [*enumerate(texts), (4, texts[4])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(
        [(i, t, "en", 1, "x") for i, t in rows], "doc_id int, text string, kind string, size int, token string"
    ).repartition(3)


def plain(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=str)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_equals_the_library(name):
    rng, library, encoder = random.Random(3), Tokenizer.from_file(tokenizer_file(name)), TextEncoder(tokenizer_file(name))
    signs = "aAé́ \n\t'sSΣ1½<|> 　漢🎉\x1c\x00İ"
    for text in ["", *("".join(rng.choices(signs, k=25)) for _ in range(800)), "a <|endoftext|>b"]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_token_files_give_back_every_document(spark, docs, rows, tmp_path):
    path, library = f"file://{tmp_path}/tokens", Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    index = token_files.write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), length=64)
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_digests(index, path).collect())) == want
    sizes = {r["file"]: r["n"] for r in index.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()}
    for name, n in sizes.items():
        ids, mask = token_files.TokenFile(f"{path}/{name}").sequence((n - 1) // 64)
        assert len(ids) == len(mask) == 64 and mask.to_pylist() == [i < (n - 1) % 64 + 1 for i in range(64)]


def test_token_counts_equal_the_library(docs, rows):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    got = plain(token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json")), "doc_id", "n_bytes", "n_tokens")
    assert got == sorted(((i, len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in rows), key=str)


def test_similar_documents_equal_all_pairs(spark, docs, rows):
    columns = ("doc_id", "n_shingles", "component_id", "n_links")
    assert plain(similarity_join.similar_documents(docs, 4, 85), *columns) == sorted(brute.similar(rows, 4, 85), key=str)
    rng, base = random.Random(4), [f"w{i}" for i in range(60)]
    group = [(i, " ".join(w if rng.random() > 0.02 else f"q{rng.randrange(10**6)}" for w in base)) for i in range(150)]
    got = similarity_join.similar_documents(spark.createDataFrame(group, "doc_id long, text string"), 4, 85)
    assert plain(got, *columns) == sorted(brute.similar(group, 4, 85), key=str)


def test_long_lists_connect_all_their_documents_without_pairs():
    n = 500
    token, document = np.repeat([1, 2, 3], [n, 3, 1]), np.concatenate([np.arange(n), [7, 7, 9], [1]])
    batches = [pa.record_batch({"token": token[i : i + 90], "signature": document[i : i + 90], "need": np.ones(len(token[i : i + 90]), np.int32)}) for i in range(0, n + 4, 90)]
    links = [(a, b) for batch in similarity_join._links(iter(batches)) for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist())]
    assert (7, 9) in links and len(links) <= n
    assert {b for a, b in links if a == 0} >= set(range(1, n))


def test_quality_measures_equal_a_plain_reading(docs, rows):
    got = {r["doc_id"]: r for r in quality.judge_quality(docs).collect()}
    assert quality.judge_quality(docs).count() == len(rows)
    for doc_id, text in rows:
        words, seen, again = brute.BLANK_WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            again += line in seen and bool(line.strip(" \t\r\f\v"))
            seen.add(line)
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), again)
        assert (r["n_repeat_words"], r["n_covered_words"]) == (brute.repeated_words(words, 3), brute.repeated_words(words, 10))
        if len(words) < 300:
            longest = brute.longest_repeat(words)
            assert r["longest_repeat"] == (longest if longest >= 10 else 0)
    assert got[5]["kept"] and not got[11]["kept"]


def test_a_text_said_twice_fails_by_its_repeats():
    text = prose(random.Random(1), 120)
    limits = quality.RepetitionLimits()
    judged = [quality.quality_rows(t, limits) for t in (next(texts_of(pa.array([text])))[1], next(texts_of(pa.array([f"{text}\n{text}"])))[1])]
    assert [bool(j["kept"][0]) for j in judged] == [True, False]


def test_long_repeats_fail_texts_that_pass_the_base_rules():
    word = [f"w{i}" for i in range(1000)]
    pasted = word[:60] + word[100:280] + word[:60]
    loop = word[:250] + word[300:305] * 9
    small = word[:280] + word[:20]
    for words, covered, longest, kept in ((pasted, 120, 60, False), (loop, 45, 40, False), (small, 40, 20, True)):
        judged = quality.quality_rows(next(texts_of(pa.array([" ".join(words)])))[1], quality.RepetitionLimits())
        assert not judged["base_failed"][0]
        assert (judged["n_covered_words"][0], judged["longest_repeat"][0], judged["kept"][0]) == (covered, longest, kept)


def test_packing_places_every_id_once(docs, rows):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    got = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=256).toPandas()
    total = 0
    for doc_id, text in dict(rows).items():
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = got[got.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert [(p.start, p.length, p.ids_crc32) for p in pieces.itertuples()] == [
            (s, len(ids[s : s + 256]), zlib.crc32(ids[s : s + 256])) for s in range(0, len(ids), 256)
        ]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 256
        total += 1
    assert total <= -(-got.length.sum() // 256) + 1


def test_contamination_equals_looking_up_every_window(spark, rows):
    long = dict(rows)[6].split()
    items = [(1, " ".join(long[50:75])), (2, " ".join(long[60:68])), (3, "THE7"), (3, None), (4, ""), (5, " ".join(long[900:910])), (6, "nowhere to be found")]
    found = decontamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    )
    assert plain(found, "doc_id", "n_words", "n_hit", "item_ids") == brute.contamination(rows, items, decontamination.WINDOW)


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(2)
    rows = [(i, "x" * rng.randrange(200)) for i in range(3000)] + [(i, "same") for i in range(3000, 5000)] + [(9000, None), (9000, None)]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4).toPandas()
    assert len(got) == len(rows) and all(sorted(s.slot) == list(range(len(s))) for _, s in got.groupby("shard"))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    shards = {}
    for doc_id, shard in zip(got.doc_id, got.shard):
        shards.setdefault(dict(rows)[doc_id], set()).add(shard)
    assert sum(len(held) > 1 for held in shards.values()) <= 3, "a cut parts one text's copies at most"


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    tokenizer = tokenizer_file("word_bpe_49k.json")
    for result in (
        token_counts.count_tokens(none, tokenizer_file("byte_bpe_50k.json")), similarity_join.similar_documents(none), quality.judge_quality(none),
        packing.pack_documents(none, tokenizer), decontamination.find_contamination(none, none.withColumnRenamed("doc_id", "item_id")), sharding.shard_documents(none),
    ):
        assert result.count() == 0
