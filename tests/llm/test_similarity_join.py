"""Near copies when different shingle sets share a signature."""

import random

import numpy as np

from tidewater.llm import similarity_join


def test_texts_that_share_a_signature_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "SIGNATURE_BITS", 1)
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(12)]
    docs = spark.createDataFrame([*enumerate(texts), (100, texts[3]), (101, texts[3])], "doc_id long, text string")
    found = {r["doc_id"]: (r["component_id"], r["n_links"]) for r in similarity_join.similar_documents(docs).collect()}
    assert found == {i: (i, 0) for i in range(12)} | {3: (3, 2), 100: (3, 2), 101: (3, 2)}


def tokens_of(sets, percent):
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens, texts = similarity_join.shared_parts(np.concatenate(sets), owners, len(sets), percent)
    return [set(tokens[texts == i].tolist()) for i in range(len(sets))]


def test_similar_sets_have_a_token_in_common():
    rng = np.random.default_rng(3)
    for percent in (60, 85):
        n_similar = 0
        for size in [*range(1, 40), 120, 350]:
            base = rng.integers(0, 1 << 63, size).astype(np.uint64)
            less = [rng.integers(0, size * (100 - percent) // 100 + 1) for _ in range(12)]
            sets = [base] + [np.append(rng.permutation(base)[n:], rng.integers(0, 1 << 63, n * (i % 2)).astype(np.uint64)) for i, n in enumerate(less)]
            tokens, plain = tokens_of(sets, percent), [set(s.tolist()) for s in sets]
            for i, a in enumerate(plain):
                for j, b in enumerate(plain[:i]):
                    if a != b and 100 * len(a & b) >= percent * len(a | b):
                        n_similar += 1
                        assert tokens[i] & tokens[j]
        assert n_similar > 500


def test_unrelated_texts_stay_apart_though_each_of_their_shingles_is_frequent():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 1 << 63, 20000).astype(np.uint64)
    tokens = tokens_of([rng.choice(common, 200, replace=False) for _ in range(3000)], 85)
    met, again = set(), 0
    for mine in tokens:
        again += bool(mine & met)
        met |= mine
    assert again < 300
