"""Hard negatives against a comparison of every anchor with every row."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import hard_negatives


def _plain(rows, positives=5, negatives=5):
    best = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            best[vec_id] = min(best.get(vec_id, (label, vector)), (label, vector))
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in best.items()}
    out = []
    for a, (label, vector) in whole.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items())
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            near = [(n, i) for n, i, other in scored if other != label and -80 * p <= -100 * n <= -100 * p][:negatives]
            out += [(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_comparing_all(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
        monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 15)
    rng = random.Random(3)
    rows = [(i, rng.randrange(4), [rng.randrange(-8, 20) / 16 for _ in range(20)]) for i in range(400)]
    same = [0.25] * 20
    rows += [(400 + i, i % 3, same) for i in range(150)]
    rows += [rows[10], (20, 0, [0.5] * 20), (600, None, same), (610, 1, None), (None, 1, same), (620, 1, [None] + same[1:]), (630, 1, [math.inf] + same[1:])]
    rows += [(640, 2, [math.nan] + same[1:]), (650, 9, same), (660, 1, [1.0, 0.5]), (670, 1, [-0.3] * 20), (680, 1, [0.0] * 20), (690, 1, [])]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<float>, score int")
    # 32-bit floats are what the table holds.
    held = [(r["vec_id"], r["label"], r["embedding"]) for r in vectors.collect()]
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = _plain(held)
    assert len(want) > 500 and sorted(tuple(r) for r in got.collect()) == want


def test_empty_table_has_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
