"""Ranges of handled offsets, against a plain set."""

import random

from tidewater.operators.seen import BLOCK, RANGES, unseen, with_seen

MESSAGES = "topic string, partition int, offset long"


def test_ranges_hold_what_a_set_holds(spark, tmp_path):
    rng, seen = random.Random(3), set()
    ranges = spark.createDataFrame([], RANGES)
    edge = range(BLOCK - 3, BLOCK + 3)
    batches = [
        [("t", 0, n) for n in range(0, 3 * BLOCK, 2)], [("t", 0, n) for n in range(1, 2 * BLOCK, 2)], [("t", 1, n) for n in edge] * 2,
        *([(rng.choice("tu"), rng.randrange(2), rng.randrange(2 * BLOCK + 40)) for _ in range(60)] for _ in range(3)), [],
    ]
    for number, batch in enumerate(batches):
        messages = spark.createDataFrame(batch, MESSAGES)
        assert sorted(map(tuple, unseen(messages, ranges).collect())) == sorted(m for m in batch if m not in seen)
        seen |= set(batch)
        with_seen(ranges, messages).write.parquet(f"{tmp_path}/{number}")
        ranges = spark.read.parquet(f"{tmp_path}/{number}")
        held = [tuple(r) for r in ranges.collect()]
        assert sorted((t, p, n) for t, p, first, last in held for n in range(first, last + 1)) == sorted(seen)
        assert len(held) == sum((t, p, n - 1) not in seen for t, p, n in seen), "as many ranges as runs without a gap"
