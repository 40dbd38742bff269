"""Compaction choices on made-up file listings, and a real bin-pack of a small table."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators import compaction as C

CASES = [
    ([10], 2, 0, 0),
    ([10, 20], 2, 2, 1),
    ([10, 100], 2, 0, 0),
    ([10, 20, 100], 2, 2, 1),
    ([80, 100, 170], 2, 0, 0),
    ([300], 2, 1, 3),
    ([10, 20, 30], 5, 0, 0),
    ([60, 70, 70], 5, 3, 2),
]


@pytest.mark.parametrize("sizes,min_files,rewritten,added", CASES)
def test_plan(spark, sizes, min_files, rewritten, added):
    files = spark.createDataFrame([(f"f{i}", "t", s) for i, s in enumerate(sizes)], "file_path string, table_name string, length long")
    out = C.summarize_plan(C.plan_files(files, min_files, 100), 100).collect()[0]
    assert (out.rewritten_data_files_count, out.added_data_files_count) == (rewritten, added)


def _bag(frame):
    return sorted(map(tuple, frame.collect()))


def test_compact_keeps_rows_and_files(spark, tmp_path):
    path, work = f"{tmp_path}/user table", f"{tmp_path}/work"
    rows = lambda low, high: spark.range(low, high).select(F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("s"))
    for low, high in ((0, 100), (100, 250), (250, 260), (260, 9000), (9000, 9000)):
        rows(low, high).coalesce(1).write.mode("append").parquet(path)
    old = sorted(os.listdir(path))
    target = 180_000
    planned = C.summarize_plan(C.plan_files(C.list_data_files(spark, path), 2, target), target).first()
    report = C.compact_table(spark, path, work, min_input_files=2, target=target)
    sizes = [r["length"] for r in C.list_data_files(spark, path, work).collect()]
    assert report == {name: planned[name] for name in report} and report["rewritten_data_files_count"] == 5
    assert len(sizes) == report["added_data_files_count"] == 5 and sum(0.75 * target < size < target for size in sizes) == 4
    assert _bag(C.read_compacted(spark, path, work)) == _bag(rows(0, 9000)) and sorted(os.listdir(path)) == old
    assert C.compact_table(spark, path, work, min_input_files=2, target=target)["rewritten_data_files_count"] == 0

    for low in (9000, 9100):
        rows(low, low + 100).coalesce(1).write.mode("append").parquet(path)
    assert _bag(C.read_compacted(spark, path, work)) == _bag(rows(0, 9200)), "added files are read before they are merged"
    assert C.compact_table(spark, path, work, min_input_files=2, target=target)["rewritten_data_files_count"] == 3
    assert _bag(C.read_compacted(spark, path, work)) == _bag(rows(0, 9200))


def test_unfinished_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    path, work = f"{tmp_path}/t", f"{tmp_path}/work"
    for _ in range(3):
        spark.range(5).coalesce(1).write.mode("append").parquet(path)
    with monkeypatch.context() as broken:
        broken.setattr(C, "_fingerprint", lambda df: object())
        with pytest.raises(RuntimeError, match="does not match"):
            C.compact_table(spark, path, work, min_input_files=2)
    assert C.list_data_files(spark, path, work).count() == 3
    assert C.compact_table(spark, path, work, min_input_files=2)["added_data_files_count"] == 1
    assert _bag(C.read_compacted(spark, path, work)) == sorted([(n,) for n in range(5)] * 3)


def test_a_single_large_file_is_split(spark, tmp_path):
    rows = spark.range(9000).select(F.sha2(F.col("id").cast("string"), 256).alias("s"))
    rows.coalesce(1).write.parquet(f"{tmp_path}/t")
    assert C.compact_table(spark, f"{tmp_path}/t", f"{tmp_path}/work", target=180_000)["added_data_files_count"] == 4
    assert _bag(C.read_compacted(spark, f"{tmp_path}/t", f"{tmp_path}/work")) == _bag(rows)
