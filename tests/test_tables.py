"""Email keys and schema-widening appends on made-up rows."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators.tables import SchemaConflict, append_merging_schema
from tidewater.plans.decoded import email_key


def test_email_keys_use_simple_case_mapping(spark):
    cases = {" Ann@B.Test\t": "ann@b.test", "\u039f\u03a3@X": "\u03bf\u03c3@x", "\u0130@X": "i@x", "": "", None: None}
    got = spark.createDataFrame([(c,) for c in cases], "email string").select("email", email_key(F.col("email")).alias("key")).collect()
    assert {r["email"]: r["key"] for r in got} == cases


def test_appends_widen_the_table_and_its_view(spark, tmp_path):
    path = f"{tmp_path}/users"
    spark.createDataFrame([("a",)], "email string").write.parquet(path)
    append_merging_schema(spark, path, spark.createDataFrame([("b", 7)], "email string, age int"), view="widened_users")
    assert sorted(map(tuple, spark.table("widened_users").collect())) == [("a", None), ("b", 7)]
    with pytest.raises(SchemaConflict):
        append_merging_schema(spark, path, spark.createDataFrame([(1,)], "email int"))
    assert spark.read.parquet(path).count() == 2
