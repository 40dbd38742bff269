"""Tables and registries that change with the schemas of messages; names and addresses are made up."""

import datetime
import json

from conftest import data_dir
from tidewater.functions import avro_encode, avro_schema
from tidewater.plans import publish, streams

NAMES = [{"name": n, "type": "string"} for n in ("email", "firstName", "lastName")]
SCHEMAS = {
    1: NAMES, 2: [NAMES[1], NAMES[0], NAMES[2], {"name": "age", "type": ["null", "int"], "default": None}],
    3: [*NAMES, {"name": "age", "type": "string"}], 4: [*NAMES, {"name": "country", "type": "string"}],
}


def _tables(spark, root, messages):
    texts = {i: json.dumps({"type": "record", "name": "U", "fields": fields}) for i, fields in SCHEMAS.items()}
    now = datetime.datetime(2026, 5, 4)
    rows = [("signups-value", i, i, "AVRO", text, i == 2, now) for i, text in texts.items()]
    spark.createDataFrame(rows, "subject string, version int, schema_id int, schema_type string, schema_str string, deleted boolean, registered_at timestamp").write.mode(
        "overwrite").parquet(f"{root}/schema_versions.parquet")
    log = []
    for offset, (number, record) in messages.items():
        value = None if number is None else b"\0" + number.to_bytes(4, "big") + avro_encode.encode(avro_schema.parse_schema(texts[number]), record)
        log.append(("signups", 0, offset, value))
    spark.createDataFrame(log, "topic string, partition int, offset long, value binary").coalesce(1).write.mode("append").parquet(f"{root}/topic_messages.parquet")


def test_table_gains_a_column_when_a_message_brings_it(spark, tmp_path):
    person = {"email": "a@example.org", "firstName": "A", "lastName": "B"}
    run = lambda: streams.signup_topics_ingest(spark, str(tmp_path), work=str(tmp_path / "work"))
    _tables(spark, tmp_path, {0: (1, person), 1: (None, None)})
    first = run()
    assert first.columns == ["_topic", "_partition", "_offset", "email", "firstName", "lastName"]
    _tables(spark, tmp_path, {2: (2, person | {"age": 7}), 3: (3, person | {"age": "old"}), 1: (None, None)})
    assert run().columns == [*first.columns, "age"]
    _tables(spark, tmp_path, {4: (4, person | {"country": "NO"})})
    table, names = run(), tuple(person.values())
    assert table.columns == [*first.columns, "age", "country"] and dict(table.dtypes)["age"] == "int"
    assert [tuple(r)[2:] for r in table.orderBy("_offset").collect()] == [
        (0, *names, None, None), (1, *[None] * 5), (2, *names, 7, None), (3, *[None] * 5), (4, *names, None, "NO"),
    ], "the third schema gives age another type"


def test_new_schema_is_registered_before_values_are_encoded(spark):
    root = data_dir("odd")
    known = publish.encode_values(spark, root).first()["value_hex"]
    assert known.startswith("000000000B")
    schema = json.dumps({"type": "record", "name": "Contact", "fields": [NAMES[0], {"name": "age", "type": ["null", "long"], "default": None}]})
    highest = spark.read.parquet(f"{root}/schema_versions.parquet").selectExpr("max(schema_id)").first()[0]
    got = publish.encode_values(spark, root, schema=schema)
    assert got.count() > 0 and got.first()["value_hex"].startswith(f"00{highest + 1:08X}")
