"""Message values that their header's schema can't read, mended where only one reading is possible."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewater.functions.avro_encode import Unfit, encode
from tidewater.functions.avro_rows import Malformed, Reader, reader_of
from tidewater.functions.avro_schema import parse_schema

MAGIC = b"\0"


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def repair_values(df: DataFrame, schemas: Mapping[int, str | None], live: Mapping[str, Sequence[int]], record_id: int) -> DataFrame:
    """``df``, rejected messages with ``topic`` and ``value``, with ``repair`` and ``new_value``.

    The first that applies: ``json``, the value is a JSON object with all fields of the schema
    ``record_id``, under which it is encoded; ``magic``, only the first byte is wrong;
    ``schema_id``, the header names no registered schema, and exactly one of the topic's
    ``live`` schemas reads the rest to its last byte.  Else ``none``, without a new value.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, readers = parse_schema(schemas[record_id]), {}

        def framed(number: int) -> bytes:
            return MAGIC + number.to_bytes(4, "big", signed=True)

        def reader(number: int) -> Reader | None:
            if number not in readers:
                try:
                    readers[number] = reader_of(parse_schema(schemas[number]))
                except (ValueError, KeyError, TypeError):
                    readers[number] = None
            return readers[number]

        def reads(number: int, value: bytes) -> bool:
            """Whether the datum after the header is all of the value."""
            try:
                return (read := reader(number)) is not None and read(value, 5)[1] == len(value)
            except (Malformed, RecursionError):
                return False

        def from_json(value: bytes) -> bytes | None:
            try:
                # Numbers are of no use here, and very long ones would be refused.
                return framed(record_id) + encode(record, json.loads(value.decode(), parse_constant=_refuse, parse_int=lambda digits: 0))
            except (Unfit, ValueError, RecursionError):
                return None

        def repair(topic: str, value: bytes) -> tuple[str, bytes | None]:
            if (new := from_json(value)) is not None:
                return "json", new
            if len(value) < 5:
                return "none", None
            number = int.from_bytes(value[1:5], "big", signed=True)
            if number in schemas:
                return ("magic", MAGIC + value[1:]) if value[:1] != MAGIC and reads(number, value) else ("none", None)
            fitting = [n for n in live.get(topic, ()) if reads(n, value)] if value[:1] == MAGIC else []
            return ("schema_id", framed(fitting[0]) + value[5:]) if len(fitting) == 1 else ("none", None)

        for batch in batches:
            mended = [repair(*row) for row in zip(batch["topic"].to_pylist(), batch["value"].to_pylist())]
            columns = [pa.array([m[0] for m in mended], pa.string()), pa.array([m[1] for m in mended], pa.binary())]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "repair", "new_value"])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField("repair", T.StringType()), T.StructField("new_value", T.BinaryType())]))
