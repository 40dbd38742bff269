"""Avro values with arrays, maps and logical types, decoded row by row in Arrow batches.

Flat schemas are decoded by SQL expressions (:mod:`tidewater.functions.avro_decode`).
Repeated values have no fixed number of steps, so they are read here, by one small
reader per schema that is built when a message first needs it.
"""

from __future__ import annotations

import decimal
import struct
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.functions.avro_schema import parse_schema

Reader = Callable[[bytes, int], tuple[Any, int]]


class Malformed(ValueError):
    """The bytes are not one complete datum of the schema."""


def _take(data: bytes, at: int, size: int) -> tuple[bytes, int]:
    if size < 0 or at + size > len(data):
        raise Malformed
    return data[at : at + size], at + size


def read_long(data: bytes, at: int) -> tuple[int, int]:
    raw = 0
    for shift in range(0, 70, 7):
        if at >= len(data):
            raise Malformed
        raw |= (data[at] & 0x7F) << shift
        at += 1
        if data[at - 1] < 0x80:
            return (raw >> 1) ^ -(raw & 1), at
    raise Malformed


def read_bytes(data: bytes, at: int) -> tuple[bytes, int]:
    size, at = read_long(data, at)
    return _take(data, at, size)


def _packed(form: str) -> Reader:
    size = struct.calcsize(form)

    def read(data: bytes, at: int) -> tuple[Any, int]:
        raw, at = _take(data, at, size)
        return struct.unpack(form, raw)[0], at

    return read


def _then(read: Reader, change: Callable[[Any], Any]) -> Reader:
    def changed(data: bytes, at: int) -> tuple[Any, int]:
        value, at = read(data, at)
        return change(value), at

    return changed


def blocks(item: Callable[[], Reader]) -> Reader:
    """Items in blocks, each led by their number; a negative one is followed by the block's bytes."""

    def read(data: bytes, at: int) -> tuple[list, int]:
        items, (count, at) = [], read_long(data, at)
        while count:
            if count < 0:
                count, (_, at) = -count, read_long(data, at)
            if count > len(data):
                raise Malformed
            for _ in range(count):
                value, at = item()(data, at)
                items.append(value)
            count, at = read_long(data, at)
        return items, at

    return read


def _logical(avro: dict, read: Reader) -> Reader:
    kind = avro.get("logicalType")
    if kind == "timestamp-millis":
        return _then(read, lambda ms: ms * 1000)
    if kind == "decimal":
        scale, limit = avro.get("scale", 0), 10 ** avro["precision"]
        number = lambda raw: int.from_bytes(raw, "big", signed=True)
        exact = decimal.Context(prec=len(str(limit)))
        return _then(_then(read, number), lambda n: decimal.Decimal(n).scaleb(-scale, exact) if abs(n) < limit else None)
    return read


def reader_of(avro: dict, known: dict[int, Reader] | None = None) -> Reader:
    """A function (bytes, place) -> (value, next place) for a parsed schema, recursive ones included."""
    known = {} if known is None else known
    if id(avro) in known:
        return known[id(avro)]
    kind = avro["type"]
    later = lambda part: lambda: reader_of(part, known)
    if kind == "record":
        fields = [(f["name"], later(f["type"])) for f in avro["fields"]]

        def read(data: bytes, at: int) -> tuple[dict, int]:
            record = {}
            for name, field in fields:
                record[name], at = field()(data, at)
            return record, at

    elif kind == "union":
        branches = [later(b) for b in avro["branches"]]

        def read(data: bytes, at: int) -> tuple[Any, int]:
            index, at = read_long(data, at)
            if not 0 <= index < len(branches):
                raise Malformed
            return branches[index]()(data, at)

    elif kind == "enum":
        symbols = avro["symbols"]

        def read(data: bytes, at: int) -> tuple[str, int]:
            index, at = read_long(data, at)
            if not 0 <= index < len(symbols):
                raise Malformed
            return symbols[index], at

    elif kind == "array":
        read = blocks(later(avro["items"]))
    elif kind == "map":
        text, value = reader_of({"type": "string"}), later(avro["values"])

        def entry(data: bytes, at: int) -> tuple[tuple, int]:
            key, at = text(data, at)
            held, at = value()(data, at)
            return (key, held), at

        read = _then(blocks(lambda: entry), lambda entries: list(dict(entries).items()))
    elif kind == "fixed":
        read = _logical(avro, lambda data, at: _take(data, at, avro["size"]))
    else:
        plain: dict[str, Reader] = {
            "null": lambda data, at: (None, at), "boolean": _then(_packed("<B"), lambda b: b == 1), "int": read_long, "long": read_long,
            "float": _packed("<f"), "double": _packed("<d"), "bytes": read_bytes, "string": _then(read_bytes, lambda raw: raw.decode("utf-8", "replace")),
        }
        read = _logical(avro, plain[kind])
    known[id(avro)] = read
    return read


def frame_fault(raw: bytes, schemas: dict[int, str | None]) -> str | None:
    """Why a value's five header bytes name no registered schema, or None."""
    if len(raw) < 5:
        return "short_frame"
    if raw[0]:
        return "bad_magic"
    return None if int.from_bytes(raw[1:5], "big", signed=True) in schemas else "unknown_schema"


def decode_nested(df: DataFrame, schemas: dict[int, str | None], fields: T.StructType, value: str = "value") -> DataFrame:
    """``df`` with ``status``, ``reason`` and ``fields`` decoded from ``value`` by the schema id in its header.

    ``schemas`` has the registered texts by id; one that no value names is never
    parsed.  Fields go by name at every level, and are NULL where the writer has
    none, has another type, or the value does not decode.  Reasons are those of
    :func:`tidewater.operators.decoding.decode_by_header`.
    """
    added = T.StructType([T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers: dict[int, Reader | None] = {}

        def parsed(number: int) -> Reader | None:
            if number not in readers:
                try:
                    readers[number] = reader_of(parse_schema(schemas[number]))
                except (ValueError, KeyError, TypeError):
                    readers[number] = None
            return readers[number]

        def decode(raw: bytes | None) -> tuple[str | None, dict]:
            if raw is None:
                return None, {}
            if fault := frame_fault(raw, schemas):
                return fault, {}
            if (read := parsed(int.from_bytes(raw[1:5], "big", signed=True))) is None:
                return "unsupported_schema", {}
            try:
                record = read(raw, 5)[0]
            except (Malformed, RecursionError):
                return "malformed", {}
            return None, record if isinstance(record, dict) else {}

        for batch in batches:
            values = batch[value].to_pylist()
            reasons, records = zip(*map(decode, values)) if values else ((), ())
            status = ["tombstone" if v is None else "rejected" if r else "decoded" for v, r in zip(values, reasons)]
            columns = [pa.array(status, pa.string()), pa.array(reasons, pa.string())]
            columns += [_column([r.get(f.name) for r in records], to_arrow_type(f.dataType)) for f in fields]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, *added.names])

    return df.mapInArrow(run, T.StructType([*df.schema, *added]))


def _column(values: list, kind: pa.DataType) -> pa.Array:
    """The values as an Arrow array, null where one has another type."""
    if pa.types.is_list(kind) or pa.types.is_map(kind):
        values = [v if isinstance(v, list) else None for v in values]
    try:
        return pa.array(values, kind)
    except (pa.ArrowInvalid, pa.ArrowTypeError, OverflowError):
        fitting = []
        for v in values:
            try:
                pa.array([v], kind)
            except (pa.ArrowInvalid, pa.ArrowTypeError, OverflowError):
                v = None
            fitting.append(v)
        return pa.array(fitting, kind)
