"""Avro data written under any schema: plain values encoded, and data of one schema resolved to another.

A resolution plan is built once per pair of writer and target schema, when a message
first needs it.  It turns a writer's bytes straight into the target's, so logical types
keep their bytes.  Arrays and maps become one block, and maps are sorted by their keys.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewater.functions.avro_rows import Malformed, Reader, blocks, frame_fault, read_bytes, read_long, reader_of
from tidewater.functions.avro_schema import parse_schema
from tidewater.operators.schemas import PROMOTIONS


class Unfit(ValueError):
    """A value or a writer schema doesn't fit the target schema."""


def varint(number: int) -> bytes:
    """A long as Avro writes it: zigzag, then seven bits a byte from the lowest."""
    raw, out = (number << 1) ^ (number >> 63), bytearray()
    while raw > 0x7F:
        out.append(raw & 0x7F | 0x80)
        raw >>= 7
    return bytes([*out, raw])


def _sized(raw: bytes) -> bytes:
    return varint(len(raw)) + raw


def _block(items: list[bytes]) -> bytes:
    return varint(len(items)) + b"".join(items) + b"\0" if items else b"\0"


def _entries(entries: dict[str, bytes]) -> bytes:
    keyed = sorted((key.encode(), value) for key, value in entries.items())
    return _block([_sized(key) + value for key, value in keyed])


def _whole(value: Any, bits: int) -> bool:
    return isinstance(value, int) and not isinstance(value, bool) and -(1 << bits) <= value < 1 << bits


#: Whether a plain value can stand for a type.
FITS: dict[str, Callable[[Any], bool]] = {
    "null": lambda v: v is None, "boolean": lambda v: isinstance(v, bool), "int": lambda v: _whole(v, 31), "long": lambda v: _whole(v, 63),
    "float": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool), "double": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "string": lambda v: isinstance(v, str), "bytes": lambda v: isinstance(v, (bytes, str)), "fixed": lambda v: isinstance(v, (bytes, str)),
    "enum": lambda v: isinstance(v, str), "array": lambda v: isinstance(v, list), "map": lambda v: isinstance(v, dict), "record": lambda v: isinstance(v, dict),
}


def encode(avro: dict, value: Any) -> bytes:
    """A value, as JSON gives it, under a parsed schema; a record's missing fields take their defaults.

    Text stands for bytes by its code points, as in schema defaults; a value of a union
    takes the first branch that it fits.
    """
    kind = avro["type"]
    if kind == "union":
        for number, branch in enumerate(avro["branches"]):
            if not FITS[branch["type"]](value):
                continue
            try:
                return varint(number) + encode(branch, value)
            except Unfit:
                continue
        raise Unfit(value)
    if not FITS[kind](value):
        raise Unfit(value)
    if kind == "record":
        return b"".join(encode(f["type"], value[f["name"]]) if f["name"] in value else _default(f) for f in avro["fields"])
    if kind == "array":
        return _block([encode(avro["items"], item) for item in value])
    if kind == "map":
        return _entries({key: encode(avro["values"], item) for key, item in value.items()})
    if kind in ("int", "long"):
        return varint(value)
    if kind in ("float", "double"):
        try:
            return struct.pack("<f" if kind == "float" else "<d", value)
        except OverflowError as error:
            raise Unfit(value) from error
    if kind in ("bytes", "fixed"):
        try:
            raw = value.encode("latin-1") if isinstance(value, str) else value
        except UnicodeEncodeError as error:
            raise Unfit(value) from error
        if kind == "fixed" and len(raw) != avro["size"]:
            raise Unfit(value)
        return raw if kind == "fixed" else _sized(raw)
    if kind == "enum":
        if value not in avro["symbols"]:
            raise Unfit(value)
        return varint(avro["symbols"].index(value))
    if kind == "string":
        return _sized(value.encode("utf-8", "replace"))
    return b"" if kind == "null" else bytes([value])


def _default(field: dict) -> bytes:
    if "default" not in field:
        raise Unfit(field["name"])
    return encode(field["type"], field["default"])


def _then(read: Reader, change: Callable[[Any], bytes]) -> Reader:
    def changed(data: bytes, at: int) -> tuple[bytes, int]:
        value, at = read(data, at)
        return change(value), at

    return changed


def resolver_of(writer: dict, target: dict, known: dict[tuple[int, int], Reader] | None = None) -> Reader:
    """A function (bytes, place) -> (the same datum under ``target``, next place) for data of ``writer``.

    Raises :class:`Unfit` where Avro's rules give no way from one schema to the other;
    where that depends on the value, the function does.
    """
    known = {} if known is None else known
    key = (id(writer), id(target))
    if key not in known:
        # A recursive schema meets itself again while its plan is being made.
        known[key] = lambda data, at: known[key](data, at)
        try:
            known[key] = _resolver(writer, target, known)
        except Unfit:
            del known[key]
            raise
    return known[key]


def _resolver(writer: dict, target: dict, known: dict) -> Reader:
    kind, wanted = writer["type"], target["type"]
    if kind == "union":
        return _from_union([_or_none(branch, target, known) for branch in writer["branches"]])
    if wanted == "union":
        same = [b["type"] == kind for b in target["branches"]]
        for number in sorted(range(len(same)), key=lambda n: not same[n]):
            if (resolve := _or_none(writer, target["branches"][number], known)) is not None:
                return _then(resolve, lambda raw, branch=varint(number): branch + raw)
        raise Unfit(kind)
    if kind != wanted:
        if wanted not in PROMOTIONS.get(kind, ()):
            raise Unfit(kind)
        if wanted in ("string", "bytes"):
            return _then(read_bytes, lambda raw: _sized(raw if wanted == "bytes" else raw.decode("utf-8", "replace").encode()))
        return _then(reader_of({"type": kind}), lambda value: encode(target, value))
    if kind == "record":
        return _record(writer, target, known)
    if kind == "array":
        item = resolver_of(writer["items"], target["items"], known)
        return _then(blocks(lambda: item), _block)
    if kind == "map":
        text, value = reader_of({"type": "string"}), resolver_of(writer["values"], target["values"], known)

        def entry(data: bytes, at: int) -> tuple[tuple[str, bytes], int]:
            name, at = text(data, at)
            held, at = value(data, at)
            return (name, held), at

        return _then(blocks(lambda: entry), lambda entries: _entries(dict(entries)))
    if kind == "enum":
        places = [target["symbols"].index(s) if s in target["symbols"] else target["symbols"].index(target["default"]) if "default" in target else None for s in writer["symbols"]]

        def symbol(number: int) -> bytes:
            if not 0 <= number < len(places):
                raise Malformed
            if places[number] is None:
                raise Unfit(writer["symbols"][number])
            return varint(places[number])

        return _then(read_long, symbol)
    if kind == "fixed" and writer["size"] != target["size"]:
        raise Unfit(kind)
    plain = {"type": kind, "size": writer.get("size")}
    return _then(reader_of(plain), lambda value: encode(plain, value))


def _or_none(writer: dict, target: dict, known: dict) -> Reader | None:
    try:
        return resolver_of(writer, target, known)
    except Unfit:
        return None


def _from_union(branches: list[Reader | None]) -> Reader:
    if not any(branches):
        raise Unfit("union")

    def resolve(data: bytes, at: int) -> tuple[bytes, int]:
        number, at = read_long(data, at)
        if not 0 <= number < len(branches):
            raise Malformed
        if branches[number] is None:
            raise Unfit(number)
        return branches[number](data, at)

    return resolve


def _record(writer: dict, target: dict, known: dict) -> Reader:
    """Fields by name; the writer's others are read over, and the target's others take their defaults."""
    wanted, written = {f["name"]: f["type"] for f in target["fields"]}, {f["name"] for f in writer["fields"]}
    steps = [(f["name"], resolver_of(f["type"], wanted[f["name"]], known) if f["name"] in wanted else reader_of(f["type"])) for f in writer["fields"]]
    defaults = {f["name"]: _default(f) for f in target["fields"] if f["name"] not in written}

    def resolve(data: bytes, at: int) -> tuple[bytes, int]:
        found: dict[str, Any] = dict(defaults)
        for name, step in steps:
            found[name], at = step(data, at)
        return b"".join(found[name] for name in wanted), at

    return resolve


def reencode(df: DataFrame, schemas: dict[int, str | None], target_id: int, value: str = "value") -> DataFrame:
    """``df`` with ``new_value``, its framed value under the schema ``target_id``, or the ``reason`` why there is none.

    ``schemas`` has the registered texts by id.  NULL stays NULL without a reason.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, plans = parse_schema(schemas[target_id]), {}
        header = b"\0" + target_id.to_bytes(4, "big", signed=True)

        def plan(number: int) -> Reader | str:
            if number not in plans:
                try:
                    plans[number] = resolver_of(parse_schema(schemas[number]), target)
                except Unfit:
                    plans[number] = "unresolvable"
                except (ValueError, KeyError, TypeError):
                    plans[number] = "unsupported_schema"
            return plans[number]

        def change(raw: bytes | None) -> tuple[bytes | None, str | None]:
            fault = None if raw is None else frame_fault(raw, schemas)
            if raw is None or fault:
                return None, fault
            resolve = plan(int.from_bytes(raw[1:5], "big", signed=True))
            if isinstance(resolve, str):
                return None, resolve
            try:
                return header + resolve(raw, 5)[0], None
            except Unfit:
                return None, "unresolvable"
            except (Malformed, RecursionError):
                return None, "malformed"

        for batch in batches:
            changed = [change(raw) for raw in batch[value].to_pylist()]
            yield pa.record_batch(
                [*batch.columns, pa.array([c[0] for c in changed], pa.binary()), pa.array([c[1] for c in changed], pa.string())],
                [*batch.schema.names, "new_value", "reason"],
            )

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField("new_value", T.BinaryType()), T.StructField("reason", T.StringType())]))


def encode_json(df: DataFrame, schema: str, schema_id: int, text: str = "json") -> DataFrame:
    """``df`` with ``new_value``: its JSON text as a framed value under any schema, NULL where the text doesn't fit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        avro, header = parse_schema(schema), b"\0" + schema_id.to_bytes(4, "big", signed=True)

        def refuse(name: str) -> None:
            raise ValueError(f"{name} is no JSON")

        def change(raw: str | None) -> bytes | None:
            try:
                return None if raw is None else header + encode(avro, json.loads(raw, parse_constant=refuse))
            except (ValueError, RecursionError):
                return None

        for batch in batches:
            yield pa.record_batch([*batch.columns, pa.array(map(change, batch[text].to_pylist()), pa.binary())], [*batch.schema.names, "new_value"])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField("new_value", T.BinaryType())]))


#: Avro types of column types, as schemas write them.
AVRO_TYPES = {
    T.BooleanType(): "boolean", T.IntegerType(): "int", T.LongType(): "long", T.FloatType(): "float", T.DoubleType(): "double",
    T.StringType(): "string", T.BinaryType(): "bytes", T.DateType(): {"type": "int", "logicalType": "date"},
    T.TimestampType(): {"type": "long", "logicalType": "timestamp-micros"}, T.TimestampNTZType(): {"type": "long", "logicalType": "timestamp-micros"},
}


def record_schema(name: str, columns: T.StructType, required: tuple[str, ...] = ()) -> dict:
    """The Avro record of a table's columns, each of which may be null unless ``required``."""
    fields = [{"name": c.name, "type": AVRO_TYPES[c.dataType] if c.name in required else ["null", AVRO_TYPES[c.dataType]]} for c in columns]
    return {"type": "record", "name": name, "fields": fields}


def encode_columns(df: DataFrame, schema: dict, name: str) -> DataFrame:
    """``df`` with ``name``: the columns that the fields of a record schema name, as one Avro datum.

    Each distinct value of a batch's column is encoded once; Arrow joins the fields of all rows.
    """

    def encoded(column: pa.Array, avro: dict) -> pa.Array:
        if pa.types.is_temporal(column.type):
            column = column.cast(pa.int32() if pa.types.is_date32(column.type) else pa.int64())
        coded = column.dictionary_encode()
        values = [encode(avro, value) for value in coded.dictionary.to_pylist()]
        if column.null_count:
            values.append(encode(avro, None))
        return pa.array(values, pa.binary()).take(coded.indices.fill_null(len(values) - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = parse_schema(json.dumps(schema))["fields"]
        for batch in batches:
            parts = [encoded(batch[f["name"]], f["type"]) for f in fields]
            yield pa.record_batch([*batch.columns, pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.binary()))], [*batch.schema.names, name])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField(name, T.BinaryType())]))
