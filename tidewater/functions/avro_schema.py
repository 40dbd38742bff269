"""Avro schema texts: parsing, canonical comparison and Spark type mapping.

Schemas are parsed on the driver once per job; they are small registry
entries, never data.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")


class SchemaError(ValueError):
    """Raised for schema texts that are not valid Avro or not supported."""


def parse_schema(text: str) -> Any:
    """Parse an Avro schema text into a resolved structure.

    Named types are inlined, so the result is a tree of dicts of the form
    ``{"type": <name>, ...}``; unions become ``{"type": "union", "branches": [...]}``.
    """
    try:
        raw = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise SchemaError(f"schema text is not JSON: {exc}") from exc
    return _resolve(raw, {}, None)


def _full_name(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def _resolve(node: Any, named: dict[str, Any], namespace: str | None) -> Any:
    if isinstance(node, str):
        if node in PRIMITIVES:
            return {"type": node}
        key = _full_name(node, namespace)
        if key in named:
            return named[key]
        if node in named:
            return named[node]
        raise SchemaError(f"unknown type name {node!r}")
    if isinstance(node, list):
        return {"type": "union", "branches": [_resolve(b, named, namespace) for b in node]}
    if not isinstance(node, dict) or "type" not in node:
        raise SchemaError(f"not an Avro schema: {node!r}")
    kind = node["type"]
    if isinstance(kind, (dict, list)):
        return _resolve(kind, named, namespace)
    if kind in PRIMITIVES:
        out = {"type": kind}
        if "logicalType" in node:
            out["logicalType"] = node["logicalType"]
            for extra in ("precision", "scale"):
                if extra in node:
                    out[extra] = node[extra]
        return out
    if kind == "record" or kind == "error":
        ns = node.get("namespace", namespace)
        full = _full_name(node["name"], ns)
        rec: dict[str, Any] = {"type": "record", "name": full, "fields": []}
        named[full] = rec
        child_ns = full.rsplit(".", 1)[0] if "." in full else ns
        for f in node.get("fields", []):
            field = {"name": f["name"], "type": _resolve(f["type"], named, child_ns)}
            if "default" in f:
                field["default"] = f["default"]
            rec["fields"].append(field)
        return rec
    if kind == "enum":
        full = _full_name(node["name"], node.get("namespace", namespace))
        out = {"type": "enum", "name": full, "symbols": list(node["symbols"])}
        if "default" in node:
            out["default"] = node["default"]
        named[full] = out
        return out
    if kind == "fixed":
        full = _full_name(node["name"], node.get("namespace", namespace))
        out = {"type": "fixed", "name": full, "size": int(node["size"])}
        named[full] = out
        return out
    if kind == "array":
        return {"type": "array", "items": _resolve(node["items"], named, namespace)}
    if kind == "map":
        return {"type": "map", "values": _resolve(node["values"], named, namespace)}
    raise SchemaError(f"unknown Avro type {kind!r}")


def same_schema_text(a: str, b: str) -> bool:
    """True when two schema texts parse to equal JSON values."""
    try:
        return json.loads(a) == json.loads(b)
    except (TypeError, ValueError):
        return False


def is_string_schema(text: str | None) -> bool:
    """True when a schema text is the bare Avro ``string`` schema."""
    if text is None:
        return False
    try:
        parsed = parse_schema(text)
    except SchemaError:
        return False
    return parsed == {"type": "string"}


def non_null_branch(union: dict) -> Any | None:
    """The single non-null branch of a ``["null", T]`` style union, else None."""
    branches = [b for b in union["branches"] if b["type"] != "null"]
    if len(branches) == 1 and len(union["branches"]) == 2:
        return branches[0]
    return None


def spark_type(avro: Any) -> T.DataType:
    """Spark's documented mapping of an Avro type to a Spark SQL type."""
    kind = avro["type"]
    simple = {
        "null": T.NullType(),
        "boolean": T.BooleanType(),
        "int": T.IntegerType(),
        "long": T.LongType(),
        "float": T.FloatType(),
        "double": T.DoubleType(),
        "bytes": T.BinaryType(),
        "string": T.StringType(),
        "enum": T.StringType(),
        "fixed": T.BinaryType(),
    }
    if kind in simple:
        return simple[kind]
    if kind == "record":
        return T.StructType(
            [T.StructField(f["name"], spark_type(f["type"]), True) for f in avro["fields"]]
        )
    if kind == "array":
        return T.ArrayType(spark_type(avro["items"]), True)
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(avro["values"]), True)
    if kind == "union":
        single = non_null_branch(avro)
        if single is not None:
            return spark_type(single)
        members = [b for b in avro["branches"] if b["type"] != "null"]
        return T.StructType(
            [T.StructField(f"member{i}", spark_type(b), True) for i, b in enumerate(members)]
        )
    raise SchemaError(f"no Spark type for {kind!r}")


def value_type(avro: Any) -> T.DataType:
    """Like :func:`spark_type`, with dates, timestamps and decimals for the logical types."""
    named = {"date": T.DateType(), "timestamp-millis": T.TimestampType(), "timestamp-micros": T.TimestampType()}
    kind, logical = avro["type"], avro.get("logicalType")
    if logical in named:
        return named[logical]
    if logical == "decimal":
        return T.DecimalType(avro["precision"], avro.get("scale", 0))
    if kind == "record":
        return T.StructType([T.StructField(f["name"], value_type(f["type"])) for f in avro["fields"]])
    if kind == "array":
        return T.ArrayType(value_type(avro["items"]))
    if kind == "map":
        return T.MapType(T.StringType(), value_type(avro["values"]))
    single = non_null_branch(avro) if kind == "union" else None
    return spark_type(avro) if single is None else value_type(single)


def widened(held: T.DataType, new: T.DataType) -> T.DataType:
    """``held`` with the fields that only ``new`` has, at every level; where types differ, ``held`` stays."""
    if isinstance(held, T.StructType) and isinstance(new, T.StructType):
        types = {f.name: f.dataType for f in held}
        for f in new:
            types[f.name] = widened(types[f.name], f.dataType) if f.name in types else f.dataType
        return T.StructType([T.StructField(name, kind) for name, kind in types.items()])
    if isinstance(held, T.ArrayType) and isinstance(new, T.ArrayType):
        return T.ArrayType(widened(held.elementType, new.elementType))
    if isinstance(held, T.MapType) and isinstance(new, T.MapType):
        return T.MapType(held.keyType, widened(held.valueType, new.valueType))
    return held


def record_fields(avro: Any) -> list[dict]:
    """Top-level fields of a record schema (empty for non-record schemas)."""
    return list(avro["fields"]) if avro.get("type") == "record" else []
