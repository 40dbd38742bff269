"""Message-level decoding: header checks, keys, values and pinned reads.

All functions are narrow DataFrame transformations (no shuffle), so they can
run before deduplication and let the shuffle carry only decoded columns.
"""

from __future__ import annotations

from typing import Any, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import wire
from tidewater.functions.avro_decode import decode
from tidewater.functions.avro_schema import parse_schema, spark_type
from tidewater.sources.registry import Registry

# Output columns of a decoded signup value: every field any registered
# value schema carries, matched by name.
SIGNUP_FIELDS: dict[str, T.DataType] = {
    "email": T.StringType(),
    "firstName": T.StringType(),
    "lastName": T.StringType(),
    "age": T.IntegerType(),
    "country": T.StringType(),
}

STRING_SCHEMA = parse_schema('"string"')


def registry_fields(registry: Registry) -> dict[str, T.DataType]:
    """Every top-level field name of the registry's record schemas, first type wins."""
    out: dict[str, T.DataType] = {}
    for sid in sorted(registry.avro):
        avro = registry.avro[sid]
        if avro["type"] != "record":
            continue
        for f in avro["fields"]:
            out.setdefault(f["name"], spark_type(f["type"]))
    return out


def decode_by_header(
    df: DataFrame,
    registry: Registry,
    value: str = "value",
    fields: Mapping[str, T.DataType] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Decode every value by the schema id in its own header, fields by name.

    Adds ``schema_id`` (bytes 2-5 when the value has 5 or more bytes),
    ``status`` (tombstone, rejected or decoded), ``reason`` (short_frame,
    bad_magic, unknown_schema, unsupported_schema or malformed; the first failing
    check) and one column per field.  Fields are NULL unless the value decoded; a field the
    writer schema lacks is NULL.
    """
    fields = dict(fields if fields is not None else SIGNUP_FIELDS)
    sid = f"{prefix}schema_id"
    with_id = df.withColumn(sid, wire.header_schema_id(F.col(value)))
    layouts = registry.layouts()
    layout = F.lit(-1)
    for number, (_, ids) in enumerate(layouts):
        layout = F.when(F.col(sid).isin(ids), number).otherwise(layout)
    schemas = {number: avro for number, (avro, _) in enumerate(layouts)} or {-2: STRING_SCHEMA}
    decoded = decode(with_id.withColumn("__layout", layout), value, 6, schemas, selector="__layout", outputs=fields).result(
        ok_name="__datum_ok", prefix=prefix
    )
    v = F.col(value)
    registered = F.col(sid).isin(registry.ids) if registry.ids else F.lit(False)
    reason = (
        F.when(v.isNull(), F.lit(None))
        .when(F.octet_length(v) < 5, "short_frame")
        .when(~wire.has_magic(v), "bad_magic")
        .when(~registered, "unknown_schema")
        .when(F.col("__layout") < 0, "unsupported_schema")
        .when(~F.col("__datum_ok"), "malformed")
    )
    status = F.when(v.isNull(), "tombstone").when(reason.isNotNull(), "rejected").otherwise("decoded")
    out = decoded.withColumn(f"{prefix}reason", reason).withColumn(f"{prefix}status", status)
    ok = F.col(f"{prefix}status") == "decoded"
    out = out.withColumns({f"{prefix}{name}": F.when(ok, F.col(f"{prefix}{name}")) for name in fields})
    return out.drop("__datum_ok", "__layout")


def decode_key(df: DataFrame, registry: Registry, key: str = "key") -> DataFrame:
    """Decode every message key from its framed Avro string form.

    Adds ``key_format``: NULL for a NULL key; ``avro`` when the key has at
    least 5 bytes, the magic byte, an id whose schema is the string schema,
    and a complete Avro string after the header; otherwise ``invalid``.  Adds
    ``msg_key``, the decoded string of avro keys (invalid UTF-8 becomes
    U+FFFD), else NULL.  Bytes after the string are ignored.
    """
    k = F.col(key)
    with_id = df.withColumn("__key_sid", wire.header_schema_id(k))
    dec = decode(with_id, key, 6, {"s": STRING_SCHEMA}, outputs={"value": T.StringType()}).result(
        ok_name="__key_ok", prefix="__key_"
    )
    string_ids = registry.string_ids
    framed_ok = (
        (F.octet_length(k) >= 5)
        & wire.has_magic(k)
        & (F.col("__key_sid").isin(string_ids) if string_ids else F.lit(False))
        & F.col("__key_ok")
    )
    fmt = F.when(k.isNull(), F.lit(None)).when(framed_ok, "avro").otherwise("invalid")
    return (
        dec.withColumn("key_format", fmt)
        .withColumn("msg_key", F.when(F.col("key_format") == "avro", F.col("__key_value")))
        .drop("__key_sid", "__key_ok", "__key_value")
    )


def decode_pinned(df: DataFrame, schema: Any, value: str = "value", prefix: str = "") -> DataFrame:
    """Decode every value with one fixed schema, skipping 5 header bytes unchecked.

    This is a plain read of history with the reader's schema: fields are
    taken by position in that schema, so a value written under another schema
    can land in the wrong columns without error.  A NULL value, too few bytes,
    a negative length or a bad union index make every field NULL.  Adds
    ``{prefix}ok`` and one column per field of the schema.
    """
    return decode(df, value, 6, {"pinned": schema}).result(ok_name=f"{prefix}ok", prefix=prefix)
