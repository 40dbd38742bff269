"""Publish-side record handling: JSON parsing, schema validation, message keys
and Avro encoding of records and keys.

JSON is parsed JVM-side with ``try_parse_json``; members are type-checked on
the parsed variant, because a string conversion would turn ``{"email": 1}``
into the string "1".
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import wire

RECORD_FIELDS = ("email", "firstName", "lastName")


@contextlib.contextmanager
def duplicate_members_last_wins(spark: SparkSession) -> Iterator[None]:
    """Parse JSON objects with repeated member names, the last one winning.

    The setting is read when the plan is analysed, so it only needs to hold
    while the DataFrame is built; the session's own value is restored.
    """
    key = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def parse_records(df: DataFrame, json_col: str = "json", fields: tuple[str, ...] = RECORD_FIELDS) -> DataFrame:
    """Add ``parsed`` and one string column per field, plus the check
    ``reason`` (not_json, missing_field, wrong_type or NULL when valid).

    Strict JSON: one object with nothing but white space after it.  The parser
    stops at the end of the first value, so the text must also parse as the only
    element of an array and as a member of an object, which no text after the
    object survives.  A
    member that is absent, null or not a string gives a NULL field.
    Build the result inside :func:`duplicate_members_last_wins` so repeated
    member names resolve to their last value.
    """
    text = F.col(json_col)
    parsed = df.withColumn("__json_v", F.try_parse_json(text)).withColumn(
        "__json_w", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    ).withColumn("__json_m", F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))))
    is_object = (
        F.col("__json_v").isNotNull()
        & F.col("__json_m").isNotNull()
        & F.expr("startswith(schema_of_variant(__json_v), 'OBJECT')")
        & (F.expr("array_size(try_variant_get(__json_w, '$', 'array<variant>'))") == 1)
    )
    out = parsed.withColumn("parsed", F.coalesce(is_object, F.lit(False)))
    types = {f: F.expr(f"schema_of_variant(try_variant_get(__json_v, '$.{f}'))") for f in fields}
    missing = None
    wrong = None
    for f, t in types.items():
        m = t.isNull() | (t == "VOID")
        w = t != "STRING"
        missing = m if missing is None else missing | m
        wrong = w if wrong is None else wrong | w
    reason = (
        F.when(~F.col("parsed"), "not_json").when(missing, "missing_field").when(wrong, "wrong_type")
    )
    out = out.withColumn("reason", reason)
    out = out.withColumns(
        {
            f: F.when(F.col("parsed") & (types[f] == "STRING"), F.expr(f"try_variant_get(__json_v, '$.{f}', 'string')"))
            for f in fields
        }
    )
    return out.drop("__json_v", "__json_w", "__json_m")


def split_valid(df: DataFrame, json_col: str = "json") -> tuple[DataFrame, DataFrame]:
    """The records that fit the three-string schema, and the rejects with their
    reason, as two outputs of the same classification."""
    checked = parse_records(df, json_col)
    return checked.where(F.col("reason").isNull()), checked.where(F.col("reason").isNotNull())


def with_message_key(df: DataFrame, key_col: str = "key") -> DataFrame:
    """Add ``msg_key``: the supplied key when present and not empty (kept
    exactly), else a fresh random version-4 UUID; and ``generated``.

    ``uuid()`` draws new values whenever the plan runs, so materialise the
    result before reading it twice.
    """
    k = F.col(key_col)
    supplied = k.isNotNull() & (k != "")
    return df.withColumn("generated", ~supplied).withColumn("msg_key", F.when(supplied, k).otherwise(F.expr("uuid()")))


def encode_record(schema_id: int, fields: tuple[str, ...] = RECORD_FIELDS) -> Column:
    """A framed Avro value of a record of string fields under ``schema_id``."""
    return wire.framed(schema_id, *[wire.avro_string(F.col(f)) for f in fields])


def encode_key(key: Column, schema_id: int = 3) -> Column:
    """A framed Avro string key under the key schema id."""
    return wire.framed(schema_id, wire.avro_string(key))


def blocked_row_number(df: DataFrame, group: list[str], order: list[str], block: int = 1 << 20) -> DataFrame:
    """Add ``seq``: 1, 2, ... per ``group`` in ``order`` (unique together, the last an integer).

    Rows are numbered inside (group, block of the last ``order`` values) windows, and
    each block is offset by the row count of the group's earlier blocks, a
    small per-block table, so no window partition holds a whole group.
    """
    b = df.withColumn("__blk", F.floor(F.col(order[-1]) / block))
    blocks = [*order[:-1], "__blk"]
    counts = b.groupBy(*group, *blocks).agg(F.count(F.lit(1)).alias("__n"))
    wg = Window.partitionBy(*group).orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__base", F.coalesce(F.sum("__n").over(wg), F.lit(0))).drop("__n")
    wl = Window.partitionBy(*group, *blocks).orderBy(order[-1])
    local = b.withColumn("__r", F.row_number().over(wl))
    return local.join(offsets, [*group, *blocks]).withColumn("seq", F.col("__base") + F.col("__r")).drop("__blk", "__r", "__base")
