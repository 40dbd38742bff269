"""The schema registry as a table.

The registry export has one row per (subject, version) with the schema's
global id, type and text.  It is configuration-sized: a handful of subjects
with a few versions each.  Jobs that generate decoding expressions read the
distinct schemas to the driver once, like a client fetching schemas from a
registry service.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.avro_decode import compile_schema
from tidewater.functions.avro_schema import SchemaError, is_string_schema, parse_schema

class RegistryError(LookupError):
    """Raised when a subject has no usable schema."""


@dataclass
class Registry:
    """Schemas by global id, as needed to decode messages by their header."""

    texts: dict[int, str] = field(default_factory=dict)
    types: dict[int, str] = field(default_factory=dict)
    avro: dict[int, Any] = field(default_factory=dict)

    @property
    def ids(self) -> list[int]:
        """Every registered schema id, whatever its type or state."""
        return sorted(self.texts)

    @property
    def string_ids(self) -> list[int]:
        """Ids whose schema is the bare Avro string schema (message keys)."""
        return sorted(i for i, t in self.texts.items() if self.types.get(i) == "AVRO" and is_string_schema(t))

    def layouts(self) -> list[tuple[Any, list[int]]]:
        """Each distinct Avro schema that the expression decoder reads, with its ids.

        Left out are texts that are no Avro schema and schemas with arrays, maps or
        recursion; messages under those ids don't decode, and others are not affected.
        """
        found: dict[str, tuple[Any, list[int]]] = {}
        for sid, avro in sorted(self.avro.items()):
            try:
                compile_schema(avro)
            except (SchemaError, RecursionError):
                continue
            found.setdefault(json.dumps(avro, sort_keys=True), (avro, []))[1].append(sid)
        return list(found.values())


def load_registry(schema_versions: DataFrame) -> Registry:
    """Read the distinct (schema_id, schema_type, schema_str) of the registry.

    Soft-deleted versions are included: a message written with a schema that
    was later deleted still names a registered id.
    """
    rows = (
        schema_versions.select("schema_id", "schema_type", "schema_str")
        .where(F.col("schema_id").isNotNull())
        .distinct()
        .collect()
    )
    reg = Registry()
    for r in sorted(rows, key=lambda r: (r.schema_id, r.schema_str or "")):
        sid = int(r.schema_id)
        if sid in reg.texts:
            continue
        reg.texts[sid] = r.schema_str
        reg.types[sid] = (r.schema_type or "AVRO").upper()
        if reg.types[sid] == "AVRO" and r.schema_str is not None:
            try:
                reg.avro[sid] = parse_schema(r.schema_str)
            except SchemaError:
                pass
    return reg


def latest_schemas(schema_versions: DataFrame) -> DataFrame:
    """The newest live (not soft-deleted) version of every subject.

    Subjects whose versions are all deleted give no row.
    """
    live = schema_versions.where(~F.col("deleted"))
    best = F.max_by(
        F.struct("version", "schema_id", "schema_type", "schema_str"), "version"
    ).alias("best")
    return live.groupBy("subject").agg(best).select("subject", "best.*")


def latest_value_schema(schema_versions: DataFrame, subject: str) -> tuple[int, int, Any]:
    """(version, schema_id, parsed schema) of a subject's newest live version.

    Read once at job start; raises ``RegistryError`` when the subject has none.
    """
    row = (
        schema_versions.where((F.col("subject") == subject) & ~F.col("deleted"))
        .orderBy(F.col("version").desc())
        .select("version", "schema_id", "schema_type", "schema_str")
        .limit(1)
        .collect()
    )
    if not row:
        raise RegistryError(f"no live schema is registered under subject {subject!r}")
    r = row[0]
    if (r.schema_type or "AVRO").upper() != "AVRO":
        raise RegistryError(f"subject {subject!r} is not an Avro subject")
    return int(r.version), int(r.schema_id), parse_schema(r.schema_str)


def schema_version(schema_versions: DataFrame, subject: str, version: int) -> Any:
    """The parsed schema of one pinned subject version."""
    row = (
        schema_versions.where((F.col("subject") == subject) & (F.col("version") == version))
        .select("schema_str")
        .limit(1)
        .collect()
    )
    if not row:
        raise RegistryError(f"subject {subject!r} has no version {version}")
    return parse_schema(row[0].schema_str)


def schema_id_of(schema_versions: DataFrame, subject: str, version: int) -> int:
    """The id of one pinned subject version."""
    row = schema_versions.where((F.col("subject") == subject) & (F.col("version") == version)).select("schema_id").first()
    if row is None:
        raise RegistryError(f"subject {subject!r} has no version {version}")
    return int(row.schema_id)


def versions_in_order(schema_versions: DataFrame) -> DataFrame:
    """Live Avro versions of every subject with the previous live version beside each."""
    live = schema_versions.where(~F.col("deleted") & (F.upper("schema_type") == "AVRO"))
    w = Window.partitionBy("subject").orderBy("version")
    return live.select(
        "subject",
        "version",
        "schema_str",
        F.lag("version").over(w).alias("previous_version"),
        F.lag("schema_str").over(w).alias("previous_schema_str"),
    )
