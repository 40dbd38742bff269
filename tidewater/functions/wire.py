"""The message wire format: a 5-byte header in front of an Avro datum.

Byte 1 is the magic byte 0x00, bytes 2-5 the big-endian schema id, and the
Avro datum follows.  Everything here is a plain column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5
MAGIC = b"\x00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_header(value: Column | str) -> Column:
    """The bare Avro payload: the value without its first five bytes, unchecked.

    NULL stays NULL; a value of five bytes or fewer gives an empty binary.
    """
    v = _col(value)
    return F.substring(v, HEADER_BYTES + 1, 2147483647)


def header_schema_id(value: Column | str) -> Column:
    """Bytes 2-5 as a signed big-endian int when the value has 5 or more bytes."""
    v = _col(value)
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(v) >= HEADER_BYTES, signed.cast("int"))


def has_magic(value: Column | str) -> Column:
    """True when the first byte is the magic byte 0x00."""
    v = _col(value)
    return F.substring(v, 1, 1) == F.lit(bytearray(MAGIC))


def frame_header(schema_id: Column | int) -> Column:
    """The 5-byte header for a schema id."""
    sid = F.lit(schema_id) if isinstance(schema_id, int) else schema_id
    return F.concat(
        F.lit(bytearray(MAGIC)),
        F.unhex(F.lpad(F.hex(sid.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")),
    )


def zigzag_varint(n: Column) -> Column:
    """Avro's zigzag varint of a non-negative long below 2**31, as binary."""
    z = n.cast("bigint") * 2
    groups = []
    for i in range(5):
        more = z >= F.lit(1 << (7 * (i + 1)))
        byte = F.shiftright(z, 7 * i).bitwiseAND(F.lit(127)) + F.when(more, 128).otherwise(0)
        hexed = F.lpad(F.hex(byte), 2, "0")
        groups.append(hexed if i == 0 else F.when(z >= F.lit(1 << (7 * i)), hexed).otherwise(F.lit("")))
    return F.unhex(F.concat(*groups))


def avro_string(s: Column) -> Column:
    """An Avro ``string`` datum: zigzag-varint UTF-8 byte length, then the bytes."""
    return F.concat(zigzag_varint(F.octet_length(s)), F.encode(s, "UTF-8"))


def framed(schema_id: Column | int, *datums: Column) -> Column:
    """Header for ``schema_id`` followed by the concatenated datums."""
    return F.concat(frame_header(schema_id), *datums)
