"""A plain-Python Avro binary reader used as an independent check in tests."""


class Fail(Exception):
    pass


def read_long(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    shift, raw = 0, 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise Fail("eof")
        b = buf[pos]
        pos += 1
        raw |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            bits = 32 if max_bytes == 5 else 64
            raw &= (1 << bits) - 1
            val = (raw >> 1) ^ -(raw & 1)
            return val, pos
    raise Fail("varint too long")


def read(schema, buf: bytes, pos: int):
    t = schema["type"]
    if t == "null":
        return None, pos
    if t == "string" or t == "bytes":
        n, pos = read_long(buf, pos, 5)
        if n < 0 or pos + n > len(buf):
            raise Fail("length")
        raw = buf[pos : pos + n]
        return (raw.decode("utf-8", "replace") if t == "string" else raw), pos + n
    if t == "int":
        return read_long(buf, pos, 5)
    if t == "long":
        return read_long(buf, pos, 10)
    if t == "boolean":
        if pos >= len(buf):
            raise Fail("eof")
        return buf[pos] == 1, pos + 1
    if t == "record":
        out = {}
        for f in schema["fields"]:
            out[f["name"]], pos = read(f["type"], buf, pos)
        return out, pos
    if t == "union":
        i, pos = read_long(buf, pos, 5)
        if i < 0 or i >= len(schema["branches"]):
            raise Fail("branch")
        return read(schema["branches"][i], buf, pos)
    raise Fail(t)


def decode(schema, buf: bytes | None):
    """The decoded record, or None when the datum is incomplete or invalid."""
    if buf is None:
        return None
    try:
        return read(schema, buf, 0)[0]
    except Fail:
        return None


def zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_string(s: str) -> bytes:
    raw = s.encode("utf-8")
    return zigzag_varint(len(raw)) + raw
