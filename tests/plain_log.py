"""The message log read by plain Python, for tests that recount what the jobs report."""

import dataclasses
import datetime as dt
import json

from conftest import data_dir
from plain_avro import Fail, decode, read

from tidewater.functions.avro_schema import SchemaError, parse_schema


@dataclasses.dataclass
class Message:
    topic: str
    partition: int
    offset: int
    timestamp: dt.datetime
    key: bytes | None
    value: bytes | None
    row: object
    copies: int = 1
    #: The key's text, or None where it isn't framed.
    name: str | None = None
    schema_id: int | None = None
    #: ``decoded``, ``tombstone``, or why the value can't be read.
    status: str = "tombstone"
    user: dict = dataclasses.field(default_factory=dict)

    @property
    def place(self):
        return self.topic, self.partition, self.offset

    @property
    def email(self):
        """The normalised email of a readable value: trimmed, each letter in lower case."""
        return normal(self.user.get("email"))


def normal(email):
    return None if email is None else "".join(c.lower()[0] for c in email.strip())


def rows(spark, name):
    return spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").collect()


def schemas(spark):
    """The parsed Avro schema of every registered id, None for other types."""
    found = {}
    for r in rows(spark, "schema_versions"):
        try:
            found[r["schema_id"]] = parse_schema(r["schema_str"]) if r["schema_type"] == "AVRO" else None
        except SchemaError:
            found[r["schema_id"]] = None
    return found


def _status(value, known):
    if len(value) < 5:
        return "short_frame", {}
    if value[0]:
        return "bad_magic", {}
    number = int.from_bytes(value[1:5], "big")
    if number not in known:
        return "unknown_schema", {}
    user = known[number] and decode(known[number], value[5:])
    return ("malformed", {}) if user is None else ("decoded", user if isinstance(user, dict) else {})


def messages(spark):
    """Every message once, in order of topic, partition and offset."""
    known, found = schemas(spark), {}
    strings = {number for number, schema in known.items() if schema == {"type": "string"}}
    for r in rows(spark, "topic_messages"):
        place = r["topic"], r["partition"], r["offset"]
        if place in found:
            found[place].copies += 1
            continue
        key, value = (None if r[c] is None else bytes(r[c]) for c in ("key", "value"))
        m = found[place] = Message(*place, r["timestamp"], key, value, r)
        if key and len(key) >= 5 and key[0] == 0 and int.from_bytes(key[1:5], "big") in strings:
            try:
                m.name = read({"type": "string"}, key, 5)[0]
            except Fail:
                pass
        if value is not None:
            m.schema_id = int.from_bytes(value[1:5], "big", signed=True) if len(value) >= 5 else None
            m.status, m.user = _status(value, known)
    return [found[place] for place in sorted(found)]


def outcome(request, subjects):
    """What becomes of a publish request: ``published``, or the first check it fails."""
    def refuse(_):
        raise ValueError

    if f"{request['topic']}-value" not in subjects:
        return "unknown_topic"
    try:
        record = json.loads(request["json"] or "", parse_constant=refuse)
    except ValueError:
        return "not_json"
    if not isinstance(record, dict):
        return "not_json"
    values = [record.get(name) for name in ("email", "firstName", "lastName")]
    return "missing_field" if None in values else "published" if all(isinstance(v, str) for v in values) else "wrong_type"
