"""Avro binary encoding of flat records, for framed topic messages.

Spark's own ``from_avro``/``to_avro`` live in the optional spark-avro module.
Where it is missing, these helpers encode and decode message bodies inside
Arrow-batched pandas UDFs (:mod:`tally.sources.wire`).  Only what the ledger's
records use is supported: primitive fields, enums and unions of primitives,
with fields resolved by name between writer and reader.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass
from functools import lru_cache


class AvroError(ValueError):
    """The bytes are not exactly one record of the writer schema."""


@dataclass(frozen=True)
class Field:
    name: str
    kind: str                      # null boolean int long float double bytes string enum union
    symbols: tuple = ()            # enum symbols
    branches: tuple = ()           # union branches, each a Field without a name


def _field_type(name: str, t) -> Field:
    if isinstance(t, list):
        return Field(name, "union", branches=tuple(_field_type("", b) for b in t))
    if isinstance(t, dict):
        kind = t.get("type")
        if kind == "enum":
            return Field(name, "enum", symbols=tuple(t["symbols"]))
        if isinstance(kind, (dict, list)) or kind in ("record", "array", "map", "fixed"):
            raise ValueError(f"unsupported Avro type for field {name!r}: {kind}")
        return Field(name, kind)
    return Field(name, t)


@lru_cache(maxsize=256)
def parse_schema(text: str) -> tuple[Field, ...]:
    """The fields of a flat Avro record schema given as JSON text."""
    doc = json.loads(text)
    if doc.get("type") != "record":
        raise ValueError("only record schemas are supported")
    return tuple(_field_type(f["name"], f["type"]) for f in doc["fields"])


def _zigzag(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def _varint(n: int) -> bytes:
    n = _zigzag(n) & 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while n >= 0x80:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _encode_value(f: Field, v, out: bytearray) -> None:
    k = f.kind
    if k == "null":
        return
    if k == "boolean":
        out.append(1 if v else 0)
    elif k in ("int", "long"):
        out += _varint(int(v))
    elif k == "float":
        out += struct.pack("<f", float(v))
    elif k == "double":
        out += struct.pack("<d", float(v))
    elif k == "string":
        b = v.encode("utf-8")
        out += _varint(len(b)) + b
    elif k == "bytes":
        out += _varint(len(v)) + bytes(v)
    elif k == "enum":
        out += _varint(f.symbols.index(v))
    elif k == "union":
        for i, b in enumerate(f.branches):
            if (v is None) == (b.kind == "null"):
                out += _varint(i)
                _encode_value(b, v, out)
                return
        raise ValueError(f"no union branch for {v!r}")
    else:
        raise ValueError(f"unsupported Avro type {k}")


def encode(fields: tuple[Field, ...], values: dict) -> bytes:
    """One record as Avro binary; ``values`` maps field names to values."""
    out = bytearray()
    for f in fields:
        _encode_value(f, values.get(f.name), out)
    return bytes(out)


class _Reader:
    __slots__ = ("buf", "pos")

    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > len(self.buf):
            raise AvroError("record is cut short")
        b = self.buf[self.pos:self.pos + n]
        self.pos += n
        return b

    def varint(self) -> int:
        shift = 0
        n = 0
        while True:
            if self.pos >= len(self.buf):
                raise AvroError("record is cut short")
            b = self.buf[self.pos]
            self.pos += 1
            n |= (b & 0x7F) << shift
            if b < 0x80:
                break
            shift += 7
            if shift > 63:
                raise AvroError("varint too long")
        if n >> 64:
            raise AvroError("number does not fit 64 bits")
        return (n >> 1) ^ -(n & 1)


def _decode_value(f: Field, r: _Reader):
    k = f.kind
    if k == "null":
        return None
    if k == "boolean":
        return r.take(1)[0] == 1
    if k in ("int", "long"):
        return r.varint()
    if k == "float":
        return struct.unpack("<f", r.take(4))[0]
    if k == "double":
        return struct.unpack("<d", r.take(8))[0]
    if k == "string":
        try:
            return r.take(r.varint()).decode("utf-8")
        except UnicodeDecodeError as e:
            raise AvroError("string is not UTF-8") from e
    if k == "bytes":
        return r.take(r.varint())
    if k == "enum":
        i = r.varint()
        if not 0 <= i < len(f.symbols):
            raise AvroError("enum index out of range")
        return f.symbols[i]
    if k == "union":
        i = r.varint()
        if not 0 <= i < len(f.branches):
            raise AvroError("union index out of range")
        return _decode_value(f.branches[i], r)
    raise AvroError(f"unsupported Avro type {k}")


def decode(fields: tuple[Field, ...], body: bytes) -> dict:
    """Exactly one record from ``body``; leftover bytes are an error."""
    r = _Reader(body)
    values = {f.name: _decode_value(f, r) for f in fields}
    if r.pos != len(body):
        raise AvroError("bytes left after the record")
    return values


def frame(schema_id: int, body: bytes) -> bytes:
    """A framed message value: magic byte 0, big-endian schema id, body."""
    return b"\x00" + struct.pack(">i", schema_id) + body
