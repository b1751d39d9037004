"""A plain-Python reader of bare Avro records, used only as the tests' yardstick."""

from __future__ import annotations

import struct


class Problem(Exception):
    def __init__(self, reason: str):
        super().__init__(reason)
        self.reason = reason


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    raw = 0
    for i in range(max_bytes):
        if pos + i >= len(buf):
            raise Problem("end_of_input")
        b = buf[pos + i]
        raw |= (b & 0x7F) << (7 * i)
        if b < 0x80:
            return raw, pos + i + 1
    raise Problem("malformed")


def _int(buf, pos):
    raw, pos = _varint(buf, pos, 5)
    raw &= 0xFFFFFFFF
    val = (raw >> 1) ^ -(raw & 1)
    return val, pos


def _long(buf, pos):
    raw, pos = _varint(buf, pos, 10)
    raw &= 0xFFFFFFFFFFFFFFFF
    val = (raw >> 1) ^ -(raw & 1)
    return val, pos


def read_record(buf: bytes | None, kinds: list[str], start: int = 0):
    """(values, end) of one record, or raise Problem with the reason."""
    if buf is None:
        raise Problem("null_payload")
    pos = start
    out = []
    for kind in kinds:
        if kind == "int":
            v, pos = _int(buf, pos)
        elif kind == "long":
            v, pos = _long(buf, pos)
        elif kind in ("string", "bytes"):
            n, pos = _int(buf, pos)
            if n < 0:
                raise Problem("malformed")
            if pos + n > len(buf):
                raise Problem("end_of_input")
            data = bytes(buf[pos:pos + n])
            pos += n
            v = data.decode("utf-8", "replace") if kind == "string" else data
        elif kind == "float":
            if pos + 4 > len(buf):
                raise Problem("end_of_input")
            v = struct.unpack("<f", bytes(buf[pos:pos + 4]))[0]
            pos += 4
        elif kind == "double":
            if pos + 8 > len(buf):
                raise Problem("end_of_input")
            v = struct.unpack("<d", bytes(buf[pos:pos + 8]))[0]
            pos += 8
        elif kind == "boolean":
            if pos + 1 > len(buf):
                raise Problem("end_of_input")
            v = buf[pos] == 1
            pos += 1
        else:
            raise ValueError(kind)
        out.append(v)
    return out, pos


def reason_of(buf, kinds, start=0):
    try:
        read_record(buf, kinds, start)
    except Problem as p:
        return p.reason
    return None


def encode_long(v: int) -> bytes:
    z = (v << 1) ^ (v >> 63)
    z &= 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_string(s: str | bytes) -> bytes:
    data = s.encode("utf-8") if isinstance(s, str) else s
    return encode_long(len(data)) + data


def encode_int(v: int) -> bytes:
    return encode_long(v)


def encode_value(kind: str, v) -> bytes:
    if kind in ("int", "long"):
        return encode_long(v)
    if kind in ("string", "bytes"):
        return encode_string(v)
    if kind == "float":
        return struct.pack("<f", v)
    if kind == "double":
        return struct.pack("<d", v)
    if kind == "boolean":
        return b"\x01" if v else b"\x00"
    raise ValueError(kind)


def encode_record(kinds: list[str], values: list) -> bytes:
    return b"".join(encode_value(k, v) for k, v in zip(kinds, values))
