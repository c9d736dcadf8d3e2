"""A plain reader and writer of one Avro record at a time, to check the library's columnar ones against."""

import struct

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


class AvroError(ValueError):
    """A body that is not exactly one record of the schema."""


def _read_long(buf: bytes, pos: int, max_bytes: int = 10) -> tuple[int, int]:
    n = shift = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise AvroError("truncated varint")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        if not b & 0x80:
            if n >= 2**64:
                raise AvroError("beyond 64 bits")
            return (n >> 1) ^ -(n & 1), pos
        shift += 7
    raise AvroError("varint too long")


def _read(kind: str, buf: bytes, pos: int):
    if kind == "null":
        return None, pos
    if kind == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise AvroError("bad boolean")
        return buf[pos] == 1, pos + 1
    if kind == "int":
        v, pos = _read_long(buf, pos, 5)
        if not _INT_MIN <= v <= _INT_MAX:
            raise AvroError("int out of range")
        return v, pos
    if kind == "long":
        return _read_long(buf, pos)
    if kind in ("float", "double"):
        size, fmt = (4, "<f") if kind == "float" else (8, "<d")
        if pos + size > len(buf):
            raise AvroError("truncated number")
        return struct.unpack_from(fmt, buf, pos)[0], pos + size
    # string and bytes: zig-zag length, then the bytes
    size, pos = _read_long(buf, pos)
    if size < 0 or pos + size > len(buf):
        raise AvroError("bad length")
    raw = bytes(buf[pos:pos + size])
    if kind == "string":
        try:
            return raw.decode("utf-8"), pos + size
        except UnicodeDecodeError as e:
            raise AvroError("invalid UTF-8") from e
    return raw, pos + size


def decode_record(buf: bytes, plan) -> dict:
    """Field values of exactly one record in `buf`; AvroError if anything is off."""
    pos = 0
    out = {}
    for f in plan:
        kind = f.branches[0]
        if f.union:
            idx, pos = _read_long(buf, pos)
            if not 0 <= idx < len(f.branches):
                raise AvroError("bad union index")
            kind = f.branches[idx]
        out[f.name], pos = _read(kind, buf, pos)
    if pos != len(buf):
        raise AvroError("bytes left over")
    return out


def _write_long(out: bytearray, n: int) -> None:
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    while z > 0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _fits(kind: str, v) -> bool:
    if v is None:
        return kind == "null"
    if kind == "boolean":
        return isinstance(v, bool)
    if kind in ("int", "long"):
        return isinstance(v, int) and not isinstance(v, bool)
    if kind in ("float", "double"):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if kind == "string":
        return isinstance(v, str)
    if kind == "bytes":
        return isinstance(v, (bytes, bytearray))
    return False


def _write(out: bytearray, kind: str, v) -> None:
    if kind == "null":
        return
    if kind == "boolean":
        out.append(1 if v else 0)
    elif kind in ("int", "long"):
        _write_long(out, v)
    elif kind == "float":
        out += struct.pack("<f", v)
    elif kind == "double":
        out += struct.pack("<d", v)
    else:
        data = v.encode("utf-8") if kind == "string" else bytes(v)
        _write_long(out, len(data))
        out += data


def encode_record(values: dict, plan, prefix: bytes = b"") -> bytes:
    """Binary encoding of one record; `prefix` (such as a registry header) comes first."""
    out = bytearray(prefix)
    for f in plan:
        v = values.get(f.name)
        for idx, kind in enumerate(f.branches):
            if _fits(kind, v):
                break
        else:
            raise ValueError(f"value {v!r} does not fit field {f.name} {f.branches}")
        if f.union:
            _write_long(out, idx)
        _write(out, kind, v)
    return bytes(out)
