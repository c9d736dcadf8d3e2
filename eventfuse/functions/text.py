"""Byte and text helpers for message keys, values and feed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the ASCII separators U+001C-U+001F, which line-oriented readers
# also strip.
_WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"


def strip_unicode_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tab and carriage return included)."""
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")


def utf8_text(data: Column) -> Column:
    """Bytes as text; NULL for NULL or bytes that are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def is_utf8(data: Column) -> Column:
    return F.is_valid_utf8(data.cast("string"))


def big_endian_int(data: Column, start: int, length: int = 4) -> Column:
    """Unsigned big-endian integer in `length` bytes from 1-based `start`, as a bigint."""
    return F.conv(F.hex(F.substring(data, start, length)), 16, 10).cast("bigint")
