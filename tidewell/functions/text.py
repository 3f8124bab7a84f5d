"""Payload text: decoding, comma fields and null-safe rendering.

Log lines are not CSV: there is no quoting, trimming or case folding, empty
fields count, and a line is split on every comma.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(payload: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD. Null stays null."""
    return F.make_valid_utf8(payload.cast("string"))


def has_bad_utf8(payload: Column) -> Column:
    """True when the bytes are not valid UTF-8, null for a null payload."""
    return ~F.is_valid_utf8(payload.cast("string"))


def fields(line: Column, delimiter: str = ",") -> Column:
    """All fields of a line, keeping empty ones (including a trailing one)."""
    return F.split(line, _regex_literal(delimiter), -1)


def field(line: Column, index: int, delimiter: str = ",") -> Column:
    """Zero-based field of a line; null when the line has fewer fields."""
    return F.get(fields(line, delimiter), index)


def render(value: Column) -> Column:
    """Text for a report line: a null renders as the empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def format_line(template: str, *values: Column) -> Column:
    """Render values through a ``%s`` template, each null rendering as ''."""
    return F.format_string(template, *[render(v) for v in values])


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in text)
