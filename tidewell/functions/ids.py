"""Row ids: version-1 time UUIDs, UUID validation and seeded draws.

A version-1 UUID carries a 60-bit count of 100-ns ticks since 1582-10-15 in
its first three groups (low 32 bits, middle 16 bits, top 12 bits after the
version digit). We build and read them with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100-ns ticks between 1582-10-15 (the UUID epoch) and 1970-01-01.
UUID_EPOCH_TICKS = 122192928000000000

# 8-4-4-4-12 hexadecimal digits in any case, nothing before or after.
UUID_TEXT = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
UUID_PATTERN = rf"\A{UUID_TEXT}\z"


def is_uuid(text: Column) -> Column:
    """True for well-formed UUID text; false for null or malformed text."""
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def normalise_uuid(text: Column) -> Column:
    """Lower-cased UUID text, or null when the text is not a UUID."""
    return F.when(is_uuid(text), F.lower(text))


def time_uuid(ts: Column, row_key: Column) -> Column:
    """Version-1 UUID text from a timestamp and a unique row key.

    Layout ``LLLLLLLL-MMMM-1HHH-8000-NNNNNNNNNNNN``: the tick count's low 32,
    middle 16 and top 12 bits, then the row key modulo 2^48.
    """
    ticks = F.unix_micros(ts) * F.lit(10) + F.lit(UUID_EPOCH_TICKS)
    low = ticks.bitwiseAND(F.lit(0xFFFFFFFF))
    mid = F.shiftright(ticks, 32).bitwiseAND(F.lit(0xFFFF))
    high = F.shiftright(ticks, 48).bitwiseAND(F.lit(0x0FFF))
    node = F.pmod(row_key.cast("bigint"), F.lit(1 << 48))
    return F.format_string("%08x-%04x-1%03x-8000-%012x", low, mid, high, node)


def uuid_version(norm: Column) -> Column:
    """The version digit of normalised UUID text (null for null)."""
    return F.conv(F.substring(norm, 15, 1), 16, 10).cast("int")


def uuid_time(norm: Column) -> Column:
    """The embedded time of a version-1 UUID, truncated to microseconds."""
    low = F.conv(F.substring(norm, 1, 8), 16, 10).cast("bigint")
    mid = F.conv(F.substring(norm, 10, 4), 16, 10).cast("bigint")
    high = F.conv(F.substring(norm, 16, 3), 16, 10).cast("bigint")
    ticks = F.shiftleft(high, 48) + F.shiftleft(mid, 32) + low
    micros = F.call_function("div", ticks - F.lit(UUID_EPOCH_TICKS), F.lit(10))
    return F.when(uuid_version(norm) == 1, F.timestamp_micros(micros))


def draw_number(seed, key: Column, upper: int = 9999) -> Column:
    """A reproducible integer in 1..upper from a seed and a row key.

    The first 8 hex digits of MD5(seed || ':' || key), read as an unsigned
    32-bit number h, give ``1 + h mod upper``; partitioning has no effect.
    """
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), key.cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.lit(1) + F.pmod(h, F.lit(upper))).cast("bigint")
