"""Log lines carried in message payloads: decode, filter, split, count.

Each function is a ``DataFrame -> DataFrame`` step built from Spark
expressions, and works the same on a batch DataFrame and on a stream.
The steps chain as::

    messages -> comma_lines -> parsed_lines -> window_counts -> report_lines

A line's first two comma fields are kept as opaque text (``log_time`` and
``level``): no trimming, no case folding, no quote handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.text import decode_utf8, field, fields, has_bad_utf8

ADDRESS = ["topic", "partition", "offset"]
DEFAULT_TOPICS = ("app-logs",)


def once_per_record(df: DataFrame) -> DataFrame:
    """Keep one row per record address.

    Redelivered copies are identical in every column, so every column of a
    row derived from a record is a function of its address, and ``distinct``
    over the projected columns keeps exactly one row per address. Unlike a
    dedupe on the address alone, it needs no ``first()`` over the other
    columns, so Spark plans a hash aggregate (partial, map-side) instead of
    sorting.
    """
    return df.distinct()


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Every row's payload as text, invalid UTF-8 repaired, with a bad-bytes flag."""
    return messages.select(
        *ADDRESS,
        decode_utf8(F.col("value")).alias("line"),
        has_bad_utf8(F.col("value")).alias("bad_bytes"),
    )


def comma_lines(
    messages: DataFrame,
    topics: Sequence[str] = DEFAULT_TOPICS,
    keep: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Decoded lines of the given topics that contain a comma.

    Null payloads and comma-less lines (heartbeats, empty lines) are dropped
    silently. Output: the record address, the ``keep`` columns and ``line``.
    """
    line = decode_utf8(F.col("value"))
    return (
        messages.where(F.col("topic").isin(list(topics)))
        .select(*ADDRESS, *keep, line.alias("line"))
        .where(F.col("line").contains(","))
    )


def split_fields(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Replace ``line`` by its first two fields and the number of fields."""
    parts = fields(F.col("line"), delimiter)
    return lines.select(
        *[c for c in lines.columns if c != "line"],
        F.get(parts, 0).alias("field0"),
        F.get(parts, 1).alias("field1"),
        F.size(parts).alias("n_fields"),
    )


def parsed_lines(
    messages: DataFrame,
    topics: Sequence[str] = DEFAULT_TOPICS,
    keep: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Comma lines reduced to ``log_time`` and ``level`` (fields 0 and 1)."""
    lines = comma_lines(messages, topics, keep)
    return lines.select(
        *ADDRESS,
        *keep,
        field(F.col("line"), 0).alias("log_time"),
        field(F.col("line"), 1).alias("level"),
    )


def count_by_fields(parsed: DataFrame, keys: Sequence[str] = ("log_time", "level")) -> DataFrame:
    """Lines per key over the whole input, without windows."""
    return parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def window_counts(
    parsed: DataFrame,
    length: str = "10 seconds",
    slide: str | None = None,
    time_col: str = "timestamp",
    keys: Sequence[str] = ("log_time", "level"),
    weight: Column | None = None,
    out: str = "n",
) -> DataFrame:
    """Count (or sum ``weight``) per epoch-aligned window and key.

    Windows are half-open ``[start, start + length)``; with ``slide`` shorter
    than ``length`` each row falls in ``length / slide`` windows. A key is
    only emitted for windows where it has rows.
    """
    win = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        parsed.groupBy(win.alias("window"), *keys)
        .agg(measure.cast("bigint").alias(out))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            *keys,
            out,
        )
    )


def report_lines(counts: DataFrame) -> DataFrame:
    """Render ``log_time,level,n`` for each count row."""
    return counts.withColumn(
        "line",
        F.concat_ws(",", F.col("log_time"), F.col("level"), F.col("n").cast("string")),
    )


def log_level_report(
    messages: DataFrame,
    topics: Sequence[str] = DEFAULT_TOPICS,
    length: str = "10 seconds",
    slide: str | None = None,
) -> DataFrame:
    """Batch form of the flagship: one report line per window and key.

    Records are counted once: copies are removed on the address after the
    rows are cut down to four small columns, so the dedupe shuffle moves no
    payload bytes.
    """
    parsed = once_per_record(parsed_lines(messages, topics))
    return report_lines(window_counts(parsed, length, slide))


def error_rate(
    parsed: DataFrame,
    length: str = "1 minute",
    levels: Sequence[str] = ("ERROR", "FATAL"),
    time_col: str = "timestamp",
) -> DataFrame:
    """Lines, error lines and their ratio per tumbling window."""
    is_error = F.col("level").isin(list(levels))
    return (
        parsed.groupBy(F.window(time_col, length).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(is_error, F.lit(1))).alias("n_error"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "n_lines",
            "n_error",
            (F.col("n_error") / F.col("n_lines")).alias("rate"),
        )
    )


def level_share_by_hour(parsed: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Each level's share of the lines in each UTC hour."""
    hourly = parsed.groupBy(
        F.date_trunc("hour", F.col(time_col)).alias("hour"), "level"
    ).agg(F.count(F.lit(1)).alias("n"))
    in_hour = F.sum("n").over(Window.partitionBy("hour"))
    return hourly.select("hour", "level", "n", (F.col("n") / in_hour).alias("share"))
