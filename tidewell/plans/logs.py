"""Named jobs over the log lines carried by the message log.

Each job is a function of ``(spark, tables_dir)`` that reads the estate's
tables from ``tables_dir`` and returns a DataFrame. Streaming jobs run a
real Structured Streaming query over the message table read as a file
stream, with a checkpoint and sink in a fresh folder under the session's
``spark.checkpoint.dir``, and return the sink's final result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.operators import logs, sketches
from tidewell.session import run_folder, use_utc
from tidewell.sources.tables import read_table, stream_table
from tidewell.streaming import jobs

TOPICS = ("app-logs",)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "topic_messages")


def _message_stream(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, tables_dir, "topic_messages", **options)


def log_level_report(
    spark: SparkSession,
    tables_dir: str,
    topics: Sequence[str] = TOPICS,
    folder: str | None = None,
    trigger: dict | None = None,
    starts: DataFrame | None = None,
) -> DataFrame:
    """Flagship: report lines ``log_time,level,n`` per 10-second window, as a stream.

    Pass the same ``folder`` again to resume from its checkpoint; ``starts``
    (``topic, partition, start``) sets per-partition start offsets for a new
    checkpoint (default: earliest).
    """
    source = _message_stream(spark, tables_dir)
    return jobs.log_level_report(
        source,
        folder or run_folder(spark, "log_level_report"),
        topics,
        trigger=trigger,
        starts=starts,
    )


def log_level_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's result computed as one batch job over the table."""
    return logs.log_level_report(_messages(spark, tables_dir), TOPICS)


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's payload as repaired text with a bad-bytes flag."""
    return logs.decode_payloads(_messages(spark, tables_dir))


def filter_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """app-logs records whose decoded line contains a comma, each once."""
    lines = logs.comma_lines(_messages(spark, tables_dir), TOPICS, keep=())
    return logs.once_per_record(lines).select("topic", "partition", "offset", "line")


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first two comma fields of each kept line, and the field count."""
    lines = logs.split_fields(logs.comma_lines(_messages(spark, tables_dir), TOPICS, keep=()))
    return logs.once_per_record(lines).select(
        "topic", "partition", "offset", "field0", "field1", F.col("n_fields").cast("int")
    )


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (log_time, level) over the whole log."""
    parsed = logs.once_per_record(logs.parsed_lines(_messages(spark, tables_dir), TOPICS, keep=()))
    return logs.count_by_fields(parsed)


def tumbling_count(spark: SparkSession, tables_dir: str, length: str = "1 hour", folder: str | None = None) -> DataFrame:
    """Streaming count per (log_time, level) in hour-long tumbling windows."""
    source = _message_stream(spark, tables_dir)
    return jobs.window_totals(source, folder or run_folder(spark, "tumbling_count"), length)


def sliding_sum(
    spark: SparkSession, tables_dir: str, length: str = "3 hours", slide: str = "1 hour", folder: str | None = None
) -> DataFrame:
    """Streaming sum of line weights (1 each) per key over 3-hour windows every hour."""
    source = _message_stream(spark, tables_dir)
    return jobs.window_totals(
        source,
        folder or run_folder(spark, "sliding_sum"),
        length,
        slide,
        weight=F.lit(1).cast("bigint"),
        out="total",
    )


def stream_error_rate(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Streaming share of ERROR and FATAL lines per minute."""
    source = _message_stream(spark, tables_dir)
    return jobs.stream_error_rate(source, folder or run_folder(spark, "stream_error_rate"))


def level_share_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each level's share of the parsed lines in each UTC hour."""
    parsed = logs.once_per_record(logs.parsed_lines(_messages(spark, tables_dir), TOPICS))
    return logs.level_share_by_hour(parsed)


def approx_distinct_lines_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct log lines per UTC hour."""
    return sketches.approx_distinct_lines_per_hour(_messages(spark, tables_dir), TOPICS)
