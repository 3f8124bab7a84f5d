"""Named jobs over typed log entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import entries
from tidewell.session import run_folder, use_utc
from tidewell.sources.tables import read_table, stream_table
from tidewell.sources.writers import write_version
from tidewell.streaming import feeds, watch


def _entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return entries.log_entries(read_table(spark, tables_dir, "topic_messages"))


def log_archive(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the log into a table of typed entries stored by day; unreadable lines go apart."""
    use_utc(spark)
    return feeds.log_archive(stream_table(spark, tables_dir, "topic_messages"), folder or run_folder(spark, "log_archive"))


def log_message_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each service logs, numbers blanked: how often, since when and until when."""
    return entries.message_shapes(_entries(spark, tables_dir))


def service_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which a service logged too many errors, with their worst minute."""
    return entries.service_incidents(_entries(spark, tables_dir))


def log_templates(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The message templates behind the log: how often each is used, by how many services and since when."""
    folder = folder or run_folder(spark, "log_templates")
    worded = write_version(entries.message_words(_entries(spark, tables_dir)), f"{folder}/messages")
    return entries.message_templates(worded, write_version(entries.usual_words(worded), f"{folder}/usual_words"))


def error_budget(spark: SparkSession, tables_dir: str, hours: float = 24, allowed: float = 0.05) -> DataFrame:
    """How much of its error allowance each service has used over the last hours, minute by minute."""
    return entries.error_budget(_entries(spark, tables_dir), hours, allowed)


def silent_services(spark: SparkSession, tables_dir: str, minutes: int = 15, folder: str | None = None) -> DataFrame:
    """Each time a service stopped logging for too long, from the stream, and when it resumed."""
    use_utc(spark)
    source = stream_table(spark, tables_dir, "topic_messages")
    return watch.silent_services(source, folder or run_folder(spark, "silent_services"), minutes=minutes)
