"""Streams that keep a table current: an archive of log entries, the newest record per key, sessions.

They take the same arguments as :mod:`tidewell.streaming.jobs` and resume from
the same ``folder`` in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.keys import key_hex
from tidewell.operators.entries import log_entries
from tidewell.operators.logs import DEFAULT_TOPICS
from tidewell.operators.sessions import joined_sessions, sessions
from tidewell.streaming.folded import FoldedBatches
from tidewell.streaming.jobs import run_distinct, run_stream
from tidewell.streaming.sinks import batch_folder, read_batches, write_batch


def log_archive(
    source: DataFrame,
    folder: str,
    topics: Sequence[str] = DEFAULT_TOPICS,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Store log entries by day in ``<folder>/entries``, and the rest with a reason in ``<folder>/rejected``."""
    entries = log_entries(source, topics).withColumn("day", F.to_date("log_time"))
    accepted, rejected = f"{folder.rstrip('/')}/entries", f"{folder.rstrip('/')}/rejected"

    def store(batch: DataFrame, batch_id: int) -> None:
        good = batch.where("error is null").drop("error").repartitionByRange("day", "log_time")
        good.write.mode("overwrite").partitionBy("day").parquet(batch_folder(accepted, batch_id))
        write_batch(batch.where("error is not null"), rejected, batch_id)

    run_distinct(entries, folder, store, trigger, partitions)
    shape = entries.drop("error")
    return read_batches(source.sparkSession, accepted, shape).select(*shape.columns)


def _newest(records: DataFrame) -> DataFrame:
    """The newest record per topic and key, by timestamp, then partition, then offset."""
    order = F.struct("timestamp", "partition", "offset")
    fields = F.struct("value", "partition", "offset", "timestamp")
    return records.groupBy("topic", "key_hex").agg(F.max_by(fields, order).alias("r")).select("topic", "key_hex", "r.*")


def keyed_table(
    source: DataFrame, folder: str, trigger: dict | None = None, partitions: int | None = None
) -> DataFrame:
    """The newest record of every key; a key whose newest record has no value is deleted.

    The table holds one row per key, deleted ones included but without their
    value, so that an older record which arrives later can't bring a key back.
    Each batch stores its changes, which are folded into the table as the stream
    goes on; until then reading takes the newest of them. So neither copies nor
    late records change the table, and the stream itself keeps no state.
    """
    keyed = source.where(F.col("key").isNotNull()).select(
        "topic", key_hex(F.col("key")).alias("key_hex"), "value", "partition", "offset", "timestamp"
    )
    table = FoldedBatches(f"{folder.rstrip('/')}/sink", _newest)
    run_stream(keyed, folder, lambda batch, i: table.store(_newest(batch), i), trigger=trigger, partitions=partitions)
    none = source.sparkSession.createDataFrame([], keyed.schema)
    return _newest(table.read(_newest(none))).where(F.col("value").isNotNull())


def key_sessions(
    source: DataFrame,
    folder: str,
    topics: Sequence[str] = DEFAULT_TOPICS,
    gap_minutes: int = 30,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Sessions of each message key. Each batch stores its own; reading joins those that touch."""
    keyed = source.where(F.col("topic").isin(list(topics)))
    slim = keyed.select("topic", "partition", "offset", key_hex(F.col("key")).alias("key_hex"), "timestamp")

    def found(batch: DataFrame) -> DataFrame:
        return sessions(batch.where("key_hex is not null"), ["key_hex"], gap_minutes)

    def joined(parts: DataFrame) -> DataFrame:
        return joined_sessions(parts, ["key_hex"], gap_minutes)

    stored = FoldedBatches(f"{folder.rstrip('/')}/sink", joined)
    run_distinct(slim, folder, lambda batch, i: stored.store(found(batch), i), trigger, partitions)
    return joined(stored.read(found(source.sparkSession.createDataFrame([], slim.schema))))
