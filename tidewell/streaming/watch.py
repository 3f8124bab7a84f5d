"""Streams that report what did not happen: publishes never confirmed, services gone silent.

Both keep small summaries per batch that don't depend on the order of arrival, so
a late record corrects the report and a repeated one changes nothing. After each
batch, what is missing at that time is stored under the stream's folder for
whoever watches it; the returned table is the report over all that has arrived.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.keys import int32_key
from tidewell.operators.entries import log_entries
from tidewell.operators.logs import DEFAULT_TOPICS
from tidewell.operators.sequences import time_bucket
from tidewell.operators.sessions import joined_sessions, sessions
from tidewell.streaming.folded import FoldedBatches
from tidewell.streaming.jobs import run_stream
from tidewell.streaming.sinks import write_batch


def _newest(rows: DataFrame, column: str) -> Column:
    """The greatest time in a column, as a constant."""
    return F.timestamp_micros(F.lit(rows.agg(F.unix_micros(F.max(column))).first()[0]).cast("long"))


def _first_and_last(records: DataFrame) -> DataFrame:
    return records.groupBy("topic", "key", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _unconfirmed(requests: DataFrame, heard: DataFrame, seconds: int) -> DataFrame:
    """Requests without a record of their key from the request to ``seconds`` later.

    That time reaches from the request's own period into the next one. So the last
    record of the first and the first record of the second decide, however many
    records a key has.
    """
    here = heard.select("topic", "key", "period", "last", F.lit(None).cast("timestamp").alias("next"))
    after = heard.select("topic", "key", F.col("period") - 1, F.lit(None).cast("timestamp"), "first")
    reach = here.union(after).groupBy("topic", "key", "period").agg(F.max("last").alias("last"), F.min("next").alias("next"))
    until = F.col("requested_at") + F.make_dt_interval(secs=F.lit(seconds))
    confirmed = (F.col("last") >= F.col("requested_at")) | (F.col("next") <= until)
    keyed = requests.withColumn("key", int32_key(F.col("msg_key"))).withColumn("period", time_bucket("requested_at", seconds))
    found = keyed.join(reach, ["topic", "key", "period"], "left").where(~F.coalesce(confirmed, F.lit(False)))
    return found.select(*requests.columns)


def unconfirmed_publishes(
    requests: DataFrame,
    messages: DataFrame,
    folder: str,
    seconds: int = 3600,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Publish requests for which no message with their key reached the topic within ``seconds``.

    Both streams run as one query on one checkpoint. Confirmed requests are
    dropped as the stored batches are folded, so only open ones stay. Requests
    whose time is over are listed after each batch under ``<folder>/overdue``.
    """
    base, columns = folder.rstrip("/"), requests.columns
    period = time_bucket("at", seconds)
    asked = requests.where(F.col("msg_key").isNotNull())
    heard_now = messages.where(F.col("key").isNotNull()).select("topic", "key", F.col("timestamp").alias("at"))
    both = asked.unionByName(heard_now, allowMissingColumns=True)

    def still_open(rows: DataFrame) -> DataFrame:
        return _unconfirmed(rows.select(*columns).distinct(), heard_so_far(rows), seconds)

    heard = FoldedBatches(f"{base}/heard", _first_and_last)
    waiting = FoldedBatches(f"{base}/waiting", still_open)

    def heard_so_far(rows: DataFrame) -> DataFrame:
        none = rows.sparkSession.createDataFrame([], "topic string, key binary, period long, first timestamp, last timestamp")
        return _first_and_last(heard.read(none))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            records = batch.where("request_id is null").withColumn("period", period)
            heard.store(_first_and_last(records.withColumn("first", F.col("at")).withColumn("last", F.col("at"))), batch_id)
            new = batch.where("request_id is not null").select(*columns).distinct()
            waiting.store(new, batch_id)
            late = F.col("requested_at") < _newest(heard_so_far(batch), "last") - F.make_dt_interval(secs=F.lit(seconds))
            write_batch(still_open(waiting.read(new)).where(late), f"{base}/overdue", batch_id)
        finally:
            batch.unpersist()

    run_stream(both, folder, store, trigger=trigger, partitions=partitions)
    return still_open(waiting.read(requests.sparkSession.createDataFrame([], requests.schema)))


def _silences(active: DataFrame, minutes: int) -> DataFrame:
    """The time between the stretches in which a service was ``active``, and after the last one if others went on."""
    resumed = F.lead("started_at").over(Window.partitionBy("service").orderBy("started_at"))
    gap = F.make_dt_interval(mins=F.lit(minutes))
    rows = active.select("service", F.col("ended_at").alias("silent_from"), resumed.alias("resumed_at"))
    return rows.where(F.col("resumed_at").isNotNull() | (_newest(active, "ended_at") > F.col("silent_from") + gap))


def silent_services(
    source: DataFrame,
    folder: str,
    topics: Sequence[str] = DEFAULT_TOPICS,
    minutes: int = 15,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Each time a service logged nothing for more than ``minutes``; ``resumed_at`` is null while it lasts.

    What is kept are the stretches in which a service was active. Services that
    are silent after a batch are listed under ``<folder>/silent``.
    """
    base = folder.rstrip("/")
    entries = log_entries(source, topics, keep=["timestamp"]).where("error is null and service is not null")

    def active(batch: DataFrame) -> DataFrame:
        return sessions(batch, ["service"], minutes)

    def joined(parts: DataFrame) -> DataFrame:
        return joined_sessions(parts, ["service"], minutes)

    stored = FoldedBatches(f"{base}/active", joined)

    def store(batch: DataFrame, batch_id: int) -> None:
        found = active(batch)
        stored.store(found, batch_id)
        write_batch(_silences(joined(stored.read(found)), minutes).where("resumed_at is null"), f"{base}/silent", batch_id)

    slim = entries.select("service", "timestamp")
    run_stream(slim, folder, store, trigger=trigger, partitions=partitions)
    return _silences(joined(stored.read(active(source.sparkSession.createDataFrame([], slim.schema)))), minutes)
