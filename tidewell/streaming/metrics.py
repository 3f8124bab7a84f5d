"""Metric readings from the message stream, rolled up by hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.text import decode_utf8, fields, has_bad_utf8
from tidewell.operators.logs import ADDRESS
from tidewell.streaming.folded import FoldedBatches
from tidewell.streaming.jobs import run_distinct
from tidewell.streaming.sinks import write_batch

SERIES = ["host", "metric", "hour"]
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def metric_readings(messages: DataFrame, topics: Sequence[str] = ("metrics-raw",)) -> DataFrame:
    """Each row's address, ``timestamp``, ``host``, ``metric``, ``number`` and ``error``.

    A reading is ``host,metric,number``, taken as written. ``error`` names why a row
    is none, by the first that applies: ``null_value``, ``bad_utf8``, ``bad_fields``
    (not three, or one of the names is empty) or ``bad_number``.
    """
    parts = fields(F.col("line"))
    lines = messages.where(F.col("topic").isin(list(topics))).select(
        *ADDRESS, "timestamp", decode_utf8(F.col("value")).alias("line"), has_bad_utf8(F.col("value")).alias("_bad")
    )
    host, metric, number = (F.get(parts, i) for i in range(3))
    error = (
        F.when(F.col("line").isNull(), F.lit("null_value"))
        .when(F.col("_bad"), F.lit("bad_utf8"))
        .when((F.size(parts) != 3) | (host == "") | (metric == ""), F.lit("bad_fields"))
        .when(~number.rlike(_NUMBER), F.lit("bad_number"))
    )
    return lines.select(
        *ADDRESS,
        "timestamp",
        host.alias("host"),
        metric.alias("metric"),
        F.when(number.rlike(_NUMBER), number.try_cast("double")).alias("number"),
        error.alias("error"),
    )


def _by_hour(readings: DataFrame) -> DataFrame:
    newest = F.struct("timestamp", "partition", "offset", "topic", "number")
    return readings.groupBy("host", "metric", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.sum("number").alias("total"),
        F.max(newest).alias("newest"),
    )


def _joined(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SERIES).agg(
        F.sum("n").alias("n"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"),
        F.max("newest").alias("newest"),
    )


def metric_rollup(
    source: DataFrame,
    folder: str,
    topics: Sequence[str] = ("metrics-raw",),
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Hourly figures per host and metric; what is no reading goes to ``<folder>/rejected`` with its reason.

    Each batch stores its own figures. They are folded as the stream goes on and
    joined when read, so readings of any age count in their hour. Hours follow the
    session's time zone. Calling it again with the same folder resumes.
    """
    readings = metric_readings(source, topics)
    folder = folder.rstrip("/")
    stored = FoldedBatches(f"{folder}/sink", _joined)

    def store(batch: DataFrame, batch_id: int) -> None:
        stored.store(_by_hour(batch.where("error is null")), batch_id)
        write_batch(batch.where("error is not null").select(*ADDRESS, "timestamp", "error"), f"{folder}/rejected", batch_id)

    run_distinct(readings, folder, store, trigger, partitions)
    none = source.sparkSession.createDataFrame([], readings.schema)
    return _joined(stored.read(_by_hour(none))).select(
        *SERIES,
        "n",
        "min_value",
        "max_value",
        (F.col("total") / F.col("n")).alias("avg_value"),
        F.col("newest.number").alias("last_value"),
    )
