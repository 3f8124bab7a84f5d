"""Structured Streaming jobs over the message log.

Each job takes a *streaming* DataFrame of log records (the Kafka source, or
a file stream with the same columns), a folder for its checkpoint and sink,
and a trigger. It runs the query (by default until the input available at
start is consumed), then returns the result as stored by its sink. Calling a
job again with the same folder resumes from the checkpoint: committed
batches are not processed again, and aggregate state carries over.

Nothing is ever late. A redelivered copy of a record is recognised by its
address, however long after the record it arrives (:mod:`tidewell.streaming.seen`).
Record timestamps may lie back as far as they like. Window totals are stored per
batch, folded together as the stream goes on, and added up when read, so records
of any age join the window they belong to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.text import decode_utf8, field, has_bad_utf8, render
from tidewell.operators.logs import (
    ADDRESS,
    DEFAULT_TOPICS,
    error_rate,
    report_lines,
    window_counts,
)
from tidewell.operators.windows import pane_totals, sliding_totals, whole_panes
from tidewell.sources.tables import MESSAGES
from tidewell.streaming.folded import FoldedBatches
from tidewell.streaming.seen import SeenOffsets
from tidewell.streaming.sinks import latest_rows, read_batches, split_writer, table_writer, write_batch

WINDOW_KEYS = ["window_start", "window_end", "log_time", "level"]


def _paths(folder: str) -> tuple[str, str]:
    folder = folder.rstrip("/")
    return f"{folder}/checkpoint", f"{folder}/sink"


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_stream(
    result: DataFrame,
    folder: str,
    sink: Callable[[DataFrame, int], None],
    mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> None:
    """Run a streaming query into a ``foreachBatch`` sink with a checkpoint.

    The default trigger processes everything available at start, in as many
    batches as the source's limits allow, and stops; pass for example
    ``{"processingTime": "10 seconds"}`` to run until stopped. The query's
    state partitions are ``partitions`` or else the session's shuffle
    partitions. They are fixed by its first start, so size them for the state
    the stream will hold; a restart keeps what the checkpoint recorded.
    """
    checkpoint, _ = _paths(folder)
    spark = result.sparkSession
    writer = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    # The query copies the session's settings when it starts, so the state
    # partition count applies to this query only.
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    if partitions:
        spark.conf.set(_SHUFFLE_PARTITIONS, str(int(partitions)))
    try:
        query = writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_distinct(
    records: DataFrame,
    folder: str,
    sink: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
    partitions: int | None = None,
    copies: bool = True,
) -> None:
    """Run a stream whose ``sink`` gets each record once, cached for several uses.

    ``records`` should hold all records of its topics, since what is left out
    looks like a gap in the offsets; let the sink drop what it doesn't need.
    ``copies=False`` skips the check and its state: the Kafka source delivers each
    offset once per checkpointed query, so only logs that carry redelivered
    copies (such as file dumps) need it.
    """
    seen = SeenOffsets(f"{folder.rstrip('/')}/seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = (seen.unseen(batch, batch_id) if copies else batch).persist()
        try:
            sink(new, batch_id)
            if copies:
                seen.add(new, batch_id)
        finally:
            new.unpersist()

    run_stream(records, folder, handle, trigger=trigger, partitions=partitions)


def parsed_stream(source: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS, by_arrival: bool = False) -> DataFrame:
    """``log_time`` and ``level`` of each record of a stream; null for those that are no comma line.

    With ``by_arrival`` the lines also carry ``arrival``, the time of the
    micro-batch that delivered them (``current_timestamp()``), for windows
    by arrival time instead of record time.
    """
    line = decode_utf8(F.col("value"))
    lines = source.where(F.col("topic").isin(list(topics))).select(
        *ADDRESS, "timestamp", *[F.when(line.contains(","), field(line, i)).alias(c) for i, c in enumerate(["log_time", "level"])]
    )
    return lines.withColumn("arrival", F.current_timestamp()) if by_arrival else lines


def _aggregate(
    agg: DataFrame, folder: str, keys: Sequence[str], trigger: dict | None, partitions: int | None = None
) -> DataFrame:
    """Keep the newest row per key of an aggregate in update mode."""
    stored = FoldedBatches(_paths(folder)[1], lambda rows: latest_rows(rows, keys))
    run_stream(agg, folder, stored.store, mode="update", trigger=trigger, partitions=partitions)
    return latest_rows(stored.read(agg.sparkSession.createDataFrame([], agg.schema)), keys)


def _added_up(
    lines: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    folder: str,
    trigger: dict | None,
    partitions: int | None,
    copies: bool = True,
    render: Callable[[DataFrame], DataFrame] = lambda counts: counts,
) -> DataFrame:
    """Store ``count`` of each batch and return the sums per key over all batches so far.

    ``render`` adds columns that follow from the counts, to the stored ones and to the sums.
    """
    none = count(lines.sparkSession.createDataFrame([], lines.schema))
    like = render(none)

    def added(rows: DataFrame) -> DataFrame:
        return render(rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in none.columns if c not in keys]))

    stored = FoldedBatches(_paths(folder)[1], added)

    def store(batch: DataFrame, batch_id: int) -> None:
        stored.store(render(count(batch.where(F.col("log_time").isNotNull()))), batch_id)

    run_distinct(lines, folder, store, trigger, partitions, copies)
    return added(stored.read(like))


def log_level_report(
    source: DataFrame,
    folder: str,
    topics: Sequence[str] = DEFAULT_TOPICS,
    length: str = "10 seconds",
    slide: str | None = None,
    trigger: dict | None = None,
    starts: DataFrame | None = None,
    by_arrival: bool = False,
    copies: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """The flagship stream: report lines per window and (log_time, level).

    Each batch stores its own report lines; the report adds their counts up
    per window and key.
    Restarting on the same folder resumes.
    ``starts`` optionally gives per-partition start offsets (default: the
    earliest record of every partition). ``by_arrival`` windows lines by the
    time they arrive rather than by record time; such results cannot be
    replayed.
    """
    source = starting_at(source, starts, folder)
    parsed = parsed_stream(source, topics, by_arrival)
    time_col = "arrival" if by_arrival else "timestamp"

    def count(batch: DataFrame) -> DataFrame:
        return window_counts(batch, length, slide, time_col=time_col)

    return _added_up(parsed, count, WINDOW_KEYS, folder, trigger, partitions, copies, report_lines).select(
        "window_start", "window_end", "log_time", "level", "n", "line"
    )


def window_totals(
    source: DataFrame,
    folder: str,
    length: str,
    slide: str | None = None,
    weight: Column | None = None,
    out: str = "n",
    topics: Sequence[str] = DEFAULT_TOPICS,
    trigger: dict | None = None,
    by_arrival: bool = False,
    copies: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Streaming count (or weighted sum) per window and (log_time, level).

    ``by_arrival`` windows by the time lines arrive instead of record time;
    ``copies=False`` skips deduplication for sources without copies. Where
    windows overlap by whole slides, only the totals of each slide are stored.
    """
    parsed = parsed_stream(source, topics, by_arrival)
    time_col = "arrival" if by_arrival else "timestamp"
    columns = ["window_start", "window_end", "log_time", "level", out]
    if slide and whole_panes(length, slide):
        fields = ["log_time", "level"]

        def total(batch: DataFrame) -> DataFrame:
            return pane_totals(batch, fields, slide, weight, time_col)

        panes = _added_up(parsed, total, ["pane", *fields], folder, trigger, partitions, copies)
        return sliding_totals(panes, fields, length, slide).withColumnRenamed("total", out).select(*columns)

    def count(batch: DataFrame) -> DataFrame:
        return window_counts(batch, length, slide, time_col=time_col, weight=weight, out=out)

    return _added_up(parsed, count, WINDOW_KEYS, folder, trigger, partitions, copies).select(*columns)


def stream_error_rate(
    source: DataFrame,
    folder: str,
    length: str = "1 minute",
    topics: Sequence[str] = DEFAULT_TOPICS,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Lines, error lines and error rate per tumbling window, as a stream."""
    lines = parsed_stream(source, topics)
    totals = _added_up(
        lines, lambda batch: error_rate(batch, length).drop("rate"), ["window_start"], folder, trigger, partitions
    )
    rate = (F.col("n_error") / F.col("n_lines")).alias("rate")
    return totals.select("window_start", "n_lines", "n_error", rate)


def stream_read_positions(
    source: DataFrame, folder: str, trigger: dict | None = None, partitions: int | None = None
) -> DataFrame:
    """Running next offset (greatest offset + 1) per partition.

    The state is one row per topic partition, so it needs no watermark.
    """
    agg = source.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("position"))
    return _aggregate(agg, folder, ["topic", "partition"], trigger, partitions).select(
        "topic", "partition", "position"
    )


def stream_consumer_lag(
    source: DataFrame,
    positions: DataFrame,
    folder: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Lag per reader group and partition while the log streams in.

    Only the end of each partition is kept by the stream (one row of state per
    partition). The groups' positions (``group_id, topic, partition,
    position``, one row per committed partition) are joined when the result is
    read, so a new commit shows at once, also without new records.
    """
    ends = source.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    now = _aggregate(ends, folder, ["topic", "partition"], trigger, partitions)
    return positions.join(now, ["topic", "partition"]).select(
        "group_id", "topic", "partition", "position", "end_offset", (F.col("end_offset") - F.col("position")).alias("lag")
    )


def subscribe(
    source: DataFrame,
    folder: str,
    topic: str = "app-logs",
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Consume one topic, ignoring keys, and render a line per record.

    Payloads with invalid UTF-8 are repaired and also stored apart as a
    report (``<folder>/reported``); they never stop the stream.
    """
    records = source.where(F.col("topic") == topic)
    value = decode_utf8(F.col("value"))
    consumed = records.select(
        "topic",
        "partition",
        "offset",
        value.alias("value"),
        F.concat(
            F.lit("Consumed message '"),
            render(value),
            F.lit("' at: '"),
            F.col("topic"),
            F.lit(" [["),
            F.col("partition").cast("string"),
            F.lit("]] @"),
            F.col("offset").cast("string"),
            F.lit("'."),
        ).alias("line"),
        F.when(has_bad_utf8(F.col("value")), F.lit("bad_utf8")).alias("error"),
    )
    _, sink = _paths(folder)
    reported = f"{folder.rstrip('/')}/reported"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop("error"), sink, batch_id)
        write_batch(batch.where(F.col("error").isNotNull()), reported, batch_id)

    run_distinct(consumed, folder, write, trigger, partitions)
    return read_batches(consumed.sparkSession, sink, consumed.drop("error")).select(
        "topic", "partition", "offset", "value", "line"
    )


def _has_checkpoint(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.text(f"{_paths(folder)[0]}/metadata")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return False
    return True


def starting_at(source: DataFrame, starts: DataFrame | None, folder: str) -> DataFrame:
    """Keep records at or after each partition's start offset (others from the earliest).

    ``starts`` (``topic, partition, start``) is fixed when the stream first
    starts: it is stored beside the checkpoint, and a restart reuses the
    stored copy, so later changes to the positions do not rewind the stream.
    A stream that began without start offsets goes on without them. With no
    ``starts`` every partition reads from its earliest record.
    """
    if starts is None:
        return source
    spark = source.sparkSession
    stored = f"{folder.rstrip('/')}/starts"
    try:
        fixed = spark.read.parquet(stored)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        if _has_checkpoint(spark, folder):
            return source
        starts.select("topic", "partition", "start").write.mode("errorifexists").parquet(stored)
        fixed = spark.read.parquet(stored)
    chosen = source.join(fixed, ["topic", "partition"], "left").where(
        F.col("start").isNull() | (F.col("offset") >= F.col("start"))
    )
    return chosen.drop("start")


def from_offsets(
    source: DataFrame,
    starts: DataFrame,
    folder: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Records at or after each partition's start offset; others from the earliest."""
    records = starting_at(source, starts, folder).select("topic", "partition", "offset")
    _, sink = _paths(folder)
    run_distinct(records, folder, table_writer(sink), trigger, partitions)
    return read_batches(source.sparkSession, sink, records).select("topic", "partition", "offset")


def deduplicate(
    source: DataFrame,
    folder: str,
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The stream without redelivered copies; the first sight of each record is kept."""
    _, sink = _paths(folder)
    run_distinct(source, folder, table_writer(sink), trigger, partitions)
    return read_batches(source.sparkSession, sink, source).select(*MESSAGES.fieldNames())


def quarantine(
    source: DataFrame,
    folder: str,
    comma_topics: Sequence[str] = ("app-logs", "metrics-raw"),
    trigger: dict | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Store good records and rejected records (with a reason) apart; keep going.

    The reason is the first that applies: ``null_value``, ``bad_utf8``, or
    ``no_comma`` for topics whose payloads are comma lines.
    """
    line = decode_utf8(F.col("value"))
    error = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(has_bad_utf8(F.col("value")), F.lit("bad_utf8"))
        .when(
            F.col("topic").isin(list(comma_topics)) & ~line.contains(","), F.lit("no_comma")
        )
    )
    checked = source.withColumn("error", error)
    base = folder.rstrip("/")
    good, bad = f"{base}/good", f"{base}/rejected"
    run_distinct(checked, folder, split_writer(good, bad), trigger, partitions)
    spark = source.sparkSession
    cols = ["topic", "partition", "offset", "error"]
    return read_batches(spark, good, checked).select(*cols).unionByName(
        read_batches(spark, bad, checked).select(*cols)
    )


def batch_sink(source: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Store every micro-batch as it arrives, each row once per batch id."""
    _, sink = _paths(folder)
    run_stream(source, folder, table_writer(sink), trigger=trigger)
    return read_batches(source.sparkSession, sink, source).select(*source.columns, "batch_id")


def paced_read(source: DataFrame, folder: str, trigger: dict | None = None) -> DataFrame:
    """Record the batch that delivered each record of a rate-limited stream.

    The cap on records per batch belongs to the source:
    ``maxOffsetsPerTrigger`` for Kafka, ``maxFilesPerTrigger`` (with files of
    bounded size) for a file log. Within a partition, batches follow offset
    order, because the source hands out each partition in append order.

    The stream itself keeps no state: every delivery is stored with its batch
    id, and a redelivered copy is resolved when the deliveries are read back
    (the first delivery wins), so each batch costs one append.
    """
    records = source.select("topic", "partition", "offset")
    _, sink = _paths(folder)
    run_stream(records, folder, table_writer(sink), trigger=trigger)
    deliveries = read_batches(source.sparkSession, sink, records)
    return deliveries.groupBy("topic", "partition", "offset").agg(
        F.min("batch_id").alias("batch_id")
    )
