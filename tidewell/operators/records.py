"""Batch operators over the message log: reads by address, ends, gaps, load.

A record is identified by ``(topic, partition, offset)``; redelivered copies
are identical in every column, so each operator first cuts the rows down to
the columns it needs and then keeps one row per address. Filters on topic,
partition, offset and timestamp are plain column predicates, so they reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.keys import key_hex
from tidewell.operators.logs import ADDRESS
from tidewell.operators.sequences import next_value, offset_bucket, running_max_before
from tidewell.operators.shares import size_in_memory


def distinct_records(messages: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per record address with the requested extra columns.

    Copies of a record are identical, so a plain ``distinct`` over the
    address and the few columns a job needs is the dedupe; it shuffles only
    those columns and runs as a hash aggregate.
    """
    extra = [c for c in columns if c not in ADDRESS]
    return messages.select(*ADDRESS, *extra).distinct()


def read_partitions(
    messages: DataFrame, topic: str, partitions: Sequence[int]
) -> DataFrame:
    """Records of the named partitions of one topic."""
    chosen = messages.where(
        (F.col("topic") == topic) & F.col("partition").isin(list(partitions))
    )
    return distinct_records(chosen)


def replay_from_offset(
    messages: DataFrame, topic: str, partition: int, offset: int
) -> DataFrame:
    """One topic with one partition read from ``offset`` (inclusive), the rest whole."""
    chosen = messages.where(
        (F.col("topic") == topic)
        & ((F.col("partition") != partition) | (F.col("offset") >= offset))
    )
    return distinct_records(chosen)


def dealt_partitions(messages: DataFrame, most: int) -> list[DataFrame]:
    """The log in up to ``most`` parts of similar size, each with whole partitions."""
    sizes = messages.groupBy("topic", "partition").count().orderBy(F.desc("count"), "topic", "partition").collect()
    parts: list[list] = [[] for _ in range(min(most, len(sizes)))]
    filled = [0] * len(parts)
    for row in sizes:
        least = filled.index(min(filled))
        parts[least].append((row["topic"], row["partition"]))
        filled[least] += row["count"]
    if len(parts) < 2:
        return [messages]
    spark = messages.sparkSession
    chosen = [spark.createDataFrame(part, "topic string, partition int") for part in parts]
    return [messages.join(F.broadcast(part), ["topic", "partition"], "left_semi").select(*messages.columns) for part in chosen]


def read_time_range(messages: DataFrame, start, end) -> DataFrame:
    """Records whose own timestamp lies in ``[start, end)``, from every partition."""
    ts = F.col("timestamp")
    chosen = messages.where((ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))
    return distinct_records(chosen, ["timestamp"])


def partition_end_offsets(messages: DataFrame) -> DataFrame:
    """Per partition with records: first offset, next offset after the last, count."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            (F.max("offset") + 1).alias("end_offset"),
            F.count_distinct("offset").alias("n_records"),
        )
    )


def list_partitions(messages: DataFrame) -> DataFrame:
    """Per topic, its partition numbers in ascending order joined by commas."""
    present = messages.select("topic", "partition").distinct()
    return present.groupBy("topic").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list("partition")), lambda p: p.cast("string")),
            ",",
        ).alias("partitions")
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Per partition: records, keyed records, distinct keys, payload bytes, time range."""
    sized = messages.withColumn("_bytes", F.octet_length("value"))
    records = distinct_records(sized, ["key", "_bytes", "timestamp"])
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("key").alias("n_keyed"),
        F.count_distinct("key").alias("n_keys"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def offset_gaps(messages: DataFrame, bucket_width: int = 1 << 16) -> DataFrame:
    """Maximal runs of missing offsets between each partition's first and last."""
    present = messages.select("topic", "partition", "offset").distinct()
    linked = next_value(
        present, ["topic", "partition"], "offset", offset_bucket("offset", bucket_width)
    )
    return linked.where(F.col("next") - F.col("offset") > 1).select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("offset") - 1).alias("size"),
    )


def late_records(
    messages: DataFrame, delay_seconds: float = 10.0, bucket_width: int = 1 << 16
) -> DataFrame:
    """Records whose timestamp trails the latest earlier record of their partition.

    ``seen`` is the greatest timestamp among records of the same partition
    with a smaller offset; a record is late when ``seen - timestamp`` exceeds
    the delay. The first record of a partition is never late.
    """
    records = distinct_records(messages, ["timestamp"])
    with_seen = running_max_before(
        records,
        ["topic", "partition"],
        "offset",
        "timestamp",
        offset_bucket("offset", bucket_width),
    )
    lateness = (F.unix_micros("seen") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (
        with_seen.withColumn("lateness_s", lateness)
        .where(F.col("lateness_s") > F.lit(float(delay_seconds)))
        .select("topic", "partition", "offset", "timestamp", "lateness_s")
    )


def hot_keys_top(messages: DataFrame, k: int = 10) -> DataFrame:
    """Each topic's ``k`` busiest keys and their share of the topic's records.

    Per-key counts are pre-aggregated map-side, so a key holding a large
    share of the rows costs one row per task before the shuffle. The top-k
    window keeps at most ``k`` rows per topic in every task before ranking.
    The null key ranks after every real key and is dropped after ranking, so
    the ranking and the topic totals share one per-key aggregation.
    """
    records = distinct_records(messages, ["key"])
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.groupBy("topic").agg(F.sum("n").alias("_topic_total"))
    order = Window.partitionBy("topic").orderBy(
        F.col("key").isNull().asc(), F.col("n").desc(), F.col("key").asc()
    )
    top = (
        per_key.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .where(F.col("key").isNotNull())
    )
    return top.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        key_hex(F.col("key")).alias("key_hex"),
        "n",
        (F.col("n") / F.col("_topic_total")).alias("share"),
    )


def dedupe_redeliveries(messages: DataFrame) -> DataFrame:
    """The log with each record exactly once, all columns unchanged."""
    return messages.distinct()


def key_summary(messages: DataFrame) -> DataFrame:
    """What compaction needs to know of each key in a partition, and of the records without one.

    ``last`` is the greatest offset and ``stored`` the greatest one with a value;
    ``newest`` is the newest time and ``size`` about the bytes in memory.
    """
    return messages.groupBy("topic", "partition", "key").agg(
        F.max("offset").alias("last"),
        F.max(F.when(F.col("value").isNotNull(), F.col("offset"))).alias("stored"),
        F.max("timestamp").alias("newest"),
        size_in_memory(messages).alias("size"),
    )


def compacted(
    messages: DataFrame, hours: float = 24, tasks: int | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """The rows that a compacted log keeps, copies included.

    A partition's recent part starts at its first record that is at most ``hours``
    older than the topic's newest, and stays whole. Of the older records, those
    without a key stay, and those that are the last of their key in the partition,
    unless their value is null, which deletes the key.

    The last record of each key is found by an aggregate that a busy key passes as
    one row per task. It is joined back by its address, so no task gets all records
    of such a key, nor of a busy partition: what is known of each partition is one
    row, which goes to every task. ``tasks`` share the older records of a large log.

    ``keys`` is the log's :func:`key_summary` if there is one already. The scan for
    the recent parts skips the older files of a log stored in order of time.
    """
    partition = ["topic", "partition"]
    keys = key_summary(messages) if keys is None else keys
    newest = keys.groupBy("topic").agg(F.unix_micros(F.max("newest")).alias("newest")).dropna().collect()
    since = [(r["topic"], r["newest"] - round(hours * 3_600_000_000)) for r in newest]
    earliest = F.timestamp_micros(F.lit(min((t for _, t in since), default=0)))
    recent = (
        messages.select(*partition, "offset", "timestamp")
        .where(F.col("timestamp") >= earliest)
        .join(F.broadcast(messages.sparkSession.createDataFrame(since, "topic string, _since long")), "topic")
        .where(F.unix_micros("timestamp") >= F.col("_since"))
    )
    starts = recent.groupBy(*partition).agg(F.min("offset").alias("_start"))
    living = keys.where(F.col("key").isNotNull() & (F.col("last") == F.col("stored"))).select(
        *partition, F.col("last").alias("offset")
    )
    placed = messages.join(F.broadcast(starts), partition, "left")
    stays = F.col("key").isNull() | F.coalesce(F.col("offset") >= F.col("_start"), F.lit(False))
    older = placed.where(~stays)
    if tasks:
        older, living = older.repartition(tasks, *ADDRESS), living.repartition(tasks, *ADDRESS)
    return placed.where(stays).unionByName(older.join(living, ADDRESS, "left_semi")).select(*messages.columns)


def clean_log_layout(messages: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each record once, laid out for a table partitioned by topic and partition.

    Range partitioning on the address clusters the copies of a record in one
    task, so the dedupe needs no second shuffle; each task then holds
    contiguous offset ranges of a few partitions and writes a few files,
    sorted by offset so offset-range reads skip row groups by their
    statistics. A busy partition is split across tasks by offset range. A large
    log needs more ``tasks`` (:func:`tidewell.operators.shares.task_count`).
    """
    ranged = messages.repartitionByRange(tasks, *ADDRESS) if tasks else messages.repartitionByRange(*ADDRESS)
    return ranged.distinct().sortWithinPartitions(*ADDRESS)
