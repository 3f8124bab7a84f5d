"""Publishing requests as messages: keys, routing, offsets and delivery reports.

A publish request becomes a record of the message log: its key is the int
key as 4 big-endian bytes, its partition comes from CRC32 routing (or from
the caller), and its offset is its dense position in the partition in send
order ``(requested_at, request_id)``. Offsets are computed with the bounded
numbering of :mod:`tidewell.operators.sequences`, so one busy partition is
never numbered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.keys import crc32_partition, int32_key, modulo_partition, partition_count_at
from tidewell.functions.text import render
from tidewell.operators.sequences import offset_bucket, ranked, running_max_before, time_bucket

SEND_ORDER = ["requested_at", "request_id"]


def known_requests(requests: DataFrame, specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct requests split into those for known topics and rejected ones.

    Topic names match exactly (case-sensitive). Known requests carry the
    topic's partition count at request time as ``P``.
    """
    once = requests.distinct()
    layout = specs.select("topic", "partitions", "grown_to", "grown_at")
    known = once.join(layout, "topic").withColumn(
        "P",
        partition_count_at(
            F.col("partitions"), F.col("grown_to"), F.col("grown_at"), F.col("requested_at")
        ),
    ).drop("partitions", "grown_to", "grown_at")
    rejected = once.join(layout.select("topic"), "topic", "left_anti").withColumn(
        "reason", F.lit("unknown_topic")
    )
    return known, rejected


def routed_keys(known: DataFrame) -> DataFrame:
    """Add ``key`` and the CRC32-routed ``partition``."""
    keyed = known.withColumn("key", int32_key(F.col("msg_key")))
    return keyed.withColumn("partition", crc32_partition(F.col("key"), F.col("P")))


def keyed_routing(known: DataFrame) -> DataFrame:
    """Add ``key``, ``value`` and the CRC32-routed ``partition``."""
    return routed_keys(known).withColumn("value", F.encode(F.col("payload"), "UTF-8"))


def number_in_partition(
    routed: DataFrame, out: str = "offset", start: Column | None = None, bucket_seconds: int = 60
) -> DataFrame:
    """Dense 0-based positions per (topic, partition) in send order, plus ``start``.

    Rows are numbered per minute of ``requested_at`` (``bucket_seconds``),
    so one window task holds at most one partition's sends of one minute;
    minute offsets come from a running sum over the per-minute counts.
    """
    numbered = ranked(
        routed,
        ["topic", "partition"],
        SEND_ORDER,
        time_bucket("requested_at", bucket_seconds),
        out=out,
    )
    if start is not None:
        numbered = numbered.withColumn(out, F.col(out) + start)
    return numbered


def delivery_report(payload: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """``Delivered 'payload' to 'topic [[p]] @offset'``; a null payload renders empty."""
    return F.concat(
        F.lit("Delivered '"),
        render(payload),
        F.lit("' to '"),
        render(topic),
        F.lit(" [["),
        render(partition),
        F.lit("]] @"),
        render(offset),
        F.lit("'"),
    )


def publish_keyed(requests: DataFrame, specs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keyed messages for empty topics, with offsets and reports; plus rejects."""
    known, rejected = known_requests(requests, specs)
    numbered = number_in_partition(keyed_routing(known))
    messages = numbered.select(
        "request_id",
        "topic",
        "key",
        "value",
        "partition",
        "offset",
        F.col("requested_at").alias("timestamp"),
        delivery_report(F.col("payload"), F.col("topic"), F.col("partition"), F.col("offset")).alias(
            "report"
        ),
    )
    return messages, rejected


def publish_to_partition(
    requests: DataFrame, specs: DataFrame, modulus: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Unkeyed messages sent to ``request_id mod modulus``; missing partitions fail.

    Returns the delivery outcomes of all known requests and the rejects.
    """
    known, rejected = known_requests(requests, specs)
    targeted = known.withColumn("partition", modulo_partition(F.col("request_id"), modulus))
    ok = F.col("partition") < F.col("P")
    delivered = number_in_partition(targeted.where(ok)).withColumn("status", F.lit("delivered"))
    failed = (
        targeted.where(~ok)
        .withColumn("offset", F.lit(None).cast("bigint"))
        .withColumn("status", F.lit("failed"))
    )
    outcomes = delivered.unionByName(failed).select(
        "request_id",
        "topic",
        "partition",
        "offset",
        "status",
        F.when(
            F.col("status") == "delivered",
            delivery_report(F.col("payload"), F.col("topic"), F.col("partition"), F.col("offset")),
        )
        .otherwise(F.lit("Delivery failed: unknown partition"))
        .alias("report"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("payload"), "UTF-8").alias("value"),
        F.col("requested_at").alias("timestamp"),
    )
    return outcomes, rejected


def rebuilt_topic(messages: DataFrame, source: str, target: str, partitions: int) -> DataFrame:
    """A topic's records as messages of a new topic, each key in one partition, in log order.

    Records of different source partitions are ordered by the newest timestamp
    seen so far in their partition, which never falls, so each partition keeps
    its own order. Only addresses are ordered; payloads join at the end.
    """
    own = messages.where(F.col("topic") == source)
    place = ["source_partition", "source_offset"]
    address = [F.col("partition").alias(place[0]), F.col("offset").alias(place[1])]
    to = crc32_partition(F.col("key"), partitions)
    slim = own.select(*address, "timestamp", to.alias("partition")).distinct()
    seen = running_max_before(slim, place[:1], place[1], "timestamp", offset_bucket(place[1]))
    timed = seen.withColumn("_at", F.greatest("seen", "timestamp")).drop("seen", "timestamp")
    numbered = ranked(timed, ["partition"], ["_at", *place], time_bucket("_at", 60), out="offset")
    payloads = own.select(*address, "key", "value", "timestamp").dropDuplicates(place)
    return numbered.join(payloads, place).select(
        *place, F.lit(target).alias("topic"), "partition", "offset", "key", "value", "timestamp"
    )


def generate_messages(spark: SparkSession, n: int) -> DataFrame:
    """``n`` stand-in messages: key ``i`` as 4 bytes and value ``value-i``."""
    return spark.range(n).select(
        F.col("id").alias("i"),
        int32_key(F.col("id")).alias("key"),
        F.encode(F.concat(F.lit("value-"), F.col("id").cast("string")), "UTF-8").alias("value"),
    )
