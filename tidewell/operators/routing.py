"""Partition routing of keyed messages and audits of where records sit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.keys import (
    crc32_partition,
    key_hex,
    modulo_partition,
    partition_count_at,
)
from tidewell.operators.records import distinct_records


def route_by_hash(messages: DataFrame, partitions: int = 6) -> DataFrame:
    """Each record's partition by CRC32 of its key bytes for a partition count."""
    records = distinct_records(messages, ["key"])
    return records.select(
        "topic", "partition", "offset", crc32_partition(F.col("key"), partitions).alias("routed")
    )


def route_by_modulo(requests: DataFrame, modulus: int = 5) -> DataFrame:
    """Each request's partition as its key modulo ``modulus`` (non-negative)."""
    once = requests.select("request_id", "msg_key").distinct()
    return once.withColumn("routed", modulo_partition(F.col("msg_key"), modulus))


def reroute_on_growth(
    messages: DataFrame, topic: str = "app-logs", before: int = 5, after: int = 6
) -> DataFrame:
    """Per distinct key of a topic: its partition before and after growth, and if it moves.

    Records are counted per key map-side first, so a key carrying a large
    share of the topic costs one row per task before the shuffle.
    """
    records = distinct_records(
        messages.where((F.col("topic") == topic) & F.col("key").isNotNull()), ["key"]
    )
    per_key = records.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    old = crc32_partition(F.col("key"), before)
    new = crc32_partition(F.col("key"), after)
    return per_key.select(
        key_hex(F.col("key")).alias("key_hex"),
        old.alias("old_partition"),
        new.alias("new_partition"),
        (old != new).alias("moved"),
        "n",
    )


def weighed_partition(key: Column, partitions: int) -> Column:
    """The partition that scores highest for a key given as text; ties go to the lowest.

    Each partition's score comes from a hash of the key and its own number. So one
    more partition takes over the keys for which it scores highest, and no key
    moves between the others.
    """
    scores = [
        F.struct(
            F.conv(F.substring(F.md5(F.concat(key, F.lit(f":{p}"))), 1, 8), 16, 10).cast("bigint").alias("score"),
            F.lit(-p).alias("place"),
        )
        for p in range(partitions)
    ]
    return (-F.array_max(F.array(*scores))["place"]).cast("int")


def growth_plan(messages: DataFrame, topic: str = "app-logs", before: int = 5, after: int = 6) -> DataFrame:
    """Per key of a topic: its partition by highest score before and after growth, beside what CRC32 routing moves."""
    keys = reroute_on_growth(messages, topic, before, after)
    old, new = (weighed_partition(F.col("key_hex"), n) for n in (before, after))
    return keys.select(
        "key_hex",
        old.alias("old_partition"),
        new.alias("new_partition"),
        (old != new).alias("moved"),
        F.col("moved").alias("moved_by_hash"),
        "n",
    )


def reroute_volume(
    messages: DataFrame, topic: str = "app-logs", before: int = 5, after: int = 6
) -> DataFrame:
    """Keys and records moving from each old partition to each new one when a topic grows.

    Built on the per-key re-routing report, so the records are counted per
    key first (map-side) and then summed per partition pair.
    """
    per_key = reroute_on_growth(messages, topic, before, after)
    return per_key.groupBy("old_partition", "new_partition", "moved").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("n").cast("bigint").alias("n_records")
    )


def key_placement_audit(messages: DataFrame, specs: DataFrame) -> DataFrame:
    """Per topic: keyed records, records off their routed partition, keys split over partitions."""
    records = distinct_records(
        messages.where(F.col("key").isNotNull() & (F.length("key") > 0)), ["key", "timestamp"]
    )
    layout = specs.select("topic", "partitions", "grown_to", "grown_at")
    count = partition_count_at(
        F.col("partitions"), F.col("grown_to"), F.col("grown_at"), F.col("timestamp")
    )
    placed = records.join(layout, "topic", "left").withColumn(
        "misplaced",
        F.coalesce(F.col("partition") != crc32_partition(F.col("key"), count), F.lit(True)),
    )
    per_key = placed.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("misplaced"), F.lit(1))).alias("_bad"),
        F.min("partition").alias("_lo"),
        F.max("partition").alias("_hi"),
    )
    return per_key.groupBy("topic").agg(
        F.sum("_n").cast("bigint").alias("n_keyed"),
        F.sum("_bad").cast("bigint").alias("n_misplaced"),
        F.count(F.when(F.col("_lo") != F.col("_hi"), F.lit(1))).alias("n_split_keys"),
    )
