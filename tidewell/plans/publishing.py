"""Named jobs that publish requests as messages and number them per partition.

Publishing writes the messages as a table partitioned by topic and
partition (the layout a log sink needs), into a fresh folder so every
target topic starts empty; requests for unknown topics go to a quarantine
with their reason. ``folder`` chooses that place; it must be new.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.ids import time_uuid
from tidewell.functions.keys import int32_key
from tidewell.operators import publish, routing
from tidewell.operators.records import partition_end_offsets
from tidewell.session import run_folder, use_utc
from tidewell.sources.tables import read_table, stream_table
from tidewell.sources.writers import write_version
from tidewell.streaming import watch


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def _requests_and_specs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _table(spark, tables_dir, "publish_requests"), _table(spark, tables_dir, "topic_specs")


def publish_keyed(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish requests as keyed, CRC32-routed messages into new, empty topics."""
    requests, specs = _requests_and_specs(spark, tables_dir)
    messages, rejected = publish.publish_keyed(requests, specs)
    folder = folder or run_folder(spark, "publish_keyed")
    rejected.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    stored = write_version(
        messages.withColumn("timestampType", F.lit(0)), f"{folder}/topics", ["topic", "partition"], ["offset"]
    )
    return stored.select(
        "request_id", "topic", "key", "value", "partition", "offset", "timestamp", "report"
    )


def publish_to_partition(
    spark: SparkSession, tables_dir: str, modulus: int = 5, folder: str | None = None
) -> DataFrame:
    """Publish unkeyed messages to ``request_id mod 5``; missing partitions fail."""
    requests, specs = _requests_and_specs(spark, tables_dir)
    outcomes, rejected = publish.publish_to_partition(requests, specs, modulus)
    folder = folder or run_folder(spark, "publish_to_partition")
    rejected.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    stored = write_version(outcomes, f"{folder}/outcomes")
    delivered = stored.where(F.col("status") == "delivered").select(
        "key", "value", "topic", "partition", "offset", "timestamp", F.lit(0).alias("timestampType")
    )
    write_version(delivered, f"{folder}/topics", ["topic", "partition"], ["offset"])
    return stored.select("request_id", "topic", "partition", "offset", "status", "report")


def append_publish(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish requests in daily batches so offsets continue each partition's end.

    Requests are checked, keyed and routed once and written partitioned by
    day, so each day's step reads only its own partition. Batches go in date
    order; each batch's start offsets come only from the existing log and the
    batches already appended: the running end of every partition is stored
    after each batch, and the next batch starts there.
    """
    requests, specs = _requests_and_specs(spark, tables_dir)
    known, rejected = publish.known_requests(requests, specs)
    folder = folder or run_folder(spark, "append_publish")
    rejected.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    routed = publish.keyed_routing(known).withColumn("day", F.to_date("requested_at"))
    by_day = write_version(routed, f"{folder}/requests", ["day"], ["requested_at", "request_id"])
    ends = partition_end_offsets(_table(spark, tables_dir, "topic_messages")).select(
        "topic", "partition", F.col("end_offset").alias("start")
    )
    ends = write_version(ends, f"{folder}/ends/day=start")
    days = [r["day"] for r in by_day.select("day").distinct().orderBy("day").collect()]
    for day in days:
        batch = by_day.where(F.col("day") == F.lit(day)).join(ends, ["topic", "partition"], "left")
        numbered = publish.number_in_partition(
            batch, start=F.coalesce(F.col("start"), F.lit(0))
        )
        appended = write_version(
            numbered.select(
                "request_id",
                "key",
                "value",
                "topic",
                "partition",
                "offset",
                F.col("requested_at").alias("timestamp"),
                F.lit(0).alias("timestampType"),
            ),
            f"{folder}/appended/day={day.isoformat()}",
        )
        batch_ends = appended.groupBy("topic", "partition").agg(
            (F.max("offset") + 1).alias("_new_end")
        )
        moved = ends.join(batch_ends, ["topic", "partition"], "full_outer").select(
            "topic", "partition", F.coalesce("_new_end", "start").alias("start")
        )
        ends = write_version(moved, f"{folder}/ends/day={day.isoformat()}")
    if not days:
        return spark.createDataFrame(
            [], "request_id bigint, topic string, partition int, offset bigint"
        )
    return spark.read.parquet(f"{folder}/appended").select("request_id", "topic", "partition", "offset")


def unconfirmed_publishes(
    spark: SparkSession, tables_dir: str, seconds: int = 3600, folder: str | None = None
) -> DataFrame:
    """Publish requests whose message did not show up in the topic within an hour, from both streams."""
    use_utc(spark)
    requests, log = (stream_table(spark, tables_dir, name) for name in ("publish_requests", "topic_messages"))
    return watch.unconfirmed_publishes(requests, log, folder or run_folder(spark, "unconfirmed_publishes"), seconds)


def number_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense 0-based send-order position of each routed request in its partition."""
    requests, specs = _requests_and_specs(spark, tables_dir)
    known, _ = publish.known_requests(requests.drop("payload"), specs)
    numbered = publish.number_in_partition(publish.routed_keys(known), out="pos")
    return numbered.select("request_id", "topic", "partition", "pos")


def rebuild_topic(
    spark: SparkSession,
    tables_dir: str,
    source: str = "app-logs",
    target: str = "app-logs-v2",
    partitions: int = 6,
    folder: str | None = None,
    send: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Republish a topic that has grown into a new one where every key has one partition again.

    The new topic is a table in ``folder``; ``send`` also hands its messages to
    a live log, for example :func:`tidewell.sources.publish_to_kafka`.
    """
    rebuilt = publish.rebuilt_topic(_table(spark, tables_dir, "topic_messages"), source, target, partitions)
    folder = folder or run_folder(spark, "rebuild_topic")
    stored = write_version(rebuilt, f"{folder}/topics", ["topic", "partition"], ["offset"])
    if send is not None:
        send(stored.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset"))
    return stored


def generate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many stand-in messages as there are distinct publish requests."""
    n = _table(spark, tables_dir, "publish_requests").select("request_id").distinct().count()
    return publish.generate_messages(spark, n)


def route_by_modulo(spark: SparkSession, tables_dir: str, modulus: int = 5) -> DataFrame:
    """Each request's partition as its key modulo 5."""
    return routing.route_by_modulo(_table(spark, tables_dir, "publish_requests"), modulus)


def encode_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's int key as 4 big-endian two's-complement bytes, and as hex."""
    once = _table(spark, tables_dir, "publish_requests").select("request_id", "msg_key").distinct()
    key = int32_key(F.col("msg_key"))
    return once.select("request_id", "msg_key", key.alias("key"), F.hex(key).alias("key_hex"))


def assign_time_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A version-1 time UUID per request from its time and request id."""
    once = _table(spark, tables_dir, "publish_requests").select("request_id", "requested_at").distinct()
    return once.select(
        "request_id",
        "requested_at",
        time_uuid(F.col("requested_at"), F.col("request_id")).alias("uuid"),
    )


# Expected-result SQL (DuckDB, tables registered as views under their names).

ROUTE_BY_MODULO_SQL = """
SELECT DISTINCT request_id, msg_key, CAST(((msg_key % 5) + 5) % 5 AS INTEGER) AS routed
FROM publish_requests
"""

ASSIGN_TIME_IDS_SQL = """
SELECT request_id, requested_at,
       printf('%08x-%04x-1%03x-8000-%012x', t & 4294967295, (t >> 32) & 65535, (t >> 48) & 4095,
              ((request_id % 281474976710656) + 281474976710656) % 281474976710656) AS uuid
FROM (SELECT DISTINCT request_id, requested_at,
             epoch_us(requested_at) * 10 + 122192928000000000 AS t
      FROM publish_requests)
"""

GENERATE_MESSAGES_SQL = """
SELECT i, unhex(lpad(hex(i), 8, '0')) AS key, encode('value-' || CAST(i AS VARCHAR)) AS value
FROM range((SELECT count(DISTINCT request_id) FROM publish_requests)) t(i)
"""

ENCODE_KEYS_SQL = """
SELECT DISTINCT request_id, msg_key,
       unhex(lpad(hex(msg_key::BIGINT & 4294967295), 8, '0')) AS key,
       lpad(hex(msg_key::BIGINT & 4294967295), 8, '0') AS key_hex
FROM publish_requests
"""

UNCONFIRMED_PUBLISHES_SQL = """
SELECT DISTINCT r.* FROM publish_requests r
WHERE r.msg_key IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM topic_messages m
    WHERE m.topic = r.topic AND hex(m.key) = printf('%08X', CAST(r.msg_key AS BIGINT) & 4294967295)
      AND m."timestamp" BETWEEN r.requested_at AND r.requested_at + INTERVAL 1 HOUR)
"""
