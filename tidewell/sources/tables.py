"""Declared schemas and readers for the estate's tables.

Tables are read with their declared schema, never inferred, so a scan over
many files plans without sampling them and a drifted file fails loudly.
Column selections and filters applied after ``read_table`` reach the Parquet
scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.session import table_path

# Records as a partitioned message-log reader returns them.
MESSAGES = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Requests handed to a publisher.
PUBLISH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.IntegerType()),
        T.StructField("payload", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# The keyed user table: id is the key.
USERS = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
    ]
)

# Mutation log for the user table.
USER_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("assigned", T.ArrayType(T.StringType())),
        T.StructField("seq", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

# Elements pushed onto keyed lists.
LIST_PUSHES = T.StructType(
    [
        T.StructField("list_key", T.StringType()),
        T.StructField("writer", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Topic layout: partition count at creation and after growth.
TOPIC_SPECS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partitions", T.IntegerType()),
        T.StructField("grown_to", T.IntegerType()),
        T.StructField("grown_at", T.TimestampType()),
        T.StructField("replication", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Reader groups' committed positions.
OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Pause, resume, seek, assign and revoke requests per reader group.
PARTITION_CONTROLS = T.StructType(
    [
        T.StructField("control_id", T.LongType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("target_offset", T.LongType()),
        T.StructField("issued_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "topic_messages": MESSAGES,
    "publish_requests": PUBLISH_REQUESTS,
    "app_users": USERS,
    "user_changes": USER_CHANGES,
    "list_pushes": LIST_PUSHES,
    "topic_specs": TOPIC_SPECS,
    "offset_commits": OFFSET_COMMITS,
    "partition_controls": PARTITION_CONTROLS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the estate with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def load_table(spark: SparkSession, name: str, format: str, **options: str) -> DataFrame:
    """Read one table of the estate from any format or store whose connector the session has.

    The columns are cast to the table's declared types, so the operators take
    the result like that of :func:`read_table`.
    """
    stored = spark.read.format(format).options(**options).load()
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]])


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    **options: str,
) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    The stream watches ``tables_dir`` for files named like the table, so new
    files of the table that land there later are picked up by the next
    trigger. Options such as ``maxFilesPerTrigger`` pass through.
    """
    reader = (
        spark.readStream.schema(SCHEMAS[name])
        .option("pathGlobFilter", f"{name}.parquet")
    )
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.parquet(tables_dir)


def stream_folder(
    spark: SparkSession, folder: str, name: str = "topic_messages", **options: str
) -> DataFrame:
    """Read a folder of Parquet files with a table's schema as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, **options: str) -> DataFrame:
    """The same records from a live broker (``subscribe``, ``startingOffsets``...).

    The Kafka source returns exactly the ``MESSAGES`` columns, so every
    operator here accepts its output unchanged.
    """
    reader = spark.readStream.format("kafka")
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load().select(*MESSAGES.fieldNames())


def kafka_starting_offsets(starts: DataFrame, partitions: DataFrame | None = None) -> str:
    """``startingOffsets`` JSON for the Kafka source from a start-offsets table.

    ``starts`` has ``topic, partition, start``. Partitions listed in
    ``partitions`` (``topic, partition``) without a start read from the
    earliest offset (-2). The table has one row per topic partition, a
    catalogue the size of the cluster's partition count, so it is collected.
    """
    rows = starts.select("topic", "partition", "start")
    if partitions is not None:
        rows = (
            partitions.select("topic", "partition")
            .distinct()
            .join(rows, ["topic", "partition"], "left")
            .select("topic", "partition", F.coalesce("start", F.lit(-2)).alias("start"))
        )
    spec: dict[str, dict[str, int]] = {}
    for r in rows.collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start"])
    return json.dumps(spec, sort_keys=True)
