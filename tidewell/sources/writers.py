"""Writers that store results as new versions and read them back.

A job never overwrites the path it reads: each result lands in a fresh
folder, and the returned DataFrame reads from there, which also cuts the
lineage of long jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_version(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to a new folder (error if it exists) and read it back with its own schema.

    With ``cluster_by``, rows are first dealt out by ranges of the partition
    columns and these, so each task writes files for few partitions and a large
    partition is shared by several tasks.
    """
    if cluster_by:
        df = df.repartitionByRange(*partition_by, *cluster_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def save_table(df: DataFrame, format: str, mode: str = "append", **options: str) -> None:
    """Write to any table format or store whose connector the session has.

    For example ``save_table(users, "org.apache.spark.sql.cassandra", keyspace="shop", table="users")``.
    """
    df.write.format(format).mode(mode).options(**options).save()


def kafka_records(messages: DataFrame) -> DataFrame:
    """The columns a Kafka sink takes: the partition is stated, the broker assigns offset and time."""
    return messages.select("topic", "partition", "key", "value")


def publish_to_kafka(messages: DataFrame, **options: str) -> None:
    """Publish messages to a live broker (``**{"kafka.bootstrap.servers": ...}``).

    Spark may send a task's messages again after a failure. Messages of one
    partition arrive in order only if one task sends them, so sort and
    repartition by topic and partition before where the order matters.
    """
    kafka_records(messages).write.format("kafka").options(**options).save()
