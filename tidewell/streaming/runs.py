"""Bounded consumer runs that resume from saved positions.

Seek, pause and resume have no live equivalent in a checkpointed Spark
stream (filtering a paused partition out of a stream would lose its rows
once the source moves on). They are expressed instead as repeated bounded
runs over the log, driven by a positions table:

* a run reads, per partition, the records at or after the saved position
  (the earliest record when there is none) and, optionally, before an end;
* paused partitions are left out, and their positions do not move;
* after the run's records are stored, the new positions are stored as the
  run's own version, so a failed run is retried from the previous version
  without moving anything, and its output folder is simply overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewell.operators.logs import ADDRESS
from tidewell.operators.records import distinct_records
from tidewell.operators.shares import task_count

FILTERED_PARTITIONS = 200

POSITIONS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("position", T.LongType()),
    ]
)


def _unread(positions: DataFrame, most: int = FILTERED_PARTITIONS) -> Column:
    """A filter for the scan that rules out what was read before.

    It names up to ``most`` partitions, those read furthest first, so that files of
    a log stored by partition or in order are skipped. The rest is left to the join.
    """
    read = positions.where(F.col("position") > 0).orderBy(F.desc("position")).limit(most).collect()
    behind = [
        (F.col("topic") != r["topic"]) | (F.col("partition") != r["partition"]) | (F.col("offset") >= r["position"]) for r in read
    ]
    return reduce(Column.__and__, behind, F.lit(True))


def consume_run(
    log: DataFrame,
    positions: DataFrame | None,
    paused: DataFrame | None = None,
    until: DataFrame | None = None,
) -> DataFrame:
    """One bounded run: the distinct records at or after the saved positions.

    ``positions``: ``topic, partition, position`` (next offset to read).
    ``paused``: ``topic, partition`` pairs to hold back.
    ``until``: ``topic, partition, end`` exclusive upper offsets for this run.

    These have one row per partition and go to every task, so that the records of a
    busy partition are never brought together in one.
    """
    spark = log.sparkSession
    if positions is None:
        positions = spark.createDataFrame([], POSITIONS)
    rows = log.where(_unread(positions)).join(
        F.broadcast(positions.select("topic", "partition", F.col("position").alias("_from"))),
        ["topic", "partition"],
        "left",
    ).where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from")))
    if paused is not None:
        rows = rows.join(F.broadcast(paused.select("topic", "partition")), ["topic", "partition"], "left_anti")
    if until is not None:
        rows = rows.join(
            F.broadcast(until.select("topic", "partition", F.col("end").alias("_until"))),
            ["topic", "partition"],
            "left",
        ).where(F.col("_until").isNull() | (F.col("offset") < F.col("_until")))
    tasks = task_count(rows.select(*ADDRESS))
    return distinct_records(rows.repartition(tasks, *ADDRESS) if tasks else rows)


def advance(positions: DataFrame | None, records: DataFrame) -> DataFrame:
    """Positions after reading ``records``: each read partition moves to its last offset + 1."""
    read = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("_read"))
    if positions is None:
        return read.select("topic", "partition", F.col("_read").cast("bigint").alias("position"))
    return positions.join(read, ["topic", "partition"], "full_outer").select(
        "topic",
        "partition",
        F.coalesce(F.col("_read"), F.col("position")).cast("bigint").alias("position"),
    )


def run_and_save(
    log: DataFrame,
    folder: str,
    run: int,
    paused: DataFrame | None = None,
    until: DataFrame | None = None,
) -> DataFrame:
    """Run ``run`` from the positions saved by run ``run - 1``; store records, then positions.

    Re-running a run (after a failure) reads the same saved positions and
    overwrites the same output, so the union of runs delivers each record once.
    """
    spark = log.sparkSession
    base = folder.rstrip("/")
    previous = load_positions(spark, base, run - 1) if run > 1 else None
    records = consume_run(log, previous, paused, until)
    out = f"{base}/records/run={run}"
    records.write.mode("overwrite").parquet(out)
    stored = spark.read.parquet(out)
    advance(previous, stored).write.mode("overwrite").parquet(f"{base}/positions/run={run}")
    return stored.withColumn("run", F.lit(run))


def load_positions(spark: SparkSession, folder: str, run: int) -> DataFrame | None:
    try:
        return spark.read.schema(POSITIONS).parquet(f"{folder.rstrip('/')}/positions/run={run}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def read_runs(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """All stored runs with their ``run`` number."""
    return (
        spark.read.parquet(f"{folder.rstrip('/')}/records")
        .withColumn("run", F.col("run").cast("int"))
        .select(*columns, "run")
    )
