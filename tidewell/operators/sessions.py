"""Sessions: bursts of records separated by silence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.sequences import time_bucket


def joined_sessions(parts: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Join stretches (``started_at, ended_at, n``) of a key that lie at most the gap apart."""
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    end_before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    return (
        parts.withColumn("_end", end_before)
        .withColumn("_new", F.col("_end").isNull() | (F.col("started_at") > F.col("_end") + gap))
        .withColumn("_session", F.count_if("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_session")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n"))
        .drop("_session")
    )


def sessions(records: DataFrame, keys: Sequence[str], gap_minutes: int = 30, time_col: str = "timestamp") -> DataFrame:
    """Sessions per key. Each hour is joined on its own first, so a busy key is spread over its hours."""
    single = records.select(
        *keys, F.col(time_col).alias("started_at"), F.col(time_col).alias("ended_at"), F.lit(1).cast("bigint").alias("n")
    )
    hourly = joined_sessions(single.withColumn("_hour", time_bucket("started_at")), [*keys, "_hour"], gap_minutes)
    return joined_sessions(hourly.drop("_hour"), keys, gap_minutes)
