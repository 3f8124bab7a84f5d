"""Dense positions and running values inside very large ordered groups.

A plain ``row_number().over(Window.partitionBy(g).orderBy(o))`` sends a whole
group to one task. A single list, topic partition or writer can hold a large
share of all rows, so every helper here works in bounded pieces instead:

1. each row gets a *bucket*, a value that never decreases along the order
   (for example ``seq div 65536`` or the hour of a timestamp);
2. per-row work runs in a window over ``(group, bucket)``: bucket-sized;
3. per-bucket summaries (counts, maxima) form a table that is smaller than
   the data by the bucket size; a window over that table per group gives each
   bucket its offset, which is joined back.

Spark plans the join itself; when the bucket table is small, adaptive
execution broadcasts it after measuring it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def ranked(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    out: str = "pos",
    descending: bool = False,
) -> DataFrame:
    """Add ``out``: 0-based position of each row in its group along ``order``.

    ``order`` must be unique within a group. ``bucket`` must not decrease as
    ``order`` increases; None numbers each group in one piece, for groups known
    to be small. ``descending`` numbers from the greatest row.
    """
    direction = (lambda c: c.desc()) if descending else (lambda c: c.asc())
    if bucket is None:
        whole = Window.partitionBy(*groups).orderBy(*[direction(c) for c in _cols(order)])
        return df.withColumn(out, (F.row_number().over(whole) - 1).cast("bigint"))
    with_bucket = df.withColumn(_BUCKET, bucket)
    inner = Window.partitionBy(*groups, _BUCKET).orderBy(
        *[direction(c) for c in _cols(order)]
    )
    numbered = with_bucket.withColumn("_rn", F.row_number().over(inner))
    sizes = with_bucket.groupBy(*groups, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = (
        Window.partitionBy(*groups)
        .orderBy(direction(F.col(_BUCKET)))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = sizes.select(
        *groups, _BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    return (
        numbered.join(starts, [*groups, _BUCKET])
        .withColumn(out, (F.col("_start") + F.col("_rn") - 1).cast("bigint"))
        .drop(_BUCKET, "_rn", "_start")
    )


def next_value(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    bucket: Column,
    out: str = "next",
) -> DataFrame:
    """Add ``out``: the next greater ``order`` value in the group (null at the end).

    ``order`` must be distinct within a group.
    """
    with_bucket = df.withColumn(_BUCKET, bucket)
    inner = Window.partitionBy(*groups, _BUCKET).orderBy(order)
    local = with_bucket.withColumn("_next_here", F.lead(order).over(inner))
    bounds = with_bucket.groupBy(*groups, _BUCKET).agg(F.min(order).alias("_first"))
    following = Window.partitionBy(*groups).orderBy(_BUCKET)
    links = bounds.select(
        *groups, _BUCKET, F.lead("_first").over(following).alias("_next_bucket")
    )
    return (
        local.join(links, [*groups, _BUCKET])
        .withColumn(out, F.coalesce("_next_here", "_next_bucket"))
        .drop(_BUCKET, "_next_here", "_next_bucket")
    )


def running_max_before(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    value: str,
    bucket: Column,
    out: str = "seen",
) -> DataFrame:
    """Add ``out``: greatest ``value`` among earlier rows of the group along ``order``.

    Null for the first row of a group. ``order`` must be distinct in a group.
    """
    with_bucket = df.withColumn(_BUCKET, bucket)
    inner = (
        Window.partitionBy(*groups, _BUCKET)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = with_bucket.withColumn("_seen_here", F.max(value).over(inner))
    peaks = with_bucket.groupBy(*groups, _BUCKET).agg(F.max(value).alias("_peak"))
    earlier = (
        Window.partitionBy(*groups)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = peaks.select(
        *groups, _BUCKET, F.max("_peak").over(earlier).alias("_seen_before")
    )
    return (
        local.join(carried, [*groups, _BUCKET])
        .withColumn(out, F.greatest("_seen_here", "_seen_before"))
        .drop(_BUCKET, "_seen_here", "_seen_before")
    )


def offset_bucket(offset: str | Column, width: int = 1 << 16) -> Column:
    """Bucket for columns that grow with append order (offsets, sequence numbers)."""
    c = F.col(offset) if isinstance(offset, str) else offset
    return F.call_function("div", c.cast("bigint"), F.lit(width))


def time_bucket(ts: str | Column, seconds: int = 3600) -> Column:
    """Bucket for timestamps: whole epoch-aligned periods."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.call_function("div", F.unix_micros(c), F.lit(seconds * 1_000_000))
