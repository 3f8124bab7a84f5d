"""Bounded shares of large shuffles.

Spark deals a shuffle out to a number of tasks that doesn't depend on the data, and
joins small pieces by their compressed size. So a task's share of a large log may take
far more memory than it seems. Here the number of tasks follows from the rows' own size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

SHARE = 64 << 20


def size_in_memory(rows: DataFrame) -> Column:
    """About how many bytes ``rows`` take in memory, as an aggregate over them."""
    sized = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in rows.schema if isinstance(f.dataType, (BinaryType, StringType))]
    fixed = F.lit(8 * (len(rows.columns) + 4)).cast("long")
    return F.sum(reduce(Column.__add__, sized, fixed))


def shares(rows: DataFrame, share: int = SHARE, size: int | None = None) -> int:
    """How many shares of about ``share`` bytes ``rows`` make in memory, at least one.

    Reads the rows once unless their ``size`` is known.
    """
    total = rows.agg(size_in_memory(rows)).first()[0] or 0 if size is None else size
    return max(1, -(-total // share))


def task_count(rows: DataFrame, share: int = SHARE, size: int | None = None) -> int | None:
    """The number of tasks that ``rows`` need, or none if Spark's own choice will do, as for small tables."""
    needed = shares(rows, share, size)
    return needed if needed > rows.sparkSession.sparkContext.defaultParallelism else None
