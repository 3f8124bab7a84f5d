"""Named jobs over keyed lists pushed by several writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewell.operators import lists
from tidewell.sources.tables import read_table


def _pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "list_pushes")


def list_prepend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest-first position of every pushed element."""
    return lists.list_positions(_pushes(spark, tables_dir))


def merge_writers(spark: SparkSession, tables_dir: str, list_key: str = "feed:all") -> DataFrame:
    """One list's pushes from all writers as one bag keeping each writer's order."""
    return lists.merge_writers(_pushes(spark, tables_dir), list_key)


def list_head_range(spark: SparkSession, tables_dir: str, first: int = 0, last: int = 9) -> DataFrame:
    """The ten newest elements of every list."""
    return lists.list_head_range(_pushes(spark, tables_dir), first, last)


def list_trim(spark: SparkSession, tables_dir: str, keep: int = 1000) -> DataFrame:
    """Every element with whether a list capped at the 1000 newest keeps it."""
    return lists.list_trim(_pushes(spark, tables_dir), keep)


def list_drain(spark: SparkSession, tables_dir: str, batch: int = 100) -> DataFrame:
    """Elements in the order of popping from each list's tail, with the length left after each pop batch."""
    return lists.list_drain(_pushes(spark, tables_dir), batch)


def list_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and writer count of every list."""
    return lists.list_lengths(_pushes(spark, tables_dir))


def writer_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list and writer: pushes, last seq, completeness, newest value."""
    return lists.writer_progress(_pushes(spark, tables_dir))


# Expected-result SQL (DuckDB, tables registered as views under their names).

LIST_PREPEND_SQL = """
SELECT list_key, row_number() OVER (PARTITION BY list_key ORDER BY seq DESC, writer DESC) - 1 AS position,
       writer, seq, value
FROM list_pushes
"""

MERGE_WRITERS_SQL = """
SELECT writer, seq, value, row_number() OVER (PARTITION BY writer ORDER BY seq) - 1 AS writer_rank
FROM list_pushes WHERE list_key = 'feed:all'
"""

LIST_HEAD_RANGE_SQL = """
SELECT list_key, position, value FROM (""" + LIST_PREPEND_SQL + """) WHERE position BETWEEN 0 AND 9
"""

LIST_LENGTHS_SQL = """
SELECT list_key, count(*) AS length, count(DISTINCT writer) AS writers FROM list_pushes GROUP BY list_key
"""

WRITER_PROGRESS_SQL = """
SELECT list_key, writer, count(*) AS pushes, max(seq) AS last_seq,
       (max(seq) = count(*) - 1 AND min(seq) = 0) AS complete, arg_max(value, seq) AS head_value
FROM list_pushes GROUP BY list_key, writer
"""

LIST_TRIM_SQL = """
SELECT list_key, position, writer, seq, value, position < 1000 AS kept
FROM (""" + LIST_PREPEND_SQL + """)
"""

LIST_DRAIN_SQL = """
SELECT list_key, pop, writer, seq, value, pop // 100 AS batch,
       greatest(length - (pop // 100 + 1) * 100, 0) AS remaining
FROM (SELECT *, row_number() OVER (PARTITION BY list_key ORDER BY seq, writer) - 1 AS pop,
             count(*) OVER (PARTITION BY list_key) AS length
      FROM list_pushes)
"""
