"""Keyed lists stored as rows: one row per pushed element.

Several writers push onto the head of the same lists. Within a list the
push order is ``(seq, writer)``, so the element with the greatest ``seq``
(then the greatest writer) is the head. Positions are computed in bounded
pieces (see :mod:`tidewell.operators.sequences`), never by sending a whole
list to one task, and never as an array cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.operators.sequences import offset_bucket, ranked

DEFAULT_BUCKET = 1 << 16


def list_positions(pushes: DataFrame, bucket_width: int = DEFAULT_BUCKET) -> DataFrame:
    """0-based position of every element from its list's head; duplicates kept."""
    return ranked(
        pushes,
        ["list_key"],
        ["seq", "writer"],
        offset_bucket("seq", bucket_width),
        out="position",
        descending=True,
    ).select("list_key", "position", "writer", "seq", "value")


def merge_writers(
    pushes: DataFrame, list_key: str, bucket_width: int = DEFAULT_BUCKET
) -> DataFrame:
    """All writers' pushes to one list as one bag, each with its rank in its writer."""
    one_list = pushes.where(F.col("list_key") == list_key).select("writer", "seq", "value")
    return ranked(
        one_list, ["writer"], ["seq"], offset_bucket("seq", bucket_width), out="writer_rank"
    )


def list_head_range(pushes: DataFrame, first: int = 0, last: int = 9) -> DataFrame:
    """Elements at positions ``first..last`` from each list's head.

    Only the head of each list is ranked: Spark keeps at most ``last + 1``
    rows per list in each task before the shuffle (a grouped top-k limit),
    so the cost does not grow with the length of the lists.
    """
    head = Window.partitionBy("list_key").orderBy(F.col("seq").desc(), F.col("writer").desc())
    return (
        pushes.select("list_key", "seq", "writer", "value")
        .withColumn("_rn", F.row_number().over(head))
        .where(F.col("_rn") <= last + 1)
        .select("list_key", (F.col("_rn") - 1).cast("bigint").alias("position"), "value")
        .where(F.col("position") >= first)
    )


def list_trim(pushes: DataFrame, keep: int = 1000, bucket_width: int = DEFAULT_BUCKET) -> DataFrame:
    """Flag the elements a list capped at ``keep`` keeps (the newest) and drops.

    Every element gets its position from the head; positions below ``keep``
    stay. Positions come from the bounded numbering, so a long list is
    never ranked in one task.
    """
    return list_positions(pushes, bucket_width).withColumn("kept", F.col("position") < keep)


def list_drain(pushes: DataFrame, batch: int = 100, bucket_width: int = DEFAULT_BUCKET) -> DataFrame:
    """The order in which a consumer popping ``batch`` elements at a time from the tail receives them.

    ``remaining`` is the list's length after the whole pop batch.
    """
    popped = ranked(pushes, ["list_key"], ["seq", "writer"], offset_bucket("seq", bucket_width), out="pop")
    lengths = pushes.groupBy("list_key").agg(F.count(F.lit(1)).alias("_length"))
    number = F.call_function("div", F.col("pop"), F.lit(batch))
    left = F.greatest(F.col("_length") - (F.col("batch") + 1) * batch, F.lit(0))
    return (
        popped.join(lengths, "list_key")
        .withColumn("batch", number)
        .select("list_key", "pop", "writer", "seq", "value", "batch", left.cast("bigint").alias("remaining"))
    )


def list_lengths(pushes: DataFrame) -> DataFrame:
    """Elements per list (duplicates counted) and the number of writers."""
    return pushes.groupBy("list_key").agg(
        F.count(F.lit(1)).alias("length"),
        F.count_distinct("writer").alias("writers"),
    )


def writer_progress(pushes: DataFrame) -> DataFrame:
    """Per list and writer: pushes, last seq, completeness and the newest value."""
    return (
        pushes.groupBy("list_key", "writer")
        .agg(
            F.count(F.lit(1)).alias("pushes"),
            F.max("seq").alias("last_seq"),
            F.min("seq").alias("_first_seq"),
            F.max_by("value", "seq").alias("head_value"),
        )
        .select(
            "list_key",
            "writer",
            "pushes",
            "last_seq",
            ((F.col("last_seq") == F.col("pushes") - 1) & (F.col("_first_seq") == 0)).alias(
                "complete"
            ),
            "head_value",
        )
    )
