"""Idempotent micro-batch sinks and readers for their output.

Every sink here writes batch ``b`` to its own folder ``<path>/batch_id=<b>``
with overwrite, so a batch that Spark replays after a failure replaces its
own rows instead of adding them. Aggregates run in update mode: each batch
stores the rows whose value changed, and the current result is the newest
row per key (:func:`latest_rows`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch in its own folder, replacing a replayed copy."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def table_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return write


def split_writer(
    good_path: str, bad_path: str, is_bad: str = "error"
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing rows apart by a flag column.

    The batch is read twice, so it should be cached.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col(is_bad).isNull()), good_path, batch_id)
        write_batch(batch.where(F.col(is_bad).isNotNull()), bad_path, batch_id)

    return write


def read_batches(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """All stored batches with ``like``'s columns plus ``batch_id``.

    A stream that never delivered a batch leaves no folder; that reads as
    an empty table of the same shape.
    """
    schema = T.StructType(
        [f for f in like.schema.fields if f.name != "batch_id"]
        + [T.StructField("batch_id", T.LongType())]
    )
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def latest_rows(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of an update-mode changelog (greatest ``batch_id``)."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return changelog.groupBy(*keys).agg(newest.alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in values]
    )
