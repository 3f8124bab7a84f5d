"""Stored micro-batches that are folded into one table as the stream goes on.

Each batch is stored in a folder of its own, which a replay of the batch
replaces. Every so often all batches before the current one are folded into a
new version, for example by adding up counts or keeping the newest row of a
key. So reading costs about the same after a thousand batches as after ten, and
rows that were replaced are gone.

A version counts once Spark has marked it as complete. Until then readers use the
one before with the batches since, so a crash at any point changes no result.
What a version replaces is removed one version later, to let readers finish.
Only folders written by the running job are removed; those of an earlier run are
skipped by readers and can be cleared by age.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.streaming.sinks import batch_folder, read_batches, write_batch

FOLD_EVERY = 20


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    at = hadoop.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


class FoldedBatches:
    """The batches of one stream under ``path``.

    ``fold`` takes stored rows, with the ``batch_id`` that brought them, and
    returns fewer rows of the same columns without it. Folding a part first must
    not change the result.
    """

    def __init__(self, path: str, fold: Callable[[DataFrame], DataFrame], every: int = FOLD_EVERY) -> None:
        self.path, self.fold, self.every = path.rstrip("/"), fold, every
        self._batches: list[tuple[int, str]] = []
        self._versions: list[tuple[int, str]] = []

    def versions(self, spark: SparkSession) -> list[tuple[int, str]]:
        """The last batch and the folder of each complete version, in order."""
        files, pattern = _file_system(spark, f"{self.path}/folded/*/*/_SUCCESS")
        found = files.globStatus(pattern)
        folders = [status.getPath().getParent().toString() for status in found or []]
        return sorted((int(folder.split("/")[-2].split("=")[1]), folder) for folder in folders)

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Store one batch; Spark has finished all batches before it, so these may be folded now."""
        if batch_id and batch_id % self.every == 0:
            self._fold_before(df, batch_id)
        write_batch(df, f"{self.path}/batches", batch_id)
        self._batches.append((batch_id, batch_folder(f"{self.path}/batches", batch_id)))

    def read(self, like: DataFrame, before: int | None = None) -> DataFrame:
        """All rows with the columns of ``like``, and their ``batch_id``; only of batches ``before`` one if it is given."""
        spark = like.sparkSession
        versions = [v for v in self.versions(spark) if before is None or v[0] < before]
        rows = read_batches(spark, f"{self.path}/batches", like)
        if before is not None:
            rows = rows.where(F.col("batch_id") < before)
        if not versions:
            return rows
        last, folder = versions[-1]
        folded = spark.read.schema(like.schema).parquet(folder)
        return rows.where(F.col("batch_id") > last).unionByName(folded.withColumn("batch_id", F.lit(last).cast("long")))

    def _fold_before(self, like: DataFrame, batch_id: int) -> None:
        spark = like.sparkSession
        earlier = self.versions(spark)
        if not earlier or earlier[-1][0] < batch_id - 1:
            folder = f"{self.path}/folded/upto={batch_id - 1}/{uuid.uuid4().hex}"
            self.fold(self.read(like, batch_id)).select(*like.columns).write.parquet(folder)
            self._versions.append((batch_id - 1, folder))
        if earlier:
            replaced = earlier[-1][0]
            self._batches = self._remove(spark, self._batches, replaced + 1)
            self._versions = self._remove(spark, self._versions, replaced)

    @staticmethod
    def _remove(spark: SparkSession, written: list[tuple[int, str]], before: int) -> list[tuple[int, str]]:
        """Remove what this run wrote for batches ``before`` one, and return the rest."""
        for last, folder in written:
            if last < before:
                files, at = _file_system(spark, folder)
                files.delete(at, True)
        return [(last, folder) for last, folder in written if last >= before]
