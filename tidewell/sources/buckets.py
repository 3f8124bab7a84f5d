"""Stored tables that show readers whole versions, and rewrite only what changed.

A version is a small list that names the folder of each part of a table. It is one
file, so a version is there completely or not at all: a run that fails at any point
leaves the version before in use, and readers who have started keep the files they
read. One writer at a time; a second one that has read the same version fails when
it writes its list.

In a bucketed table, the parts are buckets by a hash of the rows' key. A change
writes new files for the buckets that it touches and then a new list, which takes
over the other buckets as they are.

Files that no version in use names any more can be cleared by age.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LIST = "part int, folder string"
_BUCKET = "_bucket"


class Versions:
    """The versions of the table under ``path``, numbered from 0."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")

    def version(self) -> int:
        """The number of the newest version, -1 before the first."""
        try:
            lists = self.spark.read.schema(f"{_LIST}, version int").parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1
        newest = lists.agg(F.max("version")).first()[0]
        return -1 if newest is None else newest

    def files(self, version: int | None = None) -> dict[int, str]:
        """The folder of each part that has rows, in the newest version or a given one."""
        if version is None:
            version = self.version()
        if version < 0:
            return {}
        listed = self.spark.read.schema(_LIST).parquet(f"{self.path}/versions/version={version}")
        return {row["part"]: row["folder"] for row in listed.where("folder is not null").collect()}

    def new_folder(self) -> str:
        """A folder for files that a later version may name."""
        return f"{self.path}/files/{uuid.uuid4().hex}"

    def publish(self, version: int, files: dict[int, str]) -> int:
        """Make ``files`` the given version; fails if another writer has done so."""
        # A table without rows still needs a list, so that the version is seen.
        listed = self.spark.createDataFrame(sorted(files.items()) or [(None, None)], _LIST)
        listed.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/versions/version={version}")
        return version


class BucketedTable(Versions):
    """The table under ``path``, with rows of ``schema`` in ``buckets`` parts by ``key``.

    The list of a version has at most one row per bucket, so its size is set by
    ``buckets`` and not by the data. Choose them so that one holds about a file's
    worth of rows, and keep the number for the table's life.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, buckets: int = 64) -> None:
        super().__init__(spark, path)
        self.schema, self.key, self.buckets = schema, key, buckets

    def bucket_of(self, key: str | Column) -> Column:
        """The bucket of a key; null keys have one too."""
        return F.pmod(F.hash(key), F.lit(self.buckets))

    def read(self, version: int | None = None) -> DataFrame:
        """All rows of the newest version, or of a given one."""
        return self._rows(self.files(version).values())

    def replace(self, rows: DataFrame) -> int:
        """Make ``rows`` the whole table and return the new version."""
        newest = self.version()
        return self.publish(newest + 1, self._write(rows))

    def change(self, changes: DataFrame, key: str, apply: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
        """Rewrite the buckets that hold keys of ``changes`` and return the version then in use.

        ``apply`` takes the stored rows of these buckets and the changes, and
        returns the rows that the buckets shall hold. It is called once and must
        not make rows with other keys. Without changes there is no new version.
        """
        newest = self.version()
        touched = {row[0] for row in changes.select(self.bucket_of(key)).distinct().collect()}
        if not touched:
            return newest
        files = self.files(newest)
        stored = self._rows([folder for bucket, folder in files.items() if bucket in touched])
        kept = {bucket: folder for bucket, folder in files.items() if bucket not in touched}
        return self.publish(newest + 1, kept | self._write(apply(stored, changes)))

    def _rows(self, folders) -> DataFrame:
        folders = sorted(folders)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, rows: DataFrame) -> dict[int, str]:
        folder = self.new_folder()
        placed = rows.select(*self.schema.names).withColumn(_BUCKET, self.bucket_of(self.key))
        placed.repartition(_BUCKET).write.partitionBy(_BUCKET).parquet(folder)
        written = self.spark.read.schema(f"{_BUCKET} int").parquet(folder).distinct().collect()
        return {row[0]: f"{folder}/{_BUCKET}={row[0]}" for row in written}
