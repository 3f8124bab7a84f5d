"""Intermediate tables in the shared work folder, and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and return the written table.

    The lineage ends here: a lost executor costs a read, not the work before
    it. The table stays for as long as the work folder keeps it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, *more: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents, and
    the columns ``more``.

    The rows are a fixed pseudo-random choice by ``doc_id``. Labels other than
    0 and 1, among them nulls, are left out. The chosen ids are at most
    ``rows`` pairs of numbers, so they are broadcast and no text is shuffled.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return documents.select("doc_id", "text", *more).join(F.broadcast(chosen), "doc_id")


def outside_fold(labels: DataFrame, folds: int, fold: int) -> DataFrame:
    """The rows whose ``doc_id`` is not in one of ``folds`` parts, by the CRC-32 of the id as text."""
    return labels.where(~in_fold(folds, fold))


def in_fold(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold
