"""The message log stored for lookups by key.

Records are sorted by key over all files, and each file has a Bloom filter of its
keys. A lookup states its keys as a filter on the scan, so Parquet skips the row
groups whose range of keys, or whose Bloom filter, rules them out.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.keys import key_hex
from tidewell.operators.logs import ADDRESS, once_per_record

KEYS_PER_FILE = 100_000


def store_by_key(log: DataFrame, folder: str, files: int | None = None, keys_per_file: int = KEYS_PER_FILE) -> None:
    """Store each keyed record of ``log`` once in the new ``folder``.

    The key that many records share is spread over several files by address.
    ``keys_per_file`` sizes the Bloom filters; more keys only make them less sharp.
    """
    order = ["key", *ADDRESS]
    keyed = once_per_record(log.where(F.col("key").isNotNull()))
    ranges = keyed.repartitionByRange(files, *order) if files else keyed.repartitionByRange(*order)
    options = {"parquet.bloom.filter.enabled#key": "true", "parquet.bloom.filter.expected.ndv#key": str(keys_per_file)}
    ranges.sortWithinPartitions(*order).write.options(**options).parquet(folder)


def records_of_keys(spark: SparkSession, folder: str, keys: Iterable[bytes]) -> DataFrame:
    """All records whose key equals one of ``keys`` byte for byte, from a log stored by :func:`store_by_key`."""
    wanted = sorted({bytes(key) for key in keys})
    found = spark.read.parquet(folder).where(F.col("key").isin(wanted))
    return found.select(key_hex(F.col("key")).alias("key_hex"), *ADDRESS, "timestamp", "value")
