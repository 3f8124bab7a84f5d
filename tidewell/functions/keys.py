"""Message keys and partition routing.

Keyed records are placed by CRC32 of their key bytes modulo the partition
count; null and empty keys share partition 0. Spark's own ``repartition``
hash (Murmur3) is unrelated to this placement, so placement is always an
ordinary ``partition`` column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UINT32_MASK = 0xFFFFFFFF


def int32_key(value: Column) -> Column:
    """An int column as 4 big-endian two's-complement bytes; null stays null."""
    as_hex = F.lpad(F.hex(value.cast("bigint").bitwiseAND(F.lit(_UINT32_MASK))), 8, "0")
    return F.unhex(as_hex)


def crc32_partition(key: Column, partitions) -> Column:
    """CRC32 (as zlib) of the key bytes modulo the partition count.

    ``partitions`` is an int or a Column. Null and empty keys give 0.
    """
    count = partitions if isinstance(partitions, Column) else F.lit(partitions)
    routed = F.pmod(F.crc32(key), count.cast("bigint"))
    return (
        F.when(key.isNull() | (F.length(key) == 0), F.lit(0))
        .otherwise(routed)
        .cast("int")
    )


def modulo_partition(value: Column, modulus) -> Column:
    """``value`` modulo ``modulus``, kept non-negative; null stays null."""
    count = modulus if isinstance(modulus, Column) else F.lit(modulus)
    return F.pmod(value.cast("bigint"), count.cast("bigint")).cast("int")


def key_hex(key: Column) -> Column:
    """Upper-case hex of the key bytes; the empty key gives ''."""
    return F.hex(key)


def partition_count_at(
    partitions: Column, grown_to: Column, grown_at: Column, at: Column
) -> Column:
    """A topic's partition count at a given time, after an optional growth."""
    return F.when(
        grown_at.isNotNull() & grown_to.isNotNull() & (at >= grown_at), grown_to
    ).otherwise(partitions)


def final_partition_count(partitions: Column, grown_to: Column) -> Column:
    return F.coalesce(grown_to, partitions)
