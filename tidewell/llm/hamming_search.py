"""Exact nearest neighbours of binary codes by multi-index hashing.

A vector's code holds the signs of its products with fixed random directions.
Codes are cut into segments, and each segment has its own index. For a query,
the search looks up all segment values within a radius of its own, segment by
segment, and lets the radii grow. If every segment has been searched to radius
r and j of them to r + 1, any code not seen yet differs by at least
segments * (r + 1) + j bits. The search ends once the k-th distance found lies
below that, which proves the answer complete.

Every partition of the data searches its own codes; its answers are merged by
query. Equal codes are one entry with their k smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.store import saved
from tidewell.session import table_path

SEGMENTS = 4
SEGMENT_BITS = 16
QUERY_BLOCK = 500_000
NEIGHBOURS = 10


def _masks() -> list[np.ndarray]:
    """All changes of a segment by number of changed bits."""
    values = np.arange(1 << SEGMENT_BITS, dtype=np.int64)
    bits = np.bitwise_count(values)
    return [values[bits == r] for r in range(SEGMENT_BITS + 1)]


def binary_codes(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and 64-bit ``code`` of each ``embedding``.

    Null, empty and non-finite values count as 0, so a null vector has the code
    0. Vectors may differ in length. Rows without an id are left out.
    """
    directions: dict[int, np.ndarray] = {}

    def encode(batches):
        weights = np.uint64(1) << np.arange(SEGMENTS * SEGMENT_BITS, dtype=np.uint64)
        for batch in batches:
            codes = np.zeros(len(batch), dtype=np.uint64)
            column = batch.column(1)
            lengths = np.array([len(v) if v.is_valid else 0 for v in column], dtype=np.int64)
            flat = np.nan_to_num(column.flatten().to_numpy(zero_copy_only=False).astype(float), posinf=0.0, neginf=0.0)
            ends = np.cumsum(lengths)
            for size in np.unique(lengths[lengths > 0]):
                if size not in directions:
                    directions[size] = np.random.default_rng(int(size)).normal(size=(size, len(weights)))
                rows = np.flatnonzero(lengths == size)
                values = flat[(ends[rows] - size)[:, None] + np.arange(size)]
                codes[rows] = ((values @ directions[size] > 0) * weights).sum(axis=1, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=["vec_id", "code"])

    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return rows.mapInArrow(encode, "vec_id long, code long")


class SegmentIndex:
    """Distinct codes sorted by each segment, with the place where each segment value begins."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.orders, self.begins = [], []
        for s in range(SEGMENTS):
            values = self.segment(codes, s)
            self.orders.append(np.argsort(values, kind="stable"))
            self.begins.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS))]))

    @staticmethod
    def segment(codes: np.ndarray, s: int) -> np.ndarray:
        return (codes >> np.uint64(s * SEGMENT_BITS) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)

    def nearest(self, query: np.uint64, k: int, masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and distances of all codes as near as the ``k``-th nearest one."""
        found, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for s in range(SEGMENTS):
                values = int(self.segment(query, s)) ^ masks[radius]
                starts, counts = self.begins[s][values], self.begins[s][values + 1] - self.begins[s][values]
                held = counts > 0
                starts, counts = starts[held], counts[held]
                if len(starts):
                    at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
                    found = np.union1d(found, self.orders[s][at])
                    distances = np.bitwise_count(self.codes[found] ^ query).astype(np.int64)
                unseen = SEGMENTS * radius + s + 1
                if len(found) >= k:
                    kth = np.partition(distances, k - 1)[k - 1]
                    if kth < unseen:
                        return found[distances <= kth], distances[distances <= kth]
        return found, distances


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other rows of ``codes`` for each row of ``queries`` by Hamming distance.

    Both have ``vec_id`` and ``code``. Returns ``vec_id``, ``rank`` from 1,
    ``neighbour_id`` and ``distance``; ties go to the smaller id. A row is no
    neighbour of its own id. With fewer rows than ``k`` all of them return.
    Distinct query codes go to the executors in blocks of about ``QUERY_BLOCK``.
    """
    wanted = queries.select("code").distinct()
    blocks = 1 + wanted.count() // QUERY_BLOCK
    masks = _masks()

    def search(asked: np.ndarray):
        def run(batches):
            parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
            if not parts or not len(asked):
                return
            ids, held = (np.concatenate(p) for p in zip(*parts))
            order = np.lexsort((ids, held))
            ids, held = ids[order], held[order]
            distinct, first, counts = np.unique(held, return_index=True, return_counts=True)
            index = SegmentIndex(distinct.view(np.uint64))
            counts = np.minimum(counts, k + 1)
            for start in range(0, len(asked), 1000):
                rows = []
                for query in asked[start : start + 1000]:
                    found, distances = index.nearest(query.view(np.uint64), k + 1, masks)
                    each = counts[found]
                    at = np.arange(each.sum()) + np.repeat(first[found] - np.cumsum(each) + each, each)
                    far = np.repeat(distances, each)
                    best = np.lexsort((ids[at], far))[: k + 1]
                    rows.append((np.full(len(best), query), ids[at][best], far[best]))
                columns = [pa.array(np.concatenate(c)) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=["code", "neighbour_id", "distance"])

        return run

    nearest = None
    for block in range(blocks):
        asked = wanted.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == block).toPandas()["code"].to_numpy(dtype=np.int64)
        part = codes.select("vec_id", "code").mapInArrow(search(np.sort(asked)), "code long, neighbour_id long, distance long")
        nearest = part if nearest is None else nearest.unionByName(part)
    by_code = F.row_number().over(Window.partitionBy("code").orderBy("distance", "neighbour_id"))
    nearest = nearest.withColumn("n", by_code).where(F.col("n") <= k + 1).drop("n")
    rank = F.row_number().over(Window.partitionBy("vec_id").orderBy("distance", "neighbour_id"))
    return (
        queries.select("vec_id", "code")
        .join(nearest, "code")
        .where("vec_id <> neighbour_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("vec_id", "rank", "neighbour_id", "distance")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest codes in the whole ``embeddings`` table for every hundredth ``vec_id``."""
    codes = saved(binary_codes(spark.read.parquet(table_path(tables_dir, "embeddings"))), "codes")
    return nearest_codes(codes, codes.where("vec_id % 100 = 0"))
