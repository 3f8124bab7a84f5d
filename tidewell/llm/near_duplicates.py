"""Near duplicates: texts whose sets of word shingles are similar enough, joined into groups.

How it works:

1. Each text becomes its set of distinct shingles, and the set a sketch made by
   *fast similarity sketching*: every shingle is thrown into one of the
   sketch's places, round after round, until no place is empty; a place keeps
   its smallest value. A large set is done after one round. Later rounds end
   with one for each place, so every place is certain to fill.
2. Texts with equal sets form a class, and one of them stands for it. Bands of
   sketch values bring together classes that are possibly similar.
3. Every such neighbourhood is checked on the full sets. A large one is cut
   into blocks, and each pair of blocks is a unit of work of bounded size, so
   no link is given up for the sake of a group's size. Where a chain of bands
   links more texts than that is worth, those of each band are checked instead.
4. Links are followed to connected components by alternating star steps.

With 50 bands of 8 places, a pair at similarity 0.85 escapes with a chance of
about one in eight million, and at 0.8 of one in eleven thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import tokens
from tidewell.llm.store import saved
from tidewell.session import table_path

SHINGLE_WORDS = 5
BANDS = 50
BAND_ROWS = 8
BLOCK_SHINGLES = 2_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_VALUE_BITS = np.uint64(44)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketch(shingles: np.ndarray, places: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit values.

    Two sketches agree in a place with a chance equal to the sets' similarity.
    A value carries its round in the high bits, so an earlier round always
    wins and several rounds can be done at once for small sets.
    """
    out = np.full(places, _EMPTY)
    at_once = max(1, 4 * places // len(shingles))
    for first in range(0, 2 * places, at_once):
        rounds = np.arange(first, min(first + at_once, 2 * places), dtype=np.uint64)[:, None]
        h = tokens.mixed(shingles[None, :] + rounds * _STEP)
        value = rounds << _VALUE_BITS | h & (np.uint64(1) << _VALUE_BITS) - np.uint64(1)
        place = ((h >> _VALUE_BITS) * np.uint64(places) >> np.uint64(20)).astype(np.int64)
        own = rounds[:, 0] >= places
        place[own] = (rounds[own] - np.uint64(places)).astype(np.int64)
        np.minimum.at(out, place.ravel(), value.ravel())
        if out.max() != _EMPTY:
            break
    return out


def _bands(values: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each run of ``rows`` sketch values, different between bands."""
    table = values.reshape(-1, rows)
    weights = tokens.mixed(np.arange(rows, dtype=np.uint64), seed=3) | np.uint64(1)
    return tokens.mixed((table * weights).sum(axis=1, dtype=np.uint64) + np.arange(len(table), dtype=np.uint64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, upper-case A-Z taken as lower case."""
    for part in tokens.text_slices(column):
        words = tokens.split_words(part)
        hashes = tokens.word_hashes(part, words, lower=True)
        for start, end in zip(words.rows[:-1], words.rows[1:]):
            yield np.unique(tokens.shingle_hashes(hashes[start:end], size))


def signatures(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bands: int = BANDS) -> DataFrame:
    """Per row: ``doc_id``, set size, a 128-bit name of the set (null if it is empty) and the band hashes."""

    def sign(batches):
        for batch in batches:
            sizes, names, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                if len(shingles):
                    sums = [tokens.mixed(shingles, seed=s).sum(dtype=np.uint64) for s in (11, 12)]
                    names.append(np.array(sums).tobytes())
                    keys.append(_bands(sketch(shingles, bands * BAND_ROWS), BAND_ROWS).view(np.int64))
                else:
                    names.append(None)
                    keys.append(np.zeros(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                ],
                names=["doc_id", "n_shingles", "set_name", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(sign, "doc_id long, n_shingles long, set_name binary, bands array<long>")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node that ``links`` (a, b) touch,
    except the smallest itself.

    Each step hangs the neighbours of every node on the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes. The
    state after each step is a written table.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = saved(edges, "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(low, "a")
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        edges = saved(small, "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of its group's first member, by all links within ``sets``.

    One set is held against all others at once. The first is the one closest
    to what most sets share; whatever it reaches need not be taken up again,
    because only pairs across groups can still add anything.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, flat, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    group = np.arange(len(sets))
    marks = np.zeros(len(seen), dtype=np.int32)
    centre = int(np.argmax(np.add.reduceat(seen[flat], starts) / sizes))

    def reach(i: int) -> None:
        own = flat[starts[i] : starts[i] + sizes[i]]
        marks[own] = 1
        common = np.add.reduceat(marks[flat], starts)
        marks[own] = 0
        found = np.unique(group[100 * common >= percent * (sizes + sizes[i] - common)])
        if len(found) > 1:
            group[np.isin(group, found)] = found[0]

    reach(centre)
    for i in np.flatnonzero(group != group[centre]):
        reach(int(i))
    return group


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of complete groups from batches that are sorted by ``keys``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        last = np.ones(len(table), dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            last &= values == values[-1]
        cut = int(np.argmax(last)) if len(table) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _compared(near: DataFrame, classes: DataFrame, block_shingles: int, most_blocks: int) -> DataFrame:
    """``node``, ``n_shingles`` and ``group``: the groups in which texts are held against each other.

    Texts that any chain of shared bands links are one group, up to ``most_blocks``
    blocks. In a longer chain most texts have nothing in common, so there the
    texts that share a band are a group, for each band.
    """
    members = near.join(classes.select(F.col("head").alias("node"), "n_shingles"), "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    members = saved(members.join(blocks, "component"), "neighbourhoods")
    # Written first, so that Spark knows how few they are and reads the bands in place.
    long_chains = saved(members.where(F.col("blocks") > most_blocks).select("node", "n_shingles"), "long_chains")
    by_band = long_chains.join(classes.select(F.col("head").alias("node"), "bands"), "node").select(
        "node", "n_shingles", F.explode("bands").alias("group")
    )
    whole = members.where(F.col("blocks") <= most_blocks)
    return whole.select("node", "n_shingles", F.col("component").alias("group")).unionByName(by_band)


def near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = SHINGLE_WORDS,
    block_shingles: int = BLOCK_SHINGLES,
    most_blocks: int = BANDS,
) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` per cent or more.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` that links lead to) and ``kept``, true for that
    document alone. A text with fewer words than a shingle is one shingle. Null
    and blank texts have none and link with nothing. Repeated rows come back as
    often, with the same result. Further columns of ``docs`` are ignored.
    """
    signed = saved(signatures(docs, shingle_words), "signatures")
    classes = (
        signed.where("set_name is not null and doc_id is not null")
        .groupBy("set_name")
        .agg(F.min("doc_id").alias("head"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    )
    classes = saved(classes, "classes")

    keys = classes.select(F.col("head").alias("a"), F.explode("bands").alias("band"))
    leads = keys.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("top")).where("b < top").select("band", "b")
    near = components(keys.join(leads, "band").where("a > b").select("a", "b"))
    near = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())

    groups = _compared(near, classes, block_shingles, most_blocks)
    blocks = groups.groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"),
        F.count("*").alias("size"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    # Texts that share several bands with nobody else meet once, not once per band.
    blocks = blocks.where("size > 1").groupBy("members", "size", "blocks").agg(F.min("group").alias("group"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = (
        groups.join(blocks, "group")
        .select(F.col("node").alias("doc_id"), "group", block.alias("block"), other.alias("other"))
        .select(
            "doc_id", "group", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block")
        )
    )
    order = ["group", "low_block", "high_block"]

    def link(batches):
        for table in _whole_groups(batches, order):
            table = table.combine_chunks()
            ids = table["doc_id"].to_numpy()
            sets = list(shingle_sets(table["text"], shingle_words))
            marks = np.stack([table[k].to_numpy() for k in order])
            cuts = np.flatnonzero(np.any(marks[:, 1:] != marks[:, :-1], axis=0)) + 1
            pairs = []
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                filled = np.array([i for i in range(start, end) if len(sets[i])], dtype=np.int64)
                if len(filled) > 1:
                    group = _linked([sets[i] for i in filled], percent)
                    moved = np.flatnonzero(group != np.arange(len(group)))
                    pairs.append((ids[filled[moved]], ids[filled[group[moved]]]))
            if pairs:
                a, b = (np.concatenate(side) for side in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(units, "doc_id")
    links = texts.repartition(*order).sortWithinPartitions(*order).mapInArrow(link, "a long, b long")
    joined = components(links)

    result = classes.select("set_name", "head").join(
        joined.withColumnRenamed("node", "head"), "head", "left"
    )
    result = result.select("set_name", F.coalesce("component", "head").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", "set_name")
        .join(result, "set_name", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")), percent=85)
