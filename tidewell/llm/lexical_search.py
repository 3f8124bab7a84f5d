"""Ranked lexical search for a stated set of queries, with bounds on pairs of terms.

How it works:

1. The texts are read once. Each block of documents becomes an inverted index of
   the queries' terms, and the index is stored.
2. Counts over the whole corpus fix what an occurrence of a term is worth. In
   each block the largest worth of every term bounds what the term can add.
3. Terms that a query uses are paired, in order of their weight. A pair's
   intersection list gives the most that both add to one document together,
   which is often far less than the sum of their two largest values.
4. A query adds up the bounds of its pairs from the weakest on. As long as they
   stay below its score to beat, documents with these terms alone are never
   looked at; the others are given up as soon as the bounds of the pairs still
   missing can't lift them over that score. All of this is exact.

A first look at a part of the blocks gives each query a score that is certainly
reached. So the tasks hand on few documents beyond the final ones, however many
tasks there are.

Terms are runs of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z. Scores are whole numbers, the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm import tokens
from tidewell.llm.store import saved
from tidewell.session import table_path

RESULTS = 50
BLOCK_POSTINGS = 1_000_000
QUERIES_AT_ONCE = 20_000
FIRST_LOOK = 16

_INDEX = "documents long, words long, doc_ids array<long>, lengths array<int>, terms array<int>, ends array<int>, docs array<int>, times array<int>"


@dataclass
class Queries:
    """Distinct queries: their ids, the sorted hashes of all their terms, and each query's term numbers."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Queries:
        hashes = []
        for part in tokens.text_slices(texts):
            words = tokens.split_words(part, letters_only=True)
            named = tokens.word_hashes(part, words, lower=True)
            hashes += [np.unique(named[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:])]
        vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *hashes]))
        return cls(ids, vocabulary, [np.searchsorted(vocabulary, h) for h in hashes])


def indexed(docs: DataFrame, vocabulary: np.ndarray, block_postings: int = BLOCK_POSTINGS) -> DataFrame:
    """Blocks of documents as inverted indexes of the terms in ``vocabulary``, one row each.

    ``documents`` and ``words`` count all documents with a term and their terms,
    in the vocabulary or not. Term ``terms[i]`` has its postings (``docs``, a
    number within the block, and ``times``) up to ``ends[i]``.
    """

    def block(parts: list[tuple], documents: int, words: int) -> pa.RecordBatch:
        ids, lengths, rows, terms, times = (np.concatenate(c) for c in zip(*parts))
        held, rows = np.unique(rows, return_inverse=True)
        order = np.lexsort((rows, terms))
        found, counts = np.unique(terms, return_counts=True)
        lists = [ids[held], lengths[held], found, np.cumsum(counts), rows[order], times[order]]
        kinds = [pa.int64()] + [pa.int32()] * 5
        arrays = [pa.array([v.astype(k.to_pandas_dtype())], pa.list_(k)) for v, k in zip(lists, kinds)]
        totals = [pa.array([documents], pa.int64()), pa.array([words], pa.int64())]
        return pa.RecordBatch.from_arrays(totals + arrays, names=[f.split()[0] for f in _INDEX.split(", ")])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows_before, postings, documents, total = [], 0, 0, 0, 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in tokens.text_slices(batch.column(1)):
                words = tokens.split_words(part, letters_only=True)
                hashes = tokens.word_hashes(part, words, lower=True)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[place] == hashes
                rows, terms, times = tokens.terms_by_row(words.row_of_word()[hit], place[hit], len(vocabulary))
                lengths = words.counts()
                parts.append((ids[part.first_row : part.first_row + len(part)], lengths, rows + rows_before, terms, times))
                rows_before += len(part)
                postings += len(rows)
                documents += int((lengths > 0).sum())
                total += int(lengths.sum())
                if postings >= block_postings:
                    yield block(parts, documents, total)
                    parts, rows_before, postings, documents, total = [], 0, 0, 0, 0
        if parts:
            yield block(parts, documents, total)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(index, _INDEX)


class _Block:
    """One block's postings with their worth, the bounds of terms, and the pairs' intersection lists."""

    def __init__(self, row: dict, weights: np.ndarray, documents: int, words: int) -> None:
        self.doc_ids = row["doc_ids"]
        self.docs = row["docs"]
        times = row["times"].astype(np.int64)
        lengths = 50 + 50 * row["lengths"].astype(np.int64) * documents // max(words, 1)
        starts = np.append(0, row["ends"])
        worth = 1_000_000_000 * times // (1000 * times + 20 * lengths[self.docs])
        self.worth = worth * np.repeat(weights[row["terms"]], np.diff(starts))
        self.place = {int(t): i for i, t in enumerate(row["terms"])}
        self.starts = starts
        self.most = np.maximum.reduceat(self.worth, starts[:-1]) if len(self.worth) else self.worth
        self.pairs: dict[tuple[int, int], int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        i = self.place[term]
        return self.docs[self.starts[i] : self.starts[i + 1]], self.worth[self.starts[i] : self.starts[i + 1]]

    def bound(self, pair: tuple[int, ...]) -> int:
        """The most that the terms of ``pair`` add to any one document."""
        if pair not in self.pairs:
            held = [t for t in pair if t in self.place]
            single = max((int(self.most[self.place[t]]) for t in held), default=0)
            if len(held) == 2:
                (docs, worth), (others, more) = (self.postings(t) for t in held)
                _, here, there = np.intersect1d(docs, others, assume_unique=True, return_indices=True)
                single = max(single, int((worth[here] + more[there]).max(initial=0)))
            self.pairs[pair] = single
        return self.pairs[pair]

    def search(self, pairs: list[tuple[int, ...]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that reach ``least``; ``pairs`` come in order of rising weight."""
        bounds = np.array([self.bound(pair) for pair in pairs], dtype=np.int64)
        order = np.argsort(bounds, kind="stable")
        below = np.cumsum(bounds[order])
        needed = int(np.searchsorted(below, least))
        scores = np.zeros(len(self.doc_ids), dtype=np.int64)
        for i in order[needed:]:
            self._add(pairs[i], scores)
        left = np.flatnonzero(scores)
        for k in range(needed - 1, -1, -1):
            left = left[scores[left] + below[k] >= least]
            if not len(left):
                break
            self._add(pairs[order[k]], scores)
        left = left[scores[left] >= least]
        return self.doc_ids[left], scores[left]

    def _add(self, pair: tuple[int, ...], scores: np.ndarray) -> None:
        for term in pair:
            if term in self.place:
                docs, worth = self.postings(term)
                scores[docs] += worth


def _best(index: DataFrame, queries: Queries, weights: np.ndarray, totals: tuple[int, int], least: np.ndarray, k: int) -> DataFrame:
    """Per task and query (by number) the ``k`` best documents that reach the query's ``least`` score."""
    pairs = []
    for terms in queries.terms:
        ordered = [int(t) for t in terms[np.lexsort((terms, weights[terms]))] if weights[t] > 0]
        pairs.append([tuple(ordered[i : i + 2]) for i in range(0, len(ordered), 2)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, dtype=np.int64)
        found = [(none, none)] * len(pairs)
        beat = least.copy()
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values.to_numpy() for name in batch.schema.names}
                block = _Block(row, weights, *totals)
                for q, own in enumerate(pairs):
                    ids, scores = block.search(own, int(beat[q]))
                    if len(ids):
                        ids, scores = np.append(found[q][0], ids), np.append(found[q][1], scores)
                        best = np.lexsort((ids, -scores))[:k]
                        found[q] = ids[best], scores[best]
                        if len(best) == k:
                            beat[q] = scores[best[-1]]
        numbers = np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])
        columns = [numbers.astype(np.int32), *(np.concatenate([none, *side]) for side in zip(*found))] if found else []
        if len(numbers):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query", "doc_id", "score"])

    lists = index.select("doc_ids", "lengths", "terms", "ends", "docs", "times")
    rows = lists.mapInArrow(search, "query int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    index = saved(indexed(docs, queries.vocabulary, BLOCK_POSTINGS), "term_index")
    documents, words = index.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    sizes = F.transform("ends", lambda end, i: F.when(i == 0, end).otherwise(end - F.get("ends", i - 1)))
    held = index.select(F.inline(F.arrays_zip(F.col("terms").alias("term"), sizes.alias("n"))))
    holding = np.zeros(len(queries.vocabulary), dtype=np.int64)
    # One number for each term of the queries.
    for term, n in held.groupBy("term").agg(F.sum("n")).toPandas().itertuples(index=False):
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)

    least = np.ones(len(queries.ids), dtype=np.int64)
    some = index.where(F.pmod(F.xxhash64(F.get("doc_ids", F.lit(0))), F.lit(FIRST_LOOK)) == 0)
    for row in _best(some, queries, weights, (documents, words), least, k).where(F.col("rank") == k).collect():
        least[row["query"]] = row["score"]
    return _best(index, queries, weights, (documents, words), least, k)


def ranked(docs: DataFrame, queries: DataFrame, k: int = RESULTS, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The ``k`` best documents for each of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, best first
    and equal scores by ``doc_id``. Documents without any of the query's terms
    are never returned. Queries are collected and worked off ``at_once``; a
    repeated query counts once. Null texts have no terms. Documents without an
    id are left out; repeated ones are ranked and counted each. Further columns
    are ignored.
    """
    spark = docs.sparkSession
    asked = saved(queries.select("item_id", F.col("text").cast("string")).distinct(), "queries")
    groups = 1 + asked.count() // at_once
    kind = asked.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for group in range(groups):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).toArrow()
        ids = rows["item_id"].to_pylist()
        if ids:
            found = _search(docs, Queries.of(ids, rows["text"]), k)
            names = spark.createDataFrame(list(enumerate(ids)), f"query int, item_id {kind}")
            result = result.unionByName(found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents of the whole ``documents`` table that match each ``benchmark`` item best."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return ranked(docs, items)
