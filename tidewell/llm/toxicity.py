"""Toxicity of texts by their nearest labelled examples.

A text is a sparse TF-IDF vector over all words of the examples. One insult in
a long text would hardly count there, so words that the labelled rows tie to
toxicity keep their full weight, while all other words together get a fixed
length. One fixed component is common to all texts; it keeps a single weak word
from deciding alone. So a text is near to examples with the same telling words,
and a copy of an example is near to it whatever its words are. Words are counted
over the whole corpus. The nearest examples by cosine vote, the nearer the
stronger, and a logistic curve fitted on the labelled rows' own votes (each
without itself) makes the vote a probability.

The examples are held in an inverted index of blocks. The largest weight of
each word in a block bounds what the block can offer; after a text's most
promising block only those are scored that can still hold a nearer example,
which finds exactly the nearest ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import tokens
from tidewell.llm.calibration import fit_logistic, logistic
from tidewell.llm.store import in_fold, labelled_sample, outside_fold, saved
from tidewell.session import table_path

LABELLED_ROWS = 12_000
EXAMPLES = 2_000
# Chosen by fourfold cross-validation within the rows to learn from. A REST_WEIGHT of 6 errs on slightly
# fewer rows, but the bounds then exclude fewer blocks, which takes about an eighth more time.
NEIGHBOURS = 15
COMMON_WEIGHT = 4.0
REST_WEIGHT = 3.0
LEAST_ROWS = 5
LEAST_CHI_SQUARED = 20.0
LEAST_RATIO = 4.0
BLOCK = 64


@dataclass
class SparseRows:
    """Vectors by row: the numbers of their terms, rising, and the weights; row i is ``starts[i] : starts[i + 1]``."""

    starts: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    width: int

    @classmethod
    def of(cls, vectors: SparseRows | np.ndarray) -> SparseRows:
        if isinstance(vectors, SparseRows):
            return vectors
        rows, terms = np.nonzero(vectors)
        starts = np.searchsorted(rows, np.arange(len(vectors) + 1))
        return cls(starts, terms, vectors[rows, terms].astype(np.float32), vectors.shape[1])

    def __len__(self) -> int:
        return len(self.starts) - 1

    def row_of_term(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.starts))

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = np.diff(self.starts)[rows]
        starts = np.append(0, np.cumsum(sizes))
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return SparseRows(starts, self.terms[at], self.weights[at], self.width)

    def times(self, matrix: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Product with a matrix that has the row ``place[t]`` for term t, or none where that is negative."""
        at = place[self.terms]
        held = np.flatnonzero(at >= 0)
        starts = np.searchsorted(held, self.starts)
        out = np.zeros((len(self), matrix.shape[1]), dtype=np.float32)
        filled = starts[1:] > starts[:-1]
        if filled.any():
            products = matrix.take(at[held], axis=0, mode="clip")
            products *= self.weights[held, None]
            out[filled] = np.add.reduceat(products, starts[:-1][filled], axis=0)
        return out


def _alike(vectors: SparseRows) -> list[np.ndarray]:
    """Row numbers in blocks of similar vectors, which keeps the bounds close."""
    sketch = np.zeros((len(vectors), 512), dtype=np.float32)
    np.add.at(sketch, (vectors.row_of_term(), vectors.terms % 512), vectors.weights)
    left, blocks = np.arange(len(vectors)), []
    while len(left):
        near = np.argsort(-(sketch[left] @ sketch[left[0]]), kind="stable")
        blocks.append(np.sort(left[near[:BLOCK]]))
        left = np.sort(left[near[BLOCK:]])
    return blocks


class BlockMaxIndex:
    """Inverted index of unit vectors in blocks, with each block's largest weight by term."""

    def __init__(self, vectors: SparseRows | np.ndarray) -> None:
        vectors = SparseRows.of(vectors)
        self.size = len(vectors)
        self.blocks = []
        groups = _alike(vectors)
        self.maxima = np.zeros((vectors.width, len(groups)), dtype=np.float32)
        for b, ids in enumerate(groups):
            own = vectors.take(ids)
            terms, at = np.unique(own.terms, return_inverse=True)
            weights = np.zeros((len(terms), len(ids)), dtype=np.float32)
            weights[at, own.row_of_term()] = own.weights
            self.maxima[terms, b] = weights.max(axis=1)
            place = np.full(vectors.width, -1, dtype=np.int32)
            place[terms] = np.arange(len(terms))
            self.blocks.append((ids, place, weights))

    def nearest(
        self, queries: SparseRows | np.ndarray, k: int, leave_out: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest vectors of each query, ties by number; ``leave_out`` skips one each."""
        queries = SparseRows.of(queries)
        k = min(k, self.size - (leave_out is not None))
        found = np.full((len(queries), k), self.size)
        scores = np.full((len(queries), k), -1.0)
        bounds = queries.times(self.maxima, np.arange(queries.width)) + 1e-5
        first = bounds.argmax(axis=1)
        for best_block in (True, False):
            for b, (ids, place, weights) in enumerate(self.blocks):
                rows = np.flatnonzero((first == b) if best_block else (first != b) & (bounds[:, b] >= scores[:, -1]))
                if not len(rows):
                    continue
                new = np.round(queries.take(rows).times(weights, place).astype(np.float64), 6)
                if leave_out is not None:
                    new[ids[None, :] == leave_out[rows, None]] = -2.0
                nearer = new.max(axis=1) >= scores[rows, -1]
                rows, new = rows[nearer], new[nearer]
                all_ids = np.concatenate([found[rows], np.broadcast_to(ids, new.shape)], axis=1)
                all_scores = np.concatenate([scores[rows], new], axis=1)
                best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                found[rows] = np.take_along_axis(all_ids, best, axis=1)
                scores[rows] = np.take_along_axis(all_scores, best, axis=1)
        return found, scores


@dataclass
class ToxicityModel:
    """``vocabulary`` holds sorted word hashes; ``unseen_idf`` is the weight of words outside it."""

    vocabulary: np.ndarray
    telling: np.ndarray
    idf: np.ndarray
    unseen_idf: float
    examples: SparseRows | None
    labels: np.ndarray
    example_ids: np.ndarray
    curve: tuple[float, float]
    prior: float

    def vectors(self, part: tokens.TextSlice) -> SparseRows:
        """Unit vectors of the texts of a slice."""
        words = tokens.split_words(part, letters_only=True)
        place, hit = _places(tokens.word_hashes(part, words, lower=True), self.vocabulary)
        rows = words.row_of_word()
        terms = tokens.terms_by_row(rows[hit], place[hit], len(self.vocabulary))
        return self._unit(len(part), *terms, np.bincount(rows[~hit], minlength=len(part)))

    def vectors_of_counts(self, words: pa.ListArray, counts: pa.ListArray) -> SparseRows:
        """Unit vectors of texts given as :func:`_word_counts` returns them."""
        place, hit = _places(words.flatten().to_numpy().view(np.uint64), self.vocabulary)
        rows = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
        n = counts.flatten().to_numpy()
        unseen = np.bincount(rows[~hit], weights=n[~hit], minlength=len(words))
        return self._unit(len(words), rows[hit], place[hit], n[hit], unseen)

    def _unit(self, n: int, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, unseen: np.ndarray) -> SparseRows:
        """Vectors of ``n`` texts from their terms; ``unseen`` words, which no example has, only add to the length."""
        size = len(self.vocabulary)
        weights = (1 + np.log(counts)) * self.idf[terms]
        telling = self.telling[terms]
        told = np.bincount(rows, weights=weights**2 * telling, minlength=n)
        rest = np.bincount(rows, weights=weights**2 * ~telling, minlength=n) + unseen * self.unseen_idf**2
        weights[~telling] *= REST_WEIGHT / np.sqrt(rest[rows[~telling]])
        length = np.sqrt(told + REST_WEIGHT**2 * (rest > 0) + COMMON_WEIGHT**2)
        ends = np.searchsorted(rows, np.arange(n), side="right")
        weights = np.insert(weights / length[rows], ends, COMMON_WEIGHT / length).astype(np.float32)
        starts = np.append(0, ends + np.arange(1, n + 1))
        return SparseRows(starts, np.insert(terms, ends, size).astype(np.int32), weights, size + 1)

    def votes(self, scores: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Log-odds of the neighbours' labels, weighted by nearness so that a copy outvotes all others."""
        weights = (1.02 - scores) ** -1.5
        share = (weights * self.labels[found]).sum(axis=1) / weights.sum(axis=1)
        return np.log((share + 0.02) / (1.02 - share))

    def score(self, index: BlockMaxIndex, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, scores = index.nearest(vectors, NEIGHBOURS)
        return logistic(self.curve[0] * self.votes(scores, found) + self.curve[1]), found, scores


def _places(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word in the vocabulary (sorted hashes), and whether it is there."""
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return place, vocabulary[place] == hashes


def _word_counts(sample: DataFrame) -> DataFrame:
    """``doc_id``, ``label``, ``same`` (equal for equal texts), and the hashes of each text's distinct words, rising, with their counts."""

    def count(batches):
        for batch in batches:
            hashes, counts, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for part in tokens.text_slices(batch.column(3)):
                words = tokens.split_words(part, letters_only=True)
                own, rows = tokens.word_hashes(part, words, lower=True), words.row_of_word()
                order = np.lexsort((own, rows))
                own, rows = own[order], rows[order]
                new = np.ones(len(own), dtype=bool)
                new[1:] = (own[1:] != own[:-1]) | (rows[1:] != rows[:-1])
                hashes.append(own[new])
                counts.append(np.diff(np.append(np.flatnonzero(new), len(own))))
                sizes.append(np.bincount(rows[new], minlength=len(part)))
            offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
            lists = [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(counts), pa.int32())]
            columns = [*batch.columns[:3], *(pa.ListArray.from_arrays(offsets, values) for values in lists)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "label", "same", "words", "counts"])

    text = F.col("text").cast("string")
    rows = sample.select(F.col("doc_id").cast("long"), "label", F.xxhash64(text).alias("same"), text)
    return rows.mapInArrow(count, "doc_id long, label int, same long, words array<long>, counts array<int>")


def _toxic_words(labelled: DataFrame, n: int, n_toxic: int) -> np.ndarray:
    """Hashes of the words that occur in clearly more toxic rows than chance and the harmless rows explain."""
    rows, toxic = F.col("rows").cast("double"), F.col("toxic").cast("double")
    clean = rows - toxic
    chi = F.pow(toxic * (n - n_toxic - clean) - clean * (n_toxic - toxic), F.lit(2)) * n
    telling = chi >= LEAST_CHI_SQUARED * rows * (n - rows) * n_toxic * (n - n_toxic)
    ratio = toxic * (n - n_toxic) >= LEAST_RATIO * clean * n_toxic
    words = labelled.select("label", F.explode("words").alias("word")).groupBy("word")
    words = words.agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("toxic"))
    found = words.where((rows >= LEAST_ROWS) & (rows < n) & telling & ratio).select("word").toArrow()
    return np.sort(found["word"].to_numpy().view(np.uint64))


def _document_counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents hold each word of the vocabulary, and at the end how many there are."""

    def count(batches):
        rows, hits = 0, np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            rows += len(batch)
            for part in tokens.text_slices(batch.column(0)):
                words = tokens.split_words(part, letters_only=True)
                place, hit = _places(tokens.word_hashes(part, words, lower=True), vocabulary)
                terms = tokens.terms_by_row(words.row_of_word()[hit], place[hit], len(vocabulary))[1]
                hits += np.bincount(terms, minlength=len(vocabulary))
        held = np.flatnonzero(hits)
        numbers = pa.array(np.append(held, len(hits)), pa.int32())
        yield pa.RecordBatch.from_arrays([numbers, pa.array(np.append(hits[held], rows))], names=["term", "n"])

    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "term int, n long")
    totals = counted.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(len(vocabulary) + 1)
    holding[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return holding


def _own_votes(labelled: DataFrame, model: ToxicityModel, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes and labels of the labelled rows; ``same`` names the examples' texts, so that none votes on itself."""
    order = np.argsort(same)

    def vote(batches):
        index = None
        for batch in batches:
            index = index or BlockMaxIndex(model.examples)
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                text = part.column(2).to_numpy()
                at = order[np.minimum(np.searchsorted(same, text, sorter=order), len(same) - 1)]
                found, scores = index.nearest(
                    model.vectors_of_counts(part.column(3), part.column(4)), NEIGHBOURS, np.where(same[at] == text, at, -1)
                )
                columns = [part.column(0), part.column(1), pa.array(model.votes(scores, found))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "label", "vote"])

    votes = labelled.mapInArrow(vote, "doc_id long, label int, vote double").toArrow()
    votes = votes.sort_by([("doc_id", "ascending"), ("vote", "ascending")])
    return votes["vote"].to_numpy(), votes["label"].to_numpy()


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from up to ``LABELLED_ROWS`` rows of ``labels`` (``doc_id``, ``toxic``), repeated texts once.

    Up to ``EXAMPLES`` of them, half of each kind, become the examples: a fixed
    pseudo-random choice by ``doc_id``, as ids may follow source or time.
    How many documents hold a word is counted over all ``documents``. Without
    rows of both kinds every score is the share of toxic rows (0 without any).

    The labelled texts stay with the executors; only the examples' word counts
    and one vote per labelled row come to the driver.
    """
    counted = _word_counts(labelled_sample(documents, labels, "toxic", LABELLED_ROWS))
    first = F.min(F.struct("doc_id", "label", "same", "words", "counts"))
    labelled = saved(counted.groupBy("same").agg(first.alias("row")).select("row.*"), "toxicity/labelled")
    n, n_toxic = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if n_toxic in (0, n):
        none = np.zeros(0)
        return ToxicityModel(none, none, none, 0.0, None, none, none, (0.0, 0.0), n_toxic / max(n, 1))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("same")]
    chosen = [labelled.where(F.col("label") == k).orderBy(*by_hash).limit(EXAMPLES // 2).toArrow() for k in (0, 1)]
    examples = pa.concat_tables(chosen).sort_by([("doc_id", "ascending"), ("same", "ascending")]).combine_chunks()
    ids, y, same = (examples[c].to_numpy() for c in ("doc_id", "label", "same"))
    words, counts = (examples[c].combine_chunks() for c in ("words", "counts"))

    toxic_words = _toxic_words(labelled, n, n_toxic)
    # One word at least, so that there is always a nearest place.
    vocabulary = np.union1d(np.append(words.flatten().to_numpy().view(np.uint64), np.uint64(0)), toxic_words)
    holding = _document_counts(documents, vocabulary)
    idf = np.log((1 + holding[-1]) / (1 + holding[:-1])) + 1
    unseen_idf = float(np.log(1 + holding[-1]) + 1)
    telling = np.isin(vocabulary, toxic_words)
    model = ToxicityModel(vocabulary, telling, idf, unseen_idf, None, y, ids, (1.0, 0.0), n_toxic / n)
    model.examples = model.vectors_of_counts(words, counts)
    model.curve = fit_logistic(*_own_votes(labelled, model, same))
    return model


def toxicity_scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts: ``doc_id``, ``toxicity`` (0 to 1) and ``evidence``, the three nearest examples.

    A null text counts as empty. Repeated rows come back as often. Other
    columns are ignored.
    """

    def score(batches):
        index = None if model.examples is None else BlockMaxIndex(model.examples)
        for batch in batches:
            result = np.full(len(batch), model.prior)
            near, close = np.zeros((len(batch), 0), np.int64), np.zeros((len(batch), 0))
            if index is not None and len(batch):
                parts = [model.score(index, model.vectors(part)) for part in tokens.text_slices(batch.column(1))]
                result, near, close = (np.concatenate(p) for p in zip(*parts, strict=True))
                near, close = near[:, :3], close[:, :3]
            size = near.shape[1]
            items = pa.StructArray.from_arrays(
                [
                    pa.array(model.example_ids[near.ravel()] if size else np.zeros(0, np.int64), pa.int64()),
                    pa.array(close.ravel(), pa.float64()),
                    pa.array(model.labels[near.ravel()] if size else np.zeros(0, np.int64), pa.int32()),
                ],
                names=["doc_id", "similarity", "toxic"],
            )
            offsets = pa.array(np.arange(len(batch) + 1) * size, pa.int32())
            columns = [batch.column(0), pa.array(result), pa.ListArray.from_arrays(offsets, items)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "toxicity", "evidence"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, toxicity double, evidence array<struct<doc_id:long,similarity:double,toxic:int>>"
    return rows.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a fifth of the labels, by id, is held out from learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = fit_toxicity(docs, outside_fold(labels, 5, 0))
    return toxicity_scores(docs, model).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
