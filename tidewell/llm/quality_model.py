"""Quality classifier: a factorisation machine over words, structure and metadata of a text.

Besides a weight, every feature has a short vector, and each pair of features
adds the product of their vectors and values. The sum over all pairs equals
half of (square of the sum minus sum of the squares), so scoring takes time in
proportion to the number of features.

Features are the distinct hashed words, and statistics of the text and its
stored character count in steps of a fixed width.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import tokens
from tidewell.llm.calibration import fit_logistic, logistic
from tidewell.llm.quality_rules import text_statistics
from tidewell.llm.store import in_fold, labelled_sample, outside_fold
from tidewell.session import table_path

LABELLED_ROWS = 5_000
WORD_BITS = 16
FACTORS = 6
STEPS = 40
RATE = 0.05
STEPS_PER_STATISTIC = 32
STATISTICS = 9


def _features(part: tokens.TextSlice, n_chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number and value of each feature, in order of rows.

    Words together weigh as much as one statistic. ``n_chars`` is NaN where it
    is not known.
    """
    words = tokens.split_words(part)
    hashes = tokens.word_hashes(part, words)
    stats = text_statistics(part, words, hashes)
    rows, terms, _ = tokens.terms_by_row(
        words.row_of_word(), (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), 1 << WORD_BITS
    )
    distinct = np.bincount(rows, minlength=len(part))
    values = 1 / np.sqrt(distinct[rows])

    n, chars = np.maximum(stats["n_words"], 1), np.maximum(stats["word_chars"], 1)
    upper = tokens.sums_by_row(((part.data >= 65) & (part.data <= 90)).astype(np.int64), part.offsets)
    digits = tokens.sums_by_row(((part.data >= 48) & (part.data <= 57)).astype(np.int64), part.offsets)
    levels = [
        np.log2(stats["n_words"] + 1) * 2,
        stats["word_chars"] / n * 2,
        np.sqrt(stats["n_symbols"] / chars) * 31,
        np.sqrt(upper / chars) * 31,
        np.sqrt(digits / chars) * 31,
        np.log2(stats["n_dup_lines"] + 1) * 3,
        stats["n_repeat_words"] / n * 31,
        distinct / n * 31,
        np.where(np.isnan(n_chars), 0, 1 + np.log2(np.maximum(np.nan_to_num(n_chars), 0) + 1)),
    ]
    steps = np.clip(np.stack(levels, axis=1), 0, STEPS_PER_STATISTIC - 1).astype(np.int64)
    extra = (1 << WORD_BITS) + np.arange(STATISTICS) * STEPS_PER_STATISTIC + steps
    all_rows = np.concatenate([rows, np.repeat(np.arange(len(part)), STATISTICS)])
    order = np.argsort(all_rows, kind="stable")
    all_values = np.concatenate([values, np.ones(extra.size)])
    return all_rows[order], np.concatenate([terms, extra.ravel()])[order], all_values[order]


@dataclass
class FactorisationMachine:
    offset: float
    weights: np.ndarray
    vectors: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def raw(self, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of ``n`` rows, and the products and sums that learning uses again."""
        borders = np.searchsorted(rows, np.arange(n + 1))
        products = self.vectors[terms] * values[:, None].astype(np.float32)
        sums = tokens.sums_by_row(products, borders).astype(np.float32)
        squares = tokens.sums_by_row((products**2).sum(axis=1), borders)
        linear = tokens.sums_by_row(self.weights[terms] * values, borders)
        return self.offset + linear + ((sums**2).sum(axis=1) - squares) / 2, products, sums

    def probability(self, part: tokens.TextSlice, n_chars: np.ndarray) -> np.ndarray:
        return logistic(self.curve[0] * self.raw(*_features(part, n_chars), len(part))[0] + self.curve[1])


def fit_factorisation_machine(documents: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit on up to ``LABELLED_ROWS`` rows of ``labels`` (``doc_id``, ``quality``); every fifth serves to calibrate.

    Without rows of both kinds every text gets the share of good rows, or 1 without any.
    """
    sample = labelled_sample(documents, labels, "quality", LABELLED_ROWS, "n_chars")
    sample = sample.toPandas().sort_values("doc_id", kind="stable")
    y = sample["label"].to_numpy(dtype=float)
    size = (1 << WORD_BITS) + STATISTICS * STEPS_PER_STATISTIC
    vectors = np.random.default_rng(0).normal(0, 0.05, (size, FACTORS)).astype(np.float32)
    if len(y) < 10 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 1)
        curve = (0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6))))
        return FactorisationMachine(0.0, np.zeros(size), vectors, curve)
    n_chars = sample["n_chars"].to_numpy(dtype=float)
    parts = []
    for part in tokens.text_slices(pa.array(sample["text"], pa.large_string())):
        rows, terms, values = _features(part, n_chars[part.first_row : part.first_row + len(part)])
        parts.append(((rows + part.first_row).astype(np.int32), terms.astype(np.int32), values.astype(np.float32)))
    rows, terms, values = (np.concatenate(p) for p in zip(*parts))
    by_term = np.argsort(terms, kind="stable").astype(np.int32)
    term_borders = np.searchsorted(terms[by_term], np.arange(size + 1))

    learns = np.arange(len(y)) % 5 != 0
    model = FactorisationMachine(float(np.log(y.mean() / (1 - y.mean()))), np.zeros(size), vectors)
    weight_power, vector_power = np.full(size, 1e-10), np.full(vectors.shape, 1e-10)
    for _ in range(STEPS):
        raw, products, sums = model.raw(rows, terms, values, len(y))
        error = ((logistic(raw) - y) * learns / learns.sum()).astype(np.float32)
        each = (error[rows] * values)[by_term]
        slope = tokens.sums_by_row(each, term_borders) + 1e-6 * model.weights
        weight_power += slope**2
        model.weights -= RATE * slope / np.sqrt(weight_power)
        pull = (sums[rows] - products)[by_term] * each[:, None]
        slope = tokens.sums_by_row(pull, term_borders) + 1e-6 * model.vectors
        vector_power += slope**2
        model.vectors -= (RATE * slope / np.sqrt(vector_power)).astype(np.float32)
        model.offset -= error.sum()
    raw = model.raw(rows, terms, values, len(y))[0]
    model.curve = fit_logistic(raw[~learns], y[~learns])
    return model


def quality_scores(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``quality`` (0 to 1) of each whole text of ``documents``, which also has ``n_chars``.

    A null text counts as empty and a null ``n_chars`` as not known. Repeated
    rows come back as often. Other columns are ignored.
    """

    def score(batches):
        for batch in batches:
            n_chars = batch.column(2).to_numpy(zero_copy_only=False).astype(float)
            quality = np.zeros(len(batch))
            for part in tokens.text_slices(batch.column(1)):
                own = slice(part.first_row, part.first_row + len(part))
                quality[own] = model.probability(part, n_chars[own])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(quality)], names=["doc_id", "quality"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("n_chars").cast("double"))
    return rows.mapInArrow(score, "doc_id long, quality double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a fifth of the labels, by id, is held out from learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    model = fit_factorisation_machine(docs, outside_fold(labels, 5, 0))
    return quality_scores(docs, model).select(
        "doc_id",
        in_fold(5, 0).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"),
    )
