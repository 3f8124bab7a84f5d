"""Quality rules: fixed limits on text statistics and on a learned probability.

The statistics catch texts that are too short or repeat themselves. For the
others a logistic regression decides. Its features are the shares of hashed
words and of hashed runs of three bytes in the text, so a score is a sum over
the text. It is fitted on labelled rows and then calibrated on others of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import tokens
from tidewell.llm.calibration import fit_logistic, logistic
from tidewell.llm.store import labelled_sample
from tidewell.session import table_path

LABELLED_ROWS = 5_000
WORD_BITS = 16
CHARACTER_BITS = 16
STEPS = 60
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_QUALITY = 0.5

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def text_statistics(part: tokens.TextSlice, words: tokens.Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines, and words in repeated runs of three."""
    characters = tokens.sums_by_row((~_CONTINUES & ~_IS_SPACE)[part.data].astype(np.int64), part.offsets)
    symbols = tokens.sums_by_row(_SYMBOLS[part.data].astype(np.int64), part.offsets)

    breaks = np.flatnonzero(part.data == 10)
    starts = np.unique(np.concatenate([part.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(part.data)]
    ends = np.append(starts[1:], len(part.data)) if len(starts) else starts
    ends = ends - (part.data[ends - 1] == 10)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    lines = tokens.Words(starts[filled], ends[filled], np.searchsorted(starts[filled], part.offsets))
    line_rows = lines.row_of_word()
    keys = tokens.mixed(tokens.word_hashes(part, lines) + tokens.mixed(line_rows.astype(np.uint64)))
    _, first = np.unique(keys, return_index=True)
    distinct_lines = np.bincount(line_rows[first], minlength=len(part))

    rows = words.row_of_word()
    repeated = np.zeros(len(hashes), dtype=np.int64)
    if len(hashes) > 2:
        runs = tokens.shingle_hashes(hashes, 3) + tokens.mixed(rows[2:].astype(np.uint64))
        whole = np.flatnonzero(rows[2:] == rows[:-2])
        _, which, counts = np.unique(runs[whole], return_inverse=True, return_counts=True)
        again = whole[counts[which] > 1]
        for k in range(3):
            repeated[again + k] = 1
    return {
        "n_words": words.counts(),
        "word_chars": characters,
        "n_symbols": symbols,
        "n_dup_lines": lines.counts() - distinct_lines,
        "n_repeat_words": tokens.sums_by_row(repeated, words.rows),
    }


def _features(part: tokens.TextSlice, words: tokens.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, and for each byte one for it and its neighbours, with ends of texts as spaces."""
    data = np.where(_IS_SPACE[part.data], np.uint8(32), part.data).astype(np.uint32)
    before, after = np.roll(data, 1), np.roll(data, -1)
    filled = part.offsets[:-1] < part.offsets[1:]
    before[part.offsets[:-1][filled]] = 32
    after[part.offsets[1:][filled] - 1] = 32
    runs = ((before << 16 | data << 8 | after) * np.uint32(2654435761)) >> np.uint32(32 - CHARACTER_BITS)
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), runs.astype(np.int64)


@dataclass
class QualityRegression:
    """Weights by word and by run of characters, an offset, and the calibration curve."""

    word_weights: np.ndarray
    character_weights: np.ndarray
    offset: float
    curve: tuple[float, float]

    def probability(self, part: tokens.TextSlice, words: tokens.Words, hashes: np.ndarray) -> np.ndarray:
        by_word, by_byte = _features(part, words, hashes)
        raw = self.offset + tokens.sums_by_row(self.word_weights[by_word], words.rows) / np.maximum(words.counts(), 1)
        raw += tokens.sums_by_row(self.character_weights[by_byte], part.offsets) / np.maximum(np.diff(part.offsets), 1)
        return logistic(self.curve[0] * raw + self.curve[1])


def fit_quality_regression(documents: DataFrame, labels: DataFrame) -> QualityRegression:
    """Fit on up to ``LABELLED_ROWS`` rows of ``labels`` (``doc_id``, ``quality``); every fifth serves to calibrate.

    Without rows of both kinds every text gets the share of good rows, or 1 without any.
    """
    sample = labelled_sample(documents, labels, "quality", LABELLED_ROWS).toPandas().sort_values("doc_id", kind="stable")
    y = sample["label"].to_numpy(dtype=float)
    size = 1 << WORD_BITS
    none = np.zeros(size), np.zeros(1 << CHARACTER_BITS)
    if len(y) < 10 or y.min() == y.max():
        share = (y.sum() + 1) / (len(y) + 1)
        return QualityRegression(*none, 0.0, (0.0, float(np.log((share + 1e-6) / (1 - share + 1e-6)))))
    rows, terms, values = [], [], []
    for part in tokens.text_slices(pa.array(sample["text"], pa.large_string())):
        words = tokens.split_words(part)
        by_word, by_byte = _features(part, words, tokens.word_hashes(part, words))
        by_text = np.repeat(np.arange(len(part)), np.diff(part.offsets))
        for row, term, totals, first in (
            (words.row_of_word(), by_word, words.counts(), 0),
            (by_text, by_byte, np.diff(part.offsets), size),
        ):
            row, term, counts = tokens.terms_by_row(row, term, max(size, 1 << CHARACTER_BITS))
            rows.append(row + part.first_row)
            terms.append(term + first)
            values.append(counts / totals[row])
    rows, terms, values = map(np.concatenate, (rows, terms, values))

    learns = np.arange(len(y)) % 5 != 0
    weights, offset = np.zeros(size + (1 << CHARACTER_BITS)), float(np.log(y.mean() / (1 - y.mean())))
    power = np.full(len(weights), 1e-8)
    for _ in range(STEPS):
        raw = np.bincount(rows, weights=weights[terms] * values, minlength=len(y)) + offset
        error = (logistic(raw) - y) * learns / learns.sum()
        gradient = np.bincount(terms, weights=error[rows] * values, minlength=len(weights)) + 1e-8 * weights
        power += gradient**2
        weights -= gradient / np.sqrt(power)
        offset -= error.sum()
    raw = np.bincount(rows, weights=weights[terms] * values, minlength=len(y)) + offset
    return QualityRegression(weights[:size], weights[size:], offset, fit_logistic(raw[~learns], y[~learns]))


def quality_rules(documents: DataFrame, model: QualityRegression) -> DataFrame:
    """Statistics and verdict for each whole text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in runs of three that occur again),
    ``base_failed``, ``quality`` (the probability) and ``kept``. A null text
    has no words and fails. Repeated rows come back as often. Other columns are
    ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches):
        for batch in batches:
            columns = {name: np.zeros(len(batch), np.int64) for name in names}
            quality = np.zeros(len(batch))
            for part in tokens.text_slices(batch.column(1)):
                words = tokens.split_words(part)
                hashes = tokens.word_hashes(part, words)
                own = slice(part.first_row, part.first_row + len(part))
                for name, values in text_statistics(part, words, hashes).items():
                    columns[name][own] = values
                quality[own] = model.probability(part, words, hashes)
            arrays = [batch.column(0), *map(pa.array, columns.values()), pa.array(quality)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", *names, "quality"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, " + ", ".join(f"{name} long" for name in names) + ", quality double"
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        rows.mapInArrow(judge, schema)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= LEAST_QUALITY))
    )


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the whole ``documents`` table with a regression learned from ``labels``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return quality_rules(docs, fit_quality_regression(docs, labels)).select(*columns)
