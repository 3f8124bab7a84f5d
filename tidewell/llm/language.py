"""Language of texts by a linear-chain conditional random field over their words.

Each word gets a score for each language from its spelling: the whole word,
its first and last two and three bytes, and every run of three bytes. Learned
transitions say how languages follow each other, so a word that several
languages share is read like its neighbours, and text that switches between
languages keeps its parts apart. Forward and backward passes over a sentence
give the probability of each language for each word, and a text takes the
language with the largest share of its words.

Labelled texts are cut into short runs and strung together at random for
learning, which shows the model switches as well as steady text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm import tokens
from tidewell.llm.store import in_fold
from tidewell.session import table_path

ROWS_PER_LANGUAGE = 60
WORD_BITS = 18
RUN_BITS = 16
AFFIXES = 4
CHAIN_WORDS = 64
STEPS = 25
RATE = 0.3
PASS_WORDS = 500_000
UNKNOWN = "und"

_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _features(part: tokens.TextSlice, words: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of each word's whole form and affixes, and of each byte with its neighbours."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    data = np.full(len(part.data) + 6, 32, dtype=np.uint32)
    data[3:-3] = np.where(_SPACE[part.data], np.uint8(32), lower[part.data])
    mid = slice(3, -3)

    def pick(a: np.ndarray, b: np.ndarray, c: np.ndarray, bits: int) -> np.ndarray:
        return ((a << 16 | b << 8 | c) * np.uint32(2654435761)) >> np.uint32(32 - bits)

    # Neighbours outside the word count as spaces, so a word looks the same wherever it stands.
    first = np.zeros(len(part.data) + 1, dtype=bool)
    last = first.copy()
    first[words.starts], last[words.ends - 1] = True, True
    before = np.where(first[:-1], np.uint32(32), data[2:-4])
    after = np.where(last[:-1], np.uint32(32), data[4:-2])
    runs = pick(before, data[mid], after, RUN_BITS)

    length = words.ends - words.starts
    s, e = words.starts + 3, words.ends + 2
    second = np.where(length > 1, data[s + 1], 32).astype(np.uint32)
    third = np.where(length > 2, data[s + 2], 32).astype(np.uint32)
    last2 = np.where(length > 1, data[e - 1], 32).astype(np.uint32)
    last3 = np.where(length > 2, data[e - 2], 32).astype(np.uint32)
    nil = np.zeros_like(second)
    affixes = [pick(data[s], second, nil, RUN_BITS), pick(data[s], second, third, RUN_BITS)]
    affixes += [pick(nil, last2, data[e], RUN_BITS), pick(last3, last2, data[e], RUN_BITS)]
    whole = tokens.word_hashes(part, words, lower=True) >> np.uint64(64 - WORD_BITS)
    numbers = [whole.astype(np.int64)]
    numbers += [(1 << WORD_BITS) + (k << RUN_BITS) + a.astype(np.int64) for k, a in enumerate(affixes)]
    return np.stack(numbers, axis=1), (1 << WORD_BITS) + (AFFIXES << RUN_BITS) + runs.astype(np.int64)


def _by_word(values: np.ndarray, words: tokens.Words) -> np.ndarray:
    """Sum the values of each word's bytes."""
    borders = np.stack([words.starts, words.ends], axis=1).ravel()
    padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
    return np.add.reduceat(padded, borders, axis=0)[::2] if len(borders) else np.zeros((0, *values.shape[1:]), values.dtype)


@dataclass
class LanguageModel:
    """Languages, a weight for each feature and language, and log transitions between words."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, part: tokens.TextSlice, words: tokens.Words) -> np.ndarray:
        whole, runs = _features(part, words)
        scores = _by_word(self.weights[runs], words)
        for k in range(whole.shape[1]):
            scores += self.weights[whole[:, k]]
        return scores

    def marginals(self, scores: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Probability of each language for each word; ``borders`` cut the words into chains.

        All chains advance together, one word at a time, so the number of
        steps is the length of the longest chain.
        """
        forward, backward, _ = self._passes(scores, borders)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def _passes(self, scores: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        local = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -60.0)) if len(scores) else scores
        step = np.exp(self.transitions - self.transitions.max())
        lengths = np.diff(borders)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = borders[:-1][order], lengths[order]
        there = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        forward, backward = local.copy(), np.ones_like(local)
        for t in range(1, len(there)):
            at = starts[: there[t]] + t
            new = (forward[at - 1] @ step) * local[at]
            forward[at] = new / new.sum(axis=1, keepdims=True)
        for t in range(len(there) - 2, -1, -1):
            at = starts[: there[t + 1]] + t
            new = (local[at + 1] * backward[at + 1]) @ step.T
            backward[at] = new / new.sum(axis=1, keepdims=True)
        return forward, backward, local


def _sentences(part: tokens.TextSlice, words: tokens.Words) -> np.ndarray:
    """Where chains begin: at a text's first word, after a full stop and after a line break."""
    breaks = np.concatenate([[0], np.cumsum(part.data == 10)])
    begins = np.ones(len(words.starts), dtype=bool)
    begins[1:] = (part.data[words.ends[:-1] - 1] == 46) | (breaks[words.starts[1:]] > breaks[words.starts[:-1]])
    first = words.rows[:-1][words.counts() > 0]
    begins[first] = True
    return np.flatnonzero(begins)


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang``, up to ``ROWS_PER_LANGUAGE`` documents of each language.

    Rows without a text or language are left out.
    """
    few = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = documents.where("lang is not null and text is not null")
    chosen = (
        labelled.select("lang", "doc_id").withColumn("n", F.row_number().over(few)).where(F.col("n") <= ROWS_PER_LANGUAGE)
    )
    # At most ROWS_PER_LANGUAGE ids for each language.
    sample = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen.drop("n")), ["doc_id", "lang"])
    sample = sample.toPandas().sort_values(["doc_id", "lang", "text"], kind="stable")
    languages = sorted(set(sample["lang"]))
    k, size = len(languages), (1 << WORD_BITS) + (AFFIXES + 1 << RUN_BITS)
    model = LanguageModel(languages, np.zeros((size, k), dtype=np.float32), np.eye(k) * 2)
    if k < 2:
        return model

    labels = np.searchsorted(languages, sample["lang"])
    terms, owners, truth, texts, n = [], [], [], [], 0
    for part in tokens.text_slices(pa.array(sample["text"], pa.large_string())):
        words = tokens.split_words(part)
        whole, runs = _features(part, words)
        inside = np.repeat(np.arange(len(whole)), words.ends - words.starts)
        within = np.arange(len(inside)) - np.repeat(np.cumsum(words.ends - words.starts) - (words.ends - words.starts), words.ends - words.starts)
        terms += [whole.ravel().astype(np.int32), runs[words.starts[inside] + within].astype(np.int32)]
        owners += [(np.repeat(np.arange(len(whole)), whole.shape[1]) + n).astype(np.int32), (inside + n).astype(np.int32)]
        truth.append(labels[part.first_row + words.row_of_word()])
        texts.append(part.first_row + words.row_of_word())
        n += len(whole)
    terms, owners, truth, texts = map(np.concatenate, (terms, owners, truth, texts))

    # Runs of 3 to 40 words of one text, in random order, cut into chains.
    random = np.random.default_rng(0)
    cuts = np.cumsum(random.integers(3, 41, size=n // 3 + 1))
    cuts = np.union1d(cuts[cuts < n], np.flatnonzero(np.diff(texts)) + 1)
    runs = np.split(np.arange(n), cuts)
    order = np.concatenate([runs[i] for i in random.permutation(len(runs))])
    place = np.empty(n, dtype=np.int32)
    place[order] = np.arange(n)
    truth = truth[order]
    borders = np.append(np.arange(0, n, CHAIN_WORDS), n)
    owners = place[owners]
    word_terms = terms[np.argsort(owners, kind="stable")]
    word_borders = np.append(0, np.cumsum(np.bincount(owners, minlength=n)))
    by_term = np.argsort(terms, kind="stable")
    term_words, terms = owners[by_term], terms[by_term]
    del owners, by_term
    used, term_starts = np.unique(terms, return_index=True)

    follows = np.ones(n, dtype=bool)
    follows[borders[:-1]] = False
    at = np.flatnonzero(follows)
    target = np.eye(k)[truth]
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[at - 1], truth[at]), 1)
    power, step_power = np.full((len(used), k), 1e-8), np.full((k, k), 1e-8)
    for _ in range(STEPS):
        # One language at a time, which bounds the memory.
        scores = np.stack([tokens.sums_by_row(w[word_terms], word_borders) for w in model.weights.T], axis=1)
        forward, backward, local = model._passes(scores, borders)
        both = forward * backward
        error = (both / both.sum(axis=1, keepdims=True) - target) / n
        slope = np.stack([np.add.reduceat(e[term_words], term_starts) for e in error.T], axis=1)
        slope += 1e-7 * model.weights[used]
        power += slope**2
        model.weights[used] -= (RATE * slope / np.sqrt(power)).astype(np.float32)
        step = np.exp(model.transitions - model.transitions.max())
        pairs = forward[at - 1][:, :, None] * step * (local[at] * backward[at])[:, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        slope = (expected - seen) / n + 1e-6 * model.transitions
        step_power += slope**2
        model.transitions -= RATE * slope / np.sqrt(step_power)
    return model


def _without_letters(part: tokens.TextSlice) -> np.ndarray:
    """Which texts have no letter of any script."""
    ascii_letters = tokens.sums_by_row((_LETTER & (np.arange(256) < 128))[part.data].astype(np.int64), part.offsets)
    none = ascii_letters == 0
    for i in np.flatnonzero(none):
        text = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes().decode()
        none[i] = not any(c.isalpha() for c in text)
    return none


def languages_of(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``language``, ``language_score`` and ``shares`` (words by language) of each whole text.

    The score is the language's share of the words with letters. A null text or
    one without any letter is ``und`` with score 0, as is every text if nothing
    was learned. Ties go to the first language by name. Repeated rows come back
    as often. Other columns are ignored.
    """
    k = len(model.languages)
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def label(batches):
        for batch in batches:
            totals, silent = np.zeros((len(batch), k)), np.ones(len(batch), dtype=bool)
            waiting, held = [], 0
            for part in tokens.text_slices(batch.column(1)) if k else ():
                words = tokens.split_words(part)
                silent[part.first_row : part.first_row + len(part)] = _without_letters(part)
                letters = _by_word(_LETTER[part.data].astype(np.int64), words) > 0
                rows = part.first_row + words.row_of_word()
                waiting.append((model.word_scores(part, words), _sentences(part, words), rows, letters))
                held += len(rows)
                if held >= PASS_WORDS:
                    add(totals, waiting)
                    waiting, held = [], 0
            add(totals, waiting)
            sums = totals.sum(axis=1)
            silent |= sums == 0
            shares = totals / np.maximum(sums, 1e-300)[:, None]
            best = np.where(silent, k, shares.argmax(axis=1) if k else k)
            score = np.where(silent, 0.0, shares.max(axis=1) if k else 0.0)
            offsets = pa.array(np.arange(len(batch) + 1) * k, pa.int32())
            columns = [batch.column(0), pa.array(names[best], pa.string()), pa.array(np.minimum(score, 1.0))]
            columns.append(pa.ListArray.from_arrays(offsets, pa.array(shares.ravel())))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "language", "language_score", "shares"])

    def add(totals: np.ndarray, waiting: list[tuple]) -> None:
        """Run the chains of several slices at once and add their words to the texts' totals."""
        if waiting:
            scores, starts, rows, letters = zip(*waiting)
            shift = np.cumsum([0, *map(len, scores)])
            borders = np.concatenate([s + d for s, d in zip(starts, shift)] + [shift[-1:]])
            chances = model.marginals(np.concatenate(scores), borders)
            rows, letters = np.concatenate(rows), np.concatenate(letters)
            for j in range(k):
                totals[:, j] += np.bincount(rows[letters], weights=chances[letters, j], minlength=len(totals))

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(label, "doc_id long, language string, language_score double, shares array<double>")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of the whole ``documents`` table; a quarter of the labelled rows, by id, is held out from learning."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit_languages(docs.where(~in_fold(4, 2)))
    return languages_of(docs, model).select(
        "doc_id",
        in_fold(4, 2).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )
