"""Which tokens of two tokenizers stand for the same text.

Both tokenizers cut the same bytes. Wherever a token of A and one of B end at
the same byte, the text is cut into groups; within a group every token of A is
linked with every token of B.

The texts of a slice are merged in lockstep. One state holds, for each text, the
next token of A and of B. In every step all texts at once move on the side that
is behind, or note a cut and move on both sides where the two are level. Texts
that are done leave the state.

Over the corpus, a pair of ids counts the documents that link it. The pairs that
most documents share are few and are broadcast, up to a fixed number. All others
are joined by a shuffle, which has no hot keys without them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import tokens
from tidewell.llm.store import saved
from tidewell.session import table_path

SLICE_BYTES = 1 << 21
LINKS_AT_ONCE = 2_000_000
SHARED_PAIRS = 500_000

# How byte-level BPE of this family splits a text before it joins bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelTokenizer:
    """A byte-level BPE vocabulary whose ids rise in the order of its merges."""

    def __init__(self, definition: str) -> None:
        import tiktoken

        alphabet = tokens.byte_level_alphabet()
        stated = json.loads(definition)
        special = {token["content"] for token in stated["added_tokens"]}
        vocabulary = {token: i for token, i in stated["model"]["vocab"].items() if token not in special}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in vocabulary.items()}
        self.texts = [b""] * (max(ranks.values()) + 1)
        for text, i in ranks.items():
            self.texts[i] = text
        self.coder = tiktoken.Encoding("bytes", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.coder.encode_ordinary(" " + text) for text in texts]


class PieceTokenizer:
    """A ``sentencepiece`` model that marks white space with U+2581 and falls back to bytes."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = []
        for i in range(self.coder.get_piece_size()):
            piece = self.coder.id_to_piece(i)
            self.texts.append(bytes([int(piece[3:5], 16)]) if self.coder.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.coder.encode(texts, num_threads=1)


def merged_cuts(
    a_ends: np.ndarray, b_ends: np.ndarray, a_rows: np.ndarray, b_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B whether a group ends with it.

    ``a_ends`` and ``b_ends`` are the byte offsets within each text at which its
    tokens end. Text i has the tokens from ``rows[i]`` to ``rows[i + 1]``; both
    sides end at the same byte.
    """
    a_cut, b_cut = np.zeros(len(a_ends), dtype=bool), np.zeros(len(b_ends), dtype=bool)
    filled = a_rows[1:] > a_rows[:-1]
    a, b, last = a_rows[:-1][filled], b_rows[:-1][filled], a_rows[1:][filled]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        # A token that has to wait is written again in the step that passes it.
        a_cut[a] = b_cut[b] = a_end == b_end
        a = a + (a_end <= b_end)
        b = b + (b_end <= a_end)
        going = a < last
        if not going.all():
            a, b, last = a[going], b[going], last[going]
    return a_cut, b_cut


def _group_of(cuts: np.ndarray) -> np.ndarray:
    """The number of the group that each token belongs to."""
    return np.cumsum(cuts) - cuts


def _counted(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct id of each group with how often it occurs there."""
    keys, times = np.unique(groups * size + ids, return_counts=True)
    return keys // size, keys % size, times


def linked_pairs(
    a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, row_of_group: np.ndarray, sizes: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids that share a group, as ``(row * |A| + a) * |B| + b``, and the links of each.

    A long group without a cut has many more links than tokens, so equal ids
    of a group are taken together first and links are made in bounded parts.
    """
    n_groups = len(row_of_group)
    links = np.bincount(a_group, minlength=n_groups) * np.bincount(b_group, minlength=n_groups)
    a_times, b_times = np.ones(len(a), dtype=np.int64), np.ones(len(b), dtype=np.int64)
    if links.sum() > 3 * (len(a) + len(b)):
        a_group, a, a_times = _counted(a_group, a, sizes[0])
        b_group, b, b_times = _counted(b_group, b, sizes[1])
    partners = np.bincount(b_group, minlength=n_groups)
    first = np.append(0, np.cumsum(partners))[a_group]
    partners = partners[a_group]
    done = np.cumsum(partners)
    keys, times, start = [], [], 0
    while start < len(a):
        before = done[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(done, before + LINKS_AT_ONCE, side="right")))
        here = slice(start, end)
        each = partners[here]
        left = np.repeat(np.arange(start, end), each)
        right = np.arange(len(left)) + np.repeat(first[here] - (done[here] - each - before), each)
        pair = (row_of_group[a_group[left]] * sizes[0] + a[left]) * sizes[1] + b[right]
        order = np.argsort(pair)
        pair = pair[order]
        begins = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, dtype=np.int64)
        keys.append(pair[begins])
        times.append(np.add.reduceat((a_times[left] * b_times[right])[order], begins) if len(pair) else begins)
        start = end
    if len(keys) < 2:
        return (keys[0], times[0]) if keys else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    found, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(found), dtype=np.int64)
    np.add.at(total, which, np.concatenate(times))
    return found, total


def _digits(size: int) -> np.ndarray:
    """The decimal digits of all numbers below ``size`` as bytes, filled up with zero bytes."""
    width = len(str(size - 1))
    return np.arange(size).astype(f"S{width}").view(np.uint8).reshape(size, width)


def _group_texts(
    a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, a_rows: np.ndarray, b_rows: np.ndarray, digits: tuple
) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    a_group, b_group = _group_of(a_cut), _group_of(b_cut)
    groups = int(a_cut.sum())
    a_at = np.arange(len(a)) + np.append(0, np.cumsum(np.bincount(b_group, minlength=groups)))[a_group]
    b_at = np.arange(len(b)) + np.cumsum(np.bincount(a_group, minlength=groups))[b_group]
    width = max(d.shape[1] for d in digits)
    items = np.zeros((len(a) + len(b), width + 1), dtype=np.uint8)
    items[a_at, : digits[0].shape[1]] = digits[0][a]
    items[b_at, : digits[1].shape[1]] = digits[1][b]
    items[a_at, width] = np.where(a_cut, ord("|"), ord(","))
    items[b_at, width] = np.where(b_cut, ord(";"), ord(","))
    ends = (a_rows + b_rows)[1:]
    items[ends[ends > (a_rows + b_rows)[:-1]] - 1, width] = 0
    sizes = np.append(0, np.cumsum((items != 0).sum(axis=1)))
    offsets = sizes[a_rows + b_rows].astype(np.int32)
    flat = items.ravel()
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(flat[flat != 0]))


def _flat(coded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.append(0, np.cumsum([len(ids) for ids in coded]))
    return np.array(list(chain.from_iterable(coded)), dtype=np.int64), rows


def aligned(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a ``sentencepiece`` model (B) for each row of ``docs``.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``groups`` (the ids as ``a1,a2|b1;a3|b2,b3``), ``pairs`` (the distinct linked
    pairs as a * |B| + b) and ``times`` (the links of each pair). Texts are
    encoded after a space. A null or empty text, or one that the tokens do not
    spell byte for byte, has no tokens. Repeated rows come back as often, and
    further columns are ignored. The files are read here and sent to the
    executors.
    """
    context = docs.sparkSession.sparkContext
    models = context.broadcast((Path(byte_level_file).read_text(encoding="utf-8"), Path(piece_file).read_bytes()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteLevelTokenizer(models.value[0]), PieceTokenizer(models.value[1])
        sizes = tuple(len(side.texts) for side in sides)
        lengths = [np.array([len(t) for t in side.texts]) for side in sides]
        digits = tuple(_digits(size) for size in sizes)
        for batch in batches:
            for part in tokens.text_slices(batch.column(1), SLICE_BYTES):
                texts = batch.column(1).slice(part.first_row, len(part)).to_pylist()
                coded = [side.encode([t or "" for t in texts]) for side in sides]
                for i, text in enumerate(texts):
                    whole = f" {text}".encode()
                    if not text or any(b"".join(map(s.texts.__getitem__, c[i])) != whole for s, c in zip(sides, coded)):
                        coded[0][i] = coded[1][i] = []
                (a, a_rows), (b, b_rows) = map(_flat, coded)
                ends = []
                for ids, rows, length in zip((a, b), (a_rows, b_rows), lengths):
                    total = np.append(0, np.cumsum(length[ids]))
                    ends.append(total[1:] - np.repeat(total[rows[:-1]], np.diff(rows)))
                a_cut, b_cut = merged_cuts(*ends, a_rows, b_rows)
                a_group, b_group = _group_of(a_cut), _group_of(b_cut)
                cuts = np.append(0, np.cumsum(a_cut))[a_rows]
                row_of_group = np.repeat(np.arange(len(part)), np.diff(cuts))
                keys, times = linked_pairs(a, b, a_group, b_group, row_of_group, sizes)
                held = np.searchsorted(keys, np.arange(len(part) + 1) * (sizes[0] * sizes[1]))
                offsets = pa.array(held, pa.int32())
                links = tokens.sums_by_row(times, held)
                columns = [
                    batch.column(0).slice(part.first_row, len(part)),
                    *(pa.array(n, pa.int64()) for n in (np.diff(a_rows), np.diff(b_rows), np.diff(cuts), links)),
                    _group_texts(a, b, a_cut, b_cut, a_rows, b_rows, digits),
                    pa.ListArray.from_arrays(offsets, pa.array(keys % (sizes[0] * sizes[1]))),
                    pa.ListArray.from_arrays(offsets, pa.array(times)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, schema)


def pair_counts(rows: DataFrame, b_size: int) -> DataFrame:
    """Per pair of ids: ``n``, the rows that link it, and ``best``, whether no partner of its A id has more."""
    counts = saved(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair_counts")
    a = F.floor(F.col("pair") / b_size).alias("a")
    # One row for each id of A.
    most = counts.groupBy(a).agg(F.max("n").alias("most"))
    return counts.withColumn("a", a).join(F.broadcast(most), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def weighed_links(rows: DataFrame, counts: DataFrame, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """Per ``row``: ``n_best``, its links that are ``best``, and ``count_sum``, the sum of ``n`` over its links.

    ``rows`` has ``row``, ``pairs`` and ``times``. The ``shared_pairs`` most
    frequent pairs are looked up in a broadcast table, the rest in a shuffled one.
    """
    counts = saved(counts, "weighed_pairs")
    frequent = saved(counts.orderBy(F.desc("n"), "pair").limit(shared_pairs), "shared_pairs")
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")

    def summed(found: DataFrame) -> DataFrame:
        best = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
        return found.groupBy("row").agg(best, F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    near = summed(links.join(F.broadcast(frequent), "pair"))
    names = F.broadcast(frequent.select("pair"))
    far = summed(links.join(names, "pair", "left_anti").join(counts.join(names, "pair", "left_anti"), "pair"))
    return near.unionByName(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align two tokenizers over the whole ``documents`` table, with a digest instead of the groups.

    The tokenizers are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names.
    """
    folder = os.environ["TOKENIZER_DIR"]
    pieces = f"{folder}/piece_bpe_32k.model"
    rows = aligned(spark.read.parquet(table_path(tables_dir, "documents")), f"{folder}/byte_bpe_50k.json", pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = saved(
        rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"),
        "aligned",
    )
    weighed = weighed_links(rows, pair_counts(rows, len(PieceTokenizer(Path(pieces).read_bytes()).texts)))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    sums = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return rows.join(weighed, "row", "left").select(*columns, *sums, "groups_sha256")
