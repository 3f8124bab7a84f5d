"""Pack documents, as token ids, into training sequences of a fixed capacity.

Only the lengths of the pieces decide which go together, so the packing is
worked out on the number of pieces of each length: at most ``capacity``
numbers, whatever the size of the corpus.

* **Dominance reduction** (Martello and Toth) fixes sets of one or two lengths
  that are at least as good as any other way to fill a sequence around the same
  piece: a piece with which nothing fits, a pair that fills a sequence exactly,
  and a pair whose second piece is as long as anything that could stand in its
  place. Each such step is made for all pieces of these lengths at once and
  never costs a sequence.
* **Best fit** in order of falling length places what is left, again by length.

The pieces are numbered within their length by the task that makes them, and
look up their place by that number. So their token ids stay where they are.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm import tokens
from tidewell.llm.store import saved
from tidewell.session import table_path

CAPACITY = 2048
END_ID = 0
PART_PIECES = 100_000
CACHED_WORDS = 1_000_000
SLICE_BYTES = 1 << 21

SPACE, LETTER, DIGIT, OTHER, WHOLE = range(1, 6)
# A tokenizer with these settings folds case and cuts words by kind of character before its model sees them.
CUTS_WORDS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}


@dataclass
class Filling:
    """``count`` sequences with the same content: pairs of piece length and number of such pieces."""

    items: tuple[tuple[int, int], ...]
    count: int


def reduce_by_dominance(left: np.ndarray, capacity: int) -> list[Filling]:
    """Fix dominating sets and take their pieces out of ``left`` (number of pieces by length)."""
    fixed = []
    for length in range(capacity, 0, -1):
        room = capacity - length
        while left[length]:
            left[length] -= 1
            there = np.flatnonzero(left[: room + 1])
            if not len(there):
                fixed.append(Filling(((length, 1),), int(left[length]) + 1))
                left[length] = 0
                break
            best = int(there[-1])
            smallest = np.repeat(there[:3], np.minimum(left[there[:3]], 3))[:3]
            alone = len(smallest) < 2 or smallest[:2].sum() > room
            if best != room and not alone:
                if len(smallest) > 2 and smallest.sum() <= room or _best_pair(left, there, room) > best:
                    left[length] += 1
                    break
            left[length] += 1
            count = int(left[length]) // 2 if best == length else int(min(left[length], left[best]))
            left[length] -= count
            left[best] -= count
            fixed.append(Filling(((length, 2),) if best == length else ((length, 1), (best, 1)), count))
    return fixed


def _best_pair(left: np.ndarray, there: np.ndarray, room: int) -> int:
    """The largest sum, ``room`` at most, of two pieces that are left."""
    partner = there[np.searchsorted(there, room - there, side="right") - 1]
    fits = (there + partner <= room) & ((there != partner) | (left[there] > 1))
    alone = (there + partner <= room) & ~fits
    lower = there[np.maximum(np.searchsorted(there, partner) - 1, 0)]
    sums = np.where(alone & (lower < there), there + lower, np.where(fits, there + partner, 0))
    return int(sums.max())


def best_fit(left: np.ndarray, capacity: int) -> list[Filling]:
    """Place the pieces in order of falling length, each where the least room stays."""
    open_by_room: list[list[Filling]] = [[] for _ in range(capacity + 1)]
    rooms = np.zeros(capacity + 1, dtype=bool)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            fitting = np.flatnonzero(rooms[length:])
            room = length + int(fitting[0]) if len(fitting) else capacity
            filling = open_by_room[room].pop() if len(fitting) else Filling((), n)
            each = min(room // length, n)
            count = min(filling.count, n // each)
            if len(fitting) and count < filling.count:
                open_by_room[room].append(Filling(filling.items, filling.count - count))
            rooms[room] = bool(open_by_room[room])
            open_by_room[room - each * length].append(Filling((*filling.items, (length, each)), count))
            rooms[room - each * length] = True
            n -= each * count
    return [filling for fillings in open_by_room for filling in fillings]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Filling]:
    """How to fill sequences with ``counts`` pieces by length; every piece is placed exactly once."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    return reduce_by_dominance(left, capacity) + best_fit(left, capacity)


def placed_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Replace ``part`` and ``number`` by ``sequence_id`` and ``offset``, the place of each piece.

    ``pieces`` have a ``length`` from 1 to ``capacity``, and pieces of equal length
    are numbered from 0 within each ``part``. The offsets of a sequence run
    from 0 without gaps. ``pieces`` is read twice, so it should be a table and
    not a computation.
    """
    sizes = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    sizes = saved(sizes.select("length", "part", before.alias("_before"), "count"), "piece_lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    used: dict[int, int] = {}
    slots, sequence = [], 0
    for filling in plan_sequences(counts, capacity):
        offset = 0
        for length, each in filling.items:
            first = used.get(length, 0)
            used[length] = first + each * filling.count
            slots.append((length, first, used[length], each, sequence, offset))
            offset += length * each
        sequence += filling.count
    places = pieces.sparkSession.createDataFrame(
        slots, "length long, _first long, _end long, _each long, _sequence long, _offset long"
    )
    ranked = pieces.join(sizes.drop("count"), ["length", "part"]).withColumn("_rank", F.col("number") + F.col("_before"))
    # One row for each filling and length, a few thousand at most.
    found = ranked.join(F.broadcast(places), "length").where("_rank >= _first and _rank < _end")
    step = F.col("_rank") - F.col("_first")
    return found.select(
        *[F.col(c) for c in pieces.columns if c not in ("part", "number")],
        (F.col("_sequence") + F.floor(step / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + step % F.col("_each") * F.col("length")).alias("offset"),
    )


def packed(pieces: DataFrame, key: list[str | Column], capacity: int = CAPACITY) -> DataFrame:
    """Pack any ``pieces`` with a ``length``; ``key`` orders those of equal length.

    They are numbered in parts of about ``PART_PIECES``. See ``placed_pieces``
    for what is added. Rows with equal keys take places next to each other.
    """
    parts = 1 + pieces.count() // PART_PIECES
    rows = pieces.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts)))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy(*key)) - 1
    return placed_pieces(rows.withColumn("number", number), capacity)


class _WordTokenizer:
    """Token ids of words, remembered from one text and one task to the next.

    For tokenizers that never join characters across white space. The memory
    is emptied when it holds ``CACHED_WORDS`` entries.

    A tokenizer defined by ``CUTS_WORDS`` folds case and cuts words into runs of
    letters, single digits and runs of other characters. Here that is done for all
    words at once, and each run goes straight to the tokenizer's model. A word
    takes the full way through the tokenizer if it holds an apostrophe, the first
    character of a special token, or a character that may change or join its
    neighbours when the text is normalised. So do all words of other tokenizers.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        stated = json.loads(definition)
        self.kinds = np.zeros(0x110000, dtype=np.uint8)
        self.kinds[:128] = [_kind(chr(i)) for i in range(128)]
        self.kinds[[ord("'"), *(ord(token["content"][0]) for token in stated["added_tokens"])]] = WHOLE
        self.cuts = all(stated[part] == CUTS_WORDS[part] for part in CUTS_WORDS)
        self.shown = {byte: char for char, byte in tokens.byte_level_alphabet().items()}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.pool, self.begins = np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)

    def _kind_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """The kind of character that each byte of UTF-8 belongs to."""
        kinds = self.kinds[data]
        leads = np.flatnonzero(data >= 0xC0)
        if len(leads):
            first = data[leads].astype(np.int64)
            more = 1 + (first >= 0xE0) + (first >= 0xF0)
            points = first & (0x3F >> more)
            for k in (1, 2, 3):
                points = np.where(more >= k, points << 6 | data[np.minimum(leads + k, len(data) - 1)] & 0x3F, points)
            for point in np.unique(points[self.kinds[points] == 0]).tolist():
                self.kinds[point] = _kind(chr(point))
            for k in (0, 1, 2, 3):
                here = more >= k
                kinds[leads[here] + k] = self.kinds[points[here]]
        return kinds

    def _cut(self, part: tokens.TextSlice) -> tuple[tokens.Words, np.ndarray]:
        """The runs that can be encoded apart, and which of them are words for the full way."""
        words = tokens.split_words(part)
        if not self.cuts:
            return words, np.ones(len(words.starts), dtype=bool)
        kinds = self._kind_of_bytes(part.data)
        is_start = np.zeros(len(kinds), dtype=np.int64)
        is_start[words.starts] = 1
        begins = is_start == 1
        begins[1:] |= (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
        starts = np.flatnonzero(begins & (kinds != SPACE))
        word = np.cumsum(is_start) - 1
        whole = np.zeros(len(words.starts), dtype=bool)
        whole[word[kinds == WHOLE]] = True
        word = word[starts]
        kept = ~whole[word] | (starts == words.starts[word])
        starts, word = starts[kept], word[kept]
        ends = np.minimum(np.append(starts[1:], len(kinds)), words.ends[word])
        return tokens.Words(starts, ends, np.searchsorted(starts, part.offsets)), whole[word]

    def _encode(self, text: str) -> list[int]:
        text = text.lower()
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self.shown)
        return [token.id for token in self.tokenizer.model.tokenize(text)]

    def ids(self, part: tokens.TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and where each text's ids begin and end."""
        runs, whole = self._cut(part)
        hashes = tokens.word_hashes(part, runs, lower=True)
        if whole.any():
            hashes[whole] = tokens.mixed(tokens.word_hashes(part, runs)[whole], seed=1)
        names, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        names = names.tolist()
        place = np.fromiter(map(self.known.get, names, repeat(-1)), dtype=np.int64, count=len(names))
        new = np.flatnonzero(place < 0)
        if len(new):
            at = first[new]
            ranges = zip(runs.starts[at].tolist(), runs.ends[at].tolist())
            data = part.data.tobytes()
            texts = [data[start:end].decode() for start, end in ranges]
            long_way = whole[at].tolist()
            full = self.tokenizer.encode_batch_fast([t for t, slow in zip(texts, long_way) if slow], add_special_tokens=False)
            full = iter(full)
            coded = [next(full).ids if slow else self._encode(text) for text, slow in zip(texts, long_way)]
            place[new] = np.arange(len(new)) + len(self.known)
            self.known.update(zip([names[i] for i in new.tolist()], place[new].tolist()))
            self.pool = np.append(self.pool, np.array(list(chain.from_iterable(coded)), dtype="<u4"))
            self.begins = np.append(self.begins, self.begins[-1] + np.cumsum([len(c) for c in coded]))
        place = place[which]
        begins = self.begins[place]
        each = self.begins[place + 1] - begins
        ends = np.append(0, np.cumsum(each))
        return self.pool[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], each)], ends[runs.rows]


@lru_cache(maxsize=1)
def _word_tokenizer(definition: str) -> _WordTokenizer:
    """One for each Python worker, which keeps its memory from task to task."""
    return _WordTokenizer(definition)


def _kind(char: str) -> int:
    """Whether a character is a space, letter, digit or other one, or makes its word take the full way."""
    low, category = char.lower(), unicodedata.category(char)
    if char in " \t\n\v\f\r":
        return SPACE
    # A capital sigma folds differently at the end of a word; vowels and finals of Hangul join the letter before.
    unstable = len(low) != 1 or unicodedata.normalize("NFC", char + low) != char + low or char == "Σ"
    if unstable or "\u1100" <= char <= "\u11ff" or category[0] not in "LPS" and not "0" <= char <= "9":
        return WHOLE
    return LETTER if category[0] == "L" else DIGIT if category[0] == "N" else OTHER


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each text followed by ``end_id``, cut into pieces of ``capacity`` ids; only the last is shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit numbers
    as bytes), and the ``part`` and ``number`` that ``placed_pieces`` asks for. A
    null text counts as empty and is ``end_id`` alone. Repeated rows give repeated
    pieces. The file is a ``tokenizers`` definition of a model that splits at
    white space; it is read here and sent to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task = _word_tokenizer(definition.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for part in tokens.text_slices(batch.column(1), SLICE_BYTES):
                ids, ends = tokenizer.ids(part)
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                sizes = np.diff(ends)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(part)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                order = np.argsort(length, kind="stable")
                counts = np.bincount(length, minlength=capacity + 1)
                number = np.empty(len(row), dtype=np.int64)
                number[order] = np.arange(len(row)) - (np.cumsum(counts) - counts)[length[order]]
                number += seen[length]
                seen += counts
                offsets = np.append(ends[row] + start, len(ids)).astype(np.int32) * 4
                held = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
                columns = [batch.column(0).take(pa.array(row + part.first_row)), pa.array(piece, pa.int32())]
                columns += [pa.array(start), pa.array(length), held, pa.array(np.full(len(row), task)), pa.array(number)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids", "part", "number"])

    schema = "doc_id long, piece int, start long, length long, ids binary, part long, number long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``docs`` and pack the pieces, with their ids and ``ids_crc32``, a checksum of these."""
    pieces = saved(token_pieces(docs, tokenizer_file), "pieces")
    return placed_pieces(pieces).withColumn("ids_crc32", F.crc32("ids"))


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens, with a checksum instead of the ids.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return packed_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
