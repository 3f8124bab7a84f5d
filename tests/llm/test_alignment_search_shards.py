"""Tokenizer alignment, lexical search and sharding against plain Python, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewell.llm import alignment, lexical_search, sharding, tokens

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
SCHEMA = "doc_id long, text string, score string, rank int, row string, shard string, slot int, pairs string, terms int"
TEXTS = [
    "The tree by the river, the TREE.",
    "Élan vital — naïve café 12 3000",
    "一二三 emoji 😀😀 é",
    "a▁b is not what it says",
    "<|endoftext|> <s> is plain text",
    "x" * 3000 + " " + "ab" * 700,
    " \n\t  lots   of   space \r\n",
    None,
    "",
    "the the the " * 900,
    "tree river stone",
    "tree river stone",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns have the names of columns that the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", 1, "b", "c", 2, "d", 3) for i, t in enumerate(TEXTS)], SCHEMA)


def _alignment(texts, folder):
    """Groups and links of each text, cut wherever both tokenizers end a token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet = tokens.byte_level_alphabet()
    for text in texts:
        whole = f" {text or ''}".encode()
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(whole.decode(), add_special_tokens=False).ids]
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            yield []
            continue
        ends = [list(itertools.accumulate(len(t) for _, t in side)) for side in (a, b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        yield [
            tuple([i for (i, _), end in zip(side, own) if low < end <= high] for side, own in zip((a, b), ends))
            for low, high in zip([0, *cuts], cuts)
        ]


def test_alignment_matches_plain_python(docs):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    rows = alignment.aligned(docs, *files).withColumn("row", F.col("doc_id")).cache()
    got = {r.doc_id: r for r in rows.collect()}
    linked = []
    for i, groups in enumerate(_alignment(TEXTS, folder)):
        links = collections.Counter(pair for a, b in groups for pair in itertools.product(a, b))
        linked.append(links)
        assert (got[i].n_a, got[i].n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
        assert (got[i].n_groups, got[i].n_links) == (len(groups), links.total())
        assert got[i].groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert {(p // 32_000, p % 32_000): n for p, n in zip(got[i].pairs, got[i].times)} == links
    assert not got[3].n_a and got[4].n_a and len(got) == len(TEXTS)

    holding = collections.Counter(pair for links in linked for pair in links)
    best = collections.Counter()
    for (a, _), n in holding.items():
        best[a] = max(best[a], n)
    for shared in (1, 40, 10_000):
        weighed = alignment.weighed_links(rows, alignment.pair_counts(rows, 32_000), shared)
        assert {r.row: (r.n_best, r.count_sum) for r in weighed.collect()} == {
            i: (sum(n for p, n in own.items() if holding[p] == best[p[0]]), sum(n * holding[p] for p, n in own.items()))
            for i, own in enumerate(linked)
            if own
        }


def test_links_of_long_groups_are_made_in_parts(monkeypatch):
    """Groups of many tokens without a common end."""
    rng = np.random.default_rng(3)
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", 50)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 7, 200)
    a_group, b_group = np.sort(rng.integers(0, 4, 300)), np.sort(rng.integers(0, 4, 200))
    rows = np.array([0, 0, 1, 2])
    keys, times = alignment.linked_pairs(a, b, a_group, b_group, rows, (9, 7))
    want = collections.Counter(
        (int(rows[g]) * 9 + int(x)) * 7 + int(y) for g in range(4) for x in a[a_group == g] for y in b[b_group == g]
    )
    assert dict(zip(keys.tolist(), times.tolist())) == want and (np.diff(keys) > 0).all()


def _ranking(texts, query, k):
    """The best texts for a query by the plain formula, without any bounds."""
    terms = {i: collections.Counter(TERM.findall((t or "").translate(FOLD))) for i, t in texts}
    sizes = {i: own.total() for i, own in terms.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    scored = []
    for i, own in terms.items():
        score = 0
        for term in set(TERM.findall((query or "").translate(FOLD))) & set(own):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in t for t in terms.values()) + 1)))
            score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * (50 + 50 * sizes[i] * n // total)))
        if score:
            scored.append((-score, i))
    return [(rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]


@pytest.mark.parametrize("at_once", [1, 100])
def test_search_matches_plain_ranking(spark, docs, monkeypatch, at_once):
    """In blocks so small that most are skipped for some query."""
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 40)
    monkeypatch.setattr(lexical_search, "FIRST_LOOK", 2)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(30)]
    more = [(100 + i, " ".join(rng.choices(words, weights=range(1, 31), k=rng.randint(1, 40)))) for i in range(150)]
    texts = list(enumerate(TEXTS)) + more
    both = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    items = [(0, "w1 w2 w3 w29"), (1, "W5 tree, river w30 the"), (2, None), (3, "no such"), (4, "café w8 w8 w9"), (0, "w1 w2 w3 w29")]
    if at_once == 1:
        items = items[:2]
    queries = spark.createDataFrame(items, "item_id int, text string")
    got = collections.defaultdict(list)
    for r in lexical_search.ranked(both.repartition(3), queries, 7, at_once).orderBy("rank").collect():
        got[r.item_id].append((r["rank"], r.doc_id, r.score))
    assert got == {i: want for i, query in items if (want := _ranking(texts, query, 7))}


def test_search_without_documents_or_queries(docs):
    queries = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert lexical_search.ranked(docs.limit(0), queries).count() == 0
    assert lexical_search.ranked(docs, queries.limit(0)).count() == 0


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(8000).select("id")
    counts = (1, 3, 16, 17, 40, 41)
    rows = keys.select(*[sharding.tree_shard(F.col("id"), n + k).alias(f"s{n}_{k}") for n in counts for k in (0, 1)]).collect()
    for n in counts:
        sizes = collections.Counter(r[f"s{n}_0"] for r in rows)
        assert set(sizes) == set(range(n)) and max(sizes.values()) < 1.5 * 8000 / n
        moved = [r[f"s{n}_1"] for r in rows if r[f"s{n}_0"] != r[f"s{n}_1"]]
        assert set(moved) == {n} and abs(len(moved) * (n + 1) / 8000 - 1) < 0.3


def test_shards_hold_every_document_without_gaps(spark, docs):
    more = docs.union(docs.limit(3)).union(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    stored = sharding.sharded(more, f"{tempfile.mkdtemp(prefix='tidewell-shards-')}/out", shards=3, part_rows=2)
    rows = stored.collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r.slot)
        assert r.grown_shard in (r["shard"], 3)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    held = collections.Counter(zlib.crc32(repr(tuple(r.document)).encode()) for r in rows)
    assert held == collections.Counter(zlib.crc32(repr(tuple(r)).encode()) for r in more.collect())
    assert stored.select("document.*").columns == docs.columns
    empty = sharding.sharded(docs.limit(0), f"{tempfile.mkdtemp(prefix='tidewell-shards-')}/out")
    assert empty.count() == 0


def test_digest_of_an_empty_alignment_is_empty_text(spark, tmp_path):
    docs = spark.createDataFrame([(1, None), (2, "tree"), (2, "tree")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(alignment.document_alignment(spark, str(tmp_path)).collect(), key=lambda r: r.doc_id)
    assert tuple(got[0]) == (1, 0, 0, 0, 0, 0, 0, "") and got[1] == got[2]
    assert got[1].count_sum == 2 * got[1].n_links and len(got[1].groups_sha256) == len(hashlib.sha256().hexdigest())
