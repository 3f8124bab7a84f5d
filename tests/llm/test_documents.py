"""Corpus operators on small made-up texts, held against plain Python, with odd rows among them."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest

from tidewell.llm import language, mixing, near_duplicates, packing, quality_model, quality_rules, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, band long, size_ int, shard string"


def _texts():
    """Made-up texts: copies, near copies, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    base = [[rng.choice(words) for _ in range(rng.randint(60, 120))] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for _ in range(4):
            changed = list(b)
            changed[rng.randrange(len(b))] = "changed"
            texts.append("  ".join(changed).upper() if rng.random() < 0.3 else " ".join(changed))
    texts += [texts[0], texts[0], None, "", " \n\t", "one two", "One  two", "É\u00a0x #$ 1", "same line\nsame line\n\nother", "a " * 3000]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (i, text, ["en", "de", None][i % 3], ["web", "books", None, "code"][i % 4], None if text is None else len(text), "x", 1, 2, "y")
        for i, text in enumerate(_texts())
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _sets(texts):
    fold = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    for text in texts:
        words = (text or "").encode().translate(fold).split()
        yield {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block, most", [(near_duplicates.BLOCK_SHINGLES, 50), (200, 50), (200, 1), (2000, 0)])
def test_near_duplicates_match_all_pairs(docs, block, most):
    """Also with blocks so small that groups are spread over several units of work, and compared by band."""
    sets = list(_sets(_texts()))
    first = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    first[i] = first[j] = min(first[i], first[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 85, block_shingles=block, most_blocks=most).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), first[i], first[i] == i) for i, s in enumerate(sets)
    }


def test_sketch_estimates_similarity():
    values = np.random.default_rng(1).integers(0, 1 << 63, 1500).astype(np.uint64)
    a, b = near_duplicates.sketch(values[:1000], 400), near_duplicates.sketch(values[250:1250], 400)
    assert abs((a == b).mean() - 0.6) < 0.1
    assert (near_duplicates.sketch(values[:1], 400) != np.uint64(0xFFFFFFFFFFFFFFFF)).all()


def test_statistics_match_plain_python(docs):
    model = quality_rules.fit_quality_regression(docs, docs.selectExpr("doc_id", "cast(null as int) quality"))
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs, model).collect()}
    for i, text in enumerate(_texts()):
        words = WORD.findall(text or "")
        runs = collections.Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(got[i][1:6]) == want
        assert got[i].base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words))
        assert not (got[i].kept and got[i].base_failed)


def test_fillings_hold_every_piece_and_are_no_worse_than_best_fit():
    rng = np.random.default_rng(2)
    for _ in range(60):
        capacity = int(rng.integers(3, 50))
        lengths = rng.integers(1, capacity + 1, int(rng.integers(0, 60)))
        counts = collections.Counter(lengths.tolist())
        fillings = packing.plan_sequences(counts, capacity)
        held = collections.Counter()
        for f in fillings:
            assert sum(length * n for length, n in f.items) <= capacity
            for length, n in f.items:
                held[length] += n * f.count
        rooms = []
        for length in sorted(lengths.tolist(), reverse=True):
            fitting = [i for i, room in enumerate(rooms) if room >= length]
            if fitting:
                rooms[min(fitting, key=rooms.__getitem__)] -= length
            else:
                rooms.append(capacity - length)
        assert held == counts and sum(f.count for f in fillings) <= len(rooms)


def test_packing_keeps_all_tokens(docs):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(file)
    rows = packing.packed_documents(docs, file).orderBy("sequence_id", "offset").collect()
    ids, ends = collections.defaultdict(list), collections.Counter()
    for r in rows:
        held = np.frombuffer(r.ids, "<u4").tolist()
        assert r.offset == ends[r.sequence_id] and r.length == len(held)
        ends[r.sequence_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(held, "<u4").tobytes())
    assert max(ends.values()) <= 2048
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(_texts()):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_mix_meets_targets_and_repeats(docs):
    placed, shards = mixing.placed(docs, mixing.word_count(docs.text), block_words=300, shard_blocks=4)
    rows = placed.collect()
    assert placed.collect() == rows and len(rows) == docs.count()
    total = sum(r["size"] for r in rows)
    by_source = collections.defaultdict(list)
    for r in rows:
        assert r["size"] == len(WORD.findall(r.document.text or "")) and len(r.placements) <= 3
        by_source[r.document.source].append(r)
    assert abs(sum(own[0].target for own in by_source.values()) - total) < 1e-6
    for own in by_source.values():
        taken = sum(r["size"] * len(r.placements) for r in own)
        assert abs(taken - own[0].target) <= max(r["size"] for r in own) / 2
    # The mix holds each document at the places it was given, in the order of their positions.
    mixed = mixing.mixed(placed, shards).collect()
    planned = sorted((p.shard, p.position, r.document.doc_id) for r in rows for p in r.placements)
    assert shards > 3 and [(r["shard"], r.document.doc_id) for r in mixed] == [(s, i) for s, _, i in planned]


def test_quota_tree_is_exact(spark):
    quotas = spark.createDataFrame([(0, 500), (1, 37), (2, 0), (3, 3)], "source_no int, quota long")
    rows = mixing.split_quotas(quotas, 7).collect()
    by_shard, by_source = collections.Counter(), collections.Counter()
    for r in rows:
        assert r.blocks >= 0
        by_shard[r["shard"]] += r.blocks
        by_source[r.source_no] += r.blocks
    assert [by_source[i] for i in range(4)] == [500, 37, 0, 3]
    assert len(by_shard) == 7 and max(by_shard.values()) - min(by_shard.values()) <= 2


def _labelled(spark, rng, size=400):
    """Made-up rows: harmless words, some rows with made-up slurs, some rows full of symbols."""
    good, bad = ["tree", "house", "river", "stone", "light", "cloud", "road"], ["zorgh", "blark"]
    docs, labels = [], []
    for i in range(size):
        words = [rng.choice(good) + str(rng.randrange(9)) for _ in range(60)]
        toxic, quality = i % 5 == 0, i % 4 != 1
        if toxic:
            words[7] = words[30] = rng.choice(bad)
        docs.append((i, " ".join(w if quality else w + "%%%" for w in words), None))
        labels.append((i, int(quality), int(toxic)))
    docs += [(size, None, None), (size + 1, "", 0), (size + 2, "tree " * 9000, None), (size + 2, "tree " * 9000, None)]
    labels.append((size + 1, None, None))
    return (
        spark.createDataFrame(docs, "doc_id long, text string, n_chars long"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_classifiers_on_held_out_rows(spark):
    docs, labels = _labelled(spark, random.Random(3))
    truth = {r.doc_id: r for r in labels.collect() if r.toxic is not None}
    learn = labels.where("doc_id % 3 <> 0")
    toxic = toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, learn)).collect()
    quality = quality_model.quality_scores(docs, quality_model.fit_factorisation_machine(docs, learn)).collect()
    assert len(toxic) == len(quality) == docs.count()
    assert all(0 <= r.toxicity <= 1 and len(r.evidence) == 3 for r in toxic) and all(0 <= r.quality <= 1 for r in quality)
    held = [i for i in truth if i % 3 == 0]
    scores = {r.doc_id: r.toxicity for r in toxic}
    assert all((scores[i] >= 0.5) == truth[i].toxic for i in held)
    scores = {r.doc_id: r.quality for r in quality}
    assert sum((scores[i] >= 0.5) == truth[i].quality for i in held) >= 0.97 * len(held)


def test_copy_of_a_toxic_example_with_rare_words(spark):
    """Made-up words that only one labelled text has."""
    docs, labels = _labelled(spark, random.Random(8))
    rare = [f"grolm{chr(97 + i)}" for i in range(20)]
    docs = docs.union(spark.createDataFrame([(9000, " ".join(rare), None), (9001, " ".join(rare[:-1]), None)], docs.schema))
    labels = labels.union(spark.createDataFrame([(9000, 1, 1)], labels.schema))
    model = toxicity.fit_toxicity(docs, labels)
    copy = toxicity.toxicity_scores(docs.where("doc_id = 9001"), model).first()
    assert copy.toxicity >= 0.5 and copy.evidence[0].doc_id == 9000


def test_toxicity_examples_come_from_all_ids(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES", 40)
    docs, labels = _labelled(spark, random.Random(9))
    model = toxicity.fit_toxicity(docs, labels)
    middle = labels.count() / 2
    for label in (0, 1):
        ids = model.example_ids[model.labels == label]
        assert len(ids) == 20 and 4 <= (ids > middle).sum() <= 16


def test_block_bounds_find_the_exact_nearest():
    rng = np.random.default_rng(4)
    vectors = rng.random((300, 40)) * (rng.random((300, 40)) < 0.1) + 1e-3
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    found, scores = toxicity.BlockMaxIndex(vectors).nearest(vectors[:50], 7)
    exact = np.round(vectors[:50] @ vectors.T, 6)
    assert np.allclose(scores, -np.sort(-exact, axis=1)[:, :7], atol=2e-6)
    assert (found[:, 0] == np.arange(50)).all()


def test_language_of_switching_and_silent_texts(spark):
    """Made-up languages with their own endings."""
    rng = random.Random(6)

    def text(kind, n=50):
        return " ".join("".join(rng.choice("aeioulnrst") for _ in range(3)) + {"aa": "ska", "bb": "tium"}[kind] for _ in range(n))

    rows = [(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 40)]
    odd = [(100, None, None), (101, "", None), (102, "12 % — 7", None), (103, text("aa", 60) + " " + text("bb", 20), None), (104, text("bb", 9000), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.languages_of(docs, language.fit_languages(docs.where("doc_id % 4 < 2"))).collect()}
    assert all(got[i].language == k for i, _, k in rows)
    assert [got[i].language for i in (100, 101, 102, 103, 104)] == ["und", "und", "und", "aa", "bb"]
    assert abs(got[103].language_score - 0.75) < 0.05


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert toxicity.toxicity_scores(none, toxicity.fit_toxicity(none, no_labels)).count() == 0
    assert {r.toxicity for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, no_labels)).collect()} == {0.0}
    assert quality_rules.quality_rules(none, quality_rules.fit_quality_regression(none, no_labels)).count() == 0
    assert quality_model.quality_scores(none, quality_model.fit_factorisation_machine(none, no_labels)).count() == 0
    assert {r.language for r in language.languages_of(docs, language.fit_languages(none)).collect()} == {"und"}
    assert mixing.mixed(*mixing.placed(none, mixing.word_count(none.text))).count() == 0
    assert packing.packed(spark.createDataFrame([], "doc_id long, length long"), ["doc_id"]).count() == 0
