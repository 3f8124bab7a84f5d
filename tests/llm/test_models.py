"""What the learned models compute, held against plain Python on small made-up input, and each table's columns."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tidewell.llm import language, quality_model, quality_rules, tokens, toxicity

PLAIN_WORD = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def test_word_chances_equal_those_over_all_labellings():
    rng = np.random.default_rng(2)
    model = language.LanguageModel(["aa", "bb", "cc"], np.zeros((1, 3)), rng.normal(size=(3, 3)))
    scores, borders = rng.normal(size=(9, 3)), np.array([0, 4, 5, 9])
    got = model.marginals(scores, borders)
    for start, end in itertools.pairwise(borders):
        sums = np.zeros((end - start, 3))
        for path in itertools.product(range(3), repeat=end - start):
            score = sum(scores[start + i, k] for i, k in enumerate(path))
            weight = math.exp(score + sum(model.transitions[a, b] for a, b in itertools.pairwise(path)))
            for i, k in enumerate(path):
                sums[i, k] += weight
        assert np.allclose(got[start:end], sums / sums.sum(axis=1, keepdims=True), atol=1e-9)


def test_machine_scores_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    model = quality_model.FactorisationMachine(0.4, rng.normal(size=20), rng.normal(size=(20, 4)).astype(np.float32))
    rows, terms = np.array([0, 0, 0, 2, 2]), np.array([3, 7, 19, 1, 3])
    values = rng.random(5)
    got = model.raw(rows, terms, values, 3)[0]
    for row in range(3):
        own = [(terms[i], values[i]) for i in np.flatnonzero(rows == row)]
        score = 0.4 + sum(model.weights[t] * v for t, v in own)
        score += sum(model.vectors[a] @ model.vectors[b] * v * w for (a, v), (b, w) in itertools.combinations(own, 2))
        assert abs(got[row] - score) < 1e-5


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts, some with a made-up slur; with a repeated row, a copy under another id, and texts without words."""
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("stone", "river", "cloud", "light") for b in "abcdefgh"]
    texts = {i: " ".join(rng.choice(words) for _ in range(30)) + (" Zorgh!" if i % 4 == 0 else ".") for i in range(80)}
    texts |= {80: texts[0], 81: None, 82: "", 83: "?! --"}
    docs = spark.createDataFrame([*texts.items(), (3, texts[3])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0 and i < 81)) for i in texts], "doc_id long, toxic int")
    return texts, docs, labels


def test_toxicity_matches_plain_python(labelled):
    texts, docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels)
    # Of equal texts only the first counts as an example; null and empty ones differ.
    assert sorted(model.example_ids) == [i for i in texts if i != 80]

    counts = {i: Counter(w.lower() for w in PLAIN_WORD.findall(text or "")) for i, text in texts.items()}
    rows = [*texts, 3]
    holding = Counter(w for i in rows for w in counts[i])
    idf = {w: math.log((1 + len(rows)) / (1 + n)) + 1 for w, n in holding.items()}

    def vector(i):
        weights = {w: (1 + math.log(n)) * idf[w] for w, n in counts[i].items()}
        rest = math.sqrt(sum(v * v for w, v in weights.items() if w != "zorgh"))
        weights = {w: v if w == "zorgh" else v * toxicity.REST_WEIGHT / rest for w, v in weights.items()}
        weights[None] = toxicity.COMMON_WEIGHT
        length = math.sqrt(sum(v * v for v in weights.values()))
        return {w: v / length for w, v in weights.items()}

    vectors = {i: vector(i) for i in texts}
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    for row in toxicity.toxicity_scores(docs, model).collect():
        near = {j: sum(v * vectors[j].get(w, 0) for w, v in vectors[row.doc_id].items()) for j in model.example_ids}
        best = sorted(near.values(), reverse=True)
        assert np.allclose([e.similarity for e in row.evidence], best[:3], atol=1e-5)
        assert all(e.toxic == toxic[e.doc_id] and abs(near[e.doc_id] - e.similarity) < 1e-5 for e in row.evidence)
        if best[toxicity.NEIGHBOURS - 1] - best[toxicity.NEIGHBOURS] > 1e-5:
            chosen = sorted(near, key=near.get, reverse=True)[: toxicity.NEIGHBOURS]
            weights = {j: (1.02 - near[j]) ** -1.5 for j in chosen}
            share = sum(weights[j] * toxic[j] for j in chosen) / sum(weights.values())
            vote = math.log((share + 0.02) / (1.02 - share))
            assert abs(row.toxicity - 1 / (1 + math.exp(-model.curve[0] * vote - model.curve[1]))) < 1e-2


def test_texts_and_their_word_counts_give_the_same_vectors(labelled):
    texts, docs, labels = labelled
    model = toxicity.fit_toxicity(docs, labels)
    counted = toxicity._word_counts(docs.selectExpr("*", "0 label"))
    counted = counted.toArrow().combine_chunks()
    got = model.vectors_of_counts(*(counted[c].combine_chunks() for c in ("words", "counts")))
    whole = next(tokens.text_slices(pa.array([texts[i] for i in counted["doc_id"].to_pylist()])))
    expected = model.vectors(whole)
    assert (got.starts == expected.starts).all() and (got.terms == expected.terms).all()
    assert np.allclose(got.weights, expected.weights)


def test_quality_regression_judges_rows_it_has_not_seen(spark):
    """Made-up good and bad texts differ in their words and in stray symbols."""
    rng = random.Random(4)

    def text(good):
        return " ".join(f"{rng.choice(['oak', 'elm', 'ash'])}{rng.randrange(99)}{'' if good else '|>'}" for _ in range(80))

    docs = spark.createDataFrame([(i, text(i % 3 > 0)) for i in range(300)] + [(300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(300, None)], "doc_id long, quality int")
    rows = quality_rules.quality_rules(docs, quality_rules.fit_quality_regression(docs, labels)).collect()
    assert len(rows) == 302
    unseen = [r for r in rows if 200 <= r.doc_id < 300]
    assert all((r.quality >= 0.5) == (r.doc_id % 3 > 0) for r in unseen)
    assert all(r.base_failed and not r.kept for r in rows if r.doc_id >= 300)


@pytest.mark.parametrize(
    "table, folds, fold, least",
    [(toxicity.document_toxicity, 5, 0, 0.5), (quality_model.document_quality, 5, 0, 0.3), (language.document_languages, 4, 2, None)],
)
def test_tables_of_scores_hold_every_document(spark, table, folds, fold, least):
    """Also with nulls and repeated rows in the tables."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    ids = Counter(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    rows = table(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == ids
    for r in rows:
        assert 0 <= r.score <= 1
        assert r.doc_id is None or r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
        assert least is None or r.predicted == int(r.score >= least)
