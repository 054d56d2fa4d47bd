"""The line field against summing over all labellings, and its quality on held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from bedcast.llm.line_quality import LineModel, fit_line_quality, line_features
from bedcast.llm.text_arrays import text_bytes
from tests.llm.corpus import ODD_TEXTS, words


def test_marginals_sum_over_all_labellings():
    texts = ["one two\nTHREE!!\n\nfour ### five", None, "", "single line", "a b\nc\nd e f\ng | h"]
    features, _, bounds = line_features(*text_bytes(pa.array(texts)))
    assert np.diff(bounds).tolist() == [3, 0, 0, 1, 4]
    draw = np.random.default_rng(1)
    model = LineModel(draw.normal(size=features.shape[1]), draw.normal(size=(2, 2)), 0.5)
    good, pairs = model.marginals(features, bounds)
    scores = features @ model.weights
    for a, b in zip(bounds[:-1], bounds[1:]):
        total, line, pair = 0.0, np.zeros(b - a), np.zeros((b - a, 2, 2))
        for states in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(sum(scores[a + i] * s for i, s in enumerate(states)) + sum(model.agree[s, t] for s, t in zip(states, states[1:])))
            total += weight
            for i, s in enumerate(states):
                line[i] += weight * s
                if i:
                    pair[i, states[i - 1], s] += weight
        assert np.allclose(good[a:b], line / total)
        assert np.allclose(pairs[a:b - 1], pair[1:] / total)


def test_long_certain_text_has_finite_quality():
    model = LineModel(np.full(line_features(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].shape[1], 50.0), np.array([[9.0, -9.0], [-9.0, 9.0]]), 0.5)
    assert model.quality(pa.array(["word!\n" * 200_000 + "x"])).tolist() == [1.0]


def test_held_out_rows(spark):
    rng = random.Random(4)

    def text(good):
        lines = [words(rng, rng.randrange(3, 12)) for _ in range(rng.randrange(2, 9))]
        return "\n".join(" ".join(w if good or rng.random() < 0.6 else w.upper() + "!!" for w in line) for line in lines)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(None, 1), (5, None), (10_000, 0)], "doc_id long, quality int")
    model = fit_line_quality(docs, labels)
    found = {r["doc_id"]: r["score"] for r in model.score(docs).collect()}
    assert sum((found[r[0]] >= 0.5) == r[2] for r in rows[600:]) >= 294
    odd = spark.createDataFrame([(None, t, "old") for t in ODD_TEXTS], "doc_id long, text string, score string")
    assert all(0 <= r["score"] <= 1 for r in model.score(odd).collect())
    assert {r["score"] for r in model.score(odd).where("trim(text) = '' or text is null").collect()} == {model.prior}


def test_no_rows_and_equal_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = fit_line_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r["score"] for r in none.score(docs).collect()} == {0.5}
    assert none.score(docs.limit(0)).count() == 0
    alike = fit_line_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert all(r["score"] > 0.99 for r in alike.score(docs).collect())
