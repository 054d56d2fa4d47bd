"""The toxicity chain on held-out rows, odd rows and odd labels. All texts are made up for the tests."""

from __future__ import annotations

import random

from bedcast.llm.toxicity import fit_toxicity_chain
from tests.llm.corpus import ODD_TEXTS, words


def test_held_out_rows(spark):
    rng = random.Random(5)
    rows = []
    for i in range(3300):
        text, toxic = words(rng, rng.randrange(20, 90)), int(rng.random() < 0.3)
        if toxic:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(["Rotten", "vile", "nasty"]))
        rows.append((i, " ".join(text), toxic, int(toxic and "vile" in text)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, a, b) for i, _, a, b in rows if i < 3000] + [(None, 1, 1), (7_000, 1, None)], "doc_id long, rude int, severe int")
    chain = fit_toxicity_chain(docs, labels, ("rude", "severe"))
    found = {r["doc_id"]: r for r in chain.score(docs).collect()}
    for column, name in ((2, "p_rude"), (3, "p_severe")):
        right = sum((found[r[0]][name] >= 0.5) == bool(r[column]) for r in rows[3000:])
        assert right >= 285, name
    odd = spark.createDataFrame([(None, t, 1) for t in ODD_TEXTS], "doc_id long, text string, p_rude int")
    assert all(0 <= r["p_rude"] < 0.5 for r in chain.score(odd).collect())


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    chain = fit_toxicity_chain(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert [round(r["p_toxic"], 9) for r in chain.score(docs).collect()] == [0.0]
    assert chain.score(docs.limit(0)).count() == 0
