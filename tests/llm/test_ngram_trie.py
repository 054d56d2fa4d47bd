"""The trie gives smoothed pair probabilities, and word scores equal a plain count."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bedcast.llm.ngram_trie import BACKOFF_POWER, EliasFano, score_texts
from tests.llm.corpus import copied_corpus


def test_elias_fano():
    rng = np.random.default_rng(1)
    for top in (1, 50, 100_000):
        values = np.sort(rng.integers(0, top, 500))
        assert EliasFano(values).get(np.arange(500)).tolist() == values.tolist()


@pytest.mark.parametrize("text_block", [1 << 24, 2000])
def test_scores(spark, text_block):
    rng = random.Random(2)
    rows = [(i, text, rng.random() < 0.7) for i, text in copied_corpus()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(4)
    found = {r["doc_id"]: r for r in score_texts(docs, "train", text_block=text_block).collect()}
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, _ in rows}
    learnt = [split[i] for i, _, train in rows if train]
    words = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip(["start", *t], t))
    follows = Counter(a for t in learnt for a in ["start", *t[:-1]])
    total, distinct = sum(words.values()), len(words)
    assert len(found) == len(rows)
    for i, tokens in split.items():
        alone = [(words[w] + 0.5) / (total + 0.5 * (distinct + 1)) for w in tokens]
        after = [
            p if not follows[a] else own * p + (1 - own) * pairs[a, w] / follows[a]
            for a, w, p in zip(["start", *tokens], tokens, alone) for own in [(1 + follows[a]) ** -BACKOFF_POWER]]
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(w in words for w in tokens), total)
        assert r["base_score"] == pytest.approx(sum(map(math.log10, alone)))
        assert r["score"] == pytest.approx(sum(map(math.log10, after)), abs=0.0006 * len(tokens))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None), (1, "a b", None)], "doc_id long, text string, train boolean").withColumn("score", F.lit("old"))
    rows = score_texts(docs, "train").collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 3] and all(r["n_known"] == 0 for r in rows)
    assert score_texts(docs.limit(0), "train").count() == 0
