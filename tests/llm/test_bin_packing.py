"""Packed sequences hold every token once and respect size, source and copy limits."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from bedcast.llm.bin_packing import pack, pack_documents
from tests.llm.corpus import copied_corpus


@pytest.mark.parametrize("task_pieces", [10_000, 20])
def test_packing(spark, task_pieces):
    rng = random.Random(3)
    rows = [(i, text, rng.choice(["web", "web", "web", "news", "code", None])) for i, text in copied_corpus()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    found = pack_documents(docs, bin_tokens=50, source_limit=3, task_pieces=task_pieces).collect()
    texts, bins = defaultdict(dict), defaultdict(list)
    for r in found:
        texts[r["doc_id"]][r["piece"]] = r["text"]
        assert (r["bin_id"] is None) == (r["n_tokens"] == 0)
        if r["n_tokens"]:
            bins[r["bin_id"]].append(r)
    space = " \t\n\r\v\f"
    split = lambda t: [w for w in (t or "").translate({ord(c): " " for c in space}).split(" ") if w]
    whole = {i: text for i, text, _ in rows}
    assert {i: [w for k in sorted(p) for w in split(p[k])] for i, p in texts.items()} == {i: split(t) for i, t in whole.items()}
    for held in bins.values():
        held.sort(key=lambda r: r["bin_start"])
        assert [r["bin_start"] for r in held] == [sum(x["n_tokens"] for x in held[:k]) for k in range(len(held))]
        assert sum(r["n_tokens"] for r in held) <= 50
        assert max(Counter(r["source"] for r in held).values()) <= 3
        assert len({whole[r["doc_id"]] for r in held}) == len(held)


def test_tightest_compatible_bin():
    # The rest of 3 fits the bin with room 3, but that one holds its copy; the next tightest has room 4.
    assert pack([(7, "a", 1), (6, "b", 2), (3, "c", 1)], 10, 2) == [0, 1, 1]
    assert pack([(5, "a", None), (3, "a", None), (1, "b", None), (1, "a", None)], 10, 2) == [0, 0, 0, 1]


def test_empty(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
