"""Removal of repeated passages equals a brute-force search over all windows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from bedcast.llm.substring_dedup import remove_repeated_words
from bedcast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import copied_corpus


def covered(items: list, length: int) -> list[list[bool]]:
    windows = Counter(tuple(x[i:i + length]) for x in items for i in range(len(x) - length + 1))
    flags = [[False] * len(x) for x in items]
    for x, gone in zip(items, flags):
        for i in range(len(x) - length + 1):
            if windows[tuple(x[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
    return flags


@pytest.mark.parametrize("places", [20_000, 3])
@pytest.mark.parametrize("length", [5, 12])
def test_words(spark, places, length):
    rows = copied_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in remove_repeated_words(docs, window_words=length, bucket_places=places).collect()}
    items = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    assert len(got) == len(rows)
    for (doc_id, text), item, gone in zip(rows, items, covered(items, length)):
        r = got[doc_id]
        assert (r["text"], r["n_words"], r["n_removed"]) == (text, len(item), sum(gone)), doc_id
        assert r["kept_text"] == " ".join(w for w, g in zip(item, gone) if not g)


@pytest.mark.parametrize("places", [20_000, 3])
@pytest.mark.parametrize("length", [37, 64])
def test_bytes(spark, places, length):
    rows = copied_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs, window_bytes=length, bucket_places=places).collect()}
    items = [(text or "").encode() for _, text in rows]
    assert len(got) == len(rows)
    for (doc_id, _), item, gone in zip(rows, items, covered(items, length)):
        r = got[doc_id]
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(item), sum(gone), spans), doc_id
        assert bytes(r["kept_bytes"]) == bytes(b for b, g in zip(item, gone) if not g)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, n_removed string")
    assert remove_repeated_words(empty).count() == 0
    assert remove_repeated_bytes(empty).columns == ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text, "a"), (None, text, "a"), (7, None, None)], "doc_id long, text string, grams string")
    rows = remove_repeated_words(docs).collect()
    assert sorted((r["n_removed"], r["grams"] or "") for r in rows) == [(0, ""), (40, "a"), (40, "a")]
    assert sorted(r["n_spans"] for r in remove_repeated_bytes(docs).collect()) == [0, 1, 1]
