"""Groups of similar documents equal a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from bedcast.llm.jaccard_join import set_keys, shingle_sets, similar_groups
from bedcast.llm.text_arrays import text_bytes
from tests.llm.corpus import copied_corpus, words


def expected(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block", [2_000_000, 300])
@pytest.mark.parametrize("size, percent", [(4, 85), (2, 60)])
def test_groups(spark, block, size, percent):
    rng = random.Random(size)
    texts = [text for _, text in copied_corpus(size)]
    for length in (5, 8, 20, 60, 300):  # groups whose members differ in more and more words
        base = words(rng, length)
        for i in range(25):
            changed = list(base)
            for _ in range(rng.randrange(1 + length // 15)):
                changed[rng.randrange(length)] = f"X{i}"
            texts.append(" ".join(changed[:length - rng.randrange(1 + length // 9)]))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = similar_groups(docs, shingle_words=size, percent=percent, block_shingles=block).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(rows, size, percent)
    assert all(r["first_of_group"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_odd_tables(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text, 1), (None, text, 2), (4, "", 3), (4, None, 4)], "doc_id long, text string, n_shingles int")
    rows = similar_groups(docs).collect()
    assert sorted((r["n_shingles"], r["component_id"] or -1, r["first_of_group"]) for r in rows) == [
        (0, 4, True), (0, 4, True), (3, -1, False), (3, -1, True)]
    assert similar_groups(docs.limit(0)).count() == 0


def test_sets_with_nearly_equal_hashes_are_linked(spark):
    """Two similar texts whose set hashes share their lower 31 bits."""
    base = " ".join(f"w{i}" for i in range(60))
    texts = [f"{base} last{i}" for i in range(150_000)]
    keys = np.concatenate([set_keys(*shingle_sets(*text_bytes(pa.array(texts[i:i + 5000])), 5)) for i in range(0, len(texts), 5000)]) & 0x7FFFFFFF
    order = np.argsort(keys)
    at = np.flatnonzero(keys[order][1:] == keys[order][:-1])[0]
    docs = spark.createDataFrame([(k, texts[order[at + k]]) for k in (0, 1)], "doc_id long, text string")
    assert {r["component_id"] for r in similar_groups(docs).collect()} == {0}


def test_long_words_are_told_apart(spark):
    """Words of two letters in a pattern for which polynomial hashes are equal whatever their base."""
    for letters in (1024, 2048, 4096):
        word = "".join("ab"[i.bit_count() % 2] for i in range(letters))
        other = word.translate(str.maketrans("ab", "ba"))
        docs = spark.createDataFrame([(0, word), (1, other), (2, word)], "doc_id long, text string")
        assert {r["doc_id"]: r["component_id"] for r in similar_groups(docs).collect()} == {0: 0, 1: 1, 2: 0}
