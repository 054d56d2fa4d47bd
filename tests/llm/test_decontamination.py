"""Benchmark matches equal a brute-force search over all windows."""

from __future__ import annotations

import random
import re

import pytest

from bedcast.llm.decontamination import cut_spans, find_items, judge
from tests.llm.corpus import ODD_TEXTS, words


def normalised(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("automaton_words", [100_000, 150])
@pytest.mark.parametrize("window", [4, 13])
def test_matches(spark, window, automaton_words):
    rng = random.Random(window)
    items = [(i, " ".join(words(rng, rng.randrange(6, 40), 30))) for i in range(12)]
    items += [(12, "W1, w2"), (13, None), (14, ""), (15, items[0][1].upper()), (16, "w3"), (2, items[3][1])]
    texts = [" ".join(words(rng, rng.randrange(1, 80), 30)) for _ in range(40)]
    for i in range(0, 40, 3):
        a = rng.randrange(10)
        texts[i] += "; " + "-".join(items[i % 12][1].split()[a:]) + ".\n" + texts[i]
    rows = list(enumerate([*texts, *ODD_TEXTS, " ".join(i[1] or "" for i in items)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in judge(find_items(
        docs, spark.createDataFrame(items, "item_id long, text string"), window_words=window, automaton_words=automaton_words)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        doc, hit, found = normalised(text), set(), set()
        for name, item in items:
            item = normalised(item)
            size = min(window, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(doc) - size + 1):
                if tuple(doc[i:i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    found.add(str(name))
        r = got[doc_id]
        assert (r["n_words"], r["n_hit"], r["hit_items"]) == (len(doc), len(hit), sorted(found)), doc_id
        assert r["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(doc))


def test_cut_and_odd_tables(spark):
    item = " ".join(f"q{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"before, {item.upper()} after.", "x"), (None, None, "y")], "doc_id long, text string, name string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = cut_spans(judge(find_items(docs, items))).orderBy("name").collect()
    assert [(r["text"], r["name"]) for r in rows] == [("before,  after.", "x"), (None, "y")]
    assert judge(find_items(docs, items.limit(0))).where("contaminated").count() == 0
    assert find_items(docs.limit(0), items).count() == 0
