"""Exact shard sizes and fair places; fingerprints follow the texts."""

from __future__ import annotations

import hashlib
import random
import zlib
from bisect import bisect_left
from collections import Counter

from pyspark.sql import functions as F

from bedcast.llm import sharding
from bedcast.llm.sharding import communication_matrix, document_shards, shuffle_into_shards
from bedcast.llm.syncmers import _longest_chain, anchors, document_fingerprints, likeness
from tests.llm.corpus import copied_corpus


def test_shards(spark):
    docs = spark.createDataFrame([(i % 90 or None, "same") for i in range(1003)], "doc_id long, slot string")
    rows = shuffle_into_shards(docs, 8, task_rows=100).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert sorted(sizes.values()) == [125] * 5 + [126] * 3
    assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, n in sizes.items() for i in range(n)}
    assert Counter(r["doc_id"] for r in rows) == Counter(i % 90 or None for i in range(1003))
    assert shuffle_into_shards(docs.limit(0)).count() == 0


def test_texts_reach_their_shards(spark, tmp_path, monkeypatch):
    rows = copied_corpus()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))

    def changed(docs):
        return shuffle_into_shards(docs).withColumn("text", F.concat(F.coalesce("text", F.lit("")), F.lit("!")))

    for place, end in ((shuffle_into_shards, ""), (changed, "!")):
        monkeypatch.setattr(sharding, "shuffle_into_shards", place)
        found = {r["doc_id"]: (r["size"], r["text_crc32"]) for r in document_shards(spark, str(tmp_path)).collect()}
        texts = {i: ((t or "") + end).encode() for i, t in rows}
        assert found == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}


def test_matrix():
    sent = communication_matrix([500, 0, 1500], 4, 3)
    assert [sum(x) for x in sent] == [500, 0, 1500]
    assert [sum(x) for x in zip(*sent)] == [500] * 4
    first = [communication_matrix([10, 30], 2, seed)[0][0] for seed in range(2000)]
    assert abs(sum(first) / 2000 - 5) < 0.15 and 1.5 < sum((x - 5) ** 2 for x in first) / 2000 < 2.4  # 10 * 30 / 4 / 39 = 1.92


def test_fingerprints(spark, tmp_path):
    rows = [(i, t) for i, t in copied_corpus()]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    texts = {i: t or "" for i, t in rows}
    seen = {}
    for i, text in texts.items():
        following = texts[i - 1 if i else len(rows) - 1]
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        r = found[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest()), i
        assert seen.setdefault(text, r["fingerprint"]) == r["fingerprint"]
        assert 0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1
    long = [found[i] for i, t in texts.items() if len(t) > 250 and texts[i - 1 if i else len(rows) - 1] != t]
    assert sum(r["near_edited"] for r in long) / len(long) > 0.35


def test_anchors_do_not_depend_on_context(spark):
    middle = " ".join(f"m{i}" for i in range(30))
    df = spark.createDataFrame([(middle, f"a b c {middle} d e"), (None, " ")], "x string, y string")
    a, b = anchors(F.col("x")), anchors(F.col("y"))
    rows = df.select(a.alias("a"), b.alias("b"), likeness(a, b).alias("same")).collect()
    assert len(rows[0]["a"]) > 10 and {x + 3 for x in rows[0]["a"]} <= set(rows[0]["b"])  # three words further on
    assert (rows[1]["a"], rows[1]["b"], rows[1]["same"]) == ([], [], 1.0)


def test_likeness_follows_places(spark):
    def text(name: str, n: int) -> str:
        return " ".join(f"{name}{i}" for i in range(n))

    passage, p, q, r = text("s", 300), text("p", 200), text("q", 200), text("r", 200)
    pairs = [
        (f"{text('a', 9000)} {passage} {text('b', 9000)}", f"{text('c', 5000)} {passage} {text('d', 12000)}"),
        (f"{p} {q}", f"{q} {p}"), (f"{p} {q} {r}", f"{r} {p} {q}"), (f"{p} {q}", f"{p} new {q}"), ("ha " * 50, "ha " * 100), (p, p)]
    same = [r[0] for r in spark.createDataFrame([(i, *x) for i, x in enumerate(pairs)], "i int, x string, y string").select(
        likeness(anchors(F.col("x")), anchors(F.col("y"))), "i").orderBy("i").collect()]
    assert 0.005 < same[0] < 0.02
    assert 0.25 < same[1] < 0.42 and 0.4 < same[2] < 0.6
    assert 0.95 < same[3] < 1 and 0.4 < same[4] < 0.6 and same[5] == 1


def test_longest_chain(spark):
    rng = random.Random(5)
    orders = [rng.sample(range(n), n) for n in (0, 1, 2, 5, 9, 30, 30, 80)] + [[3, 4, 5, 0, 1, 2, 6, 7]]
    for order, n in spark.createDataFrame([(x,) for x in orders], "x array<long>").select("x", _longest_chain(F.col("x"))).collect():
        ends = []
        for x in order:
            at = bisect_left(ends, x)
            ends[at:at + 1] = [x]
        assert n == len(ends), order


def test_texts_of_four_words_have_an_anchor(spark):
    texts = [(f"k{i} l{i} m{i} n{i}",) for i in range(60)]
    a = anchors(F.col("x"))
    rows = spark.createDataFrame(texts, "x string").select(a.alias("a"), likeness(a, anchors(F.lit("four quite other words"))).alias("same")).collect()
    assert {len(r["a"]) for r in rows} == {1} and len({r["a"][0] for r in rows}) == 60
    assert {r["same"] for r in rows} == {0.0}
