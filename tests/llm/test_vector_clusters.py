"""Clusters of vectors equal plain k-means in Python integers. All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

from bedcast.llm.vector_clusters import cluster_vectors


def expected(rows, clusters, rounds, scale, seed):
    kept = [(i, tuple(math.floor(scale * x) for x in v)) for i, v in rows]

    def apart(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(v):
        return min(range(len(at)), key=lambda k: (apart(v, at[k]), k))

    at = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        at = [tuple(sum(x) // len(groups[k]) for x in zip(*groups[k])) if k in groups else c for k, c in enumerate(at)]
    out = [(i, nearest(v), apart(v, at[nearest(v)]), at[nearest(v)]) for i, v in kept]
    inertia = {k: sum(r[2] for r in out if r[1] == k) for k in range(len(at))}
    return sorted((i, k, d, inertia[k], sum(inertia.values()), c) for i, k, d, c in out)


def test_equals_plain_k_means(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.4) for x in rng.choice(centres)]) for i in range(600)]
    rows += [(700 + i, list(rows[4][1])) for i in range(80)]  # copies
    rows += [(900 + i, [float(i % 2)] * 7) for i in range(9)] + [(950, [1000.0, -1000.0] + [0.0] * 5)]
    rows += [(3, list(rows[8][1])), (3, list(rows[9][1]))]  # one id, several vectors
    odd = [(2000, None), (2001, []), (2002, [1.0] * 6), (2003, [1.0] * 8), (2004, [None] + [1.0] * 6), (2005, [float("nan")] + [1.0] * 6), (2006, [float("-inf")] + [1.0] * 6)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(5)
    found = cluster_vectors(vectors, clusters=9, rounds=4, dimensions=7, scale=64, seed=5)
    assert sorted((*r[:5], tuple(r[5])) for r in found.collect()) == expected(rows, 9, 4, 64, 5)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1e300]), (None, [0.5, 1.0])], "vec_id long, embedding array<double>")
    assert [(r["cluster"], r["distance"]) for r in cluster_vectors(vectors, 5, 2, 2).orderBy("cluster").collect()] == [(0, 0), (1, 0)]
    assert cluster_vectors(vectors.limit(0), 5, 2, 2).count() == 0
    assert cluster_vectors(vectors, 5, 2, 3).collect() == []
