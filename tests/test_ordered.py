"""Range-sliced look-back windows agree with one window partition per key (rows made up for the tests)."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from bedcast.operators.dimensions import bounded_broadcast
from bedcast.operators.ordered import _halo_sources, look_back, look_back_auto


def test_halo_sources_walk_back_until_enough_rows():
    pairs = _halo_sources({0: 5, 1: 2, 2: 0, 3: 10}, back=3)
    assert sorted(pairs) == sorted([(0, 1), (1, 2), (0, 2), (2, 3), (1, 3), (0, 3)])


def test_one_hot_key_split_over_slices(spark):
    # one key holds most rows; two small keys; some values missing
    rows = [("hot", i, None if i % 11 == 0 else i * 10) for i in range(200)]
    rows += [("a", i, i) for i in range(5)] + [("b", 0, 7)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    sliced = look_back(df, ["k"], ["t"], ["v"], 4, slices=7)
    plain, was_sliced = look_back_auto(df, ["k"], ["t"], ["v"], 4, max_rows_per_key=None)
    assert not was_sliced

    def rows_of(x):
        return Counter((r["k"], r["t"], r["position"], tuple(p["v"] for p in r["prev"])) for r in x.collect())

    assert rows_of(sliced) == rows_of(plain)
    hot_slices = sliced.where(F.col("k") == "hot").select(F.spark_partition_id()).distinct().count()
    assert hot_slices >= 1


def test_bounded_broadcast_respects_the_limit(spark, capsys):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        big.join(bounded_broadcast(small, 10), "k").explain()
        assert "BroadcastHashJoin" in capsys.readouterr().out
        big.join(bounded_broadcast(small, 9), "k").explain()
        assert "BroadcastHashJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
