"""Connected components of a link table, computed by repeated joins on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.llm.documents import saved


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable, itself included) of every node in ``links`` (``a``, ``b``).

    Each round links every node's larger neighbours to its smallest one, then every node's neighbours that
    are not larger to the smallest. A component ends as a star around its smallest node after a number of
    rounds that grows with the logarithm of its size. A round only keeps links, never pairs of neighbours,
    and is written to the shared folder, so a lost executor costs no more than one round.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionByName(lowest.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        large = saved(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
