"""Uniform shuffle of a table into shards of exact sizes.

How many rows of each partition go to each shard is drawn first, from the hypergeometric distribution that a
full shuffle would give. Then each partition permutes its rows and deals them out by those counts, and each
shard permutes what it has received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcast.llm.documents import read_corpus, saved

SHARDS = 8
#: Rows that one task permutes.
TASK_ROWS = 200_000
_DRAW_ROWS = 900_000_000


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows from each partition to each shard; shard sizes differ by one row at most.

    The draw is exact for up to 900 million rows. More partitions are drawn in blocks of that many rows, each of
    which fills all shards evenly.
    """
    draw = np.random.default_rng(seed)
    out, at, done = [], 0, 0
    while at < len(partition_rows):
        to, rows = at, 0
        while to < len(partition_rows) and (to == at or rows + partition_rows[to] <= _DRAW_ROWS):
            rows += partition_rows[to]
            to += 1
        room = np.array([len(range((s - done) % shards, rows, shards)) for s in range(shards)])
        for n in partition_rows[at:to]:
            sent = draw.multivariate_hypergeometric(room, n)
            room -= sent
            out.append(sent.tolist())
        at, done = to, done + rows
    return out


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 1, task_rows: int = TASK_ROWS) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Every order of the rows is equally likely, whatever the rows hold, so nulls, ties and repeated rows need no
    care. Shard sizes differ by one row at most; with fewer rows than shards, some shards are empty. The result
    is the same again for the same seed and the same stored rows. Columns named ``shard`` and ``slot`` are replaced.
    """
    spark = docs.sparkSession
    rows = saved(docs.drop("shard", "slot").withColumn("__row", F.monotonically_increasing_id()), "shard-rows")
    parts = rows.count() // task_rows + 1
    mixed = rows.withColumn("__part", F.pmod(F.xxhash64(F.lit(seed), "__row"), F.lit(parts)))
    counts = {r["__part"]: r["count"] for r in mixed.groupBy("__part").count().collect()}  # one row for each task
    order = sorted(counts)
    matrix = communication_matrix([counts[p] for p in order], shards, seed)
    bounds = spark.createDataFrame([(p, np.cumsum(sent).tolist()) for p, sent in zip(order, matrix)], "__part long, __bounds array<long>")

    place = F.row_number().over(Window.partitionBy("__part").orderBy(F.xxhash64(F.lit(seed + 1), "__row"), "__row"))
    dealt = mixed.withColumn("__place", place).join(F.broadcast(bounds), "__part").withColumn(
        "shard", F.size(F.filter("__bounds", lambda b: b < F.col("__place"))))
    # A shard is permuted in pieces: rows fall into random pieces, and each piece is permuted by one task.
    piece = F.pmod(F.xxhash64(F.lit(seed + 2), "__row"), F.lit(parts // shards + 1))
    dealt = saved(dealt.withColumn("__piece", piece).drop("__part", "__place", "__bounds"), "dealt-rows")
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("__piece")) - F.col("count")
    starts = dealt.groupBy("shard", "__piece").count().withColumn("__start", before).drop("count")
    local = F.row_number().over(Window.partitionBy("shard", "__piece").orderBy(F.xxhash64(F.lit(seed + 3), "__row"), "__row"))
    return dealt.withColumn("__local", local).join(F.broadcast(starts), ["shard", "__piece"]).withColumn(
        "slot", F.col("__start") + F.col("__local") - 1).drop("__row", "__piece", "__start", "__local")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places all documents, with their texts, in eight shards; size and checksum are those of the texts that arrived."""
    placed = shuffle_into_shards(read_corpus(spark, tables_dir).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard"))
