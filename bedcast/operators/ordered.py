"""Ordered windows that stay balanced when one key holds a large share of the rows.

A window partitioned by a key puts every row of the key into one task. For features that look a
bounded number of rows back or ahead, and for the row's position within its key, that is not
necessary: the rows are range-partitioned on (key, order), so a large key is cut into many
consecutive slices, and each slice only needs the rows just before and after it (its halo).

Steps: range-partition and sort; tag every row with its slice id and a number that increases
in global order, and save the rows; count rows per (slice, key), which turns these numbers into
positions within the key; copy the rows at the ends of each slice to its neighbours as halo rows;
compute the features with a window per (slice, key); drop the halo rows. Every shuffle is
balanced by the range partitioning, and the only driver-side data is one row count per slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bedcast.sources.files import save_table


def _halo_sources(counts: dict[int, int], back: int) -> list[tuple[int, int]]:
    """(source slice, destination slice) pairs: each slice receives the preceding slices that hold
    its last ``back`` preceding rows."""
    pairs = []
    slices = sorted(counts)
    for i, dst in enumerate(slices):
        need = back
        j = i - 1
        while need > 0 and j >= 0:
            src = slices[j]
            pairs.append((src, dst))
            need -= counts[src]
            j -= 1
    return pairs


def _sliced(df: DataFrame, key: list[str], order: list[str], slices: int | None) -> DataFrame:
    """The rows with their slice, a number that increases in global order, and their position within the key; saved."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    tagged = df.repartitionByRange(n, *key, *order).sortWithinPartitions(*key, *order).withColumns(
        {"__slice": F.spark_partition_id(), "__seq": F.monotonically_increasing_id()})
    tagged = save_table(spark, tagged, "slices")
    counts = tagged.groupBy("__slice", *key).agg(F.count(F.lit(1)).alias("__n"), F.min("__seq").alias("__first"))
    before = F.sum("__n").over(Window.partitionBy(*key).orderBy("__slice")) - F.col("__n")
    starts = counts.select(F.col("__slice").alias("__of"), *[F.col(k).alias(f"__{i}") for i, k in enumerate(key)],
                           (before - F.col("__first")).alias("__offset"))
    same_key = [F.col(k).eqNullSafe(F.col(f"__{i}")) for i, k in enumerate(key)]
    return tagged.join(starts, reduce(Column.__and__, same_key, F.col("__slice") == F.col("__of"))).select(
        *tagged.columns, (F.col("__seq") + F.col("__offset")).cast("bigint").alias("position"))


def _with_halo(rows: DataFrame, back: int, ahead: int) -> DataFrame:
    """Adds to each slice copies of the ``back`` rows before it and the ``ahead`` rows after it, marked ``__halo``."""
    ends = {r["__slice"]: r for r in rows.groupBy("__slice").agg(
        F.count(F.lit(1)).alias("n"), F.min("__seq").alias("first"), F.max("__seq").alias("last")).collect()}
    moves = [(src, dst, ends[src]["last"] - back + 1, ends[src]["last"])
             for src, dst in _halo_sources({k: r["n"] for k, r in ends.items()}, back)]
    moves += [(-src, -dst, ends[-src]["first"], ends[-src]["first"] + ahead - 1)
              for src, dst in _halo_sources({-k: r["n"] for k, r in ends.items()}, ahead)]
    mapping = rows.sparkSession.createDataFrame(moves, "__src int, __dst int, __from bigint, __to bigint")
    halo = rows.join(F.broadcast(mapping), (F.col("__slice") == F.col("__src")) & F.col("__seq").between(F.col("__from"), F.col("__to")))
    halo = halo.withColumn("__slice", F.col("__dst")).select(*rows.columns, F.lit(True).alias("__halo"))
    return rows.withColumn("__halo", F.lit(False)).unionByName(halo)


def _framed(rows: DataFrame, w: WindowSpec, columns: list[str], values: list[str], back: int) -> DataFrame:
    """Adds ``prev`` from one lag per step back (constant work per row), trimmed to the rows that exist."""
    steps = F.array(*[F.struct(*[F.lag(c, k).over(w).alias(c) for c in values]) for k in range(back, 0, -1)])
    have = F.least("position", F.lit(back)).cast("int")
    framed = rows.select(*columns, "position", F.slice(steps, F.lit(back + 1) - have, have).alias("prev"), "__halo")
    return framed.where(~F.col("__halo")).drop("__halo")


def look_back(df: DataFrame, key: list[str], order: list[str], values: list[str], back: int,
              slices: int | None = None) -> DataFrame:
    """Add ``position`` (0-based place within the key, in ``order``) and ``prev`` (array of structs of
    ``values`` for up to ``back`` preceding rows of the same key, oldest first) to every row."""
    rows = _with_halo(_sliced(df, key, order, slices), back, 0)
    return _framed(rows, Window.partitionBy("__slice", *key).orderBy("__seq"), df.columns, values, back)


# A key with more rows than this is cut into range slices; smaller keys use one window
# partition each, which needs a single shuffle.
MAX_ROWS_PER_KEY = 2_000_000


def largest_key_rows(df: DataFrame, key: list[str]) -> int:
    """Row count of the largest key (a partial-then-final aggregate; one number reaches the driver)."""
    row = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()
    return int(row[0] or 0)


def needs_slicing(df: DataFrame, key: list[str], max_rows_per_key: int | None = MAX_ROWS_PER_KEY) -> bool:
    if max_rows_per_key is None:
        return False
    return largest_key_rows(df, key) > max_rows_per_key


def neighbourhood(df: DataFrame, key: list[str], order: list[str], back: int, ahead: int = 0,
                  max_rows_per_key: int | None = MAX_ROWS_PER_KEY) -> tuple[DataFrame, WindowSpec, bool]:
    """The rows with ``position``, and a window in which each has its ``back`` rows before and ``ahead`` rows after it.

    Also returns whether the rows were sliced. Rows marked ``__halo`` are copies that only serve their neighbours:
    drop them after the window columns are computed.
    """
    if needs_slicing(df, key, max_rows_per_key):
        return (_with_halo(_sliced(df, key, order, None), back, ahead),
                Window.partitionBy("__slice", *key).orderBy("__seq"), True)
    w = Window.partitionBy(*key).orderBy(*order)
    position = (F.row_number().over(w) - 1).cast("bigint")
    return df.select("*", position.alias("position"), F.lit(False).alias("__halo")), w, False


def look_back_auto(df: DataFrame, key: list[str], order: list[str], values: list[str], back: int,
                   max_rows_per_key: int | None = MAX_ROWS_PER_KEY) -> tuple[DataFrame, bool]:
    """``look_back`` when some key is larger than ``max_rows_per_key``, else the same columns from one
    window partition per key. Returns the frame and whether it was sliced."""
    rows, w, sliced = neighbourhood(df, key, order, back, 0, max_rows_per_key)
    return _framed(rows, w, df.columns, values, back), sliced


def whole_window(value: str, length: int, w: WindowSpec) -> Column:
    """The ``length`` values before a row, oldest first; for rows whose ``position`` is at least ``length``."""
    return F.array(*[F.lag(value, k).over(w) for k in range(length, 0, -1)])


#: Rows that one task sorts, at about most, unless a single key has more.
ROWS_PER_TASK = 1_000_000


def dealt_by_key(df: DataFrame, key: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The rows dealt by key over so many partitions that the memory to sort one does not grow with the table.

    The explicit count also keeps adaptive execution from merging partitions that are small only while compressed.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(max(parts, -(-df.count() // rows_per_task)), *key)
