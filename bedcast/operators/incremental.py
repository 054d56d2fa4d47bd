"""Incremental upkeep of the stored master table.

The stored master is split into series buckets (a hash of shelter and program). Each merge
writes new versions of only the buckets it touches, into a new version folder, and then
appends one row per written bucket to a small ``versions`` table; readers take, per bucket,
the highest committed version. A merge stopped midway therefore leaves the previous versions
in force and an orphan folder that the next run overwrites.

A merge takes new extract lines keyed by (source_file, row_id): every stored line of a file
present in the increment is replaced. Only series that the increment touches (through its
new lines or the lines it replaces) are recomputed; the other rows of a touched bucket are
copied as they are, and untouched buckets are not read at all. Merging the same increment
twice gives the same table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from bedcast.operators.dimensions import bounded_broadcast
from bedcast.operators.ordered import MAX_ROWS_PER_KEY
from bedcast.operators.series import SERIES_KEY, master_table
from bedcast.schemas import MASTER_COLUMNS

# Number of series buckets of the stored master table.
BUCKETS = 64
VERSIONS_SCHEMA = StructType([StructField("version", LongType()), StructField("bucket", IntegerType()),
                              StructField("path", StringType())])
LINE_COLUMNS = [c for c in MASTER_COLUMNS if c not in ("year", "occupancy_ratio", "occupancy_lag_1",
                                                          "occupancy_lag_7", "occupancy_rolling_7")]


def bucket_of(buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in SERIES_KEY]), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(VERSIONS_SCHEMA).parquet(os.path.join(root, "versions"))
    except AnalysisException:
        return spark.createDataFrame([], VERSIONS_SCHEMA)


def current_buckets(spark: SparkSession, root: str) -> tuple[int, dict[int, str]]:
    """The highest committed version number and, per bucket, the folder of its latest version."""
    rows = _versions(spark, root).collect()
    latest: dict[int, tuple[int, str]] = {}
    for r in rows:
        if r["bucket"] not in latest or r["version"] > latest[r["bucket"]][0]:
            latest[r["bucket"]] = (r["version"], r["path"])
    top = max((r["version"] for r in rows), default=0)
    return top, {b: p for b, (_, p) in latest.items()}


def _read_buckets(spark: SparkSession, paths: dict[int, str]) -> DataFrame | None:
    """The rows of the given bucket folders (grouped by version folder, one scan per version)."""
    by_version: dict[str, list[str]] = {}
    for b, p in paths.items():
        if p is not None:  # None: the bucket's latest version is empty
            by_version.setdefault(p, []).append(os.path.join(p, f"bucket={b}"))
    frames = [spark.read.option("basePath", base).parquet(*parts).select(*MASTER_COLUMNS, "bucket")
              for base, parts in sorted(by_version.items())]
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_master(spark: SparkSession, root: str) -> DataFrame | None:
    """The current master table, or None before the first commit."""
    _, paths = current_buckets(spark, root)
    rows = _read_buckets(spark, paths)
    return rows.select(*MASTER_COLUMNS) if rows is not None else None


def merge_lines(spark: SparkSession, root: str, increment: DataFrame, files: DataFrame | None = None,
                buckets: int = BUCKETS, read_back: bool = True) -> DataFrame | None:
    """Merge parsed extract lines (``date`` already parsed, bad dates removed) into the stored master.

    ``files`` lists the source_file names being (re)delivered; by default those of ``increment``.
    Returns the new master table as read back from storage (None with ``read_back=False``).
    """
    inc = increment.select(*LINE_COLUMNS)
    files = (files if files is not None else inc.select("source_file")).distinct()
    version, paths = current_buckets(spark, root)
    if not paths:
        written = master_table(inc).withColumn("bucket", bucket_of(buckets))
        touched_buckets = touched = None
    else:
        small_files = bounded_broadcast(files)
        current = _read_buckets(spark, paths)
        # The series that the increment touches, with as many lines as they may have. Every later step needs them.
        stored = current.join(small_files.withColumn("touched", F.lit(True)), "source_file", "left").select(*SERIES_KEY, "touched")
        touched = (inc.select(*SERIES_KEY, F.lit(True).alias("touched")).unionByName(stored).groupBy(*SERIES_KEY)
                   .agg(F.max("touched").alias("touched"), F.count("*").alias("lines")).where("touched").persist())
        touched_buckets = sorted(r[0] for r in touched.select(bucket_of(buckets).alias("b")).distinct().collect())
        in_scope = _read_buckets(spark, {b: p for b, p in paths.items() if b in touched_buckets})
        kept = (in_scope.join(small_files, "source_file", "left_anti") if in_scope is not None
                else spark.createDataFrame([], current.schema))
        touched_keys = bounded_broadcast(touched)
        untouched = kept.join(touched_keys, SERIES_KEY, "left_anti")
        redo_lines = kept.join(touched_keys, SERIES_KEY, "left_semi").select(*LINE_COLUMNS).unionByName(inc)
        sliced = not touched.where(F.col("lines") > MAX_ROWS_PER_KEY).isEmpty()
        redone = master_table(redo_lines, 0 if sliced else None).withColumn("bucket", bucket_of(buckets))
        written = untouched.select(*MASTER_COLUMNS, "bucket").unionByName(redone.select(*MASTER_COLUMNS, "bucket"))
    target = os.path.join(root, f"v{version + 1}")
    written.select(*MASTER_COLUMNS, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)
    if touched is not None:
        touched.unpersist()
    try:
        present = {r[0] for r in spark.read.parquet(target).select("bucket").distinct().collect()}
    except AnalysisException:
        present = set()
    if touched_buckets is None:
        touched_buckets = sorted(present)
    # A touched bucket left without rows is committed as empty, so its older version stops counting.
    commits = [(version + 1, b, target if b in present else None) for b in touched_buckets]
    spark.createDataFrame(commits, VERSIONS_SCHEMA).write.mode("append").parquet(os.path.join(root, "versions"))
    return read_master(spark, root) if read_back else None
