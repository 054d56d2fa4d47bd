"""Streams equal their batch counterparts, including after a stop and restart."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from bedcast.operators import incremental
from bedcast.operators.extracts import kept_lines
from bedcast.operators.incremental import merge_lines, read_master
from bedcast.operators.series import master_table
from bedcast.sources.tables import read_table

NOW = {"availableNow": True}


def _stage(df, landing, chunks, tag):
    """Deliver the rows of the given chunks as one new file each."""
    os.makedirs(landing, exist_ok=True)
    scratch = tempfile.mkdtemp(prefix="stage-test-")
    for c in chunks:
        out = os.path.join(scratch, f"c{c}")
        df.where(F.col("__chunk") == c).drop("__chunk").coalesce(1).write.parquet(out)
        shutil.copyfile(glob.glob(os.path.join(out, "part-*.parquet"))[0], os.path.join(landing, f"{tag}-{c}.parquet"))


def _same(a, b):
    """Equal as multisets of rows (columns by name)."""
    cols = sorted(a.columns)
    if cols != sorted(b.columns):
        return False
    return Counter(tuple(r) for r in a.select(*cols).collect()) == Counter(tuple(r) for r in b.select(*cols).collect())


def test_incremental_merge_equals_rebuild_and_is_idempotent(spark, small_dir):
    raw = read_table(spark, small_dir, "occupancy_extracts")
    root = os.path.join(tempfile.mkdtemp(prefix="merge-test-"), "master")
    late = F.col("source_file").contains("2019")
    merge_lines(spark, root, kept_lines(raw.where(~late)), files=raw.where(~late).select("source_file"))
    once = merge_lines(spark, root, kept_lines(raw.where(late)), files=raw.where(late).select("source_file"))
    full = master_table(kept_lines(raw))
    assert _same(once, full.select(*once.columns))
    merge_lines(spark, root, kept_lines(raw.where(late)), files=raw.where(late).select("source_file"))
    assert _same(read_master(spark, root), once)


def test_merge_with_sliced_series_equals_rebuild(spark, small_dir, monkeypatch):
    """A merge that finds a series too large for one task slices it, with the same result."""
    monkeypatch.setattr(incremental, "MAX_ROWS_PER_KEY", 50)
    raw = read_table(spark, small_dir, "occupancy_extracts")
    root = os.path.join(tempfile.mkdtemp(prefix="merge-sliced-"), "master")
    late = F.col("source_file").contains("2018")
    for part in (raw.where(~late), raw.where(late)):
        merged = merge_lines(spark, root, kept_lines(part), files=part.select("source_file"))
    assert _same(merged, master_table(kept_lines(raw)).select(*merged.columns))


def test_redelivered_file_with_no_good_lines_empties_its_series(spark, small_dir):
    """Replacing a file by a delivery whose lines all fail removes its old lines (made-up dates)."""
    raw = read_table(spark, small_dir, "occupancy_extracts")
    root = os.path.join(tempfile.mkdtemp(prefix="merge-empty-"), "master")
    merge_lines(spark, root, kept_lines(raw), files=raw.select("source_file"))
    one = raw.select("source_file").distinct().orderBy("source_file").first()[0]
    broken = raw.where(F.col("source_file") == one).withColumn("occupancy_date", F.lit("not a date"))
    merged = merge_lines(spark, root, kept_lines(broken), files=broken.select("source_file"))
    expected = master_table(kept_lines(raw.where(F.col("source_file") != one)))
    assert _same(merged, expected.select(*merged.columns))
