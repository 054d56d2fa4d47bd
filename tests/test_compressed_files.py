"""CSV files are written compressed and read back unchanged."""

from __future__ import annotations

from bedcast.schemas import OCCUPANCY_EXTRACTS
from bedcast.sources.extract_files import read_extract_files, write_extract_files
from bedcast.sources.files import read_csv, write_csv


def test_extract_files(spark, tmp_path):
    rows = [(i, "2019-01-01", 'A "quoted", name', "two\nlines", "", "Toronto", "ON", None, " padded ", "P", "Men", 1, 2, "year 1.csv") for i in range(5)]
    folders = write_extract_files(spark.createDataFrame(rows, OCCUPANCY_EXTRACTS), str(tmp_path / "out"))
    assert [p.name[-7:] for p in tmp_path.rglob("part-*")] and all(p.name.endswith(".csv.gz") for p in tmp_path.rglob("part-*"))
    assert sorted(tuple(r) for r in read_extract_files(spark, folders, strict=True).collect()) == rows


def test_export(spark, tmp_path):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "n int, t string")
    path = write_csv(table, str(tmp_path / "export"))
    assert all(p.name.endswith(".csv.gz") for p in (tmp_path / "export").glob("part-*"))
    assert sorted(map(tuple, read_csv(spark, path, table.schema).collect())) == [(1, "a"), (2, "b")]
