"""Saved tables take little room and come back unchanged."""

from __future__ import annotations

from bedcast.llm.documents import saved


def test_saved_tables_are_compressed(spark):
    rows = [(None, None), (1, ""), (2, "a text\n" * 50), (2, "ß")]
    back = saved(spark.createDataFrame(rows, "doc_id long, text string"), "compressed")
    assert back.inputFiles() and all(f.endswith(".zstd.parquet") for f in back.inputFiles())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
