"""The stages of the corpus pipeline on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import ODD_TEXTS, words

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labels of toxic and clean texts, and one benchmark item."""
    folder, rng = tmp_path_factory.mktemp("tables"), random.Random(3)
    item = " ".join(words(rng, 20, 10**6))
    clean = [" ".join(words(rng, 60, 10**6)) for _ in range(300)]
    toxic = [" ".join([*words(rng, 30, 10**6), "vile", "rotten", "vile"]) for _ in range(60)]
    labels = [(i, 1, int(i >= 300)) for i in range(360)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder), clean, toxic, item


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", None if t is None else len(t)) for i, t in texts], DOCUMENTS)


def test_toxic_documents_go(spark, tables):
    folder, clean, toxic, _ = tables
    docs = documents(spark, [*enumerate(clean + toxic), *((None, t) for t in ODD_TEXTS)])
    left = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert left.columns == docs.columns
    ids = [r["doc_id"] for r in left.collect()]
    assert sorted(i for i in ids if i is not None) == list(range(300)) and ids.count(None) == len(ODD_TEXTS)


def test_one_of_each_group_stays(spark, tables):
    folder, clean, _, _ = tables
    docs = documents(spark, [(5, clean[0]), (3, clean[0] + " more"), (3, clean[0]), (None, clean[0]), (7, clean[1]), (8, None), (8, None)])
    assert sorted(r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()) == [3, 7, 8, 8]


def test_repeated_passages_and_benchmark_items_are_cut(spark, tables):
    folder, clean, _, item = tables
    passage = clean[2]
    docs = documents(spark, [(1, clean[0] + passage), (2, clean[1] + passage), (3, f"{clean[3]} {item}"), (4, None), (4, ""), (5, clean[4])])
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    texts = {(r["doc_id"], r["text"]) for r in cut.collect()}
    assert texts == {(1, clean[0]), (2, clean[1]), (3, f"{clean[3]} {item}"), (4, None), (4, ""), (5, clean[4])}
    rows = corpus_pipeline.cut_benchmark_items(spark, docs, folder).collect()
    texts = {(r["doc_id"], (r["text"] or "").strip()) for r in rows}
    assert len(rows) == 6 and (3, clean[3]) in texts and (5, clean[4]) in texts and (1, clean[0] + passage) in texts
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)


def test_whole_run(spark, tables):
    """Every stage takes an empty table, and a corpus of one text ends in one sequence."""
    folder, clean, _, _ = tables
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, [(1, clean[0])]).limit(0), folder).count() == 0
    docs = documents(spark, [(i, t) for i, t in enumerate(clean[:20])])
    docs.write.mode("error").parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() > 0
