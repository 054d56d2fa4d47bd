"""Cleans a text corpus and packs it into training sequences, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcast.llm.bin_packing import pack_documents
from bedcast.llm.decontamination import cut_spans, find_items, judge
from bedcast.llm.documents import read_corpus, saved
from bedcast.llm.jaccard_join import similar_groups
from bedcast.llm.suffix_dedup import remove_repeated_bytes
from bedcast.llm.toxicity import THRESHOLD, fit_toxicity_chain


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the toxicity chain rejects."""
    chain = fit_toxicity_chain(docs, read_corpus(spark, tables_dir, "labels"))
    return chain.score(docs).where(F.col("p_toxic") < THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return similar_groups(docs).where("first_of_group").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes passages that stand in several places out of the texts."""
    return with_text(docs, remove_repeated_bytes(docs, whole_characters=True), F.col("kept_bytes").cast("string"))


def cut_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes benchmark passages out of the contaminated documents."""
    found = judge(find_items(docs, read_corpus(spark, tables_dir, "benchmark")))
    return with_text(docs, cut_spans(found), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the texts that are left into training sequences."""
    return pack_documents(docs)


def with_text(docs: DataFrame, changed: DataFrame, text) -> DataFrame:
    """The columns of ``docs`` with a new text and its length."""
    new = {"text": F.when(F.col("text").isNotNull(), text), "n_chars": F.length(F.when(F.col("text").isNotNull(), text)).cast("long")}
    return changed.select(*(new[c].alias(c) if c in new else c for c in docs.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", cut_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies the stages to ``documents``; each result is written to the shared folder and read by the next stage."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
