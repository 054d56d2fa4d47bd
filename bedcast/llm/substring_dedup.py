"""Removal of word passages that repeat anywhere in a corpus (super-k-mer partitioning).

Windows of consecutive words that share a minimiser travel as one packed string to the bucket of
that minimiser, where sorting brings equal windows together and counts them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcast.llm.documents import ROW_KEY, read_corpus, with_row_key
from bedcast.llm.repeated_windows import BUCKET_PLACES, Window, covered_tokens, with_runs
from bedcast.llm.text_arrays import SPACES, blocks, expand, slice_hashes, text_bytes, word_bounds, word_hashes

WINDOW_WORDS = 35
GRAM_WORDS = 3


def word_window(length: int, gram: int) -> Window:
    """Windows of ``length`` words, compared by sorting two independent 64-bit hashes of their words."""

    def tokens(data, offsets):
        starts, ends, firsts = word_bounds(data, offsets, ~SPACES)
        return word_hashes(data, starts, ends), starts, ends, firsts

    def repeated(data, offsets, weights):
        hashes, _, _, firsts = tokens(data, offsets)
        windows = np.diff(firsts) - length + 1
        at = expand(firsts[:-1], windows)
        a, b = (slice_hashes(hashes, at, at + length, base) for base in (0, 1))
        order = np.lexsort((b, a))
        new = np.ones(len(order), bool)
        new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
        group = np.cumsum(new) - 1
        places = np.bincount(group, np.repeat(weights, windows)[order])
        flags = np.zeros(len(order), bool)
        flags[order] = places[group] > 1
        return flags

    return Window(length, min(gram, length), tokens, repeated)


def remove_repeated_words(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    bucket_places: int = BUCKET_PLACES,
) -> DataFrame:
    """Adds ``n_words``, ``n_removed`` and ``kept_text`` (words left, joined by one space) to every row.

    A word goes if a window of ``window_words`` consecutive words that covers it starts at another place
    too, in the same text or any other. Words are runs of anything but white space, compared as they
    are. All windows are judged on the input. A null or empty text has no words, a text shorter than the
    window keeps all of them, and equal rows are copies of each other. Input columns stay; those with the
    names of the new columns are replaced.
    """
    added = ["n_words", "n_removed", "kept_text"]
    docs = docs.drop(*(c for c in added if c != text_col))
    window = word_window(window_words, GRAM_WORDS)
    keep = [c for c in docs.columns if c not in added]
    schema = T.StructType([docs.schema[c] for c in keep]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            data, offsets = text_bytes(part.column(text_col))
            starts, ends, firsts = word_bounds(data, offsets, ~SPACES)
            gone = covered_tokens(part.column("__runs"), firsts, window_words)
            total = np.concatenate([[0], np.cumsum(gone)])
            texts = []
            for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
                stay = np.flatnonzero(~gone[a:b]) + a
                texts.append(b" ".join([data[s:e].tobytes() for s, e in zip(starts[stay].tolist(), ends[stay].tolist())]))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(np.diff(firsts)), pa.array(total[firsts[1:]] - total[firsts[:-1]]),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=schema.names)

    keyed = with_row_key(docs, id_col, text_col)
    return with_runs(keyed, text_col, window, bucket_places).drop(*ROW_KEY).mapInArrow(kept, schema)


def repeated_word_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document after the removal of its repeated 35-word passages."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_words(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
