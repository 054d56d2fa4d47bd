"""Removal of byte strings that repeat anywhere in a corpus (depth-limited radix sort of suffixes).

Suffixes are ordered by most-significant-digit passes and only as deep as the threshold length. Suffixes that are still together at that depth are exactly the repeated strings.
A suffix that is alone in its group drops out of the later passes.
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
from bedcast.llm.text_arrays import blocks, expand, mix, runs, text_bytes

WINDOW_BYTES = 200
GRAM_BYTES = 32


def ranks(values: np.ndarray) -> np.ndarray:
    """Rank of each value among the distinct ones."""
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """Flags the suffixes whose first ``depth`` bytes start at places of total weight over one.

    A digit is the rank of the next 8 to 64 bytes. The last digit may overlap the one before it.
    """
    reach = min(8, depth)
    padded = np.concatenate([data, np.zeros(reach, np.uint8)])
    digits = np.zeros(len(data), np.uint64)
    for i in range(reach):
        digits = (digits << np.uint64(8)) | padded[i:i + len(data)]
    digits = ranks(digits)
    while 2 * reach <= min(depth, 64):
        ahead = np.zeros(len(digits), np.uint64)
        ahead[:-reach] = digits[reach:]
        digits, reach = ranks(digits << np.uint64(32) | ahead), 2 * reach
    live, group = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for done in [*range(0, depth - reach, reach), depth - reach]:
        key = group << np.uint64(32) | digits[starts[live] + done]
        order = np.argsort(key)
        live, key = live[order], key[order]
        new = np.ones(len(live), bool)
        new[1:] = key[1:] != key[:-1]
        number = np.cumsum(new) - 1
        together = np.bincount(number, weights[live])[number] > 1 if len(live) else new
        live, group = live[together], number[together].astype(np.uint64)
    flags = np.zeros(len(starts), bool)
    flags[live] = True
    return flags


def byte_window(length: int, gram: int) -> Window:
    """Windows of ``length`` bytes, compared by the radix sort of their suffixes."""
    values = mix(np.arange(1, 257, dtype=np.uint64))

    def tokens(data, offsets):
        at = np.arange(len(data))
        return values[data], at, at + 1, offsets

    def repeated(data, offsets, weights):
        windows = np.diff(offsets) - length + 1
        return repeated_suffixes(data, expand(offsets[:-1], windows), np.repeat(weights, windows), length)

    return Window(length, min(gram, length), tokens, repeated)


def remove_repeated_bytes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_bytes: int = WINDOW_BYTES,
    whole_characters: bool = False,
    bucket_places: int = BUCKET_PLACES,
) -> DataFrame:
    """Adds ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes`` (binary) to every row.

    A UTF-8 byte goes if a string of ``window_bytes`` bytes that covers it starts at another place too, in
    the same text or any other. Overlaps count, and all strings are judged on the input. A null text is
    empty; a text shorter than the window keeps all of its bytes; equal rows are copies of each other.
    ``n_spans`` counts the maximal removed runs. With ``whole_characters``, a character goes as a whole if any of
    its bytes goes, so that what is left is valid text. Input columns stay; those with the names of the new
    columns are replaced.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_bytes"]
    docs = docs.drop(*(c for c in added if c != text_col))
    keep = [c for c in docs.columns if c not in added]
    schema = T.StructType([docs.schema[c] for c in keep])
    for name, kind in zip(added, ["long", "long", "long", "binary"]):
        schema = schema.add(name, kind)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            data, offsets = text_bytes(part.column(text_col))
            gone = covered_tokens(part.column("__runs"), offsets, window_bytes)
            if whole_characters:
                first = (data & 0xC0) != 0x80
                gone = np.bincount(np.cumsum(first), gone)[np.cumsum(first)] > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            removed = total[offsets[1:]] - total[offsets[:-1]]
            first, _ = runs(gone, offsets)
            left = data[~gone]
            ends = offsets - total[offsets]
            texts = [left[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            spans = np.diff(np.searchsorted(first, offsets))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans),
                 pa.array(texts, pa.binary())], names=schema.names)

    keyed = with_row_key(docs, id_col, text_col)
    return with_runs(keyed, text_col, byte_window(window_bytes, GRAM_BYTES), bucket_places).drop(*ROW_KEY).mapInArrow(kept, schema)


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document after the removal of its repeated 200-byte strings."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.col("kept_bytes"), 256).alias("kept_sha256"))
