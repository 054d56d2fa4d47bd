"""Quality of texts from a linear-chain conditional random field over their lines.

Every line is good or bad. What a line looks like, together with the lines before and after it, speaks for one
or the other, and neighbouring lines tend to agree. The forward-backward algorithm turns this into the
probability that each line is good, and the quality of a text is the mean over its lines, weighted by length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcast.llm.documents import read_corpus
from bedcast.llm.text_arrays import LOWER, SPACES, blocks, text_bytes, word_bounds, word_hashes

#: Labelled rows that the model learns from; with more labels, those with the lowest hashes of their ids.
TRAINING_ROWS = 3_000
#: Longer texts are scored like all others, but not learned from.
TRAINING_BYTES = 1 << 15
_STEPS, _RATE, _DECAY = 100, 0.1, 1e-4

_MARKS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
#: Class of each byte: marks first, then capitals, small letters, digits, bytes outside ASCII, and all else.
_CLASSES = np.full(256, len(_MARKS) + 4)
_CLASSES[_MARKS] = np.arange(len(_MARKS))
for _k, _bytes in enumerate([range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), range(0x80, 0x100)]):
    _CLASSES[list(_bytes)] = len(_MARKS) + _k
_LINE_END = np.arange(256) != 0x0A


def repeats(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether the same pair of values stands further to the left."""
    order = np.lexsort((second, first))
    out = np.zeros(len(order), bool)
    out[order[1:]] = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
    return out


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length in words of every line that has words, and the number of lines before each text."""
    starts, ends, firsts = word_bounds(data, offsets, ~SPACES)
    line_starts, line_ends, _ = word_bounds(data, offsets, _LINE_END)
    line = np.searchsorted(line_starts, starts, side="right") - 1
    used, line = np.unique(line, return_inverse=True)
    line_starts, line_ends = line_starts[used], line_ends[used]
    bounds = np.searchsorted(line_starts, offsets)
    n = len(used)
    if not n:
        return np.zeros((0, 3 * (len(_MARKS) + 11) + 1)), np.zeros(0, np.int64), bounds
    words = np.bincount(line, minlength=n)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    hashes = word_hashes(LOWER[data], starts, ends)
    kinds = np.zeros((n, len(_MARKS) + 5))
    for k in range(0, n, 4096):  # a bounded stretch of bytes at a time
        to = min(k + 4096, n)
        near = data[line_starts[k]:line_ends[to - 1]]
        row = np.repeat(np.arange(to - k), np.diff(np.append(line_starts[k:to], line_ends[to - 1])))
        kinds[k:to] = np.bincount(row * kinds.shape[1] + _CLASSES[near], minlength=(to - k) * kinds.shape[1]).reshape(to - k, -1)
    size = kinds[:, :-1].sum(axis=1)
    shares = np.sqrt(kinds[:, :-1] / np.maximum(size, 1)[:, None])
    content = np.add.reduceat(hashes * (np.arange(len(hashes), dtype=np.uint64) - np.searchsorted(line, line).astype(np.uint64) + np.uint64(1)), np.searchsorted(line, np.arange(n)))
    own = np.column_stack([
        shares,
        np.log1p(words) / 4,
        size / words / 10,
        np.bincount(line, repeats(line, hashes), n) / words,
        np.bincount(line, repeats(text[line], hashes), n) / words,
        repeats(text, content),
        np.bincount(line, ends - starts <= 2, n) / words,
        words <= 2,
    ])
    near = np.zeros((n, 2, own.shape[1]))
    inside = text[1:] == text[:-1]
    near[1:, 0][inside] = own[:-1][inside]
    near[:-1, 1][inside] = own[1:][inside]
    return np.column_stack([own, near.reshape(n, -1), np.ones(n)]), words, bounds


def chain_messages(weights: np.ndarray, agree: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Weights of both states of every line from the line itself and all lines before it in its text.

    Each line is a two by two table of weights, from the state before it to its own. The tables are multiplied by
    doubling, for all texts at once; the first line of a text forgets what stands before it.
    """
    tables = np.repeat(agree[None], len(weights), axis=0)
    tables[bounds[:-1][np.diff(bounds) > 0]] = 1
    tables = scaled(tables * weights[:, None, :])
    reach, longest = 1, int(np.diff(bounds).max(initial=0))
    while reach < longest:
        left, right = tables[:-reach], tables[reach:]
        tables = np.concatenate([tables[:reach], scaled(left[:, :, :1] * right[:, :1, :] + left[:, :, 1:] * right[:, 1:, :])])
        reach *= 2
    return tables[:, 0]


def scaled(tables: np.ndarray) -> np.ndarray:
    """Tables with 1 as their largest weight; none falls to zero, so that no sum of products does."""
    largest = np.maximum(np.maximum(tables[:, 0, 0], tables[:, 0, 1]), np.maximum(tables[:, 1, 0], tables[:, 1, 1]))
    return np.maximum(tables / largest[:, None, None], 1e-150)


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features, log weights of neighbouring states, and the share of good texts."""

    weights: np.ndarray
    agree: np.ndarray
    prior: float

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and for each line after another the probabilities of both states of both."""
        weights = np.exp(np.column_stack([np.zeros(len(features)), np.clip(features @ self.weights, -30, 30)]))
        agree = np.exp(self.agree)
        before = chain_messages(weights, agree, bounds)
        after = chain_messages(weights[::-1], agree.T, len(weights) - bounds[::-1])[::-1]
        whole = before * after / weights
        pairs = before[:-1, :, None] * agree * after[1:, None, :]
        return whole[:, 1] / whole.sum(axis=1), pairs / pairs.sum(axis=(1, 2), keepdims=True)

    def quality(self, column: pa.Array) -> np.ndarray:
        features, words, bounds = line_features(*text_bytes(column))
        good = self.marginals(features, bounds)[0] if len(features) else np.zeros(0)
        total, size = (np.concatenate([[0.0], np.cumsum(x)]) for x in (good * words, words))
        size = np.diff(size[bounds])
        return np.where(size > 0, np.clip(np.diff(total[bounds]) / np.maximum(size, 1), 0, 1), self.prior)

    def score(self, docs: DataFrame, text_col: str = "text", score_col: str = "score") -> DataFrame:
        """Adds the quality of each text, from 0 to 1; a column of this name is replaced.

        Null and empty texts, and those of white space alone, get the share of good texts among the labels.
        """
        docs = docs.drop(score_col)
        keep = docs.columns
        schema = T.StructType([*docs.schema, T.StructField(score_col, T.DoubleType())])

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in blocks(batches, text_col):
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(self.quality(part.column(text_col)))], names=schema.names)

        return docs.mapInArrow(scored, schema)


def fit_lines(column: pa.Array, label: np.ndarray) -> LineModel:
    """Most likely weights when all lines of a text carry its label; every text counts the same."""
    features, words, bounds = line_features(*text_bytes(column))
    lines = np.diff(bounds)
    prior = float(label.mean()) if len(label) else 0.5
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)), prior)
    if not len(features) or prior in (0.0, 1.0):
        model.weights[-1] = 30 * np.sign(prior - 0.5)
        return model
    state = np.repeat(label, lines)
    weight = np.repeat(1 / np.maximum(lines, 1), lines) / len(label)
    inside = np.ones(len(features), bool)
    inside[bounds[:-1][lines > 0]] = False
    together = np.zeros((len(features) - 1, 2, 2))
    together[np.arange(len(together)), state[:-1], state[1:]] = 1
    at = np.concatenate([model.weights, model.agree.ravel()])
    slope, square = np.zeros(len(at)), np.zeros(len(at))
    for step in range(1, _STEPS + 1):
        good, pairs = LineModel(at[:-4], at[-4:].reshape(2, 2), prior).marginals(features, bounds)
        change = (pairs - together) * (weight[1:] * inside[1:])[:, None, None]
        gradient = np.concatenate([((good - state) * weight) @ features, change.sum(axis=0).ravel()]) + _DECAY * at
        slope = 0.9 * slope + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        at = at - _RATE * slope / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(at[:-4], at[-4:].reshape(2, 2), prior)


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = TRAINING_ROWS,
    training_bytes: int = TRAINING_BYTES,
) -> LineModel:
    """Fits the field on up to ``training_rows`` labelled texts of at most ``training_bytes`` each.

    ``labels`` has one 0/1 label for each id; null labels and labels without a text are left out. If all labels are
    equal, every text gets that label; without any, every text gets 0.5. The rows meet in one task, whose size the
    two limits bound; only the weights come back.
    """
    value = F.least(F.greatest(F.col(label_col).cast("long"), F.lit(0)), F.lit(1)).alias("__label")
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(F.col(id_col).alias("__id"), value)
    chosen = chosen.orderBy(F.xxhash64("__id"), "__id", "__label").limit(training_rows)
    rows = docs.where(F.octet_length(text_col) <= training_bytes).select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).combine_chunks()
            model = fit_lines(table.column("__text"), table.column("__label").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([model.weights]), pa.array([model.agree.ravel()]), pa.array([model.prior])], names=["weights", "agree", "prior"])

    together = rows.join(F.broadcast(chosen), "__id").repartition(1).sortWithinPartitions(F.xxhash64("__id"), "__id", "__text")
    found = together.mapInArrow(fitted, "weights array<double>, agree array<double>, prior double").collect()
    if not found:
        return LineModel(np.zeros(line_features(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].shape[1]), np.zeros((2, 2)), 0.5)
    return LineModel(np.array(found[0]["weights"]), np.array(found[0]["agree"]).reshape(2, 2), found[0]["prior"])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; one third of the ids, picked by checksum, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_line_quality(read_corpus(spark, tables_dir).where(~held_out), read_corpus(spark, tables_dir, "labels").where(~held_out))
    scored = model.score(read_corpus(spark, tables_dir).select("doc_id", "text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
