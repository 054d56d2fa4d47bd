"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after the other. The model of a category sees the words of a text and the
probabilities of all earlier categories. In training, those probabilities come from models that have not
seen the row (out of fold), so that they are as uncertain as they will be on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcast.llm.decontamination import item_words
from bedcast.llm.documents import read_corpus
from bedcast.llm.text_arrays import LOWER, blocks, text_bytes, word_hashes

CATEGORIES = ("quality", "toxic")
#: Labelled rows that the models learn from; with more labels, those with the lowest hashes of their ids.
TRAINING_ROWS = 20_000
FEATURES = 1 << 17
#: Text whose features a task works out at a time.
TEXT_BYTES = 1 << 18
STEM_BYTES = 5
FOLDS = 3
THRESHOLD = 0.5
_EPOCHS, _BATCH = 8, 128


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of every text, and the bounds of each text's features.

    The features are the lower-case words and their first bytes, so that inflected and compound forms count too.
    """
    data, offsets = text_bytes(column)
    hashes, starts, ends, firsts = item_words(data, offsets)
    stems = word_hashes(LOWER[data], starts, np.minimum(starts + STEM_BYTES, ends), 1)
    row = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)) * FEATURES
    both = np.unique(np.concatenate([row + (h % np.uint64(FEATURES)).astype(np.int64) for h in (hashes, stems)]))
    return both % FEATURES, np.searchsorted(both, np.arange(len(firsts)) * FEATURES)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass(frozen=True)
class LinearModel:
    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, features: np.ndarray, bounds: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """``earlier`` has one column for each earlier category."""
        margin = row_sums(self.words[features], bounds) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_linear(features: np.ndarray, bounds: np.ndarray, earlier: np.ndarray, label: np.ndarray, rows: np.ndarray) -> LinearModel:
    """Logistic regression on the given rows (adaptive gradient steps); constant when all labels are equal."""
    weights, size = np.zeros(FEATURES + earlier.shape[1]), np.diff(bounds)
    rows = rows[~np.isnan(label[rows])]
    mean = label[rows].mean() if len(rows) else 0.0
    if mean in (0.0, 1.0):
        return LinearModel(weights[:FEATURES], weights[FEATURES:], 30.0 if mean else -30.0)
    bias, seen, bias_seen = float(np.log(mean / (1 - mean))), np.full(len(weights), 1e-8), 1e-8
    draw, steps = np.random.default_rng(7), max(-(-len(rows) // _BATCH), min(40, len(rows)))
    total, bias_total = np.zeros(len(weights)), 0.0
    for _ in range(_EPOCHS):
        shuffled = draw.permutation(rows)
        for batch in np.array_split(shuffled, steps):
            ends = np.concatenate([[0], np.cumsum(size[batch])])
            used = features[np.repeat(bounds[:-1][batch] - ends[:-1], size[batch]) + np.arange(ends[-1])]
            model = LinearModel(weights[:FEATURES], weights[FEATURES:], bias)
            error = (model.probability(used, ends, earlier[batch]) - label[batch]) / len(batch)
            step = np.concatenate([np.bincount(used, np.repeat(error, size[batch]), FEATURES), error @ earlier[batch]])
            step += 1e-3 * weights
            seen += step * step
            weights -= 0.5 * step / np.sqrt(seen)
            bias_seen += error.sum() ** 2
            bias -= 0.1 * error.sum() / np.sqrt(bias_seen)
        total += weights
        bias_total += bias
    return LinearModel(total[:FEATURES] / _EPOCHS, total[FEATURES:] / _EPOCHS, bias_total / _EPOCHS)


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted models of the categories, in the order of the chain."""

    models: dict[str, LinearModel]

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Adds ``p_<category>`` for every category; columns of these names are replaced.

        Null and empty texts are scored as texts without words.
        """
        names = [f"p_{c}" for c in self.models]
        docs = docs.drop(*names)
        keep = docs.columns
        schema = T.StructType([*docs.schema, *(T.StructField(n, T.DoubleType()) for n in names)])
        models = docs.sparkSession.sparkContext.broadcast(list(self.models.values()))  # 1 MB each

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in blocks(batches, text_col, TEXT_BYTES):
                features, bounds = word_features(part.column(text_col))
                found = np.zeros((part.num_rows, 0))
                for model in models.value:
                    found = np.column_stack([found, model.probability(features, bounds, found)])
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *(pa.array(p) for p in found.T.copy())], names=schema.names)

        return docs.mapInArrow(scored, schema)


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: tuple[str, ...] = CATEGORIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> ToxicityChain:
    """Fits the chain on up to ``training_rows`` labelled rows; ``labels`` has one 0/1 column per category.

    Labels that are null or belong to no text are left out. A category of which all labels are equal gets that
    label for every text, and one without labels gets probability 0. The rows meet in one task, whose size
    ``training_rows`` bounds; only the weights come back.
    """
    values = [F.col(c).cast("double").alias(f"__label{k}") for k, c in enumerate(categories)]
    chosen = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("__id"), *values).orderBy(F.xxhash64("__id"), "__id").limit(training_rows)
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")).join(F.broadcast(chosen), "__id")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "__text", TEXT_BYTES):
            features, bounds = word_features(part.column("__text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(features.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("__id"), lists, *(part.column(f"__label{k}") for k in range(len(categories)))], names=kinds.names)

    kinds = T.StructType([T.StructField("__id", rows.schema["__id"].dataType), T.StructField("features", T.ArrayType(T.IntegerType()))])
    for k in range(len(categories)):
        kinds = kinds.add(f"__label{k}", "double")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table.column("features").combine_chunks()
        features, bounds = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        fold, everything = np.arange(table.num_rows) % FOLDS, np.arange(table.num_rows)
        earlier = np.zeros((table.num_rows, 0))
        for k in range(len(categories)):
            label = np.minimum(table.column(f"__label{k}").to_numpy(), 1)
            final = fit_linear(features, bounds, earlier, label, everything)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k]), pa.array([final.words]), pa.array([final.earlier], pa.list_(pa.float64())), pa.array([final.bias])],
                names=["k", "words", "earlier", "bias"])
            if k + 1 < len(categories):
                unseen = np.zeros(table.num_rows)
                for f in range(FOLDS):
                    model = fit_linear(features, bounds, earlier, label, everything[fold != f])
                    unseen[fold == f] = model.probability(features, bounds, earlier)[fold == f]
                earlier = np.column_stack([earlier, unseen])

    together = rows.mapInArrow(hashed, kinds).repartition(1).sortWithinPartitions(F.xxhash64("__id"), "__id")
    found = {r["k"]: r for r in together.mapInArrow(fitted, "k long, words array<double>, earlier array<double>, bias double").collect()}
    nothing = [LinearModel(np.zeros(FEATURES), np.zeros(k), -30.0) for k in range(len(categories))]
    return ToxicityChain({
        c: LinearModel(np.array(found[k]["words"]), np.array(found[k]["earlier"]), found[k]["bias"]) if k in found else nothing[k]
        for k, c in enumerate(categories)})


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probabilities of the chain and whether the document counts as toxic."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    scored = fit_toxicity_chain(docs, read_corpus(spark, tables_dir, "labels")).score(docs)
    return scored.select("doc_id", "p_quality", "p_toxic", (F.col("p_toxic") >= THRESHOLD).alias("is_toxic"))
