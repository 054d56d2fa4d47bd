"""Scores texts with a bigram model that is kept as a compact trie.

The first level of the trie holds the contexts, the second the words seen after each context, in sorted order.
Pointers from a context to its words only grow, so Elias-Fano coding stores them in a few bits each. The second
level holds quantised log probabilities, relative to one occurrence in the corpus.

Texts are dealt into blocks. A block looks each of its words and word pairs up once, however often it has them,
so a pair that is everywhere costs one lookup for each block. Words and pairs are dealt over tries by hash: the
followers of a frequent word lie in many tries, and no task holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcast.llm.documents import read_corpus
from bedcast.llm.text_arrays import LOWER, SPACES, blocks, mix, text_bytes, whole_groups, word_bounds, word_hashes

#: Bytes of text in one block; a block asks for up to a few million words and pairs.
TEXT_BLOCK = 16 << 20
#: The weight of a word's own probability after a context seen c times is (1 + c) to the power of minus this.
BACKOFF_POWER = 0.1
_STEPS = 2048  # quantisation steps for one power of ten
_END, _START = np.uint64(1), np.uint64(2)
_HALF = np.uint64(32)


class EliasFano:
    """A sequence of numbers that never fall: low bits side by side, high parts as gaps in a bit string."""

    def __init__(self, values: np.ndarray):
        self.low_bits = max(0, int(np.log2(max(values[-1], 1) / len(values)))) if len(values) else 0
        self.low = (values & ((1 << self.low_bits) - 1)).astype(np.min_scalar_type((1 << self.low_bits) - 1))
        bits = np.zeros(int(values[-1] >> self.low_bits) + len(values) + 1 if len(values) else 1, np.uint8)
        bits[(values >> self.low_bits) + np.arange(len(values))] = 1
        self.high = np.packbits(bits, bitorder="little")
        #: Ones before each byte.
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high))]).astype(np.int64)

    def get(self, at: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, at, side="right") - 1
        bits = np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little")
        inside = np.argmax(np.cumsum(bits, axis=1) == (at - self.before[byte] + 1)[:, None], axis=1)
        return ((byte * 8 + inside - at) << self.low_bits) | self.low[at].astype(np.int64)


class PairTrie:
    """Contexts and the words after them, from distinct pairs in sorted order and their counts.

    A pair is one number, the hash of the context in its upper half and that of the word in its lower half.
    """

    def __init__(self, pairs: np.ndarray, counts: np.ndarray):
        self.contexts, first = np.unique(pairs >> _HALF, return_index=True)
        self.pointers = EliasFano(np.append(first, len(pairs)))
        self.words = pairs.astype(np.uint32)
        self.levels = np.round(np.log10(counts) * _STEPS + 1).astype(np.uint16)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Quantised log probability of each pair, 0 where it was never seen."""
        if not len(self.words):
            return np.zeros(len(pairs), np.uint16)
        context, word = pairs >> _HALF, pairs.astype(np.uint32)
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        low, end = self.pointers.get(at), self.pointers.get(at + 1)
        high = end.copy()
        while (open_ := low < high).any():  # successor search among the words of each context
            middle = (low + high) // 2
            less = open_ & (self.words[np.minimum(middle, len(self.words) - 1)] < word)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        place = np.minimum(low, len(self.words) - 1)
        found = (self.contexts[at] == context) & (low < end) & (self.words[place] == word)
        return np.where(found, self.levels[place], 0).astype(np.uint16)


def occurrences(levels: np.ndarray) -> np.ndarray:
    """What quantised log probabilities stand for, as a number of occurrences."""
    return np.where(levels > 0, 10.0 ** ((levels.astype(np.float64) - 1) / _STEPS), 0.0)


def text_tokens(texts: pa.Table, text_col: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and pair of every token, and the number of tokens of each text; an end token closes every text."""
    words, pairs, sizes = [], [], []
    for part in blocks(texts.to_batches(), text_col):
        data, offsets = text_bytes(part.column(text_col))
        starts, ends, firsts = word_bounds(data, offsets, ~SPACES)
        tokens = np.insert(word_hashes(LOWER[data], starts, ends), firsts[1:], _END)
        context = np.concatenate([[_START], tokens[:-1]]).astype(np.uint64)
        context[firsts[:-1] + np.arange(part.num_rows)] = _START
        words.append(tokens)
        pairs.append(context >> _HALF << _HALF | tokens >> _HALF)
        sizes.append(np.diff(firsts) + 1)
    return np.concatenate(words), np.concatenate(pairs), np.concatenate(sizes)


def dealt_keys(keys: np.ndarray, tries: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in the order of their tries, the place of every key among them, and number and start of each trie."""
    distinct, place = np.unique(keys, return_inverse=True)
    trie = (mix(distinct) % np.uint64(tries)).astype(np.int64)
    order = np.argsort(trie, kind="stable")
    moved = np.empty(len(order), np.int64)
    moved[order] = np.arange(len(order))
    numbers, starts = np.unique(trie[order], return_index=True)
    return distinct[order], moved[place], numbers, starts


def packed(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary value for the numbers from each start to the next."""
    return pa.array([x.tobytes() for x in np.split(values, starts[1:])], pa.binary())


def numbers_of(values: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(text_bytes(values)[0].tobytes(), kind)


def vocabulary_size(docs: DataFrame, train_col: str, text_col: str) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in the training rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col, TEXT_BLOCK):
            words, counts = np.unique(text_tokens(pa.Table.from_batches([part]), text_col)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "c"])

    words = docs.where(train_col).select(text_col).mapInArrow(counted, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))
    return tuple(words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first())


def score_texts(
    docs: DataFrame, train_col: str, id_col: str = "doc_id", text_col: str = "text", text_block: int = TEXT_BLOCK,
) -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to every row.

    The model learns from the rows where ``train_col`` is true. Words are runs of anything but white space, with A
    to Z in lower case; an end token closes every text, so a null or empty text has one token. ``base_score`` adds up
    log10((c + 0.5) / (N + 0.5 (V + 1))) from the word counts alone, ``score`` the log10 probabilities of each word after
    the one before. Without training rows both give every token the same probability. Repeated rows count as often as
    they occur. Input columns stay; those with the names of the new columns are replaced.

    Id and text decide on the block of a row, so a lost task deals its rows out as before.
    """
    added = {"n_tokens": "long", "n_known": "long", "train_tokens": "long", "base_score": "double", "score": "double"}
    docs = docs.drop(*added)
    keep = docs.columns
    docs = docs.withColumn("__train", F.coalesce(F.col(train_col), F.lit(False)))
    total, distinct = vocabulary_size(docs, "__train", text_col)
    size = docs.select(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = size // text_block + 1
    tries = 2 * parts
    texts = docs.withColumn("__block", F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)))

    def asked(texts: pa.Table) -> pa.Table:
        *levels, sizes = text_tokens(texts, text_col)
        learnt = np.repeat(texts.column("__train").to_numpy(), sizes)
        out = []
        for level, tokens in enumerate(levels, 1):
            keys, place, numbers, starts = dealt_keys(tokens, tries)
            counts = np.bincount(place, learnt, len(keys)).astype(np.int64)
            out.append(pa.table({
                "__block": pa.array(np.full(len(numbers), texts.column("__block")[0].as_py())), "trie": pa.array(numbers),
                "level": pa.array(np.full(len(numbers), level)), "keys": packed(keys, starts),
                "counts": packed(counts.astype(np.min_scalar_type(counts.max())), starts)}))
        return pa.concat_tables(out)

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["trie", "level"]):
            group = table.column("trie").to_numpy() * 2 + table.column("level").to_numpy()
            cuts = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist(), len(group)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                rows = table.slice(a, b - a)
                keys = numbers_of(rows.column("keys"), np.uint64)
                ends = np.cumsum([len(k) // 8 for k in rows.column("keys").to_pylist()])
                counts = np.concatenate([
                    np.frombuffer(c, f"u{8 * len(c) // len(k)}").astype(np.int64)
                    for k, c in zip(rows.column("keys").to_pylist(), rows.column("counts").to_pylist())])
                known, place = np.unique(keys, return_inverse=True)
                sums = np.bincount(place, counts, len(known))
                if rows.column("level")[0].as_py() == 1:
                    found = sums[place].astype(np.int64)
                else:
                    found = PairTrie(known[sums > 0], sums[sums > 0]).find(known)[place]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c).combine_chunks() for c in ("__block", "trie", "level")]
                    + [packed(found, np.concatenate([[0], ends[:-1]]))], names=["__block", "trie", "level", "found"])

    def scored(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, pairs, sizes = text_tokens(texts, text_col)
        answers = answers.sort_by("trie")
        found = []
        for level, (tokens, kind) in enumerate(((words, np.int64), (pairs, np.uint16)), 1):
            place = dealt_keys(tokens, tries)[1]
            found.append(numbers_of(answers.filter(pa.array(answers.column("level").to_numpy() == level)).column("found"), kind)[place])
        count, after = found[0], occurrences(found[1])
        firsts = np.cumsum(sizes) - sizes
        alone = (count + 0.5) / (total + 0.5 * (distinct + 1))
        # A word is a context as often as it occurs; training texts have as many starts as ends.
        context = np.concatenate([[0], count[:-1]])
        context[firsts] = count[firsts + sizes - 1]
        own = (1.0 + context) ** -BACKOFF_POWER
        together = np.where(context > 0, (1 - own) * after / np.maximum(context, 1) + own * alone, alone)
        sums = [np.add.reduceat(x, firsts) for x in ((count > 0).astype(np.int64), np.log10(alone), np.log10(together))]
        values = [sizes, sums[0], np.full(len(sizes), total), sums[1], sums[2]]
        return pa.table({**{c: texts.column(c) for c in keep}, **{c: pa.array(v) for c, v in zip(added, values)}})

    # Both uses of the texts read the same columns, so that one shuffle serves them.
    records = texts.groupBy("__block").applyInArrow(
        asked, "__block long, trie long, level long, keys binary, counts binary")
    answers = records.repartition("trie").sortWithinPartitions("trie", "level").mapInArrow(
        answered, "__block long, trie long, level long, found binary")
    schema = T.StructType([docs.schema[c] for c in keep])
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return texts.groupBy("__block").cogroup(answers.groupBy("__block")).applyInArrow(scored, schema)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents by a model of four fifths of them; the rest is held out."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 1
    docs = read_corpus(spark, tables_dir).select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("train"))
    return score_texts(docs, "train").select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
