"""Finds benchmark items inside a corpus with one suffix automaton of all items.

The automaton recognises every word sequence of the items. A text is read once, word by word, while the
automaton keeps the longest item sequence that ends at the current word. Whenever that sequence is as
long as a window, the window is a hit, and the automaton's state tells which items hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcast.llm.documents import read_corpus, saved
from bedcast.llm.text_arrays import ALPHANUMERIC, LOWER, blocks, runs, slice_hashes, text_bytes, word_bounds, word_hashes

WINDOW_WORDS = 13
#: A document is contaminated when at least one in so many of its words is hit.
COVERAGE_PART = 20
#: Item words in one automaton (about 150 MB in each task); more items are matched in further passes.
AUTOMATON_WORDS = 100_000


def item_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, start and end of the lower-cased alphanumeric words, and the words before each text."""
    starts, ends, firsts = word_bounds(data, offsets, ALPHANUMERIC)
    return word_hashes(LOWER[data], starts, ends), starts, ends, firsts


class ItemAutomaton:
    """Generalised suffix automaton over the items' words that reports windows and the items holding them.

    A window is any ``window`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.step: list[dict[int, int]] = [{}]
        self.link, self.reach = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: State -> window length -> items with that window.
        self.held: list[dict[int, set[str]]] = [{} for _ in self.step]
        for name, words in items:
            size, state = min(window, len(words)), 0
            for at, word in enumerate(words):
                state = self.step[state][word]
                while self.reach[self.link[state]] >= size:
                    state = self.link[state]
                if at + 1 >= size:
                    self.held[state].setdefault(size, set()).add(name)
        #: Nearest state on the way to the root, itself included, that holds a window.
        self.report = [0] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.reach.__getitem__):
            self.report[state] = state if self.held[state] else self.report[self.link[state]]
        self.shortest = min((min(window, len(words)) for _, words in items), default=window)
        grams = [np.array(words, np.uint64) for _, words in items]
        self.grams = np.unique(np.concatenate([np.zeros(0, np.uint64), *(
            slice_hashes(g, np.arange(len(g) - self.shortest + 1), np.arange(self.shortest, len(g) + 1)) for g in grams)]))

    def _state(self, reach: int, step: dict[int, int], link: int) -> int:
        self.reach.append(reach)
        self.step.append(step)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest sequence followed by ``word``, set apart from longer ones if needed."""
        target = self.step[state][word]
        if self.reach[target] == self.reach[state] + 1:
            return target
        copy = self._state(self.reach[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state(self.reach[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def windows(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """End position, length and items of the windows that end at each word."""
        state = length = 0
        for at, word in enumerate(words, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.reach[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            found = self.report[state]
            while found:
                for size, names in self.held[found].items():
                    if size <= length:
                        yield at, size, names
                found = self.report[self.link[found]]

    def candidates(self, hashes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int]]:
        """Bounds of the stretches outside of which no window can lie, as all their short sequences occur in items."""
        n = len(hashes)
        if not len(self.grams) or n < self.shortest:
            return
        at = np.arange(n - self.shortest + 1)
        grams = slice_hashes(hashes, at, at + self.shortest)
        hit = self.grams[np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)] == grams
        for a, size in zip(*(x.tolist() for x in runs(hit, firsts))):
            yield a, a + size + self.shortest - 1


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Adds ``n_words``, ``hit_spans`` (array of first word ``start`` and ``n`` words) and ``hit_items``.

    Words are runs of letters, digits and non-ASCII characters, with A to Z in lower case. A word is hit if
    a window of the items covers it. Null or empty texts and items have no words and match nothing; repeated
    items count as their ids do, and an item without id is reported as an empty string. Input columns stay;
    those with the names of the new columns are replaced. The items are matched in as many passes as their
    size asks for, so each task holds a bounded automaton.
    """
    span = T.StructType().add("start", "long").add("n", "long")
    added = T.StructType().add("n_words", "long").add("hit_spans", T.ArrayType(span)).add("hit_items", T.ArrayType(T.StringType()))
    docs = docs.drop(*(c for c in added.names if c != text_col))
    keep = docs.columns
    schema = T.StructType([*docs.schema, *added])
    items = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("name"), F.col(item_text_col).alias("words"))
    total = items.select(F.sum(F.length("words") / 2)).first()[0] or 0  # a word and its separator have two characters at least
    passes = int(total // automaton_words) + 1

    def scan(shared):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for part in blocks(batches, text_col):
                hashes, _, _, firsts = item_words(*text_bytes(part.column(text_col)))
                before = [part.column(c).to_pylist() if c in part.schema.names else [None] * part.num_rows for c in added.names[1:]]
                spans, found = [x or [] for x in before[0]], [x or [] for x in before[1]]
                for a, b in automaton.candidates(hashes, firsts):
                    while a < b:  # a stretch may run on into the next text
                        row = int(np.searchsorted(firsts, a, side="right")) - 1
                        end = min(b, int(firsts[row + 1]))
                        hits = list(automaton.windows(hashes[a:end].tolist()))
                        begin = a - int(firsts[row])
                        spans[row] = merged([*spans[row], *({"start": begin + at - size, "n": size} for at, size, _ in hits)])
                        found[row] = sorted(set(found[row]).union(*(names for _, _, names in hits)))
                        a = end
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(np.diff(firsts)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("n", pa.int64())]))), pa.array(found, pa.list_(pa.string()))],
                    names=schema.names)
        return search

    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("name", "words"), F.lit(passes)) == k).collect() if passes > 1 else items.collect()
        column = pa.array([r["words"] for r in block], pa.string())
        hashes, _, _, firsts = item_words(*text_bytes(column))
        automaton = ItemAutomaton([(r["name"], hashes[a:b].tolist()) for r, a, b in zip(block, firsts[:-1], firsts[1:])], window_words)
        docs = docs.mapInArrow(scan(docs.sparkSession.sparkContext.broadcast(automaton)), schema)
        if k + 1 < passes:
            docs = saved(docs, "item-matches")  # so that one automaton at a time is in memory
    return docs


def merged(spans: list[dict]) -> list[dict]:
    """Spans joined where they overlap or touch."""
    out: list[dict] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["start"] + out[-1]["n"]:
            out[-1]["n"] = max(out[-1]["n"], span["start"] + span["n"] - out[-1]["start"])
        else:
            out.append(dict(span))
    return out


def judge(found: DataFrame, coverage_part: int = COVERAGE_PART) -> DataFrame:
    """Adds ``n_hit`` and ``contaminated``: at least one word in ``coverage_part`` is hit."""
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["n"])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * coverage_part >= F.col("n_words")))


def cut_spans(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Takes the hit spans out of the texts of ``contaminated`` rows; what stood around a span stays as it was."""
    schema = found.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            texts = part.column(text_col).to_pylist()
            bad, spans = part.column("contaminated").to_pylist(), part.column("hit_spans")
            for row in (i for i, b in enumerate(bad) if b):
                data, offsets = text_bytes(part.column(text_col).slice(row, 1))
                _, starts, ends, _ = item_words(data, offsets)
                stay = np.ones(len(data), bool)
                for s in spans[row].as_py():
                    stay[starts[s["start"]]:ends[s["start"] + s["n"] - 1]] = False
                texts[row] = data[stay].tobytes().decode()
            yield part.set_column(part.schema.get_field_index(text_col), text_col, pa.array(texts, pa.string()))

    return found.mapInArrow(cut, schema)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, the items concerned and the verdict."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    return judge(find_items(docs, read_corpus(spark, tables_dir, "benchmark"))).select(
        "doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), "contaminated")
