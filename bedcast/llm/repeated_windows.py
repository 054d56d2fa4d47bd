"""Finds every window of a fixed number of tokens that starts at two or more places of a corpus.

The corpus is far larger than its repeated part, so the search narrows down in three steps.

1. Every window picks the smallest hash among its grams (its minimiser). Equal windows pick equal
   hashes, so a hash picked at one place only rules out all windows around it. Counting those
   places is one small shuffle.
2. Consecutive windows that share a minimiser form a run. Runs whose minimiser was picked at
   several places travel as one packed byte string to the bucket of that minimiser.
3. A bucket compares its windows exactly (by the method that the caller passes in).

A minimiser with many places is dealt over several buckets. Each of those reports its distinct
windows once, and a final aggregation by window joins what the parts could not see.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.llm.documents import ROW_KEY, saved
from bedcast.llm.text_arrays import blocks, expand, runs, slice_hashes, sliding, text_bytes, whole_groups

#: Places of one minimiser that a single bucket takes before it is dealt over several.
BUCKET_PLACES = 4_000
#: Windows in one packed string at most.
RUN_WINDOWS = 4096

Tokens = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Window:
    """What a window is made of.

    ``tokens(data, offsets)`` gives the hash, byte start and byte end of every token and the number of
    tokens before each text. ``repeated(data, offsets, weights)`` flags, for every window of the packed
    strings in order, whether it starts at two or more places; a string of weight n stands for n equal ones.
    """

    length: int
    gram: int
    tokens: Callable[[np.ndarray, np.ndarray], Tokens]
    repeated: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def minimisers(window: Window, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram hash at each token, smallest gram hash of the window at each token, and whether a window starts there."""
    n, width = len(hashes), window.length - window.gram + 1
    at = np.arange(n)
    grams = slice_hashes(hashes, at, np.minimum(at + window.gram, n)) | np.uint64(1)
    valid = at + window.length <= np.repeat(firsts[1:], np.diff(firsts))
    return grams, sliding(grams, width), valid


def picked_places(window: Window, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens whose gram is the smallest of some window around them, and the gram hashes."""
    grams, lowest, valid = minimisers(window, hashes, firsts)
    reached = np.where(valid, lowest, np.uint64(0))
    back = sliding(reached[::-1], window.length - window.gram + 1, np.maximum)[::-1]
    places = np.flatnonzero(back == grams)
    return places, grams[places].view(np.int64)


def repeated_runs(docs: DataFrame, text_col: str, window: Window, bucket_places: int = BUCKET_PLACES) -> DataFrame:
    """Runs of repeated windows: ``ROW_KEY``, first token ``start`` and number ``n`` of windows.

    ``docs`` has the columns of ``ROW_KEY``. Windows never cross texts. Equal rows count as two places.
    """
    key_type = ", ".join(f"{k} long" for k in ROW_KEY)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            hashes, _, _, firsts = window.tokens(*text_bytes(part.column(text_col)))
            at, keys = picked_places(window, hashes, firsts)
            rows = np.searchsorted(firsts, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k).take(pa.array(rows)) for k in ROW_KEY), pa.array(keys)], names=[*ROW_KEY, "gram"])

    picked = docs.select(*ROW_KEY, text_col).mapInArrow(places, f"{key_type}, gram long")
    # Written out, so that the join below can split a gram with very many places.
    several = saved(picked.groupBy("gram").agg(F.count("*").alias("places")).where("places > 1"), "gram-places")
    marks = saved(
        picked.join(several, "gram").groupBy(*ROW_KEY).agg(F.collect_set(F.struct("gram", "places")).alias("__grams")),
        "repeated-grams")
    most = marks.select(F.max(F.array_max(F.transform("__grams", lambda g: g["places"])))).first()[0] or 0

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            data, offsets = text_bytes(part.column(text_col))
            hashes, begins, ends, firsts = window.tokens(data, offsets)
            _, lowest, valid = minimisers(window, hashes, firsts)
            marked = part.column("__grams").flatten()
            grams, order = np.unique(marked.field("gram").to_numpy(), return_index=True)
            counts = marked.field("places").to_numpy()[order]
            lowest = lowest.view(np.int64)
            where = np.minimum(np.searchsorted(grams, lowest), len(grams) - 1)
            wanted = valid & (grams[where] == lowest)
            changes = np.flatnonzero(lowest[1:] != lowest[:-1]) + 1
            first, n = runs(wanted, np.union1d(changes, firsts))
            pieces = -(-n // RUN_WINDOWS)
            piece = expand(np.zeros(len(n), np.int64), pieces)
            first, n = np.repeat(first, pieces) + piece * RUN_WINDOWS, np.repeat(n, pieces) - piece * RUN_WINDOWS
            n = np.minimum(n, RUN_WINDOWS)
            if not len(first):
                continue
            rows = np.searchsorted(firsts, first, side="right") - 1
            key = part.column(ROW_KEY[1]).to_numpy()[rows]
            parts = -(-counts[where[first]] // bucket_places)
            low, high = begins[first], ends[first + n + window.length - 2]
            text = pa.array([data[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(part.column(k).take(pa.array(rows)) for k in ROW_KEY), pa.array(first - firsts[rows]),
                 pa.array(lowest[first]), pa.array(np.mod(key, parts)), pa.array(parts > 1), text],
                names=[*ROW_KEY, "start", "gram", "part", "dealt", "packed"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["gram", "part"], 2 << 20):
            coded = table.column("packed").combine_chunks().dictionary_encode()
            codes = coded.indices.to_numpy()
            data, offsets = text_bytes(coded.dictionary)
            hashes, _, _, firsts = window.tokens(data, offsets)
            windows = np.diff(firsts) - window.length + 1
            bounds = np.concatenate([[0], np.cumsum(windows)])
            flags = window.repeated(data, offsets, np.bincount(codes))
            first, n = runs(flags, bounds)
            owner = np.searchsorted(bounds, first, side="right") - 1
            per = np.bincount(owner, minlength=len(windows))
            begin = np.concatenate([[0], np.cumsum(per)[:-1]])
            rows = np.repeat(np.arange(len(codes)), per[codes])
            pick = expand(begin[codes], per[codes])
            start = table.column("start").to_numpy()
            yield rows_of(table, rows, start[rows] + (first - bounds[owner])[pick], n[pick])
            dealt = table.column("dealt").to_numpy()
            if dealt.any():  # one row for each distinct window, for the comparison between parts
                code, row = np.unique(np.where(dealt, codes, -1), return_index=True)
                code, row = code[code >= 0], row[code >= 0]
                at = expand(firsts[code], windows[code])
                rows = np.repeat(row, windows[code])
                begin = np.repeat(firsts[code], windows[code])
                seen = flags[expand(bounds[code], windows[code])]
                a, b = (slice_hashes(hashes, at, at + window.length, base).view(np.int64) for base in (0, 1))
                order = np.lexsort((b, a))
                new = np.ones(len(order), bool)
                new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
                one = order[new]
                yield rows_of(table, rows[one], (start[rows] + at - begin)[one], np.where(seen, 0, 1)[one], a[one], b[one])

    def rows_of(table, rows, start, n, a=None, b=None) -> pa.RecordBatch:
        none = pa.nulls(len(rows), pa.int64())
        return pa.RecordBatch.from_arrays(
            [*(table.column(k).combine_chunks().take(pa.array(rows)) for k in ROW_KEY), pa.array(start, pa.int64()),
             pa.array(n, pa.int64()), none if a is None else pa.array(a), none if b is None else pa.array(b)],
            names=[*ROW_KEY, "start", "n", "window_a", "window_b"])

    found = (
        docs.join(marks, ROW_KEY)  # with all columns, so that the shuffle of the texts serves ``with_runs`` too
        .mapInArrow(packed, f"{key_type}, start long, gram long, part long, dealt boolean, packed binary")
        .repartition("gram", "part").sortWithinPartitions("gram", "part")
        .mapInArrow(compared, f"{key_type}, start long, n long, window_a long, window_b long"))
    if most > bucket_places:
        found = saved(found, "repeated-runs")
    result = found.where("window_a is null").select(*ROW_KEY, "start", "n")
    if most > bucket_places:
        # A window is in the list at most once for each part, and n is 1 where its part saw it once only.
        across = (
            found.where("window_a is not null").groupBy("window_a", "window_b")
            .agg(F.count("*").alias("parts"), F.collect_list(F.struct(*ROW_KEY, "start", "n")).alias("seen"))
            .where("parts > 1").select(F.explode("seen").alias("s")).select("s.*").where("n = 1"))
        result = result.unionByName(across)
    return result


def with_runs(docs: DataFrame, text_col: str, window: Window, bucket_places: int = BUCKET_PLACES) -> DataFrame:
    """``docs`` with an array ``__runs`` of the repeated runs of each text (null where there are none)."""
    found = repeated_runs(docs, text_col, window, bucket_places)
    listed = found.groupBy(*ROW_KEY).agg(F.collect_set(F.struct("start", "n")).alias("__runs"))
    return docs.join(listed, ROW_KEY, "left")


def covered_tokens(listed: pa.Array, firsts: np.ndarray, length: int) -> np.ndarray:
    """Flags the tokens that the windows in ``__runs`` cover; ``firsts`` counts tokens before each text."""
    steps = np.zeros(int(firsts[-1]) + 1, np.int64)
    flat = listed.flatten()
    row = np.repeat(np.arange(len(listed)), listed.value_lengths().fill_null(0).to_numpy())
    if len(row):
        start = flat.field("start").to_numpy() + firsts[row]
        np.add.at(steps, start, 1)
        np.add.at(steps, start + flat.field("n").to_numpy() + length - 1, -1)
    return np.cumsum(steps[:-1]) > 0
