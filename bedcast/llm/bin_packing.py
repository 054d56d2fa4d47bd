"""Best-fit packing of documents into training sequences, with conflicts between documents.

Documents are dealt at random over packing tasks of bounded size. Each task packs its documents, largest first,
into bins ordered by the room left in them. A bin carries bitmaps of the sources and duplicate groups that it
holds; the search starts at the tightest bin and goes on to the next until no bitmap stands against it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcast.llm.documents import read_corpus, saved
from bedcast.llm.text_arrays import SPACES, blocks, text_bytes, whole_groups, word_bounds

BIN_TOKENS = 2048
#: Pieces that one task packs together; bins never hold pieces of two tasks.
TASK_PIECES = 10_000
SOURCE_LIMIT = 4


def pack(pieces: list[tuple[int, int, int]], capacity: int, source_limit: int) -> list[int]:
    """Bin number of every piece (``size``, ``source``, ``group``), by best fit in order of falling size.

    A bin takes one piece of each duplicate group and up to ``source_limit`` pieces of each source. Every group
    and every full source of a bin is one bit, so a bin conflicts with a piece when a bitmap has the piece's bit.
    """
    numbers: dict[tuple[str, int | str | None], int] = {}
    copies = Counter(group for _, _, group in pieces if group is not None)
    open_bins: list[tuple[int, int]] = []  # room left and bin number, in order
    groups: list[int] = []
    full: list[int] = []
    held: list[dict[int, int]] = []
    out = [0] * len(pieces)
    for at in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        size, source, group = pieces[at]
        group_bit = 1 << numbers.setdefault(("group", group), len(numbers)) if copies[group] > 1 else 0
        source_bit = 1 << numbers.setdefault(("source", source), len(numbers))
        place = bisect_left(open_bins, (size, -1))
        while place < len(open_bins):
            number = open_bins[place][1]
            if not (groups[number] & group_bit or full[number] & source_bit):
                break
            place += 1
        if place < len(open_bins):
            room, number = open_bins.pop(place)
        else:
            room, number = capacity, len(groups)
            groups.append(0)
            full.append(0)
            held.append({})
        out[at] = number
        groups[number] |= group_bit
        held[number][source] = held[number].get(source, 0) + 1
        if held[number][source] >= source_limit:
            full[number] |= source_bit
        if room > size:
            insort(open_bins, (room - size, number))
    return out


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    group_col: str | None = None,
    bin_tokens: int = BIN_TOKENS,
    source_limit: int = SOURCE_LIMIT,
    task_pieces: int = TASK_PIECES,
) -> DataFrame:
    """One row per piece of text: id, source, ``piece``, ``text``, ``n_tokens``, ``bin_id`` and ``bin_start``.

    A token is a run of anything but white space. A text longer than a bin is cut into pieces that fill whole
    bins and a rest. A bin holds at most ``bin_tokens`` tokens, at most ``source_limit`` pieces of one source
    (null counts as a source), and never two rows of one duplicate group. ``group_col`` names the group (null:
    none); without it, equal texts form a group. Whole bins hold one piece and need no search. A text without
    tokens gives one row without a bin. The order of the rows inside a bin is that of ``bin_start``.
    """
    group = F.col(group_col) if group_col else F.col(text_col)
    keyed = docs.select(
        F.col(id_col).alias("__id"), F.col(source_col).alias("__source"), F.col(text_col).alias("text"),
        F.when(group.isNotNull(), F.xxhash64(group)).alias("__group"))
    kinds = [T.StructField("__id", keyed.schema["__id"].dataType), T.StructField("__source", keyed.schema["__source"].dataType)]
    cut = T.StructType([*kinds, T.StructField("text", T.StringType())]).add("__group", "long").add("piece", "long").add("n_tokens", "long")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            starts, ends, firsts = word_bounds(data, offsets, ~SPACES)
            rows, texts, numbers, sizes = [], [], [], []
            for row, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
                for number, low in enumerate(range(a, max(b, a + 1), bin_tokens)):
                    high = min(low + bin_tokens, b)
                    rows.append(row)
                    texts.append(data[starts[low]:ends[high - 1]].tobytes() if high > low else b"")
                    numbers.append(number)
                    sizes.append(high - low)
            take = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("__id").take(take), part.column("__source").take(take), pa.array(texts, pa.binary()).cast(pa.string()),
                 part.column("__group").take(take), pa.array(numbers, pa.int64()), pa.array(sizes, pa.int64())], names=cut.names)

    cuts = saved(keyed.mapInArrow(pieces, cut), "text-pieces")
    open_pieces = (F.col("n_tokens") > 0) & (F.col("n_tokens") < bin_tokens)
    tasks = cuts.where(open_pieces).count() // task_pieces + 1
    placed = T.StructType([*cut, T.StructField("bin_id", T.LongType()), T.StructField("bin_start", T.LongType())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["__task"]):
            task = table.column("__task").to_pylist()
            for a, b in ((task.index(t), task.index(t) + task.count(t)) for t in dict.fromkeys(task)):
                rows = table.slice(a, b - a)
                sizes = rows.column("n_tokens").to_pylist()
                bins = pack(list(zip(sizes, rows.column("__source").to_pylist(), rows.column("__group").to_pylist())), bin_tokens, source_limit)
                used: dict[int, int] = {}
                begins = []
                for number, size in zip(bins, sizes):
                    begins.append(used.get(number, 0))
                    used[number] = begins[-1] + size
                rows = rows.select(cut.names).append_column("bin_id", pa.array([task[a] << 32 | n for n in bins], pa.int64()))
                yield from rows.append_column("bin_start", pa.array(begins, pa.int64())).to_batches()

    task = F.pmod(F.xxhash64("__id", "piece", "text"), F.lit(tasks))
    shared = cuts.where(open_pieces).withColumn("__task", task).repartition("__task").sortWithinPartitions("__task").mapInArrow(packed, placed)
    # Whole bins have negative numbers, all others come from the tasks.
    whole = cuts.where(~open_pieces).withColumns({
        "bin_id": F.when(F.col("n_tokens") > 0, -1 - F.monotonically_increasing_id()),
        "bin_start": F.when(F.col("n_tokens") > 0, F.lit(0).cast("long"))})
    return shared.unionByName(whole).select(
        F.col("__id").alias(id_col), F.col("__source").alias(source_col), "piece", "text", "n_tokens", "bin_id", "bin_start")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, tables_dir))
