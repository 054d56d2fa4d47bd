"""Similarity join of documents on the Jaccard similarity of their word shingles.

1. Every set of shingles is dealt into parts, more than two linked sets can differ in. So two linked sets
   agree on several whole parts, and only sets that share as many parts with other sets go on.
2. Sets that hang together by shared parts form a cluster, which travels to one tile. A cluster too large
   for one tile is dealt over tiles by size band, as linked sets lie in the same or in adjacent bands.
3. In a tile, the bit counts of hashed bitmaps bound every overlap from above; where the bound is high
   enough, sorted arrays of shingles are intersected exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcast.llm.components import component_roots
from bedcast.llm.documents import read_corpus, saved
from bedcast.llm.text_arrays import LOWER, SPACES, blocks, expand, first_of_each, mix, slice_hashes, text_bytes, whole_groups, word_bounds, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles in one block of a tile (a tile holds two blocks, about 150 MB while it is compared).
BLOCK_SHINGLES = 1_000_000
#: Text whose shingles and parts a task works out at a time.
TEXT_BYTES = 1 << 18
#: Turns in which the parts are shuffled; the texts are read once in each.
PART_TURNS = 2
_SALTS = 4


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, one after the other, and the bounds of each text's set."""
    starts, ends, firsts = word_bounds(data, offsets, ~SPACES)
    hashes = word_hashes(LOWER[data], starts, ends)
    n = np.diff(firsts)
    counts = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    at, row = expand(firsts[:-1], counts), np.repeat(np.arange(len(n)), counts)
    shingles = slice_hashes(hashes, at, np.minimum(at + words, firsts[1:][row]))
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (row[1:] != row[:-1])
    return shingles[new], np.searchsorted(row[new], np.arange(len(n) + 1))


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """64-bit hash of every set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def size_bands(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Band of each size; the sizes of linked sets lie in the same or in adjacent bands."""
    return np.floor(np.log(np.maximum(sizes, 1)) / np.log(100 / (percent - 0.01))).astype(np.int64)


def part_keys(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Set number, hash, deal and need of the parts, such that any two linked, different sets share a hash.

    Each set is dealt into parts at least twice. In one of these deals, any two linked sets share as many hashes as
    each of them needs.

    A set joins the groups of its own band and of the next, so that adjacent bands meet. In a group, linked sets
    differ in at most ``most`` shingles. With ``most + spare + 1`` parts they agree on more than ``spare``
    parts, so one of these has shingles unless both sets have more than ``spare`` empty parts. Such sets are
    dealt once more with another salt, and at last their empty parts count too. A set with few empty parts needs all
    of ``spare + 1`` common parts that are not among them.
    """
    sizes = np.diff(bounds)
    found = []
    for step in (0, 1):
        group = size_bands(sizes, percent) + step
        largest = np.floor((100 / (percent - 0.01)) ** (group + 1)) + 1
        most = np.floor(2 * largest * (100 - percent) / (100 + percent)).astype(np.int64)
        empties = most * np.exp(-((percent / 100) ** 2) * (100 + percent) / (2 * (100 - percent)))  # at most, on average
        spare = 1 + (1.1 * empties + 3 * np.sqrt(empties)).astype(np.int64)
        parts = np.where(most > 0, most + spare + 1, 1)
        live = np.flatnonzero(sizes > 0)
        for salt in range(_SALTS):
            base = np.concatenate([[0], np.cumsum(parts[live])])
            at = expand(bounds[:-1][live], sizes[live])
            slot = np.repeat(np.arange(len(live)), sizes[live])
            place = base[slot] + (mix(shingles[at] + np.uint64(salt)) % parts[live][slot].astype(np.uint64)).astype(np.int64)
            total = np.zeros(base[-1], np.uint64)
            np.add.at(total, place, mix(shingles[at] ^ np.uint64(0x5851F42D4C957F2D)))
            filled = np.bincount(place, minlength=base[-1]) > 0
            owner = np.repeat(np.arange(len(live)), parts[live])
            number = (np.arange(base[-1]) - base[owner]).astype(np.uint64)
            label = mix((group[live][owner].astype(np.uint64) * np.uint64(_SALTS) + np.uint64(salt)) << np.uint64(32) | number)
            empty = parts[live] - np.bincount(owner[filled], minlength=len(live))
            again = (empty > spare[live]) & (parts[live] > 1)
            use = filled | again[owner] if salt == _SALTS - 1 else filled
            need = np.maximum(spare[live] + 1 - empty, 1)[owner[use]]
            found.append((live[owner[use]], mix(total[use] + label[use]), np.full(len(need), step * _SALTS + salt), need))
            live = live[again]
    return tuple(np.concatenate(x) for x in zip(*found))


def linked_sets(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between the sets, as pairs of set numbers.

    A breadth-first walk compares each set with those that no walk has reached yet, so what is linked by
    other sets already is not compared again.
    """
    sizes = np.diff(bounds)
    order = np.argsort(sizes, kind="stable")
    ranked = sizes[order]
    bits = 1 << int(np.clip(np.ceil(np.log2(8 * sizes.mean())), 6, 15))  # so all maps take as much room as the sets at most
    maps = np.zeros((len(sizes), bits // 8), np.uint8)
    row = np.repeat(np.arange(len(sizes)), sizes)
    bit = (shingles % np.uint64(bits)).astype(np.int64)
    np.bitwise_or.at(maps, (row, bit >> 3), np.left_shift(1, bit & 7).astype(np.uint8))
    maps = maps.view(np.uint64)[order]
    waiting = np.arange(len(sizes))
    links = []
    while len(waiting):
        walk, waiting = [int(waiting[0])], waiting[1:]
        while walk and len(waiting):
            one = walk.pop()
            size = ranked[one]
            low = np.searchsorted(ranked[waiting], -(-percent * size // 100))
            high = np.searchsorted(ranked[waiting], 100 * size // percent, side="right")
            near = waiting[low:high]
            if not len(near):
                continue
            apart = np.concatenate([np.bitwise_count(maps[near[i:i + 4096]] ^ maps[one]).sum(axis=1, dtype=np.int64) for i in range(0, len(near), 4096)])
            both = size + ranked[near]
            near = near[100 * (both - apart) >= percent * (both + apart)]  # overlap and union, both doubled
            if not len(near):
                continue
            mine = shingles[bounds[order[one]]:bounds[order[one] + 1]]
            theirs = shingles[expand(bounds[:-1][order[near]], ranked[near])]
            found = mine[np.minimum(np.searchsorted(mine, theirs), size - 1)] == theirs
            common = np.add.reduceat(found, np.cumsum(ranked[near]) - ranked[near], dtype=np.int64)
            near = near[100 * common >= percent * (size + ranked[near] - common)]
            links.append((np.full(len(near), order[one]), order[near]))
            walk.extend(near.tolist())
            waiting = waiting[~np.isin(waiting, near, assume_unique=True)]
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def similar_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Adds ``n_shingles`` and ``component_id``, the smallest id reachable over links, to every row.

    Two texts are linked when their sets of distinct word shingles have a Jaccard similarity of at least
    ``percent`` per cent. Words are runs of anything but white space, with A to Z in lower case; a text with
    fewer words than a shingle has all of them as its only shingle. Null and empty texts have no shingles and
    are linked with nothing. Rows without an id take part, but never name a group; a group without any id has
    a null ``component_id``. Input columns stay; those with the names of the new columns are replaced.

    ``first_of_group`` is true for one row of each group, the one with the smallest id, and for texts without
    shingles. Sets are told apart by 64-bit hashes: one wrong link is to be expected at six billion texts.
    """
    added = ["n_shingles", "component_id", "first_of_group"]
    keep = [c for c in docs.columns if c not in added or c in (id_col, text_col)]
    schema = T.StructType([docs.schema[c] for c in keep]).add("n_shingles", "long").add("__set", "long").add("__band", "long")

    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col, TEXT_BYTES):
            shingles, bounds = shingle_sets(*text_bytes(part.column(text_col)), shingle_words)
            sizes = np.diff(bounds)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(sizes), pa.array(set_keys(shingles, bounds)), pa.array(size_bands(sizes, percent))],
                names=schema.names)

    marked = saved(docs.select(keep).mapInArrow(shapes, schema).withColumn("__row", F.monotonically_increasing_id()), "shingle-sets")
    texts = marked.where("n_shingles > 0").select(F.col(text_col).alias("text"), "__set")
    shared = [saved(shared_parts(texts, turn, shingle_words, percent), "shared-parts") for turn in range(PART_TURNS)]
    sharing = saved(
        reduce(DataFrame.unionByName, shared).groupBy("__set", "deal", "need").agg(F.collect_set("part").alias("parts"))
        .where(F.size("parts") >= F.col("need")).select("__set", F.explode("parts").alias("part")), "part-members")
    hubs = saved(sharing.groupBy("part").agg(F.min("__set").alias("low")), "part-hubs")
    clusters = component_roots(sharing.join(hubs, "part").select(F.col("__set").alias("a"), F.col("low").alias("b")))
    members = saved(
        marked.where("n_shingles > 0").groupBy("__set")
        .agg(F.first(text_col).alias("text"), F.first("__band").alias("band"), F.first("n_shingles").alias("n"))
        .join(clusters.select(F.col("node").alias("__set"), F.col("root").alias("cluster")), "__set"), "cluster-members")
    roots = component_roots(tile_links(members, shingle_words, percent, block_shingles))

    lowest = F.min(F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("__row").alias("row")))
    sets = (
        marked.where("n_shingles > 0").groupBy("__set").agg(lowest.alias("low"))
        .join(roots.withColumnRenamed("node", "__set"), "__set", "left").withColumn("root", F.coalesce("root", "__set")))
    groups = sets.groupBy("root").agg(F.min("low").alias("first"))
    named = saved(sets.join(groups, "root").select("__set", "first"), "set-groups")
    alone = F.col("n_shingles") == 0
    return marked.join(named, "__set", "left").select(
        *keep, *(c for c in ["n_shingles"] if c not in keep),
        F.when(alone, F.col(id_col)).otherwise(F.col("first.id")).alias("component_id"),
        (alone | (F.col("first.row") == F.col("__row"))).alias("first_of_group"))


def shared_parts(texts: DataFrame, turn: int, shingle_words: int, percent: int) -> DataFrame:
    """Parts that different sets have in common, with these sets: ``part``, ``__set``, ``deal``, ``need``.

    All parts together take more room than the texts, so each turn shuffles its share of them. A task deals equal
    sets once, so a part of many copies has no more rows than there are tasks.
    """
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(first_of_each(batches, "__set"), "text", TEXT_BYTES):
            shingles, bounds = shingle_sets(*text_bytes(part.column("text")), shingle_words)
            owner, keys, deal, need = part_keys(shingles, bounds, percent)
            now = keys % np.uint64(PART_TURNS) == turn
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[now].view(np.int64)), part.column("__set").take(pa.array(owner[now])),
                 pa.array(deal[now].astype(np.int8)), pa.array(need[now].astype(np.int32))],
                names=["part", "__set", "deal", "need"])

    same_part = Window.partitionBy("part").orderBy("__set")
    return (
        texts.mapInArrow(dealt, "part long, __set long, deal byte, need int")
        .withColumns({"before": F.lag("__set").over(same_part), "after": F.lead("__set").over(same_part)})
        .where("before <> __set or after <> __set").drop("before", "after"))


def tile_links(members: DataFrame, shingle_words: int, percent: int, block_shingles: int) -> DataFrame:
    """Links ``a``, ``b`` between the sets of each cluster (``__set``, ``cluster``, ``band``, ``n``, ``text``)."""
    blocks_of = F.ceil(F.col("size") / block_shingles).cast("int")
    sizes = saved(
        members.groupBy("cluster", "band").agg(F.sum("n").alias("size")).groupBy("cluster")
        .agg(F.sum("size").alias("total"), F.map_from_entries(F.collect_list(F.struct("band", blocks_of))).alias("blocks")), "cluster-sizes")

    def tiles(step: int, name) -> Column:
        count = F.coalesce(F.try_element_at("blocks", F.col("band") + step), F.lit(0))
        return F.transform(F.filter(F.sequence(F.lit(0), count), lambda j: j < count), name)

    own = F.pmod(F.xxhash64("__set"), F.col("blocks")[F.col("band")]).cast("int")
    band = F.col("band")
    # A block that meets another one is compared with itself there.
    met = (F.col("blocks")[band] > 1) | F.map_contains_key("blocks", band - 1) | F.map_contains_key("blocks", band + 1)
    several = F.concat(
        F.filter(tiles(0, lambda j: F.when((j != own) | ~met, F.xxhash64("cluster", band, F.least(own, j), band, F.greatest(own, j)))), F.isnotnull),
        tiles(1, lambda j: F.xxhash64("cluster", band, own, band + 1, j)),
        tiles(-1, lambda j: F.xxhash64("cluster", band - 1, j, band, own)))
    dealt = members.join(sizes, "cluster").select(
        "__set", "text", F.explode(F.when(F.col("total") <= 2 * block_shingles, F.array("cluster")).otherwise(several)).alias("tile"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["tile"]):
            tile, names = table.column("tile").to_numpy(), table.column("__set").to_numpy()
            cuts = [0, *(np.flatnonzero(tile[1:] != tile[:-1]) + 1).tolist(), len(tile)]
            pairs = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                shingles, bounds = shingle_sets(*text_bytes(table.column("text").slice(a, b - a)), shingle_words)
                pairs.append([names[a + x] for x in linked_sets(shingles, bounds, percent)])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*pairs)], names=["a", "b"])

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(compared, "a long, b long")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: distinct four-word shingles, and the smallest id of its group at 85 per cent similarity."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    return similar_groups(docs, shingle_words=4, percent=85).select("doc_id", "n_shingles", "component_id")
