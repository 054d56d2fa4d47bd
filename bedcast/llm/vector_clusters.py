"""Exact k-means over many vectors, with a vector-approximation file in front of the distances.

Every vector is also kept as a row of four-bit cells, one for each dimension. For each centroid a small table
tells the least and the greatest squared distance that a cell allows in a dimension, so adding up table entries
gives an interval for the whole distance. A vector whose intervals single out one centroid is assigned without
its components; the others are compared in full with the centroids whose intervals overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bedcast.llm.documents import read_corpus, saved
from bedcast.llm.text_arrays import text_bytes

CELLS = 16
#: Grid values beyond this size are set to it, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
_ROWS = 2048


def grid_values(vector: Column, dimensions: int, scale: int) -> tuple[Column, Column]:
    """Whether a vector has the right length and finite components only, and its components on the integer grid."""
    whole = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    limit = float(LARGEST)
    return F.coalesce(whole, F.lit(False)), F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-limit), F.least(F.lit(limit), x.cast("double") * scale))).cast("int"))


def cell_edges(lowest: np.ndarray, highest: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """First value of each cell and, at the end, the greatest value plus one; about equally many values in each cell."""
    inner = np.array([NormalDist().inv_cdf(k / CELLS) for k in range(1, CELLS)])
    inner = np.clip(np.round(mean[:, None] + inner * spread[:, None]).astype(np.int64), lowest[:, None], highest[:, None])
    return np.column_stack([lowest, inner, highest + 1])


def pack_cells(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Cells of all dimensions of each vector, two in a byte."""
    cells = np.zeros((len(values), len(edges) + len(edges) % 2), np.uint8)
    for d, edge in enumerate(edges):
        cells[:, d] = np.searchsorted(edge[1:-1], values[:, d], side="right")
    return cells[:, ::2] | cells[:, 1::2] << 4


def distance_tables(centroids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance for each dimension, cell and centroid."""
    first, last = edges[:, :-1, None], np.maximum(edges[:, 1:, None] - 1, edges[:, :-1, None])
    centre = centroids.T[:, None, :]
    below, above = centre - first, last - centre
    return np.maximum(0, np.maximum(-below, -above)) ** 2, np.maximum(np.abs(below), np.abs(above)) ** 2


def nearest(packed: np.ndarray, values: np.ndarray, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Number of the nearest centroid of each vector; the smaller number on ties."""
    out = np.zeros(len(values), np.int64)
    for at in range(0, len(values), _ROWS):
        part = packed[at:at + _ROWS]
        least, greatest = (np.zeros((len(part), len(centroids)), np.int64) for _ in range(2))
        for d in range(values.shape[1]):
            cells = part[:, d // 2] >> 4 * (d % 2) & 15
            least += tables[0][d].take(cells, axis=0)
            greatest += tables[1][d].take(cells, axis=0)
        possible = least <= greatest.min(axis=1, keepdims=True)
        found = possible.argmax(axis=1)
        open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
        row, centroid = np.nonzero(possible[open_rows])
        exact = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
        for k in range(len(centroids)):
            mine = row[centroid == k]
            exact[mine, k] = squared_distances(values[at + open_rows[mine]], centroids[k])
        found[open_rows] = exact.argmin(axis=1)
        out[at:at + _ROWS] = found
    return out


def squared_distances(values: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = values - centroid
    return np.einsum("ij,ij->i", apart, apart)


def cluster_vectors(
    vectors: DataFrame,
    clusters: int,
    rounds: int,
    dimensions: int,
    scale: int = 256,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Returns id, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid`` of every vector.

    Components become integers ``floor(scale * x)``, at most ``LARGEST`` in size, and all later steps are exact.
    The first centroids are the vectors whose id and seed have the smallest SHA-256 hashes; in each round every
    vector goes to the nearest centroid, which then moves to the mean of its vectors, rounded down. A centroid
    without vectors stays.

    Vectors of another length, null vectors and those with null or non-finite components are left out. Rows with
    equal ids each count; rows without an id are clustered, but give a first centroid only when others run out.
    With fewer vectors than ``clusters``, each starts a cluster. Other columns are not returned. An inertia above
    64 bits is null.

    Only tables of clusters and dimensions reach the driver; a round reads each vector once and shuffles one
    partial sum of each cluster and task.
    """
    whole, grid = grid_values(F.col(vector_col), dimensions, scale)
    kept = vectors.where(whole).select(F.col(id_col), grid.alias("__values"))

    def numbers(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = numbers(batch.column(0))
                real = values.astype(float)
                found = [np.arange(dimensions), np.full(dimensions, len(values)), values.min(axis=0), values.max(axis=0), real.sum(axis=0), (real * real).sum(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["d", "n", "low", "high", "total", "squares"])

    spread = kept.select("__values").mapInArrow(ranges, "d long, n long, low long, high long, total double, squares double").groupBy("d").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    found = spread.orderBy("d").toPandas()  # one row for each dimension
    result = T.StructType([
        vectors.schema[id_col], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType()), T.StructField("cluster_inertia", T.LongType()),
        T.StructField("inertia", T.LongType()), T.StructField("centroid", T.ArrayType(T.LongType()))])
    if found.empty:
        return vectors.sparkSession.createDataFrame([], result)
    mean = (found["total"] / found["n"]).to_numpy()
    deviation = np.sqrt(np.maximum((found["squares"] / found["n"]).to_numpy() - mean**2, 0))
    edges = cell_edges(found["low"].to_numpy(), found["high"].to_numpy(), mean, deviation)

    def approximated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = pack_cells(numbers(batch.column(1)), edges)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in cells], pa.binary()), batch.column(1)], names=stored.names)

    stored = T.StructType([vectors.schema[id_col], T.StructField("__cells", T.BinaryType()), kept.schema["__values"]])
    table = saved(kept.mapInArrow(approximated, stored), "vector-cells")
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    first = table.orderBy(name.asc_nulls_last(), "__values").select("__values").limit(clusters).collect()
    centroids = np.array([r[0] for r in first], np.int64)

    def assigned(batches: Iterator[pa.RecordBatch], at: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        tables = distance_tables(at, edges)
        for batch in batches:
            if batch.num_rows:
                values = numbers(batch.column("__values"))
                packed = text_bytes(batch.column("__cells"))[0].reshape(len(values), -1)
                yield batch, values, nearest(packed, values, at, tables)

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], at: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(at.shape, np.int64), np.zeros(len(at), np.int64)
            for _, values, cluster in assigned(batches, at):
                order = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[order], return_index=True)
                total[present] += np.add.reduceat(values[order], starts, axis=0)
                n += np.bincount(cluster, minlength=len(at))
            k, d = np.divmod(np.arange(at.size), at.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (k, d, total.ravel(), n[k])], names=["k", "d", "total", "n"])

        moved = table.select("__cells", "__values").mapInArrow(sums, "k long, d long, total long, n long").groupBy("k", "d").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").toPandas()  # clusters times dimensions
        centroids = centroids.copy()
        centroids[moved["k"], moved["d"]] = moved["total"] // moved["n"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values, cluster in assigned(batches, centroids):
            apart = values - centroids[cluster]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(np.einsum("ij,ij->i", apart, apart))], names=result.names[:3])

    rows = saved(table.mapInArrow(placed, T.StructType(result.fields[:3])), "vector-clusters")
    whole_sum = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = {r["cluster"]: r["total"] for r in rows.groupBy("cluster").agg(whole_sum.alias("total")).collect()}  # one row for each cluster

    def long(total: int) -> int | None:
        return int(total) if total < 1 << 63 else None

    everything = sum(inertia.values())
    about = vectors.sparkSession.createDataFrame(
        [(k, long(inertia.get(k, 0)), long(everything), c) for k, c in enumerate(centroids.tolist())], T.StructType([result["cluster"], *result.fields[3:]]))
    return rows.join(F.broadcast(about), "cluster").select(*result.names)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty clusters of the 64-dimensional embeddings after five rounds, with the digest of each vector's centroid."""
    found = cluster_vectors(read_corpus(spark, tables_dir, "embeddings"), clusters=40, rounds=5, dimensions=64, seed=2)
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
