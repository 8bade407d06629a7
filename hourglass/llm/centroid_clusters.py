"""Centroid clustering (k-means) that compares vectors by few-bit approximations first.

Every component is replaced by the number of the cell it falls into, one of
``2**BITS`` intervals of its dimension, and stored beside the vector.  For each
centroid a small table holds the least and the greatest squared difference that a cell
allows in a dimension.  Summing table entries gives an interval that is sure to hold
the distance of a vector to a centroid.  Where the interval of one centroid ends before
all others begin, the nearest one is known; only where intervals overlap is the full
vector compared, and only those centroids count that can still be nearest.

All values are integers, so neither the order of rows nor lost tasks change a result.
The new centroids are the means of the full vectors, added up inside the tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import column, written
from hourglass.llm.vectors import DIMENSIONS, integers, whole_vectors
from hourglass.operators.parallel import spread
from hourglass.sources.tables import read_table

SCALE = 256
CLUSTERS = 40
ROUNDS = 5
SEED = 2
BITS = 7
_ROWS = 2048  # vectors handled at once


def _ranges_task(dimensions: int):
    """Number, sum, sum of squares, least and greatest value of every dimension."""

    def task(batches):
        for batch in batches:
            if batch.num_rows:
                v = integers(batch, SCALE, dimensions)
                x = v.astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(dimensions, dtype=np.int32)), pa.array(np.full(dimensions, len(v)))]
                    + [pa.array(a) for a in (x.sum(axis=0), (x * x).sum(axis=0), v.min(axis=0), v.max(axis=0))],
                    ["k", "n", "total", "squares", "low", "high"],
                )

    return task


def cell_edges(vectors: DataFrame, dimensions: int = DIMENSIONS, bits: int = BITS) -> np.ndarray:
    """First value of each cell, and one past the last value, for every dimension.

    Cells are equally wide within three standard deviations of the mean; the outermost
    ones reach to the least and the greatest value.
    """
    found = (
        vectors.mapInArrow(
            _ranges_task(dimensions), "k int, n long, total double, squares double, low long, high long"
        )
        .groupBy("k")
        .agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("low"), F.max("high"))
        .orderBy("k")
        .collect()
    )
    n, total, squares, low, high = np.array([r[1:] for r in found], np.float64).T
    mean = total / n
    reach = 3 * np.sqrt(np.maximum(squares / n - mean**2, 0))
    inner = np.linspace(np.maximum(mean - reach, low), np.minimum(mean + reach, high) + 1, (1 << bits) + 1, axis=1)
    edges = np.floor(inner).astype(np.int64)
    edges[:, 0], edges[:, -1] = low, high + 1
    return edges


def _cells_task(edges: np.ndarray):
    def task(batches):
        for batch in batches:
            v = integers(batch, SCALE, len(edges))
            cells = np.empty(v.shape, np.uint8)
            for k, edge in enumerate(edges):
                cells[:, k] = np.searchsorted(edge[1:-1], v[:, k], "right")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes() for row in cells], pa.binary())],
                ["vec_id", "embedding", "cells"],
            )

    return task


def distance_tables(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared difference by dimension, cell and centroid.

    Cells that hold no integer get limits that no vector uses.
    """
    low, high = edges[:, :-1, None], edges[:, 1:, None] - 1
    c = centroids.T[:, None, :]
    below, above = low - c, c - high
    return np.maximum(np.maximum(below, above), 0) ** 2, np.maximum(np.abs(below), np.abs(above)) ** 2


def nearest_centroids(vectors, cells: np.ndarray, tables, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the lower number, and whether its
    full vector was needed.  ``vectors(rows)`` gives the full vectors of some rows."""
    least = np.zeros((len(cells), len(centroids)), np.int64)
    most = np.zeros_like(least)
    for k in range(cells.shape[1]):
        least += tables[0][k][cells[:, k]]
        most += tables[1][k][cells[:, k]]
    possible = least <= most.min(axis=1)[:, None]
    nearest = possible.argmax(axis=1)
    open_rows = possible.sum(axis=1) > 1
    rows = np.flatnonzero(open_rows)
    if len(rows):
        v = vectors(rows)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        for c, centroid in enumerate(centroids):
            at = np.flatnonzero(possible[rows, c])
            far = ((v[at] - centroid) ** 2).sum(axis=1)
            closer = far < best[at]
            best[at[closer]], nearest[rows[at[closer]]] = far[closer], c
    return nearest, open_rows


def _assigned(batches, edges: np.ndarray, centroids: np.ndarray):
    tables = distance_tables(edges, centroids)
    for whole in batches:
        for start in range(0, whole.num_rows, _ROWS):
            batch = whole.slice(start, _ROWS)
            cells = np.frombuffer(b"".join(column(batch, "cells").to_pylist()), np.uint8).reshape(-1, len(edges))
            full = integers(batch, SCALE, len(edges))
            nearest, _ = nearest_centroids(lambda rows: full[rows], cells, tables, centroids)
            yield batch, full, nearest


def _sums_task(edges: np.ndarray, centroids: np.ndarray):
    def task(batches):
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros(centroids.shape, np.int64)
        for _, full, nearest in _assigned(batches, edges, centroids):
            order = np.argsort(nearest, kind="stable")
            used, first = np.unique(nearest[order], return_index=True)
            counts += np.bincount(nearest, minlength=len(counts))
            sums[used] += np.add.reduceat(full[order], first, axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cluster", "n", "total"],
        )

    return task


def _clusters_task(edges: np.ndarray, centroids: np.ndarray):
    def task(batches):
        for batch, full, nearest in _assigned(batches, edges, centroids):
            far = ((full - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(far)], ["vec_id", "cluster", "distance"]
            )

    return task


def centroid_clusters(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    dimensions: int = DIMENSIONS,
    bits: int = BITS,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` of every vector, and the final centroids.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Components
    count as ``floor(SCALE * x)``, and ``distance`` is the squared distance in these units.
    The first centroids are the vectors whose ids hash lowest with ``seed``; a centroid
    without vectors stays where it is.

    Vectors that are null, of another length or hold null or non-finite components are left
    out.  Repeated rows count each; with fewer vectors than ``clusters`` there are fewer
    centroids; an empty table gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, dimensions).select(F.col("vec_id").cast("long"), "embedding")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "embedding").limit(clusters).toArrow()
    if not first.num_rows:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, dimensions), np.int64)
    centroids = integers(first.combine_chunks().to_batches()[0], SCALE, dimensions)
    kept = spread(kept)
    edges = cell_edges(kept, dimensions, bits)
    item = kept.schema["embedding"].dataType.simpleString()
    cells = written(
        kept.mapInArrow(_cells_task(edges), f"vec_id long, embedding {item}, cells binary"), "centroid_clusters", "cells"
    )
    for _ in range(rounds):
        found = (
            cells.mapInArrow(_sums_task(edges, centroids), "cluster int, n long, total array<long>")
            .groupBy("cluster")
            .agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[k]) for k in range(dimensions)])
            .collect()
        )
        centroids = centroids.copy()
        for r in found:
            centroids[r.cluster] = [total // r.n for total in r[2:]]
    placed = cells.mapInArrow(_clusters_task(edges, centroids), "vec_id long, cluster int, distance long")
    return written(placed, "centroid_clusters", "clusters"), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, its distance, the distances summed over its cluster
    and over all, and a digest of its centroid:
    ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``."""
    placed, centroids = centroid_clusters(read_table(spark, data_dir, "embeddings"))
    inertia = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [
        (k, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
        for k, total in inertia.items()
    ]
    # One row for each centroid, so the table stays small.
    by_cluster = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(by_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
