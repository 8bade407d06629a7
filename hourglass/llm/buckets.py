"""Groups of documents that may be similar, from keys that similar documents share.

A search for similar documents gives every document some keys, so that two similar ones
share at least one.  Here the documents of each key are compared by a cheap test that no
similar pair fails, and only pairs that pass it join a group.  Sharing a key, a template
or a common passage is not enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import written
from hourglass.llm.components import connected_components

TILE_ROWS = 5000  # documents of one key that a task compares, or half of them


def shared_keys(keyed: DataFrame) -> DataFrame:
    """``node, key, size``: the rows of ``keyed`` (``node, key``) whose key several nodes share.

    Near copies share many keys; of keys with the same nodes only one is returned.
    """
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes.hint("merge"), "key")
    one_each = (
        shared.groupBy("key", "size")
        .agg(F.min("node").alias("low"), F.expr("bit_xor(xxhash64(node))").alias("nodes"))
        .groupBy("size", "low", "nodes")
        .agg(F.min("key").alias("key"))
    )
    return shared.join(one_each.select("key"), "key", "left_semi")


def spanning_pairs(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """The components of a relation between ``0 .. n - 1``, as pairs of its first place and each other.

    ``similar(i, waiting)`` gives the places related to ``i`` among those still waiting.
    Every place is looked up once, and places already tied are never compared again.
    """
    waiting = np.ones(n, bool)
    for first in range(n):
        if not waiting[first]:
            continue
        waiting[first] = False
        reached = [first]
        while reached:
            i = reached.pop()
            found = similar(i, waiting)
            waiting[found] = False
            for j in found.tolist():
                yield first, j
                reached.append(j)


def _ties_task(related: Callable):
    def ties(tile: pa.Table) -> Iterator[tuple[int, int]]:
        # Ties lead to the smallest node, so different keys of near copies give the same ones.
        tile = tile.sort_by("node")
        ids = tile["node"].to_numpy()
        points = tile["point"].to_pylist()
        for i, j in spanning_pairs(len(ids), related(tile["n_shingles"].to_numpy(), points)):
            yield ids[i], ids[j]

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            tiles = batch.column(0).to_numpy()
            cuts = np.flatnonzero(tiles[1:] != tiles[:-1]) + 1
            if rest and len(tiles) and rest[-1].column(0)[-1].as_py() != tiles[0]:
                cuts = np.concatenate(([0], cuts))
            found: list[tuple[int, int]] = []
            start = 0
            for stop in cuts.tolist():
                found.extend(ties(pa.Table.from_batches([*rest, batch.slice(start, stop - start)])))
                rest, start = [], stop
            if start < batch.num_rows:
                rest.append(batch.slice(start))
            yield _pairs(found)
        if rest:
            yield _pairs(list(ties(pa.Table.from_batches(rest))))

    return task


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.unique(np.array(found, np.int64).reshape(-1, 2), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def similar_groups(keyed: DataFrame, points: DataFrame, related: Callable, job: str) -> DataFrame:
    """``node, component``: groups that hold every pair which shares a key and passes a test.

    ``keyed`` has ``node, key``, and ``points`` has ``node, n_shingles, point``, with
    ``point`` a binary summary of the document.  ``related(sizes, points)`` prepares the
    test for the documents of a key and returns the function that
    :func:`spanning_pairs` takes.  The documents of a frequent key are split into parts,
    and every two parts are a task of their own.
    """
    shared = written(shared_keys(keyed), job, "shared")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = (
        shared.withColumn("parts", F.ceil(F.col("size") / TILE_ROWS).cast("int"))
        .withColumn("part", part)
        # With several parts a tile holds two of them, which also compares each with itself.
        .withColumn(
            "other",
            F.explode(
                F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
                    F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p != F.col("part"))
                )
            ),
        )
        .select("node", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
    )
    n = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ties = (
        tiles.join(points.hint("merge"), "node")
        .select("tile", "node", "n_shingles", "point")
        .repartition(n, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_ties_task(related), "a long, b long")
    )
    return connected_components(written(ties, job, "ties"))
