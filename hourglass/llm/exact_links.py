"""Exact links between documents that some cheaper test has put into one group.

Large groups are split into parts.  First every part is compared in itself and with one
member of its group; near copies are then mostly linked, and their pairs need no look.
Only members outside the largest linked set of their group go on to all its other parts.
So the texts of a group travel once or twice, not once for each part.  Inside a task one
matrix product over the shingles that several texts share gives all intersection sizes.
Only links that join something new leave a task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import column, small_batches, written
from hourglass.llm.components import connected_components
from hourglass.llm.shingles import shingle_sets

# A part of a group has about this many shingles, and so many documents at most.
PART_SHINGLES = 400_000
PART_ROWS = 500


def linked_forest(
    sets: list[np.ndarray], similarity: tuple[int, int]
) -> Iterator[tuple[int, int]]:
    """Pairs of positions whose sets are similar enough, without those that join
    positions already joined."""
    least, whole = similarity
    n = np.array([len(s) for s in sets], np.int64)
    m = len(sets)
    shared = np.zeros((m, m), np.float32)
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(m), n)
    _, place, uses = np.unique(values, return_inverse=True, return_counts=True)
    held = uses > 1
    number = np.cumsum(held) - 1
    keep = held[place]
    place, owner = number[place[keep]], owner[keep]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    step = 4096  # columns of the membership matrix held at once
    for start in range(0, int(held.sum()), step):
        a, b = np.searchsorted(place, [start, start + step])
        member = np.zeros((m, step), np.float32)
        member[owner[a:b], place[a:b] - start] = 1
        shared += member @ member.T
    union = n[:, None] + n[None, :] - shared
    close = whole * shared >= least * union
    root = np.arange(m)
    for i, j in zip(*np.nonzero(np.triu(close, 1))):
        if root[i] != root[j]:
            root[root == root[j]] = root[i]
            yield int(i), int(j)


def _verified(similarity: tuple[int, int]):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        sets: list[np.ndarray] = []
        current = None

        def links() -> pa.RecordBatch:
            found = list(linked_forest(sets, similarity)) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[p[k]] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

        for batch in small_batches(batches, "text"):
            tiles = column(batch, "tile").to_pylist()
            rows = zip(
                tiles,
                column(batch, "doc_id").to_pylist(),
                shingle_sets(column(batch, "text")),
            )
            for tile, doc_id, one in rows:
                if tile != current:
                    if sets:
                        yield links()
                    ids, sets, current = [], [], tile
                ids.append(doc_id)
                sets.append(one)
        if sets:
            yield links()

    return task


def _compared(tiled: DataFrame, similarity: tuple[int, int]) -> DataFrame:
    """Links between the texts of each tile; ``tiled`` has ``tile, node, text``."""
    n = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled.select("tile", F.col("node").alias("doc_id"), "text")
        .repartition(n, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_verified(similarity), "a long, b long")
    )


def _tiles(placed: DataFrame, everywhere) -> DataFrame:
    """A ``tile`` for each part of a group, with the part's rows and those ``everywhere``."""
    parts = F.when(everywhere, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    return placed.withColumn("at", F.explode(parts)).withColumn("tile", F.xxhash64("component", "at"))


def exact_links(
    docs: DataFrame, groups: DataFrame, classes: DataFrame, similarity: tuple[int, int]
) -> DataFrame:
    """``a, b``: links inside the groups that connect all that is linked there.

    ``groups`` has ``node, component`` (the smallest node of the group), ``classes`` the
    ``n_shingles`` of every node; two documents are linked when ``whole * intersection >=
    least * union`` of their shingle sets, with ``similarity = (least, whole)``.
    """
    sized = groups.join(classes.select("node", "n_shingles"), "node")
    parts = sized.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("n_shingles") / PART_SHINGLES), F.ceil(F.count("*") / PART_ROWS))
        .cast("int")
        .alias("parts")
    )
    placed = groups.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    placed = written(placed, "exact_links", "placed")
    # Most texts are in no group, so the others are set aside once for both comparisons.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").where("text IS NOT NULL")
    texts = written(texts.join(placed.hint("merge"), "node"), "exact_links", "texts")
    within = _tiles(texts, F.col("node") == F.col("component"))
    links = written(_compared(within, similarity), "exact_links", "within")
    split = placed.where("parts > 1")
    if split.isEmpty():
        return links
    linked = connected_components(links).withColumnRenamed("component", "linked")
    split = split.join(linked, "node", "left").withColumn("linked", F.coalesce("linked", "node"))
    largest = (
        split.groupBy("component", "linked")
        .count()
        .groupBy("component")
        .agg(F.max_by("linked", F.struct("count", "linked")).alias("largest"), F.count("*").alias("n_linked"))
        .where("n_linked > 1")
    )
    across = _tiles(split.join(largest, "component"), F.col("linked") != F.col("largest")).select("node", "tile")
    across = texts.where("parts > 1").select("node", "text").join(across.hint("merge"), "node")
    return links.union(written(_compared(across, similarity), "exact_links", "across"))
