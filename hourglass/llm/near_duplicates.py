"""Near-duplicate documents by fast similarity sketches, banding and exact checks.

1. Every text becomes its set of word shingles and a sketch of ``BANDS * ROWS``
   coordinates.  The sketch hashes all shingles into bins again and again, each
   round filling only bins that are still empty; after as many rounds as there
   are bins, each bin has a round of its own, so every coordinate fills even for
   a single shingle.  Two sets agree in a coordinate with a probability equal to
   their Jaccard similarity, and the number of agreements is concentrated at
   least as well as for independent MinHash values.
2. Texts with equal sets form a class with one representative, so copies cost
   nothing further, however many there are.
3. Representatives that share a band are compared by a part of their sketches, and only
   pairs that agree in enough places join a group; sharing a template is not enough.  A
   pair of similarity 0.85 shares none of the bands with a probability of
   ``(1 - 0.85**8)**54 = 4e-8``, one of 0.8 with 5e-5.
4. Inside each group, exact intersections of the full sets decide the links.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.buckets import similar_groups
from hourglass.llm.common import (
    column,
    free_name,
    read_documents,
    small_batches,
    written,
)
from hourglass.llm.components import connected_components
from hourglass.llm.exact_links import exact_links
from hourglass.llm.shingles import mix, shingle_sets
from hourglass.operators.parallel import spread

BANDS, ROWS = 54, 8
SIMILARITY = (85, 100)  # linked: 100 * intersection >= 85 * union
# Places of the sketch that documents with a common band are compared in, one byte each.
PLACES = 128

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set of 64-bit hashes.

    Rounds ``0 .. size - 1`` put every element into a random bin, rounds ``size ..
    2 * size - 1`` put all elements into bin ``round - size``.  A bin keeps the
    smallest value of the first round that reached it.
    """
    table = np.full((len(sets), size), _EMPTY, np.uint64)
    flat = table.reshape(-1)
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(items):
            break
        value = mix(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        if turn < size:
            place = owner * size + ((value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            place = owner * size + (turn - size)
        free = flat[place] == _EMPTY
        np.minimum.at(flat, place[free], value[free])
        if turn % 4 == 3 or turn < 4:
            open_rows = (table == _EMPTY).any(axis=1)
            if not open_rows.all():
                keep = open_rows[owner]
                items, owner = items[keep], owner[keep]
    return table


def band_keys(table: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    parts = table.reshape(len(table), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = keys * np.uint64(0xD1342543DE82EF95) + parts[:, :, k]
    return mix(keys)


_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, point binary, bands array<long>"


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        sets = shingle_sets(column(batch, "text").fill_null(""))
        n = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(n)
        table = sketches([sets[i] for i in full], BANDS * ROWS)
        keys = band_keys(table, BANDS, ROWS)
        points = np.full(len(sets), None, object)
        points[full] = [row.tobytes() for row in table[:, :: BANDS * ROWS // PLACES][:, :PLACES].astype(np.uint8)]
        ends = np.zeros(len(sets) + 1, np.int32)
        ends[1:] = np.cumsum(np.where(n > 0, BANDS, 0))
        yield pa.RecordBatch.from_arrays(
            [
                column(batch, "doc_id"),
                pa.array(n),
                pa.array([int(s.sum(dtype=np.uint64)) for s in sets], pa.uint64()).view(pa.int64()),
                pa.array([int(mix(s).sum(dtype=np.uint64)) for s in sets], pa.uint64()).view(pa.int64()),
                pa.array(points, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1).view(np.int64))),
            ],
            ["doc_id", "n_shingles", "set_a", "set_b", "point", "bands"],
        )


def agreeing_sketches(similarity: tuple[int, int]):
    """The test of :func:`~hourglass.llm.buckets.similar_groups` by places that agree.

    The limit lies five standard deviations below what a pair of the least similarity
    that counts is expected to reach.
    """
    share = similarity[0] / similarity[1]
    least = PLACES * (share - 5 * math.sqrt(share * (1 - share) / PLACES))

    def related(sizes: np.ndarray, points: list[bytes]):
        table = np.frombuffer(b"".join(points), np.uint8).reshape(-1, PLACES)

        def similar(i: int, waiting: np.ndarray) -> np.ndarray:
            places = np.flatnonzero(waiting)
            return places[(table[places] == table[i]).sum(axis=1) >= least]

        return similar

    return related


def near_duplicates(docs: DataFrame, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Words are runs of non-space characters with A-Z lower-cased; a document's set
    is its distinct five-word shingles, or its whole word sequence if that is
    shorter.  Documents are linked when ``whole * intersection >= least * union`` of
    ``similarity = (least, whole)``; ``component_id`` is the smallest ``doc_id``
    reachable over links, and ``kept`` marks the document of that id.

    Null, empty and blank texts have no shingles and are linked with nothing.  Rows
    that repeat a ``doc_id`` count as one document of that id.  A row without a
    ``doc_id`` takes part in no link and keeps a null component (``kept`` true).
    Other columns are ignored.
    """
    profiles = written(
        spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(_profiles, _PROFILE),
        "near_duplicates",
        "profiles",
    )
    classes = written(
        profiles.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.min("point").alias("point")),
        "near_duplicates",
        "classes",
    )
    banded = (
        profiles.select(F.col("doc_id").alias("node"), "set_a", "set_b", "n_shingles", "bands")
        .join(classes.hint("merge"), ["node", "set_a", "set_b", "n_shingles"], "left_semi")
        .select("node", F.explode("bands").alias("key"))
    )
    points = classes.select("node", "n_shingles", "point")
    groups = similar_groups(banded, points, agreeing_sketches(similarity), "near_duplicates")
    links = written(exact_links(docs, groups, classes, similarity), "near_duplicates", "links")
    joined = connected_components(links)
    merged = classes.join(joined, "node", "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "node").alias("component_id")
    )
    return (
        profiles.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(merged.hint("merge"), ["set_a", "set_b", "n_shingles"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_of_each(docs: DataFrame, similarity: tuple[int, int] = (80, 100)) -> DataFrame:
    """``docs`` without the near duplicates: of each linked group the row with the
    smallest ``doc_id`` stays, once.  All columns are kept as they are.

    Of several rows with one ``doc_id`` the one with the smallest text stays; rows without
    a ``doc_id`` all stay.
    """
    drop = free_name(docs, "dropped_id")
    found = near_duplicates(docs, similarity)
    ids = found.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias(drop))
    ids = written(
        ids.agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where("NOT kept OR n > 1"),
        "near_duplicates",
        "not_single",
    )
    same_id = F.col("doc_id") == F.col(drop)
    single = docs.join(ids.select(drop), same_id, "left_anti")
    repeated = ids.where("kept").select(drop)
    if repeated.isEmpty():
        return single
    row = F.struct(*[F.col(c) for c in docs.columns])
    once = docs.join(repeated, same_id, "left_semi").groupBy("doc_id").agg(F.min_by(row, F.coalesce("text", F.lit(""))).alias(drop))
    return single.union(once.select(f"{drop}.*"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: copies and lightly edited texts
    share a ``component_id``, and one document of each group is ``kept``."""
    return near_duplicates(read_documents(spark, data_dir))
