"""Documents linked by the Jaccard similarity of their word shingles, found exactly.

1. Documents with equal shingle sets form a class with one representative.
2. Two sets that are similar enough share one of the first few elements in any common
   order (``n - ceil(n * least / whole) + 1`` of ``n``).  Shingles that many documents
   have in their first places, such as those of a repeated passage, go to the end of
   the order, so that a document is found by what is rare in it.
3. Each set is also a point: its shingles are hashed into groups, more of them for a
   larger set, and the coordinates are the group counts.  Two sets share at most the sum
   of the smaller counts.  The points of documents that share a first element are packed into an
   R-tree whose nodes hold the largest count of each group and the range of set sizes.
   The same sum bounds what a set can share with anything below a node, so whole
   branches drop out; so do branches whose documents are all tied already.
4. Groups of documents tied by these bounds are compared on their full sets.

A tree over all documents would not do: counts of unrelated texts differ too little for
its upper nodes to exclude anything, and every search would visit every leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.buckets import similar_groups
from hourglass.llm.common import column, read_documents, small_batches, written
from hourglass.llm.components import connected_components
from hourglass.llm.exact_links import exact_links
from hourglass.llm.shingles import mix, shingle_sets
from hourglass.operators.parallel import spread

SIMILARITY = (80, 100)  # linked: 100 * intersection >= 80 * union
LEAST_GROUPS = 64
PER_GROUP = 8  # a larger set has enough groups for so many shingles in each, on average
FANOUT = 16  # children of a tree node
# A shingle among the first ones of more documents than this goes to the end of the order.
COMMON = 30
# So many of them, the most frequent, are told apart; the choice only affects the speed.
COMMON_SHINGLES = 1_000_000
_COUNTED_AT_ONCE = 4_000_000
_FULL = np.iinfo(np.uint8).max


def n_groups(size: int) -> int:
    """A power of two, so that the counts of a larger set can be added up to fewer groups."""
    return max(LEAST_GROUPS, 1 << ((size - 1) // PER_GROUP).bit_length())


def group_counts(one: np.ndarray) -> bytes:
    """The point of a set of shingle hashes: how many fall into each group."""
    groups = n_groups(len(one))
    counts = np.bincount((one >> np.uint64(20)).astype(np.int64) & (groups - 1), minlength=groups)
    return np.minimum(counts, _FULL).astype(np.uint8).tobytes()


class PointTree:
    """An R-tree over group counts, packed in one go in the order of set sizes.

    Sets leave the tree when they are found, so later searches pass over branches that
    hold none any more.
    """

    def __init__(self, sizes: np.ndarray, points: np.ndarray):
        self.order = np.lexsort((*points[:, :2].T, sizes))
        self.place = np.argsort(self.order)
        low = high = sizes[self.order]
        most, left = points[self.order], np.ones(len(sizes), np.int64)
        self.levels = [(low, high, most, left)]
        while len(low) > FANOUT:
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            most, left = np.maximum.reduceat(most, at, axis=0), np.add.reduceat(left, at)
            self.levels.append((low, high, most, left))

    def remove(self, places: np.ndarray) -> None:
        places = places[self.levels[0][3][places] > 0]
        for *_, left in self.levels:
            np.subtract.at(left, places, 1)
            places = places // FANOUT

    def take_similar(self, size: int, point: np.ndarray, similarity: tuple[int, int]) -> np.ndarray:
        """Remove and return the sets that may be similar to one of ``size`` with ``point``."""
        least, whole = similarity
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            low, high, most, left = self.levels[depth]
            nodes = nodes[left[nodes] > 0]
            shared = np.minimum(np.minimum(most[nodes], point).sum(axis=1), np.minimum(high[nodes], size))
            # whole * shared >= least * union, with the union as small as the node allows
            nodes = nodes[(whole + least) * shared >= least * (size + low[nodes])]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).reshape(-1)
                nodes = nodes[nodes < len(self.levels[depth - 1][0])]
        self.remove(nodes)
        return self.order[nodes]


def _point(counts: bytes, groups: int) -> np.ndarray:
    """Group counts added up to ``groups`` groups."""
    point = np.frombuffer(counts, np.uint8).astype(np.int32)
    point[point == _FULL] = 1 << 20  # only known to be at least this many
    return point.reshape(-1, groups).sum(axis=0, dtype=np.int32)


def bounded_overlap(similarity: tuple[int, int]) -> Callable:
    """The test of :func:`~hourglass.llm.buckets.similar_groups` by trees of group counts.

    There is a tree for each number of groups.  A set is in the tree of its own number and
    in that of the smallest sets it can be similar to, so any similar pair meets in one.
    """
    least, whole = similarity

    def related(sizes: np.ndarray, points: list[bytes]):
        own = [{n_groups(n), n_groups(-(-n * least // whole))} for n in sizes.tolist()]
        trees = {}
        for groups in set().union(*own):
            members = np.array([i for i, held in enumerate(own) if groups in held])
            if len(members) > 1:
                counts = np.stack([_point(points[i], groups) for i in members])
                trees[groups] = members, PointTree(sizes[members], counts), counts

        def similar(i: int, waiting: np.ndarray) -> np.ndarray:
            found = [np.zeros(0, np.int64)]
            for groups in own[i] & trees.keys():
                members, tree, counts = trees[groups]
                k = np.searchsorted(members, i)
                tree.remove(tree.place[k : k + 1])
                found.append(members[tree.take_similar(int(sizes[i]), counts[k], similarity)])
            found = np.unique(np.concatenate(found))
            return found[waiting[found]]

        return similar

    return related


def first_elements(one: np.ndarray, similarity: tuple[int, int], common: np.ndarray) -> np.ndarray:
    """The elements of a sorted set of which every similar set has one among its own first.

    Elements of ``common`` (sorted) come last.
    """
    least, whole = similarity
    n = len(one) - -(-len(one) * least // whole) + 1
    if len(common):
        held = common[np.minimum(np.searchsorted(common, one), len(common) - 1)] == one
        one = np.concatenate((one[~held], one[held]))
    return one[:n]


_PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, point binary, first array<long>"


def _profiles(similarity: tuple[int, int], common: np.ndarray):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(column(batch, "text").fill_null(""))
            first = [first_elements(s, similarity, common) if len(s) else s for s in sets]
            ends = np.cumsum([0] + [len(f) for f in first]).astype(np.int32)
            flat = np.concatenate(first).view(np.int64) if first else np.zeros(0, np.int64)
            digests = [
                pa.array([int(x) for x in found], pa.uint64()).view(pa.int64())
                for found in ((s.sum(dtype=np.uint64) for s in sets), (mix(s).sum(dtype=np.uint64) for s in sets))
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    column(batch, "doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *digests,
                    pa.array([group_counts(s) for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "point", "first"],
            )

    return task


def _repeated_in_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that come first in several sets of a task, and in how many."""
    held: list[np.ndarray] = []

    def counted() -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys[n > 1]), pa.array(n[n > 1])], ["key", "n"])

    for batch in batches:
        held.append(batch.column(0).flatten().to_numpy())
        if sum(map(len, held)) > _COUNTED_AT_ONCE:
            yield counted()
            held = []
    if held:
        yield counted()


def common_shingles(first: DataFrame) -> np.ndarray:
    """The shingles that most sets have among their first elements, sorted.

    Those that no task meets twice are rare enough to be left out.
    """
    frequent = first.mapInArrow(_repeated_in_task, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = frequent.where(F.col("n") > COMMON).orderBy(F.desc("n"), "key").limit(COMMON_SHINGLES)
    return np.sort(found.select("key").toArrow()["key"].to_numpy().view(np.uint64))


def similar_documents(docs: DataFrame, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Words are runs of non-space characters with A-Z lower-cased; a document's set is its
    distinct five-word shingles, or its whole word sequence if that is shorter.
    Documents are linked when ``whole * intersection >= least * union``, with
    ``similarity = (least, whole)``; ``component_id`` is the smallest ``doc_id`` reachable
    over links, the document's own included.

    Null, empty and blank texts have no shingles and are linked with nothing.  Rows that
    repeat a ``doc_id`` count as one document of that id; a row without a ``doc_id`` takes
    part in no link and has a null component.  Other columns are ignored.
    """
    texts = spread(docs.select(F.col("doc_id").cast("long"), "text"))

    nothing = np.zeros(0, np.uint64)
    plain = written(texts.mapInArrow(_profiles(similarity, nothing), _PROFILE), "shingle_join", "profiles")
    classes = written(
        plain.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("n_shingles", "set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.min("point").alias("point")),
        "shingle_join",
        "classes",
    )
    common = common_shingles(plain.select("first"))
    profiles = plain
    if len(common):
        profiles = written(texts.mapInArrow(_profiles(similarity, common), _PROFILE), "shingle_join", "ordered")
    keyed = (
        profiles.select(F.col("doc_id").alias("node"), "n_shingles", "set_a", "set_b", "first")
        .join(classes.hint("merge"), ["node", "n_shingles", "set_a", "set_b"], "left_semi")
        .select("node", F.explode("first").alias("key"))
    )
    points = classes.select("node", "n_shingles", "point")
    groups = similar_groups(keyed, points, bounded_overlap(similarity), "shingle_join")
    links = written(exact_links(docs, groups, classes, similarity), "shingle_join", "links")
    merged = classes.join(connected_components(links), "node", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "node").alias("component_id")
    )
    return (
        plain.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(merged.hint("merge"), ["n_shingles", "set_a", "set_b"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
    )


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document under exact shingle similarity: documents with
    links between them, direct or not, share a ``component_id``."""
    return similar_documents(read_documents(spark, data_dir))
