"""The most similar vectors of every vector, without comparing all pairs.

Centres fitted on a bounded sample divide the vectors into lists.  A vector is compared with
the lists nearest to its own only, in blocks: a task holds the vectors of a few near lists and
reads the vectors of those lists one batch after the other, keeping the best ten.

How many lists that takes depends on the data, so it is measured: for a few vectors the
true neighbours are found among all vectors, and as many lists are read as hold
``TARGET`` of them.  Vectors in clear clusters need few lists; for vectors that point in
all directions alike most of the work remains.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.factors import top_k_rows
from hourglass.operators.parallel import spread
from hourglass.session import run_dir
from hourglass.sources.tables import read_table

DIMENSIONS = 64
NEIGHBOURS = 10
TARGET = 0.96  # share of true neighbours that the lists read must hold
LIST_ROWS = 1000  # vectors in a list, on average, while there are at most MAX_LISTS
MAX_LISTS = 2000
SAMPLE_ROWS = 100_000  # vectors that the centres are fitted on
MEASURED = 200  # vectors whose true neighbours are found
BLOCK_ROWS = 2000  # vectors compared at once, and the fewest that share what is read for them
MAX_SHARING = 50_000  # the most vectors that share it


def usable_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, embedding`` of vectors with all components finite and not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.where((F.size("embedding") == dimensions) & finite & some).select(F.col("vec_id").cast("long"), "embedding")


def _units(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """The vectors of a batch, scaled to length 1."""
    column = batch["embedding"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    v = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)  # no overflow of squares
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """``n`` centres of length 1 that divide the sample by direction."""
    centres = sample[np.random.default_rng(7).choice(len(sample), n, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def _best(ids: np.ndarray, own: np.ndarray, similarity: np.ndarray, best, k: int):
    """The best ``k`` of those so far and a new block, ties to the lower id."""
    similarity[own[:, None] == ids[None, :]] = np.nan
    columns, values = top_k_rows(similarity, np.argsort(np.argsort(ids)), k)
    found = np.where(columns >= 0, ids[columns], np.iinfo(np.int64).max)
    values = np.where(columns >= 0, values, -np.inf)
    ids, values = np.concatenate((best[0], found), axis=1), np.concatenate((best[1], values), axis=1)
    order = np.lexsort((ids, -values), axis=1)[:, :k]
    return np.take_along_axis(ids, order, axis=1), np.take_along_axis(values, order, axis=1)


def _rows(own: np.ndarray, best) -> pa.RecordBatch:
    ids, values = best
    place = np.broadcast_to(np.arange(1, ids.shape[1] + 1, dtype=np.int32), ids.shape)
    known = values > -np.inf
    vec_id = np.broadcast_to(own[:, None], ids.shape)
    return pa.RecordBatch.from_arrays(
        [pa.array(a[known]) for a in (vec_id, place, ids, np.clip(values, -1, 1))], ["vec_id", "rank", "neighbour_id", "similarity"]
    )


_FOUND = "vec_id long, rank int, neighbour_id long, similarity double"


def _nothing(n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    return np.full((n, k), np.iinfo(np.int64).max), np.full((n, k), -np.inf)


def shared_blocks(sizes: np.ndarray, order: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per list its first block and its number of blocks, of at most about ``rows`` vectors.

    Lists near each other share a block, as they are compared with much the same lists;
    a list too large for one block has several to itself.  ``order`` has, for every list,
    all lists by distance.
    """
    first, pieces, n_blocks = np.full(len(sizes), -1), np.ones(len(sizes), int), 0
    for home, size in enumerate(sizes):
        if first[home] >= 0:
            continue
        first[home], pieces[home], room = n_blocks, max(1, math.ceil(size / rows)), rows - size
        for other in order[home] if room > 0 else ():
            if first[other] < 0 and sizes[other] <= room:
                first[other], room = n_blocks, room - sizes[other]
        n_blocks += pieces[home]
    return first, pieces


def _neighbours_task(k: int, reads: np.ndarray):
    """Rows come by block, first its own vectors and then, by list, those to compare them with.

    ``reads[a, b]`` says whether vectors of list ``a`` are compared with list ``b``.
    """

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, own, homes, vectors, best = None, [], [], [], None
        for whole in batches:
            kinds = np.stack([whole[c].to_numpy(zero_copy_only=False) for c in ("block", "other", "list")])
            cuts = np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(axis=0)) + 1
            edges = sorted({0, whole.num_rows, *cuts.tolist(), *range(0, whole.num_rows, BLOCK_ROWS)})
            for start, stop in zip(edges[:-1], edges[1:]):
                part = whole.slice(start, stop - start)
                if part["block"][0].as_py() != block:
                    if best is not None:
                        yield _rows(own, best)
                    block, own, homes, vectors, best = part["block"][0].as_py(), [], [], [], None
                if not part["other"][0].as_py():
                    own.append(part["vec_id"].to_numpy())
                    homes.append(part["list"].to_numpy())
                    vectors.append(_units(part))
                    continue
                if best is None:
                    own, homes, vectors = map(np.concatenate, (own, homes, vectors))
                    best = _nothing(len(own), k)
                ids, units = part["vec_id"].to_numpy(), _units(part)
                readers = np.flatnonzero(reads[homes, part["list"][0].as_py()])
                for at in range(0, len(readers), BLOCK_ROWS):
                    rows = readers[at : at + BLOCK_ROWS]
                    so_far = best[0][rows], best[1][rows]
                    best[0][rows], best[1][rows] = _best(ids, own[rows], vectors[rows] @ units.T, so_far, k)
        if best is not None:
            yield _rows(own, best)

    return task


def true_neighbours(vectors: DataFrame, queries: pa.Table, k: int = NEIGHBOURS) -> DataFrame:
    """The exact neighbours of a few ``queries`` among all ``vectors``."""
    own, units = queries["vec_id"].to_numpy(), _units(queries)

    def task(batches):
        best = _nothing(len(own), k)
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                part = whole.slice(start, BLOCK_ROWS)
                best = _best(part["vec_id"].to_numpy(), own, units @ _units(part).T, best, k)
        yield _rows(own, best)

    found = vectors.mapInArrow(task, _FOUND).groupBy("vec_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("similarity")).alias("s"), "neighbour_id"))), 1, k).alias("best")
    )
    return found.select("vec_id", F.posexplode("best")).select(
        "vec_id", (F.col("pos") + 1).alias("rank"), "col.neighbour_id", (-F.col("col.s")).alias("similarity")
    )


def _few(vectors: DataFrame, n_rows: int, wanted: int) -> DataFrame:
    """About ``wanted`` of the vectors, chosen by a hash of their ids."""
    return vectors.where(F.pmod(F.xxhash64("vec_id", F.lit(wanted)), F.lit(max(1, n_rows // wanted))) == 0)


def share_found(neighbours: DataFrame, vectors: DataFrame, measured: int = MEASURED) -> float:
    """The share of true neighbours in ``neighbours``, measured on some of the vectors."""
    vectors = usable_vectors(vectors)
    queries = _few(vectors, vectors.count(), measured).toArrow()
    true = true_neighbours(vectors, queries)
    last = true.groupBy("vec_id").agg(F.min("similarity").alias("least"), F.count("*").alias("n"))
    good = (F.col("similarity") >= F.col("least") - 1e-9).cast("int")
    hits = neighbours.join(F.broadcast(last), "vec_id").agg(F.sum(good)).first()[0]
    return (hits or 0) / max(1, last.agg(F.sum("n")).first()[0] or 0)


def nearest_vectors(vectors: DataFrame, k: int = NEIGHBOURS, target: float = TARGET) -> DataFrame:
    """``vec_id, rank, neighbour_id, similarity``: the ``k`` vectors of highest cosine for each.

    ``vectors`` has ``vec_id`` and ``embedding``; unusable vectors get no row.  At least
    ``target`` of the true neighbours are expected; :func:`share_found` measures it.
    """
    spark = vectors.sparkSession
    base = run_dir(spark, "nearest_vectors")
    usable = usable_vectors(vectors)
    n = usable.count()
    if n < 2:
        return spark.createDataFrame([], _FOUND)
    n_lists = min(MAX_LISTS, math.ceil(n / LIST_ROWS))
    centres = fit_centres(_units(_few(usable, n, min(n, SAMPLE_ROWS)).toArrow()), n_lists)

    def with_list(batches):
        for batch in batches:
            nearest = (_units(batch) @ centres.T).argmax(axis=1) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(nearest.astype(np.int32)), *batch.columns], ["list", "vec_id", "embedding"])

    kind = usable.schema["embedding"].dataType.simpleString()
    spread(usable).mapInArrow(with_list, f"list int, vec_id long, embedding {kind}").write.parquet(f"{base}/lists")
    lists = spark.read.parquet(f"{base}/lists")

    order = np.argsort(-(centres @ centres.T), axis=1, kind="stable")  # a list's own comes first
    place = np.argsort(order, axis=1)
    true = true_neighbours(lists.select("vec_id", "embedding"), _few(usable, n, MEASURED).toArrow(), k)
    homes = lists.select("vec_id", "list")
    pairs = true.join(homes.withColumnRenamed("list", "home"), "vec_id").join(
        homes.select(F.col("vec_id").alias("neighbour_id"), "list"), "neighbour_id"
    )
    needed = np.sort([place[r.home, r.list] + 1 for r in pairs.select("home", "list").collect()])
    n_read = int(needed[min(len(needed) - 1, int(target * len(needed)))]) if len(needed) else n_lists

    sizes = np.zeros(n_lists, int)
    for row in lists.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    # A few blocks for each core, so that the copies of a vector do not grow with the table.
    sharing = math.ceil(n / (4 * spark.sparkContext.defaultParallelism))
    first, pieces = shared_blocks(sizes, order, min(MAX_SHARING, max(BLOCK_ROWS, sharing)))
    homes = [(h, int(first[h]), int(pieces[h])) for h in range(n_lists)]
    wanted = {
        (int(other), block)
        for h, start, count in homes
        for block in range(start, start + count)
        for other in order[h, :n_read]
    }
    homes = spark.createDataFrame(homes, "list int, first int, pieces int")
    wanted = spark.createDataFrame(sorted(wanted), "list int, block int")
    block = (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("pieces"))).cast("int")
    own = lists.join(F.broadcast(homes), "list").select(block.alias("block"), F.lit(False).alias("other"), "list", "vec_id", "embedding")
    others = lists.join(F.broadcast(wanted), "list").select("block", F.lit(True).alias("other"), "list", "vec_id", "embedding")
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        own.union(others)
        .repartition(n_parts, "block")
        .sortWithinPartitions("block", "other", "list")
        .mapInArrow(_neighbours_task(k, place < n_read), _FOUND)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar embeddings of every embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"))
