"""Benchmark passages inside documents, found by SimHash fingerprints of windows.

For every length a benchmark item has, windows of that many words slide over the
documents.  A window's fingerprint holds one bit for each of 64 weighted sums over
its word shingles.  Fingerprints within ``RADIUS`` bits agree in one of eight blocks
up to ``RADIUS // 8`` bits, so tables of the blocks' neighbours return all of them.
The exact similarity of the weighted shingle sets then decides.  A document shorter than
an item is compared with it as a whole, through the shingles they share.

A window can only be similar if most of its weight lies in shingles that some item
holds; windows without that are skipped, which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import column, read_documents, small_batches
from hourglass.llm.shingles import WIDTH, mix, shingle_hashes, word_hashes
from hourglass.operators.parallel import spread
from hourglass.sources.tables import read_table

SIMILARITY = 0.8
RADIUS = 23
BLOCKS = 8
# Items sent to the tasks at once; a larger benchmark takes several passes over the documents.
ITEMS_AT_ONCE = 20_000


def _signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of each shingle."""
    bits = np.unpackbits(mix(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.float32) * 2 - 1


@lru_cache(maxsize=1)
def _near_bytes() -> np.ndarray:
    """``near[a, b]``: whether two bytes differ in at most ``RADIUS // BLOCKS`` bits."""
    values = np.arange(256, dtype=np.uint8)
    return np.bitwise_count(values[:, None] ^ values[None, :]) <= RADIUS // BLOCKS


class Benchmark:
    """Fingerprints and weighted shingles of benchmark items, by length in words."""

    def __init__(self, items: list[tuple[int, str]]):
        words, bounds = word_hashes(pa.array([t for _, t in items], pa.string()))
        sets = [shingle_hashes(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.diff(bounds)
        distinct = [np.unique(s) for s in sets]
        every = np.concatenate(distinct) if sets else np.zeros(0, np.uint64)
        self.known, which, uses = np.unique(every, return_inverse=True, return_counts=True)
        # Shingles that many items share say little about any of them.
        self.weights = (1 / (1 + np.log(uses))).astype(np.float32)
        # The items that hold known shingle k are owners[first[k] : first[k + 1]].
        owners = np.repeat(np.arange(len(items)), [len(s) for s in distinct])
        self.owners, self.first = owners[np.argsort(which, kind="stable")], np.append(0, np.cumsum(uses))
        self.totals = np.bincount(owners, self.weights[which], len(items))
        self.ids, self.sizes = [item for item, _ in items], sizes
        self.groups = []
        for size in np.unique(sizes[sizes > 0]):
            own = [i for i in np.flatnonzero(sizes == size)]
            ids = [items[i][0] for i in own]
            prints = np.array(
                [np.packbits((_signs(sets[i]) * self.weigh(sets[i])[:, None]).sum(axis=0) > 0) for i in own]
            )
            tables = [_near_bytes()[:, prints[:, k]] for k in range(BLOCKS)]
            self.groups.append((int(size), ids, [np.unique(sets[i]) for i in own], prints, tables))

    def weigh(self, shingles: np.ndarray) -> np.ndarray:
        """The weights of shingles; those of no item have weight one."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weights[at], np.float32(1))

    def similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        """Weight of the common shingles over that of all shingles of two sets."""
        both = np.intersect1d(a, b, assume_unique=True)
        common = float(self.weigh(both).sum()) if len(both) else 0.0
        return common / (float(self.weigh(a).sum()) + float(self.weigh(b).sum()) - common)

    def find(self, words: np.ndarray, least: float) -> dict[int, tuple[int, int, float]]:
        """``{item: (first word, words, similarity)}`` for the items in one text."""
        found: dict[int, tuple[int, int, float]] = {}
        whole = {}
        for size, ids, sets, prints, tables in self.groups:
            if size > len(words):
                continue
            width = min(size, WIDTH)
            if width not in whole:
                shingles = _shingles(words, width)
                at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
                held = self.known[at] == shingles
                weight = np.where(held, self.weights[at], np.float32(1))
                sums = [np.concatenate(([0.0], np.cumsum(x))) for x in (weight * held, weight)]
                whole[width] = shingles, weight, sums
            shingles, weight, (known, total) = whole[width]
            n = size - width + 1
            # Repeats inside a window can lower its distinct weight, hence the wide margin.
            mass = known[n:] - known[:-n]
            starts = np.flatnonzero((mass > 0) & (mass >= least / 2 * (total[n:] - total[:-n])))
            for first in range(0, len(starts), 4096):
                some = starts[first : first + 4096]
                self._search(found, some, n, size, shingles, weight, ids, sets, prints, tables, least)
        if WIDTH <= len(words) < self.sizes.max():
            self._compare_whole(found, words, least)
        return found

    def _compare_whole(self, found, words, least):
        """Add the items longer than the text that all of the text is similar to."""
        own = np.unique(_shingles(words, WIDTH))
        at = np.minimum(np.searchsorted(self.known, own), len(self.known) - 1)
        held = at[self.known[at] == own]
        if not len(held):
            return
        owners = [self.owners[self.first[k] : self.first[k + 1]] for k in held]
        shared = np.repeat(self.weights[held], [len(o) for o in owners])
        common = np.bincount(np.concatenate(owners), shared, len(self.ids))
        values = common / (float(self.weigh(own).sum()) + self.totals - common)
        for k in np.flatnonzero((values >= least) & (self.sizes > len(words))):
            found.setdefault(self.ids[k], (0, len(words), float(values[k])))

    def _search(self, found, starts, n, size, shingles, weight, ids, sets, prints, tables, least):
        low, high = int(starts[0]), int(starts[-1]) + n
        sums = np.zeros((high - low + 1, 64))
        np.cumsum(_signs(shingles[low:high]) * weight[low:high, None], axis=0, out=sums[1:])
        own = np.packbits(sums[starts - low + n] - sums[starts - low] > 1e-6, axis=1)
        near = np.zeros((len(starts), len(ids)), bool)
        for k, table in enumerate(tables):
            near |= table[own[:, k]]
        rows, items = np.nonzero(near)
        apart = np.bitwise_count(own[rows] ^ prints[items]).sum(axis=1, dtype=np.int64)
        for k in np.argsort(apart, kind="stable"):
            if apart[k] > RADIUS:
                break
            item, start = ids[items[k]], int(starts[rows[k]])
            if item in found:
                continue
            value = self.similarity(np.unique(shingles[start : start + n]), sets[items[k]])
            if value >= least:
                found[item] = (start, size, value)


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    return shingle_hashes(words, width) if len(words) >= width else np.zeros(0, np.uint64)


def _matches(benchmark: Benchmark, batch: pa.RecordBatch, least: float) -> list[dict]:
    """The items found in each text of a batch."""
    words, bounds = word_hashes(column(batch, "text").fill_null(""))
    # Texts that hold no shingle of any item are passed over together.
    hit = np.zeros(len(words) + 1, np.int64)
    for width in {min(size, WIDTH) for size, *_ in benchmark.groups}:
        shingles = _shingles(words, width)
        at = np.minimum(np.searchsorted(benchmark.known, shingles), len(benchmark.known) - 1)
        hit[1 : len(shingles) + 1] |= benchmark.known[at] == shingles
    hits = np.cumsum(hit)
    return [
        benchmark.find(words[a:b], least) if hits[b] > hits[a] else {}
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())
    ]


def item_blocks(benchmark: DataFrame) -> list[Benchmark]:
    """The items in blocks small enough to send to every task.  Null, empty and
    blank items are left out; repeated ones count once."""
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where("item_id IS NOT NULL AND text IS NOT NULL AND trim(text) != ''")
        .distinct()
    )
    n = -(-items.count() // ITEMS_AT_ONCE)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(n, 1)))
    rows = ([tuple(r) for r in items.where(block == k).orderBy("item_id", "text").collect()] for k in range(n))
    return [b for r in rows if r and (b := Benchmark(r)).groups]


def _report(benchmark: Benchmark, least: float):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = [
                (doc_id, item, *place)
                for doc_id, found in zip(column(batch, "doc_id").to_pylist(), _matches(benchmark, batch, least))
                for item, place in sorted(found.items())
            ]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                ["doc_id", "item_id", "first_word", "n_words", "similarity"],
            )

    return task


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: one row for each item that a
    document holds a passage of, at the window with the nearest fingerprint.

    Texts without such a passage, among them null and empty ones, give no row.
    Repeated rows give their rows each; other columns are ignored.
    """
    texts = spread(docs.select(F.col("doc_id").cast("long"), "text"))
    schema = "doc_id long, item_id long, first_word long, n_words long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        found = found.union(texts.mapInArrow(_report(block, least), schema))
    return found


def _without(benchmark: Benchmark, least: float):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield batch.filter(pa.array([not found for found in _matches(benchmark, batch, least)]))

    return task


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a passage of the benchmark."""
    for block in item_blocks(benchmark):
        docs = docs.mapInArrow(_without(block, least), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, so that they can be kept
    out of training data."""
    return benchmark_passages(read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
