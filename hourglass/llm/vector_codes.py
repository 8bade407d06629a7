"""Short codes for vectors: eight parts, each replaced by the nearest of 16 codebook entries.

The codebooks come from k-means on every part.  Most parts keep their entry from round
to round, so each part remembers what an earlier round measured: its ``b`` closest entries
with their distances, and one outer bound, the distance of the next closest, that holds
for all others.  An entry that has since moved by ``m`` can have come closer by at most
``m``, which turns the stored distances into lower bounds.

A round measures the most promising entry exactly, in integers.  Only listed entries whose
bound does not exceed that distance are measured too, and all entries only where the outer
bound does not either.  When too many parts need that, ``b`` doubles and all lists are
measured anew, which also sets the movements back to zero.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import written
from hourglass.llm.vectors import DIMENSIONS, integers, whole_vectors
from hourglass.operators.factors import checked_broadcast
from hourglass.operators.parallel import spread
from hourglass.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
FIRST_LIST = 4  # closest entries that each part remembers at first
# Lists are measured anew once this share of the parts had to measure all entries.
RENEW_SHARE = 0.1
_ROWS = 4096  # vectors handled at once


def _squares(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(axis=-1)


def _parts(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    return integers(batch, SCALE, books.shape[0] * books.shape[2]).reshape(-1, books.shape[0], books.shape[2])


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def closest_lists(parts: np.ndarray, books: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
    """Each part's ``b`` closest entries, and their distances followed by the outer bound.

    Without further entries the outer bound is infinite.
    """
    far = np.sqrt(_squares(parts[:, :, None], books[None]).astype(np.float64))
    order = np.argsort(far, axis=2, kind="stable")
    bounds = np.take_along_axis(far, order, axis=2)
    if b >= books.shape[1]:
        bounds = np.concatenate((bounds, np.full((*bounds.shape[:2], 1), np.inf)), axis=2)
    return order[:, :, :b].astype(np.uint8), bounds[:, :, : b + 1]


def nearest_entries(
    parts: np.ndarray, near: np.ndarray, bounds: np.ndarray, books: np.ndarray, moved: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every part, its squared distance, and the length of list it took.

    ``near`` and ``bounds`` come from :func:`closest_lists`; ``moved`` is how far each
    entry has moved since.  A length beyond the list means that all entries were measured.
    Ties go to the lower entry.
    """
    b, place = near.shape[2], np.arange(books.shape[0])[None, :]
    lower = bounds[:, :, :b] - moved[place[:, :, None], near]
    outer = bounds[:, :, b] - moved.max(axis=1)[None, :]
    lead = np.take_along_axis(near, lower.argmin(axis=2)[:, :, None], axis=2)[:, :, 0].astype(np.int64)
    square = _squares(parts, books[place, lead])
    reach = np.sqrt(square.astype(np.float64)) * (1 + 1e-9) + 1e-6  # room for rounding
    rivals = lower <= reach[:, :, None]
    depth = np.where(rivals, np.arange(1, b + 1), 1).max(axis=2)
    everything = outer <= reach
    for rows, p in zip(*_split(np.argwhere((rivals.sum(axis=2) > 1) & ~everything))):
        listed = near[rows, p].astype(np.int64)
        found = _squares(parts[rows, p][:, None], books[p[:, None], listed])
        best = found.min(axis=1)
        lead[rows, p] = np.where(found == best[:, None], listed, books.shape[1]).min(axis=1)
        square[rows, p] = best
    for rows, p in zip(*_split(np.argwhere(everything))):
        found = _squares(parts[rows, p][:, None], books[p])
        lead[rows, p] = found.argmin(axis=1)
        square[rows, p] = found.min(axis=1)
        depth[rows, p] = b + 1
    return lead, square, depth


def _split(places: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Rows and parts of ``places``, in slices that keep the arrays of a step small."""
    cuts = range(_ROWS, len(places), _ROWS)
    return np.split(places[:, 0], cuts), np.split(places[:, 1], cuts)


def _lists_task(books: np.ndarray, b: int):
    def task(batches):
        for batch in _slices(batches):
            near, bounds = closest_lists(_parts(batch, books), books, b)
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(3)]
                + [
                    pa.array([row.tobytes() for row in near.reshape(n, -1)], pa.binary()),
                    pa.array([row.tobytes() for row in bounds.reshape(n, -1)], pa.binary()),
                ],
                ["vec_id", "label", "embedding", "near", "bounds"],
            )

    return task


def _assigned(batch: pa.RecordBatch, books: np.ndarray, moved: np.ndarray, b: int):
    parts = _parts(batch, books)
    near, bounds = (
        np.frombuffer(b"".join(batch.column(i).to_pylist()), kind).reshape(-1, len(books), width)
        for i, kind, width in ((3, np.uint8, b), (4, np.float64, b + 1))
    )
    return parts, *nearest_entries(parts, near, bounds, books, moved)


def _sums_task(books: np.ndarray, moved: np.ndarray, b: int):
    """Number and sum of the parts of every entry, and how many parts took which list length."""
    n_parts, n_entries, width = books.shape

    def task(batches):
        counts = np.zeros(n_parts * n_entries, np.int64)
        sums = np.zeros((width, n_parts * n_entries), np.int64)
        lengths = np.zeros(b + 2, np.int64)
        for batch in _slices(batches):
            parts, lead, _, depth = _assigned(batch, books, moved, b)
            key = (lead + np.arange(n_parts) * n_entries).reshape(-1)
            counts += np.bincount(key, minlength=len(counts))
            lengths += np.bincount(depth.reshape(-1), minlength=b + 2)
            for k in range(width):
                # A slice's sums stay far below 2**53, where doubles are exact.
                values = parts[:, :, k].reshape(-1).astype(np.float64)
                sums[k] += np.bincount(key, values, len(counts)).astype(np.int64)
        slots = [("entry", k, n, s.tolist()) for k, (n, s) in enumerate(zip(counts.tolist(), sums.T)) if n]
        slots += [("length", k, n, None) for k, n in enumerate(lengths.tolist()) if n]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*slots), (pa.string(), pa.int32(), pa.int64(), pa.list_(pa.int64())))]
            if slots
            else [pa.array([], t) for t in (pa.string(), pa.int32(), pa.int64(), pa.list_(pa.int64()))],
            ["kind", "slot", "n", "total"],
        )

    return task


def _codes_task(books: np.ndarray, moved: np.ndarray, b: int):
    def task(batches):
        for batch in _slices(batches):
            _, lead, square, _ = _assigned(batch, books, moved, b)
            codes = [row.tobytes().hex() for row in lead.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(square.sum(axis=1))],
                ["vec_id", "label", "code", "error"],
            )

    return task


def vector_codes(
    vectors: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every vector, and the codebooks.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    ``code`` holds one entry number (two hexadecimal digits) for each part, ``error`` the
    squared distance to these entries in units of ``1 / SCALE``.  The codebooks, indexed by
    part, entry and position, start with the vectors of the smallest ids.

    Vectors that are null, of another length or hold null or non-finite components are left
    out.  Repeated rows count each; with fewer vectors than ``entries`` the codebooks are
    shorter; an empty table gives no rows and empty codebooks.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, dimensions).select(F.col("vec_id").cast("long"), "label", "embedding")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    kind = kept.schema["label"].dataType.simpleString()
    if not first.num_rows:
        return spark.createDataFrame([], f"vec_id long, label {kind}, code string, error long"), np.zeros((parts, 0, 0), np.int64)
    books = integers(first.combine_chunks().to_batches()[0], SCALE, dimensions)
    books = books.reshape(len(books), parts, -1).transpose(1, 0, 2).copy()

    def with_lists(rows: DataFrame, b: int) -> DataFrame:
        schema = f"vec_id long, label {kind}, embedding array<{_item(kept)}>, near binary, bounds binary"
        return written(rows.mapInArrow(_lists_task(books, b), schema), "vector_codes", f"lists_{b}")

    b, start = min(FIRST_LIST, books.shape[1]), books
    lists = with_lists(spread(kept), b)
    for turn in range(rounds):
        moved = np.sqrt(_squares(books, start).astype(np.float64))
        found = (
            lists.mapInArrow(_sums_task(books, moved, b), "kind string, slot int, n long, total array<long>")
            .groupBy("kind", "slot")
            .agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[k]).alias(f"t{k}") for k in range(books.shape[2])])
            .collect()
        )
        books = books.copy()
        for r in found:
            if r.kind == "entry":
                books[divmod(r.slot, books.shape[1])] = [r[3 + k] // r.n for k in range(books.shape[2])]
        lengths = {r.slot: r.n for r in found if r.kind == "length"}
        if lengths.get(b + 1, 0) > RENEW_SHARE * sum(lengths.values()) and turn < rounds - 1:
            b, start = min(2 * b, books.shape[1]), books
            lists = with_lists(lists.select("vec_id", "label", "embedding"), b)
    moved = np.sqrt(_squares(books, start).astype(np.float64))
    codes = lists.mapInArrow(_codes_task(books, moved, b), f"vec_id long, label {kind}, code string, error long")
    return written(codes, "vector_codes", "codes"), books


def _item(df: DataFrame) -> str:
    return df.schema["embedding"].dataType.elementType.simpleString()


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding with its error, the error summed over its label, and a
    digest of the codebooks: ``vec_id, code, error, label_error, codebooks_sha256``."""
    codes, books = vector_codes(read_table(spark, data_dir, "embeddings"))
    by_label = codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    by_label = checked_broadcast(written(by_label, "vector_codes", "labels"), 64)
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
