"""Scoring with latent factors: pair scores, top-k products and nearest neighbours.

Pair scores are joins plus a higher-order-function dot product, all inside the
JVM.  Ranking every product for every user needs each user compared with each
product; instead of materialising those pairs, the product catalog is
broadcast in bounded chunks and each task scores a batch of users against a
chunk with matrix products, longest factors first and only while a product can
still be among the best ``k`` of a user (ties by key).  With several chunks the per-chunk winners -- at most ``k`` per user and
chunk -- are merged by a keyed window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.operators.parallel import spread

# Upper bound on the factor values broadcast to every task at once.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
# Rows of the query side scored in one matrix product inside a task.
QUERY_BATCH = 256
# Items that every query is compared with; later ones only while they can still win.
FIRST_ITEMS = 512


def checked_broadcast(df: DataFrame, row_bytes: int, max_bytes: int = MAX_BROADCAST_BYTES):
    """``F.broadcast(df)`` when ``count * row_bytes`` fits ``max_bytes``, else ``df``.

    The count is one cheap aggregate; a side that outgrows the bound falls back to
    a shuffle join instead of failing or flooding executor memory.
    """
    n = df.count()
    return F.broadcast(df) if n * row_bytes <= max_bytes else df


def top_k_rows(
    scores: np.ndarray, order_rank: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``scores`` the ``k`` best columns: highest score, ties by ``order_rank``.

    Returns ``(columns, values)`` of shape ``(rows, min(k, columns))``; NaN scores
    (no similarity) are never chosen and leave -1 columns.
    """
    b, m = scores.shape
    k = min(k, m)
    if k == 0 or b == 0:
        return np.zeros((b, 0), dtype=np.int64), np.zeros((b, 0))
    s = np.where(np.isnan(scores), -np.inf, scores)
    kth = -np.partition(-s, k - 1, axis=1)[:, k - 1]
    above = s > kth[:, None]
    equal = s == kth[:, None]
    need = k - above.sum(axis=1)
    # Among ties at the boundary keep the ones first in key order.
    tie_rank = np.zeros_like(s, dtype=np.int64)
    order = np.argsort(order_rank, kind="stable")
    ranked_equal = equal[:, order]
    cum = np.cumsum(ranked_equal, axis=1)
    tie_rank[:, order] = cum
    chosen = above | (equal & (tie_rank <= need[:, None]))
    rows, cols = np.nonzero(chosen)
    cols = cols.reshape(b, k)
    vals = s[rows, cols.ravel()].reshape(b, k)
    ranks = order_rank[cols]
    sort = np.lexsort((ranks, -vals), axis=1)
    cols = np.take_along_axis(cols, sort, axis=1)
    vals = np.take_along_axis(vals, sort, axis=1)
    cols = np.where(np.isinf(vals), -1, cols)
    return cols, vals


def _catalog(items: DataFrame, key: str, features: str, normalise: bool):
    """Catalog keys in ascending order and their factor matrix (collected, size-checked)."""
    pdf = items.select(key, features).orderBy(key).toPandas()
    keys = pdf[key].to_numpy(dtype=object)
    mat = np.array(pdf[features].tolist(), dtype=np.float64).reshape(len(pdf), -1)
    if normalise:
        norms = np.linalg.norm(mat, axis=1)
        keep = norms > 0
        keys, mat = keys[keep], mat[keep] / norms[keep, None]
    return keys, mat


def _catalog_chunks(
    items: DataFrame, item_key: str, features: str, cosine: bool, max_bytes: int
) -> Iterator[Broadcast]:
    """The catalog as broadcast ``(keys, factors, rank of each key)`` of bounded size."""
    n_items = items.count()
    first = items.select(F.size(features).alias("d")).limit(1).collect()
    row_bytes = 8 * max(first[0]["d"] if first else 0, 1) + 64
    n_chunks = max(1, math.ceil(n_items / max(1, max_bytes // row_bytes)))
    for c in range(n_chunks):
        chunk = items
        if n_chunks > 1:
            chunk = items.where(F.pmod(F.xxhash64(item_key), F.lit(n_chunks)) == c)
        keys, mat = _catalog(chunk, item_key, features, cosine)
        order_rank = np.argsort(np.argsort(keys.astype(str), kind="stable"), kind="stable")
        yield items.sparkSession.sparkContext.broadcast((keys, mat, order_rank))


def _leave_out(scores: np.ndarray, columns: pd.Index, listed: pd.Series) -> None:
    """Blank, in each row of ``scores``, the columns of the keys listed for it."""
    rows = np.repeat(np.arange(len(listed)), [len(keys) for keys in listed])
    if len(rows):
        found = columns.get_indexer(np.concatenate([np.asarray(k, dtype=object) for k in listed]))
        known = (found >= 0) & (found < scores.shape[1])
        scores[rows[known], found[known]] = np.nan


class _LongestFirst:
    """A catalog by falling length of its vectors, to find best dot products early.

    A dot product is at most the product of both lengths.  Once a query's ``k`` best
    so far exceed that bound for the next item, no later item can be among them.
    """

    def __init__(self, keys: np.ndarray, factors: np.ndarray, key_rank: np.ndarray):
        lengths = np.linalg.norm(factors, axis=1)
        order = np.argsort(-lengths, kind="stable")
        self.keys, self.factors, self.key_rank = keys[order], factors[order], key_rank[order]
        self.bounds = lengths[order] * (1 + 1e-9)  # more than rounding adds
        self.columns = pd.Index(self.keys)
        self.by_key = np.argsort(self.key_rank)

    def best(self, queries: np.ndarray, listed: list[pd.Series], k: int, first: int):
        """Per query the places of its ``k`` best items, -1 for none, and their scores.

        ``listed`` holds keys to leave out; ``first`` items are compared at first.
        """
        places = np.full((len(queries), min(k, len(self.keys))), -1)
        values = np.full(places.shape, -np.inf)
        lengths = np.linalg.norm(queries, axis=1)
        # Every item ties for a query of zeros, so the first keys not left out win.
        zero = (lengths == 0) & np.isfinite(self.bounds).all()
        if zero.any():
            rows = np.flatnonzero(zero)
            left_out = max((sum(len(keys.iloc[r]) for keys in listed) for r in rows), default=0)
            few = self.by_key[: k + left_out]
            scores = np.zeros((len(rows), len(few)))
            for keys in listed:
                _leave_out(scores, pd.Index(self.keys[few]), keys.iloc[rows])
            found, values[rows] = top_k_rows(scores, self.key_rank[few], k)
            places[rows] = np.where(found >= 0, few[found], -1)
        rows, size = np.flatnonzero(~zero), max(first, k)
        while len(rows):
            scores = queries[rows] @ self.factors[:size].T
            for keys in listed:
                _leave_out(scores, self.columns, keys.iloc[rows])
            places[rows], values[rows] = top_k_rows(scores, self.key_rank[:size], k)
            if size >= len(self.keys):
                break
            rows = rows[~(self.bounds[size] * lengths[rows] < values[rows, -1])]
            size *= 2
        return places, values


def top_k_matches(
    queries: DataFrame,
    query_key: str,
    items: DataFrame,
    item_key: str,
    k: int,
    features: str = "features",
    cosine: bool = False,
    exclude_self: bool = False,
    exclude: str | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Best ``k`` items per query row: ``query_key, rank, item_key, score``.

    The score is the double-precision dot product of the factor arrays, or their
    cosine when ``cosine`` (rows with all-zero factors get no matches and are never
    matched).  Ties go to the smaller item key.  ``exclude_self`` drops matches
    whose item key equals the query key; ``exclude`` names a query column listing
    further item keys to leave out.  Keys must be strings, item keys distinct.
    """
    out_schema = f"{query_key} string, rank int, {item_key} string, score double"
    results = []
    for shared in _catalog_chunks(items, item_key, features, cosine, max_broadcast_bytes):

        def score_batches(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            catalog = _LongestFirst(*shared.value)
            # All lengths are 1 for cosines, which leaves nothing to skip.
            first = len(catalog.keys) if cosine else FIRST_ITEMS
            for pdf in batches:
                for start in range(0, len(pdf), QUERY_BATCH):
                    part = pdf.iloc[start : start + QUERY_BATCH]
                    if len(part) == 0 or len(catalog.keys) == 0:
                        continue
                    q = np.array(part[features].tolist(), dtype=np.float64).reshape(len(part), -1)
                    if cosine:
                        norms = np.linalg.norm(q, axis=1)
                        q = q / np.where(norms > 0, norms, 1.0)[:, None]
                    listed = [part[exclude]] if exclude else []
                    if exclude_self:
                        listed.append(part[query_key].map(lambda key: [key]))
                    cols, vals = catalog.best(q, listed, k, first)
                    if cosine:
                        cols[norms == 0] = -1
                    qkeys = part[query_key].to_numpy(dtype=object)
                    valid = cols >= 0
                    rank = np.cumsum(valid, axis=1)
                    qi, cj = np.nonzero(valid & (rank <= k))
                    yield pd.DataFrame(
                        {
                            query_key: qkeys[qi],
                            "rank": rank[qi, cj].astype(np.int32),
                            item_key: catalog.keys[cols[qi, cj]],
                            "score": vals[qi, cj].astype(np.float64),
                        }
                    )

        results.append(
            spread(
                queries.select(
                    F.col(query_key).cast("string").alias(query_key),
                    features,
                    *([exclude] if exclude else []),
                )
            )
            .mapInPandas(score_batches, out_schema)
        )
    if len(results) == 1:
        return results[0]
    merged = results[0]
    for part in results[1:]:
        merged = merged.unionByName(part)
    w = Window.partitionBy(query_key).orderBy(F.col("score").desc(), F.col(item_key).asc())
    return (
        merged.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(query_key, F.col("rank").cast("int"), item_key, "score")
    )


def catalog_positions(
    queries: DataFrame,
    query_key: str,
    items: DataFrame,
    item_key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Where wanted items stand in each query's ranking: ``query_key, item_key, position``.

    ``queries`` carries ``features``, ``seen`` (item keys left out of the ranking),
    ``wanted`` (item keys to look up) and ``scores`` (their dot products, in the same
    order).  Items seen are not looked up.  Higher scores come first, ties by item
    key; positions start at 1.  Every catalog chunk counts the items ahead, so the
    ranking itself is never stored.
    """
    schema = f"{query_key} string, {item_key} string, ahead bigint"
    results = []
    for shared in _catalog_chunks(items, item_key, "features", False, max_broadcast_bytes):

        def count_ahead(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            keys, factors, _ = shared.value
            order = np.argsort(keys.astype(str), kind="stable")
            keys, factors = keys[order].astype(str), factors[order]
            columns = pd.Index(keys.astype(object))
            for pdf in batches:
                found = []
                for row in pdf.itertuples(index=False):
                    # Summed in factor order, as the given scores are, so that ties stay ties.
                    s = np.zeros(len(keys))
                    for j, x in enumerate(row.features):
                        s += float(x) * factors[:, j] if len(keys) else 0.0
                    _leave_out(s[None, :], columns, pd.Series([row.seen]))
                    seen = set(row.seen)
                    for item, score in zip(row.wanted, row.scores):
                        if item not in seen:
                            tied = s[: np.searchsorted(keys, item)] == score
                            ahead = int((s > score).sum() + tied.sum())
                            found.append((getattr(row, query_key), item, ahead))
                yield pd.DataFrame(found, columns=[query_key, item_key, "ahead"])

        results.append(queries.mapInPandas(count_ahead, schema))
    counts = results[0]
    if len(results) > 1:
        for part in results[1:]:
            counts = counts.unionByName(part)
        counts = counts.groupBy(query_key, item_key).agg(F.sum("ahead").alias("ahead"))
    return counts.select(query_key, item_key, (F.col("ahead") + 1).alias("position"))
