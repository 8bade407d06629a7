"""Document quality by co-training two classifiers on different views.

One view is the text itself, the other what is known about the page: its source,
language and length.  Both start from labelled documents.  In each round, each view
scores all unlabelled documents and labels those it is surest of, and the other learns
from them.
At the end both are calibrated on labelled documents set aside, and their combined
score rates all documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.llm.common import column, read_documents, small_batches, written
from hourglass.llm.shingles import runs
from hourglass.operators.parallel import spread
from hourglass.sources.tables import read_table

# Training starts from at most this many labelled documents, by a hash of doc_id.
TRAINING_DOCUMENTS = 50_000
ROUNDS = 5
SURE = 0.95  # a pseudo-label needs this probability
SUREST = 1_000  # documents that a view labels in a round, good and bad ones together
PAGE_SLOTS = 64
WORD_SLOTS = 128

_CLASSES = {  # bytes counted for the text view
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:",
    "loud": b"!?",
    "symbol": b"#*$%&|<>{}=_^~\\",
    "line": b"\n",
}


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text: word statistics, shares of kinds of characters,
    and the shares of its words that fall into each of ``WORD_SLOTS`` hashed slots."""
    found = runs(texts)
    n_words = np.diff(found.bounds)
    lengths = found.ends - found.starts
    shares = []
    low = found.starts[found.bounds[:-1].clip(max=max(len(found.starts) - 1, 0))] if len(found.starts) else n_words * 0
    high = found.ends[(found.bounds[1:] - 1).clip(0)] if len(found.ends) else n_words * 0
    size = np.where(n_words > 0, high - low, 0)
    for chars in _CLASSES.values():
        table = np.zeros(256, np.int64)
        table[list(chars)] = 1
        sums = np.concatenate(([0], np.cumsum(table[found.data])))
        shares.append(np.where(n_words > 0, sums[high] - sums[low], 0) / np.maximum(size, 1))
    total = np.concatenate(([0], np.cumsum(lengths)))
    same = np.concatenate(([0, 0], np.cumsum(found.hashes[1:] == found.hashes[:-1])))[: len(found.hashes) + 1]
    a, b = found.bounds[:-1], found.bounds[1:]
    distinct = np.array([len(np.unique(found.hashes[i:j])) for i, j in zip(a.tolist(), b.tolist())])
    count = np.maximum(n_words, 1)
    slots = np.repeat(np.arange(len(texts)), n_words) * WORD_SLOTS + (found.hashes % WORD_SLOTS).astype(np.int64)
    used = np.bincount(slots, minlength=len(texts) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    return np.column_stack(
        (
            np.log1p(n_words),
            (total[b] - total[a]) / count / 10,
            distinct / count,
            np.where(n_words > 1, same[b] - same[np.minimum(a + 1, b)], 0) / count,
            *[np.sqrt(s) for s in shares],
            np.sqrt(used / count[:, None]),
        )
    ).astype(np.float32)


def page_features(sources: list, langs: list, sizes: np.ndarray) -> np.ndarray:
    """One row for each page: hashed source and language, and the length of its text."""
    out = np.zeros((len(sources), PAGE_SLOTS + 1))
    out[:, PAGE_SLOTS] = np.log1p(sizes) / 10
    for k, (source, lang) in enumerate(zip(sources, langs)):
        for part in (f"source {source}", f"lang {lang}"):
            out[k, zlib.crc32(part.encode()) % PAGE_SLOTS] = 1
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (constant last) of a ridge logistic regression by damped Newton steps."""
    x = np.column_stack((x, np.ones(len(x))))
    penalty = ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + penalty
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty @ w)
        w += step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def margin(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


class Teaching(NamedTuple):
    """What each view learns from: feature rows of both views, and the labels."""

    views: list[np.ndarray]
    labels: np.ndarray

    def with_rows(self, views: list[np.ndarray], labels: np.ndarray) -> Teaching:
        return Teaching(
            [np.concatenate(pair) for pair in zip(self.views, views)], np.concatenate((self.labels, labels))
        )


def co_train(
    views: list[np.ndarray], labels: np.ndarray, surest: Callable[[list[np.ndarray], int], list[Teaching]],
    rounds: int = ROUNDS,
) -> list[np.ndarray]:
    """Weights of both views and of their combination.

    ``labels`` holds 0 or 1 for each row.  Every fourth row only serves to calibrate.
    ``surest(weights, good)`` returns what each view labels with these weights, ``good``
    being the number of good documents among the ``SUREST``.
    """
    aside = np.arange(len(labels)) % 4 == 0 if len(labels) >= 40 else np.ones(len(labels), bool)
    start = ~aside if len(labels) >= 40 else aside
    taught = [Teaching([x[start] for x in views], labels[start])] * 2
    good = round(SUREST * labels[start].mean())
    weights = [fit_logistic(t.views[k], t.labels) for k, t in enumerate(taught)]
    for _ in range(rounds):
        by_text, by_page = surest(weights, good)
        if not len(by_text.labels) and not len(by_page.labels):
            break
        taught = [taught[0].with_rows(*by_page), taught[1].with_rows(*by_text)]
        weights = [fit_logistic(t.views[k], t.labels) for k, t in enumerate(taught)]
    margins = np.column_stack([margin(x[aside], w) for x, w in zip(views, weights)])
    return [*weights, fit_logistic(margins, labels[aside])]


_DESCRIBED = "doc_id long, source string, lang string, size long, features array<float>"


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        texts = column(batch, "text").fill_null("")
        rows = text_features(texts)
        flat = pa.array(rows.reshape(-1))  # one list of equal length for each text
        yield pa.RecordBatch.from_arrays(
            [
                *(column(batch, c) for c in ("doc_id", "source", "lang")),
                pc.utf8_length(texts).cast(pa.int64()),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), flat
                ),
            ],
            ["doc_id", "source", "lang", "size", "features"],
        )


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    text = column(batch, "features").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    sizes = column(batch, "size").to_numpy(zero_copy_only=False)
    return [text, page_features(column(batch, "source").to_pylist(), column(batch, "lang").to_pylist(), sizes)]


def _pick_surest(weights: list[np.ndarray], good: int, used: pa.Array):
    """Per task: the documents outside ``used`` that each view is surest of, as many as all
    tasks together need."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], pa.Table] = {}
        for batch in batches:
            batch = batch.filter(pc.invert(pc.is_in(column(batch, "doc_id"), used)))
            if not len(batch):
                continue
            for view, (x, w) in enumerate(zip(_views(batch), weights)):
                sure = margin(x, w)
                for label, n in ((1, good), (0, SUREST - good)):
                    signed = sure if label else -sure
                    rows = pa.Table.from_batches([batch]).append_column("sure", pa.array(signed))
                    rows = rows.filter(pa.array(signed >= math.log(SURE / (1 - SURE))))
                    if (view, label) in best:
                        rows = pa.concat_tables([best[view, label], rows])
                    order = [("sure", "descending"), ("doc_id", "ascending")]
                    best[view, label] = rows.sort_by(order).slice(0, n)
        for (view, label), rows in best.items():
            for name, value in (("view", view), ("label", label)):
                rows = rows.append_column(name, pa.array(np.full(len(rows), value, np.int32)))
            yield from rows.combine_chunks().to_batches()

    return task


def _surest_documents(described: DataFrame, weights: list[np.ndarray], good: int, used: list) -> pa.Table:
    """The documents that each view labels, chosen from all of ``described`` but those in ``used``.

    Tasks send their surest documents only; groups of tasks choose among these before the
    last choice, so that no task receives rows from all others.
    """
    pick = _pick_surest(weights, good, pa.array(used, pa.int64()))
    rows = described.mapInArrow(pick, f"{_DESCRIBED}, sure double, view int, label int")
    order = (F.desc("sure"), "doc_id")
    quota = F.when(F.col("label") == 1, good).otherwise(SUREST - good)
    rows = rows.withColumn("part", F.spark_partition_id() % 64)
    for keys in (("view", "label", "part"), ("view", "label")):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("place", place).where((F.col("place") <= SUREST) & (F.col("place") <= quota))
    return rows.toArrow()


def _teaching(rows: pa.Table, label: str) -> Teaching:
    if not len(rows):
        return Teaching([np.zeros((0, 4 + len(_CLASSES) + WORD_SLOTS)), np.zeros((0, PAGE_SLOTS + 1))], np.zeros(0))
    return Teaching(_views(rows.combine_chunks().to_batches()[0]), rows[label].to_numpy().astype(float))


def _score(weights: list[np.ndarray]):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            margins = [margin(x, w) for x, w in zip(_views(batch), weights)]
            both = margin(np.column_stack(margins), weights[2])
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), *(pa.array(1 / (1 + np.exp(-m))) for m in (both, *margins))],
                ["doc_id", "score", "text_score", "page_score"],
            )

    return task


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, text_score, page_score`` for every row: how likely it is good.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null are
    ignored.  If they lack one class, every document scores by what there is.  ``docs``
    may lack ``source`` and ``lang``, and any value may be null; empty texts are scored
    like others.  Repeated rows get a result each.
    """
    page = [
        (F.col(c) if c in docs.columns else F.lit(None)).cast("string").alias(c) for c in ("source", "lang")
    ]
    known = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
        .where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .dropDuplicates(["doc_id"])
    )
    # Labels are joined on the way to the files, so that features move between tasks once.
    described = written(
        spread(docs.select(F.col("doc_id").cast("long"), *page, "text"))
        .mapInArrow(_describe, _DESCRIBED)
        .join(known, "doc_id", "left"),
        "quality_classifier",
        "features",
    )
    labelled = (
        described.where("quality IS NOT NULL")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
        .toArrow()
    )
    if not len(labelled):
        weights = [np.zeros(4 + len(_CLASSES) + WORD_SLOTS + 1), np.zeros(PAGE_SLOTS + 2), np.zeros(3)]
    else:
        free = described.where("quality IS NULL").drop("quality")
        used: list[int | None] = []

        def surest(weights: list[np.ndarray], good: int) -> list[Teaching]:
            rows = _surest_documents(free, weights, good, used)
            used.extend(rows["doc_id"].to_pylist())
            return [_teaching(rows.filter(pc.equal(rows["view"], view)), "label") for view in (0, 1)]

        weights = co_train(*_teaching(labelled, "quality"), surest)
    return described.mapInArrow(
        _score(weights), "doc_id long, score double, text_score double, page_score double"
    )


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is as training text, and whether to keep it."""
    scores = quality_scores(read_documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return scores.withColumn("kept", F.col("score") >= 0.5)
