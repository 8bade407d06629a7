"""Serving and tuning the recommender: unseen products, hit rates, new reviewers.

Per reviewer, only sets of catalog products are gathered (never reviews), so a
very active reviewer's row is no larger than the catalog.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import dot, log_target
from hourglass.operators.factors import catalog_positions, checked_broadcast, top_k_matches
from hourglass.operators.metrics import rating_aggs
from hourglass.operators.rows import drop_missing_target
from hourglass.operators.skew import salted_join
from hourglass.operators.splits import position_cut
from hourglass.plans.recommendation import (
    FACTOR_ROW_BYTES,
    REG_PARAM,
    TOP_K,
    TRAIN_FRACTION,
    fit_als,
    fit_dictionaries,
    index_rows,
    load_recommender,
    rating_blocks,
    save_recommender,
)
from hourglass.session import fresh_path, mark_complete, run_dir
from hourglass.sources.tables import read_item_factors, read_reviews, read_user_factors

RANKS = (5, 10, 20)
REG_PARAMS = (0.01, 0.1, 1.0)
# Settings fitted side by side: the many short stages of one fit leave cores idle.
FITS_AT_ONCE = 3
HIT_DEPTHS = (1, 5, 10, 50, 100)
# Coordinate descent for new reviewers' factors stops when no value moves by more.
FOLD_IN_TOLERANCE = 1e-12


def _finite_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.where("hours > -1 AND hours < double('Infinity')").select(
        "row_id", "username", "product_id", log_target(F.col("hours")).alias("log_hours")
    )


def _named(rows: DataFrame) -> DataFrame:
    return rows.where("username IS NOT NULL AND product_id IS NOT NULL")


def _fit_and_save(rated: DataFrame, path: str, **settings) -> str:
    """Fit the recommender on ``rated`` and save its three parts under ``path``."""
    users, products = fit_dictionaries(rated)
    model = fit_als(index_rows(rated, users, products), **settings)
    save_recommender(users, products, model, path)
    mark_complete(rated.sparkSession, path)
    return path


def train_and_recommend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on every rating, save and reload the parts, and give each rated reviewer the
    ten products with the highest prediction among those they have not reviewed.

    Returns ``username, rank, product_id, prediction``.
    """
    reviews = read_reviews(spark, data_dir)
    out = output_dir or run_dir(spark, "train_and_recommend")
    path = _fit_and_save(_named(_finite_ratings(reviews)), fresh_path(spark, out, "recommender"))
    users, products, model = load_recommender(spark, path)
    items = model.itemFactors.join(
        products, F.col("id") == F.col("product_index")
    ).select("product_id", "features")
    seen = (
        _named(reviews)
        .join(checked_broadcast(products.select("product_id"), 64), "product_id", "left_semi")
        .groupBy("username")
        .agg(F.collect_set("product_id").alias("seen"))
    )
    profiles = (
        model.userFactors.join(users, F.col("id") == F.col("user_index"))
        .select("username", "features")
        .join(seen, "username")
    )
    return top_k_matches(
        profiles, "username", items, "product_id", TOP_K, exclude="seen"
    ).withColumnRenamed("score", "prediction")


def tune_recommender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Held-out error of every rank and regularisation; the best setting is refitted on
    all ratings and saved.

    The first 80% of the rated reviews are fitted, the later ones scored where
    reviewer and product are known.  One row per setting, the best one ``chosen``
    (ties go to the lower rank, then the lower regularisation).
    """
    rated = _finite_ratings(read_reviews(spark, data_dir))
    cut = position_cut(rated.select("row_id"), "row_id", TRAIN_FRACTION)
    is_train = cut.is_train(F.col("row_id"))
    named = _named(rated)
    train = named.where(is_train)
    users, products = fit_dictionaries(train)
    fitted = index_rows(train, users, products).persist(StorageLevel.MEMORY_AND_DISK)
    held = (
        index_rows(named.where(~is_train), users, products)
        .select(
            F.col("user_index").cast("int").alias("user_index"),
            F.col("product_index").cast("int").alias("product_index"),
            "log_hours",
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n_train = fitted.count()
    blocks = rating_blocks(spark, n_train)

    def held_out_error(rank: int, reg: float) -> tuple:
        scored = fit_als(fitted, blocks, rank, reg).transform(held)
        prediction = F.col("prediction").cast("double")
        m = scored.agg(*rating_aggs(F.col("log_hours"), prediction)).collect()[0]
        return rank, reg, n_train, m["n"], m["mse"], m["n_over"], m["n_under"]

    settings = [(rank, reg) for rank in RANKS for reg in REG_PARAMS] if n_train else []
    in_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        fits = [pool.submit(in_session(held_out_error), *setting) for setting in settings]
        results = [fit.result() for fit in fits]
    fitted.unpersist()
    held.unpersist()
    best = min(results, key=lambda r: (r[4] is None, r[4] or 0.0, r[0], r[1]), default=None)
    if best:
        out = output_dir or run_dir(spark, "tune_recommender")
        path = fresh_path(spark, out, "recommender")
        _fit_and_save(named, path, rank=best[0], reg=best[1])
    return spark.createDataFrame(
        [(*r, r is best) for r in results],
        "rank int, reg double, n_train bigint, n_scored bigint, mse double, n_over bigint, "
        "n_under bigint, chosen boolean",
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the products that reviewers turn to next are near the top of their lists.

    A reviewer's list ranks the catalog without what they reviewed in the first 80%
    of the reviews with hours; the later products are looked up in it.  Returns
    ``k, n_pairs, n_hits, hit_rate``.
    """
    reviews = drop_missing_target(read_reviews(spark, data_dir))
    cut = position_cut(reviews.select("row_id"), "row_id", TRAIN_FRACTION)
    items = read_item_factors(spark, data_dir).select("product_id", "features")
    is_past = cut.is_train(F.col("row_id"))
    profiles = (
        reviews.where(F.col("username").isNotNull())
        .select("username", "product_id", is_past.alias("past"))
        .join(checked_broadcast(items, FACTOR_ROW_BYTES), "product_id")
        .groupBy("username")
        .agg(
            F.collect_set(F.when(F.col("past"), F.col("product_id"))).alias("seen"),
            F.collect_set(F.when(~F.col("past"), F.struct("product_id", "features"))).alias("next"),
        )
        .where(F.size("next") > 0)
        .join(read_user_factors(spark, data_dir).select("username", "features"), "username")
        .select(
            "username",
            "features",
            "seen",
            F.transform("next", lambda x: x["product_id"]).alias("wanted"),
            F.transform("next", lambda x: dot(F.col("features"), x["features"])).alias("scores"),
        )
    )
    positions = catalog_positions(profiles, "username", items, "product_id")
    hits = [
        F.struct(
            F.lit(k).alias("k"),
            F.count(F.lit(1)).alias("n_pairs"),
            F.count_if(F.col("position") <= k).alias("n_hits"),
        )
        for k in HIT_DEPTHS
    ]
    return (
        positions.agg(F.array(*hits).alias("rows"))
        .select(F.inline("rows"))
        .withColumn("hit_rate", F.try_divide(F.col("n_hits"), F.col("n_pairs")))
    )


def nonnegative_minimum(a: np.ndarray, b: np.ndarray, max_sweeps: int = 100_000) -> np.ndarray:
    """Per row the ``u >= 0`` minimising ``u'Au - 2b'u``, by coordinate descent.

    ``a`` is ``(rows, d, d)`` and positive definite, ``b`` is ``(rows, d)``.
    """
    u = np.zeros_like(b)
    for _ in range(max_sweeps):
        before = u.copy()
        for j in range(b.shape[1]):
            rest = b[:, j] - np.einsum("rd,rd->r", a[:, j], u) + a[:, j, j] * u[:, j]
            u[:, j] = np.maximum(rest / a[:, j, j], 0.0)
        if np.abs(u - before).max(initial=0.0) <= FOLD_IN_TOLERANCE * max(1.0, u.max(initial=0.0)):
            return u
    raise RuntimeError(f"no minimum found within {max_sweeps} sweeps")


def fold_in_new_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors for reviewers the stored recommender does not know, from their ratings.

    The stored product factors stay as they are.  Each reviewer's ratings shrink to
    one small matrix and vector by partial aggregation; those are then minimised in
    batches.  Returns ``username, n_ratings, features, loss``.
    """
    items = read_item_factors(spark, data_dir).select("product_id", F.col("features").alias("v"))
    first = items.select(F.size("v").alias("d")).limit(1).collect()
    dim = first[0]["d"] if first else 0
    known = read_user_factors(spark, data_dir).select("username")
    rated = _named(_finite_ratings(read_reviews(spark, data_dir)))
    rows = salted_join(rated, known, "username", "left_anti").join(
        checked_broadcast(items, FACTOR_ROW_BYTES), "product_id"
    )
    v = [F.col("v")[i].cast("double") for i in range(dim)]
    rating = F.col("log_hours")
    upper = [(i, j) for i in range(dim) for j in range(i, dim)]
    sums = rows.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sum(rating * rating).alias("squares"),
        F.array(*[F.sum(v[i] * v[j]) for i, j in upper]).cast("array<double>").alias("products"),
        F.array(*[F.sum(rating * x) for x in v]).cast("array<double>").alias("targets"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        i, j = np.triu_indices(dim)
        for pdf in batches:
            if pdf.empty:
                continue
            n = pdf["n_ratings"].to_numpy(dtype=float)
            a = np.zeros((len(pdf), dim, dim))
            a[:, i, j] = a[:, j, i] = np.stack(pdf["products"].to_list())
            a[:, range(dim), range(dim)] += REG_PARAM * n[:, None]
            b = np.stack(pdf["targets"].to_list())
            u = nonnegative_minimum(a, b)
            loss = pdf["squares"] - 2 * (b * u).sum(axis=1) + np.einsum("ri,rij,rj->r", u, a, u)
            yield pd.DataFrame({
                "username": pdf["username"], "n_ratings": pdf["n_ratings"],
                "features": list(u), "loss": loss,
            })

    return sums.mapInPandas(
        solve, "username string, n_ratings bigint, features array<double>, loss double"
    )
