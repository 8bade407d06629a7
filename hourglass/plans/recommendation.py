"""Collaborative filtering of log hours: dictionaries, ALS, scoring and ranking.

The rating of a review is ``log2(hours + 1)``.  Reviewers and products get dense
ids, most frequent first, from training rows only; held-out rows with a NULL or
unseen key cannot be scored and drop out.  Factorisation is Spark MLlib's ALS
(rank 10, non-negative, explicit feedback, regularisation 0.1, 10 iterations);
repeated user-product pairs stay separate ratings.

Stored factors (``user_factors``, ``item_factors``) are scored by joins and a
JVM-side dot product.  The product catalog is bounded, so the product side of a
join is broadcast after its size is checked; the reviewer side grows with the
data and is shuffle-joined (adaptive execution splits the few very active
reviewers' partitions).
"""

from __future__ import annotations

import math
import time

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import dot, inverse_log_target, log_target
from hourglass.operators.dictionary import fit_index, fit_indexes
from hourglass.operators.factors import checked_broadcast, top_k_matches
from hourglass.operators.metrics import rating_aggs
from hourglass.operators.skew import salted_join
from hourglass.operators.splits import random_split_side, sample_rows
from hourglass.plans.prepare import classification_rows
from hourglass.session import fresh_path, mark_complete, run_dir
from hourglass.sources.reports import report_frame, write_report
from hourglass.sources.tables import read_item_factors, read_reviews, read_user_factors

RANK = 10
MAX_ITER = 10
REG_PARAM = 0.1
SEED = 42
SAMPLE_FRACTION = 0.2
TRAIN_FRACTION = 0.8
TOP_K = 10
NEIGHBOURS = 5
FACTOR_ROW_BYTES = 8 * RANK + 96
# Every block of reviewers exchanges factors with every block of products in each
# iteration, so blocks are few and grow in number only to bound what one task holds.
MIN_BLOCKS = 10
RATINGS_PER_BLOCK = 500_000


def ratings(reviews: DataFrame) -> DataFrame:
    """Reviews whose log-hours rating is finite, with that rating."""
    return reviews.where("hours > -1 AND hours < double('Infinity')").withColumn(
        "log_hours", log_target(F.col("hours"))
    )


def fit_dictionaries(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User ids from all training rows; product ids from training rows with a user.

    Both dictionaries come from one sort of their distinct keys.
    """
    found = fit_indexes(
        {
            "product": (train.where(F.col("username").isNotNull()), "product_id"),
            "user": (train, "username"),
        }
    )
    users = found["user"].select(
        F.col("key").alias("username"), "n_rows", F.col("index").alias("user_index")
    )
    products = found["product"].select(
        F.col("key").alias("product_id"), "n_rows", F.col("index").alias("product_index")
    )
    return users, products


def index_rows(rows: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Attach both ids; rows with a NULL or unseen user or product drop out.

    The product dictionary (a bounded catalog) is broadcast after a size check;
    the user dictionary grows with the data, so it is joined with very active
    reviewers spread over several tasks.  ``rows`` must carry ``row_id``.
    """
    product_side = checked_broadcast(products.select("product_id", "product_index"), 64)
    out = salted_join(rows, users.select("username", "user_index"), "username")
    return out.join(product_side, "product_id", "inner")


def als_estimator(blocks: int, rank: int = RANK, reg: float = REG_PARAM) -> ALS:
    """The recommender's settings; at most ``blocks`` tasks solve factors at once."""
    return ALS(
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        rank=rank,
        maxIter=MAX_ITER,
        regParam=reg,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=SEED,
        userCol="user_index",
        itemCol="product_index",
        ratingCol="log_hours",
    )


def rating_blocks(spark: SparkSession, n_ratings: int) -> int:
    """How many blocks of users and of products a fit on ``n_ratings`` is divided into,
    at most the session's shuffle partitions."""
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(most, max(MIN_BLOCKS, math.ceil(n_ratings / RATINGS_PER_BLOCK)))


def fit_als(
    indexed: DataFrame, blocks: int | None = None, rank: int = RANK, reg: float = REG_PARAM
) -> ALSModel:
    """Fit on integer ids; ALS requires ids that fit in an int.

    ``blocks`` of users and of products bound the tasks that work at once; by default
    they follow the number of ratings (:func:`rating_blocks`).
    """
    data = indexed.select(
        F.col("user_index").cast("int").alias("user_index"),
        F.col("product_index").cast("int").alias("product_index"),
        "log_hours",
    )
    if blocks:
        return als_estimator(blocks, rank, reg).fit(data)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        blocks = rating_blocks(indexed.sparkSession, data.count())
        return als_estimator(blocks, rank, reg).fit(data)
    finally:
        data.unpersist()


def _known_factors(spark, data_dir):
    users = read_user_factors(spark, data_dir).select(
        "username", "user_index", F.col("features").alias("user_features")
    )
    items = read_item_factors(spark, data_dir).select(
        "product_id", "item_index", F.col("features").alias("item_features")
    )
    return users, checked_broadcast(items, FACTOR_ROW_BYTES)


def _scored_reviews(spark: SparkSession, data_dir: str, valid_only: bool) -> DataFrame:
    """Reviews whose user and product both have stored factors, with the prediction."""
    reviews = read_reviews(spark, data_dir)
    if valid_only:
        reviews = reviews.where(F.col("hours").isNotNull())
    users, items = _known_factors(spark, data_dir)
    joined = salted_join(reviews, users, "username").join(items, "product_id")
    return joined.withColumn("prediction", dot(F.col("user_features"), F.col("item_features")))


# ---------------------------------------------------------------- dictionaries


def _classification_train(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    split = classification_rows(read_reviews(spark, data_dir))
    return split.train(), split.dev()


def user_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids for reviewers of the training rows, most active first."""
    train, _ = _classification_train(spark, data_dir)
    return fit_index(train, "username", "user_index")


def product_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ids for products of training rows with a reviewer, most reviewed first."""
    train, _ = _classification_train(spark, data_dir)
    return fit_index(train.where(F.col("username").isNotNull()), "product_id", "product_index")


_SQL_CLS = """
SELECT *, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'dev' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS n
      FROM reviews WHERE hours IS NOT NULL AND NOT isnan(hours))
"""

USER_INDEX_SQL = f"""
SELECT username, n_rows, row_number() OVER (ORDER BY n_rows DESC, username) - 1 AS user_index
FROM (SELECT username, count(*) AS n_rows FROM ({_SQL_CLS})
      WHERE split = 'train' AND username IS NOT NULL GROUP BY username)
"""

PRODUCT_INDEX_SQL = f"""
SELECT product_id, n_rows,
       row_number() OVER (ORDER BY n_rows DESC, product_id) - 1 AS product_index
FROM (SELECT product_id, count(*) AS n_rows FROM ({_SQL_CLS})
      WHERE split = 'train' AND username IS NOT NULL AND product_id IS NOT NULL
      GROUP BY product_id)
"""


def indexed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out reviews as (user id, product id, log hours) with training dictionaries."""
    train, dev = _classification_train(spark, data_dir)
    users, products = fit_dictionaries(train)
    rows = index_rows(ratings(dev), users, products)
    return rows.select("row_id", "user_index", "product_index", "log_hours")


INDEXED_RATINGS_SQL = f"""
WITH u AS ({USER_INDEX_SQL}), p AS ({PRODUCT_INDEX_SQL})
SELECT d.row_id, u.user_index, p.product_index, log2(d.hours + 1) AS log_hours
FROM ({_SQL_CLS}) d JOIN u USING (username) JOIN p USING (product_id)
WHERE d.split = 'dev'
"""


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out reviews lack a known user, a known product, or neither."""
    train, dev = _classification_train(spark, data_dir)
    known_users = train.where(F.col("username").isNotNull()).select("username").distinct()
    known_products = (
        train.where(F.col("username").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id")
        .distinct()
    )
    dev = dev.select("row_id", "username", "product_id")
    # Semi joins never send NULL keys anywhere, and hot reviewers are salted.
    user_ok = salted_join(dev, known_users, "username", "left_semi").select(
        "row_id", F.lit(True).alias("__user_known")
    )
    product_ok = dev.join(
        checked_broadcast(known_products, 64), "product_id", "left_semi"
    ).select("row_id", F.lit(True).alias("__product_known"))
    flagged = dev.join(user_ok, "row_id", "left").join(product_ok, "row_id", "left")
    user_known = F.col("__user_known").isNotNull()
    product_known = F.col("__product_known").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("n_dev"),
        F.count_if(~user_known).alias("n_user_missing"),
        F.count_if(~product_known).alias("n_product_missing"),
        F.count_if(user_known & product_known).alias("n_scorable"),
    )


COLD_START_COVERAGE_SQL = f"""
WITH r AS ({_SQL_CLS}),
     ku AS (SELECT DISTINCT username FROM r WHERE split = 'train' AND username IS NOT NULL),
     kp AS (SELECT DISTINCT product_id FROM r WHERE split = 'train' AND username IS NOT NULL
            AND product_id IS NOT NULL),
     d AS (SELECT r.*, ku.username IS NOT NULL AS uk, kp.product_id IS NOT NULL AS pk
           FROM r LEFT JOIN ku ON r.username = ku.username
                  LEFT JOIN kp ON r.product_id = kp.product_id
           WHERE r.split = 'dev')
SELECT count(*) AS n_dev, count(*) FILTER (WHERE NOT uk) AS n_user_missing,
       count(*) FILTER (WHERE NOT pk) AS n_product_missing,
       count(*) FILTER (WHERE uk AND pk) AS n_scorable
FROM d
"""


# ---------------------------------------------------------------- stored factors


def als_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted log hours for every review whose user and product have factors."""
    scored = _scored_reviews(spark, data_dir, valid_only=False)
    return scored.select(
        "row_id",
        "user_index",
        "item_index",
        "prediction",
        inverse_log_target(F.col("prediction")).alias("predicted_hours"),
    )


_SQL_DOT = "list_sum(list_transform(list_zip(u.features, i.features), lambda x: x[1]::DOUBLE * x[2]::DOUBLE))"

ALS_SCORE_PAIRS_SQL = f"""
SELECT r.row_id, u.user_index, i.item_index, {_SQL_DOT} AS prediction,
       pow(2, {_SQL_DOT}) - 1 AS predicted_hours
FROM reviews r JOIN user_factors u ON r.username = u.username
JOIN item_factors i ON r.product_id = i.product_id
"""

_SQL_SCORED = f"""
SELECT r.*, log2(r.hours + 1) AS rating, {_SQL_DOT} AS prediction
FROM reviews r JOIN user_factors u ON r.username = u.username
JOIN item_factors i ON r.product_id = i.product_id
WHERE r.hours IS NOT NULL AND NOT isnan(r.hours)
"""


def recommender_eval_given_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and log-space error of the stored factors over reviews with hours."""
    population = read_reviews(spark, data_dir).where(F.col("hours").isNotNull()).count()
    scored = _scored_reviews(spark, data_dir, valid_only=True)
    rating = log_target(F.col("hours"))
    m = scored.agg(*rating_aggs(rating, F.col("prediction")))
    return m.select(
        F.lit(population).cast("long").alias("n_rows"),
        F.col("n").alias("n_scored"),
        "mse",
        "n_over",
        "n_under",
    )


RECOMMENDER_EVAL_GIVEN_FACTORS_SQL = f"""
SELECT (SELECT count(*) FROM reviews WHERE hours IS NOT NULL AND NOT isnan(hours)) AS n_rows,
       count(*) AS n_scored, avg((prediction - rating) * (prediction - rating)) AS mse,
       count(*) FILTER (WHERE prediction > rating) AS n_over,
       count(*) FILTER (WHERE prediction < rating) AS n_under
FROM ({_SQL_SCORED})
"""


def rating_error_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: scored reviews, log-space MSE and over/under counts."""
    scored = _scored_reviews(spark, data_dir, valid_only=True)
    rating = log_target(F.col("hours"))
    return scored.groupBy("username").agg(*rating_aggs(rating, F.col("prediction")))


RATING_ERROR_BY_USER_SQL = f"""
SELECT username, count(*) AS n, avg((prediction - rating) * (prediction - rating)) AS mse,
       count(*) FILTER (WHERE prediction > rating) AS n_over,
       count(*) FILTER (WHERE prediction < rating) AS n_under
FROM ({_SQL_SCORED}) GROUP BY username
"""


def rating_error_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: scored reviews, log-space MSE, mean rating and mean prediction."""
    scored = _scored_reviews(spark, data_dir, valid_only=True)
    rating = log_target(F.col("hours"))
    err = F.col("prediction") - rating
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(rating).alias("mean_rating"),
        F.avg("prediction").alias("mean_prediction"),
    )


RATING_ERROR_BY_PRODUCT_SQL = f"""
SELECT product_id, count(*) AS n, avg((prediction - rating) * (prediction - rating)) AS mse,
       avg(rating) AS mean_rating, avg(prediction) AS mean_prediction
FROM ({_SQL_SCORED}) GROUP BY product_id
"""


def top_k_recommendations(
    spark: SparkSession, data_dir: str, k: int = TOP_K
) -> DataFrame:
    """The ``k`` products with the highest predicted log hours for every stored user."""
    users = read_user_factors(spark, data_dir)
    items = read_item_factors(spark, data_dir)
    return top_k_matches(users, "username", items, "product_id", k).select(
        "username", "rank", "product_id", "score"
    )


TOP_K_RECOMMENDATIONS_SQL = f"""
SELECT username, CAST(rank AS INTEGER) AS rank, product_id, score FROM (
  SELECT u.username, i.product_id, {_SQL_DOT} AS score,
         row_number() OVER (PARTITION BY u.username ORDER BY {_SQL_DOT} DESC, i.product_id)
           AS rank
  FROM user_factors u, item_factors i)
WHERE rank <= 10
"""


def similar_products(
    spark: SparkSession, data_dir: str, k: int = NEIGHBOURS
) -> DataFrame:
    """For every product the ``k`` others whose factors point most nearly the same way."""
    items = read_item_factors(spark, data_dir)
    neighbours = items.select(F.col("product_id").alias("neighbour_id"), "features")
    found = top_k_matches(
        items, "product_id", neighbours, "neighbour_id", k, cosine=True, exclude_self=True
    )
    return found.select("product_id", "rank", "neighbour_id", F.col("score").alias("similarity"))


# ---------------------------------------------------------------- fitting


def als_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-negative rank-10 factors for every reviewer and product with a rating."""
    rated = ratings(read_reviews(spark, data_dir)).where(
        F.col("username").isNotNull() & F.col("product_id").isNotNull()
    )
    found = fit_indexes({"product": (rated, "product_id"), "user": (rated, "username")})
    users = found["user"].select(
        F.col("key").alias("username"), "n_rows", F.col("index").alias("user_index")
    )
    products = found["product"].select(
        F.col("key").alias("product_id"), "n_rows", F.col("index").alias("product_index")
    )
    model = fit_als(index_rows(rated, users, products))
    user_side = model.userFactors.join(
        users.select(F.col("user_index").cast("int").alias("id"), "username"), "id"
    ).select(F.lit("user").alias("side"), F.col("username").alias("key"), "features")
    product_side = model.itemFactors.join(
        F.broadcast(products.select(F.col("product_index").cast("int").alias("id"), "product_id")),
        "id",
    ).select(F.lit("product").alias("side"), F.col("product_id").alias("key"), "features")
    return user_side.unionByName(product_side)


def _sample_and_split(reviews: DataFrame) -> DataFrame:
    sampled = sample_rows(ratings(reviews), SAMPLE_FRACTION, SEED, key="row_id")
    return sampled.withColumn(
        "split", random_split_side(F.col("row_id"), TRAIN_FRACTION, SEED)
    )


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20% Bernoulli sample (seeded by row id) of reviews with hours."""
    return sample_rows(ratings(read_reviews(spark, data_dir)), SAMPLE_FRACTION, SEED).select(
        "row_id"
    )


def random_train_dev_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with hours to 'train' with probability 0.8, else 'dev', by seeded row hash."""
    rows = ratings(read_reviews(spark, data_dir))
    return rows.select(
        "row_id", random_split_side(F.col("row_id"), TRAIN_FRACTION, SEED).alias("split")
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows on each side of the random 80/20 split of reviews with hours."""
    return (
        random_train_dev_split(spark, data_dir)
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def recommend_hours_als(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sample, split, index, factorise, score held-out pairs, save the parts, report.

    Returns ``n_train, n_dev, n_scored, mse, n_over, n_under``.  The user and
    product dictionaries, the ALS model and the report go to ``output_dir`` (by
    default a fresh folder under the session's checkpoint folder).
    """
    data = _sample_and_split(read_reviews(spark, data_dir)).select(
        "row_id", "username", "product_id", "log_hours", "split"
    )
    train = data.where(F.col("split") == "train")
    dev = data.where(F.col("split") == "dev")
    counts = {r["split"]: r["n"] for r in data.groupBy("split").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    users, products = fit_dictionaries(train)
    indexed = index_rows(train, users, products).persist()
    indexed.count()
    start = time.perf_counter()
    model = fit_als(indexed)
    fit_seconds = time.perf_counter() - start
    indexed.unpersist()
    scored = model.transform(
        index_rows(dev, users, products).select(
            F.col("user_index").cast("int").alias("user_index"),
            F.col("product_index").cast("int").alias("product_index"),
            "log_hours",
        )
    ).withColumn("prediction", F.col("prediction").cast("double"))
    m = scored.agg(*rating_aggs(F.col("log_hours"), F.col("prediction"))).collect()[0]
    out = output_dir or run_dir(spark, "recommend_hours_als")
    parts = fresh_path(spark, out, "best_recommendation_pipeline")
    save_recommender(users, products, model, parts)
    mark_complete(spark, parts)
    mse = "nan" if m["mse"] is None else f"{m['mse']:.2f}"
    lines = [
        "Recommendation Task Results",
        "=" * 28,
        f"MSE (log_hours): {mse}",
        f"Overpredicted: {m['n_over']}",
        f"Underpredicted: {m['n_under']}",
        f"Training Time: {fit_seconds:.2f}s",
    ]
    write_report(report_frame(spark, lines), fresh_path(spark, out, "recommendation_results"))
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("dev", 0), m["n"], m["mse"], m["n_over"],
          m["n_under"])],
        "n_train bigint, n_dev bigint, n_scored bigint, mse double, n_over bigint, "
        "n_under bigint",
    )


def rating_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of simple averages on held-out ratings, which a recommender must beat.

    The first 80% of rated reviews give the means; scored are the later ones whose
    reviewer and product both occur among them.
    """
    reviews = read_reviews(spark, data_dir).where("hours > -1 AND hours < double('Infinity')")
    split = classification_rows(reviews)
    train, dev = (
        rows.where("username IS NOT NULL AND product_id IS NOT NULL").select(
            "row_id", "username", "product_id", log_target(F.col("hours")).alias("rating")
        )
        for rows in (split.train(), split.dev())
    )
    overall = F.lit(train.agg(F.avg("rating")).collect()[0][0]).cast("double")
    users = train.groupBy("username").agg(F.avg("rating").alias("by_user"))
    products = train.groupBy("product_id").agg(F.avg("rating").alias("by_product"))
    scored = salted_join(dev, users, "username").join(checked_broadcast(products, 64), "product_id")
    predictions = {
        "global_mean": overall,
        "user_mean": F.col("by_user"),
        "product_mean": F.col("by_product"),
        "user_and_product": F.col("by_user") + F.col("by_product") - overall,
    }
    columns = []
    for name, prediction in predictions.items():
        gap = prediction - F.col("rating")
        columns.append(
            F.struct(
                F.lit(name).alias("baseline"),
                F.count(F.lit(1)).alias("n"),
                F.avg(gap * gap).alias("mse"),
                F.count_if(gap > 1e-9).alias("n_over"),
                F.count_if(gap < -1e-9).alias("n_under"),
            )
        )
    return scored.agg(F.array(*columns).alias("rows")).select(F.inline("rows"))


RATING_BASELINES_SQL = """
WITH v AS (SELECT *, log2(hours + 1) AS rating, row_number() OVER (ORDER BY row_id) - 1 AS pos,
                  count(*) OVER () AS total
           FROM reviews WHERE hours > -1 AND NOT isnan(hours) AND NOT isinf(hours)),
     k AS (SELECT *, pos < floor(0.8 * total) AS train FROM v
           WHERE username IS NOT NULL AND product_id IS NOT NULL),
     g AS (SELECT avg(rating) AS g FROM k WHERE train),
     u AS (SELECT username, avg(rating) AS u FROM k WHERE train GROUP BY 1),
     p AS (SELECT product_id, avg(rating) AS p FROM k WHERE train GROUP BY 1),
     s AS (SELECT rating, g, u, p FROM k JOIN u USING (username) JOIN p USING (product_id), g
           WHERE NOT train),
     e AS (SELECT 'global_mean' AS baseline, g - rating AS d FROM s
           UNION ALL SELECT 'user_mean', u - rating FROM s
           UNION ALL SELECT 'product_mean', p - rating FROM s
           UNION ALL SELECT 'user_and_product', u + p - g - rating FROM s)
SELECT baseline, count(*) AS n, avg(d * d) AS mse, count(*) FILTER (WHERE d > 1e-9) AS n_over,
       count(*) FILTER (WHERE d < -1e-9) AS n_under
FROM e GROUP BY 1
"""


def save_recommender(users: DataFrame, products: DataFrame, model: ALSModel, path: str) -> str:
    """Write the user dictionary, product dictionary and ALS model as three parts
    under ``path`` (pass a fresh path, see :func:`hourglass.session.fresh_path`)."""
    users.write.mode("errorifexists").parquet(f"{path}/user_indexer")
    products.write.mode("errorifexists").parquet(f"{path}/product_indexer")
    model.write().save(f"{path}/als_model")
    return path


def load_recommender(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, ALSModel]:
    return (
        spark.read.parquet(f"{path}/user_indexer"),
        spark.read.parquet(f"{path}/product_indexer"),
        ALSModel.load(f"{path}/als_model"),
    )


def save_recommender_parts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the recommender on all reviews with hours, save its three parts and
    reload them; returns ``part, n_rows`` counted from the reloaded parts."""
    train = ratings(read_reviews(spark, data_dir))
    users, products = fit_dictionaries(train)
    model = fit_als(index_rows(train, users, products))
    out = fresh_path(spark, output_dir or run_dir(spark, "save_recommender_parts"), "recommender")
    save_recommender(users, products, model, out)
    mark_complete(spark, out)
    u, p, reloaded = load_recommender(spark, out)
    counts = [
        ("user_indexer", u.count()),
        ("product_indexer", p.count()),
        ("als_user_factors", reloaded.userFactors.count()),
        ("als_item_factors", reloaded.itemFactors.count()),
    ]
    return spark.createDataFrame(counts, "part string, n_rows bigint")


SIMILAR_PRODUCTS_SQL = """
WITH n AS (SELECT product_id, features,
                  sqrt(list_sum(list_transform(features, lambda x: x::DOUBLE * x::DOUBLE))) AS nrm
           FROM item_factors),
     p AS (SELECT a.product_id, b.product_id AS neighbour_id,
                  list_sum(list_transform(list_zip(a.features, b.features),
                                          lambda x: x[1]::DOUBLE * x[2]::DOUBLE)) / (a.nrm * b.nrm)
                    AS similarity
           FROM n a, n b
           WHERE a.product_id <> b.product_id AND a.nrm > 0 AND b.nrm > 0)
SELECT product_id, CAST(rank AS INTEGER) AS rank, neighbour_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, neighbour_id)
    AS rank FROM p)
WHERE rank <= 5
"""
