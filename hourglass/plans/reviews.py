"""Per-review derivations, splits, labels and exact statistics of hours.

Every function takes ``(spark, data_dir)``, reads the review table from
``data_dir`` and returns a lazy DataFrame (statistics that feed a later step are
computed eagerly with bounded aggregates and appear as literals in the plan).
The ``*_SQL`` constants state the same results in plain SQL over a ``reviews``
table; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StructField,
    StructType,
)

from hourglass.functions import (
    clean_double,
    inverse_log_target,
    log_target,
    valid_year,
    word_count,
    year_prefix,
)
from hourglass.operators.order_stats import (
    exact_median,
    exact_percentile,
    grouped_medians_frame,
)
from hourglass.operators.parallel import spread
from hourglass.operators.rows import binarize_target, trim_upper_tail
from hourglass.operators.splits import contiguous_folds as fold_bounds
from hourglass.operators.splits import temporal_side
from hourglass.plans.prepare import (
    TEMPORAL_CUTOFF,
    classification_rows,
    regression_rows,
    with_features,
)
from hourglass.sources.tables import read_reviews, read_table

# Shared SQL fragments (DuckDB dialect) for the statements below.
_SQL_WORDS = r"len(regexp_extract_all(text, '[^\s\x0b\x1c-\x1f\x85\p{Z}]+'))"
_SQL_YEAR = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(year(try_strptime(date, '%Y-%m-%d')) AS INTEGER) END"
)
_SQL_VALID = "hours IS NOT NULL AND NOT isnan(hours)"


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per review text, counted like a plain white-space split."""
    reviews = spread(read_table(spark, data_dir, "reviews").select("row_id", "text"))
    return reviews.select("row_id", word_count(F.col("text")).alias("word_count"))


REVIEW_WORD_COUNT_SQL = f"SELECT row_id, CAST({_SQL_WORDS} AS INTEGER) AS word_count FROM reviews"


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five model features and the review year, NULLs kept."""
    reviews = read_table(spark, data_dir, "reviews")
    return with_features(reviews).select(
        "row_id", "review_word_count", "products", "page_order", "early_access", "page", "year"
    )


REVIEW_FEATURES_SQL = f"""
SELECT row_id, CAST({_SQL_WORDS} AS INTEGER) AS review_word_count, products, page_order,
       CAST(early_access AS INTEGER) AS early_access, page, {_SQL_YEAR} AS year
FROM reviews
"""


def review_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year from a validated date, and from the first four characters unvalidated."""
    reviews = read_table(spark, data_dir, "reviews")
    return reviews.select(
        "row_id",
        valid_year(F.col("date")).alias("year"),
        year_prefix(F.col("date")).alias("year_prefix"),
    )


REVIEW_YEARS_SQL = f"""
SELECT row_id, {_SQL_YEAR} AS year,
       CASE WHEN regexp_full_match(substr(date, 1, 4), '[0-9]{{4}}')
            THEN CAST(substr(date, 1, 4) AS INTEGER) END AS year_prefix
FROM reviews
"""


def log_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours on the log2(hours + 1) scale and back."""
    reviews = read_table(spark, data_dir, "reviews")
    clean = clean_double(F.col("hours"))
    return reviews.select(
        "row_id",
        clean.alias("hours_clean"),
        log_target(clean).alias("log_hours"),
        inverse_log_target(log_target(clean)).alias("hours_back"),
    )


LOG_HOURS_SQL = """
SELECT row_id, h AS hours_clean, log2(h + 1) AS log_hours, pow(2, log2(h + 1)) - 1 AS hours_back
FROM (SELECT row_id, CASE WHEN isnan(hours) THEN NULL ELSE hours END AS h FROM reviews)
"""


def regression_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-order 80/20 split by position over all reviews, then reviews without hours dropped."""
    split = regression_rows(read_reviews(spark, data_dir))
    return split.rows.select("row_id", "split", "hours")


REGRESSION_SPLIT_SQL = f"""
WITH o AS (SELECT row_id, hours, row_number() OVER (ORDER BY row_id) - 1 AS pos,
                  count(*) OVER () AS n FROM reviews)
SELECT row_id, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'dev' END AS split, hours
FROM o WHERE {_SQL_VALID}
"""


def classification_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews without hours dropped, then a file-order 80/20 split by position."""
    split = classification_rows(read_reviews(spark, data_dir))
    return split.rows.select("row_id", "split", "hours")


_SQL_CLASSIFICATION_ROWS = f"""
SELECT *, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'dev' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS n
      FROM reviews WHERE {_SQL_VALID})
"""

CLASSIFICATION_SPLIT_SQL = f"SELECT row_id, split, hours FROM ({_SQL_CLASSIFICATION_ROWS})"


def year_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with hours and a valid year, as 'early' (<= 2014) or 'late' (>= 2015)."""
    reviews = read_reviews(spark, data_dir)
    year = valid_year(F.col("date"))
    return (
        reviews.where(F.col("hours").isNotNull())
        .select("row_id", year.alias("year"))
        .where(F.col("year").isNotNull())
        .withColumn("cohort", temporal_side(F.col("year"), TEMPORAL_CUTOFF))
    )


YEAR_COHORTS_SQL = f"""
SELECT row_id, year, CASE WHEN year <= 2014 THEN 'early' ELSE 'late' END AS cohort
FROM (SELECT row_id, {_SQL_YEAR} AS year FROM reviews WHERE {_SQL_VALID})
WHERE year IS NOT NULL
"""


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous, unshuffled folds over the regression training rows."""
    train = regression_rows(read_reviews(spark, data_dir)).train().select("row_id")
    bounds = fold_bounds(train, "row_id", 5)
    return train.select("row_id", bounds.fold(F.col("row_id")).alias("fold"))


_SQL_REGRESSION_TRAIN = f"""
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos,
                      count(*) OVER () AS n FROM reviews)
WHERE pos < floor(0.8 * n) AND {_SQL_VALID}
"""

CONTIGUOUS_FOLDS_SQL = f"""
WITH t AS (SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS q, count(*) OVER () AS m
           FROM ({_SQL_REGRESSION_TRAIN})),
     s AS (SELECT *, m // 5 AS base, m % 5 AS extra FROM t)
SELECT row_id, CAST(CASE WHEN q < extra * (base + 1) THEN q // (base + 1)
                         ELSE extra + (q - extra * (base + 1)) // base END AS INTEGER) AS fold
FROM s
"""


def median_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """High (1) / low (0) hours against the exact median of classification training hours."""
    split = classification_rows(read_reviews(spark, data_dir))
    _, threshold = exact_median(split.train().select("hours"), "hours")
    return binarize_target(split.rows, threshold).select(
        "row_id", "split", F.lit(threshold).cast("double").alias("threshold"), "target_class"
    )


MEDIAN_CLASS_LABELS_SQL = f"""
WITH r AS ({_SQL_CLASSIFICATION_ROWS}),
     m AS (SELECT median(hours) AS threshold FROM r WHERE split = 'train')
SELECT row_id, split, threshold, CAST(hours > threshold AS INTEGER) AS target_class FROM r, m
"""


def trimmed_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression training rows with hours at most the exact training 90th percentile."""
    train = regression_rows(read_reviews(spark, data_dir)).train()
    kept, threshold = trim_upper_tail(train, "hours", 0.9)
    return kept.select("row_id", "hours", F.lit(threshold).cast("double").alias("threshold"))


TRIMMED_TRAINING_ROWS_SQL = f"""
WITH t AS ({_SQL_REGRESSION_TRAIN}), q AS (SELECT quantile_cont(hours, 0.9) AS threshold FROM t)
SELECT row_id, hours, threshold FROM t, q WHERE hours <= threshold
"""


def training_median_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact median of hours over the classification training rows."""
    train = classification_rows(read_reviews(spark, data_dir)).train()
    n, median = exact_median(train.select("hours"), "hours")
    schema = StructType(
        [StructField("n_train", LongType()), StructField("median_hours", DoubleType())]
    )
    return spark.createDataFrame([(n, median)], schema)


TRAINING_MEDIAN_HOURS_SQL = f"""
SELECT count(*) AS n_train, median(hours) AS median_hours
FROM ({_SQL_CLASSIFICATION_ROWS}) WHERE split = 'train'
"""


def training_hours_p90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and exact, interpolated 90th percentile of regression training hours."""
    train = regression_rows(read_reviews(spark, data_dir)).train()
    n, p90 = exact_percentile(train.select("hours"), "hours", 0.9)
    schema = StructType([StructField("n_train", LongType()), StructField("p90", DoubleType())])
    return spark.createDataFrame([(n, p90)], schema)


TRAINING_HOURS_P90_SQL = f"""
SELECT count(*) AS n_train, quantile_cont(hours, 0.9) AS p90 FROM ({_SQL_REGRESSION_TRAIN})
"""


def hours_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review year: reviews, reviews with hours, mean and exact median hours."""
    reviews = read_reviews(spark, data_dir).select(
        valid_year(F.col("date")).alias("year"), "hours"
    )
    stats = reviews.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("hours").alias("n_hours"),
        F.avg("hours").alias("mean_hours"),
    )
    medians = grouped_medians_frame(reviews, "hours", ["year"]).withColumnRenamed(
        "median", "median_hours"
    )
    return stats.join(
        F.broadcast(medians), stats["year"].eqNullSafe(medians["year"]), "left"
    ).select(stats["year"], "n_reviews", "n_hours", "mean_hours", "median_hours")


HOURS_STATS_BY_YEAR_SQL = f"""
SELECT {_SQL_YEAR} AS year, count(*) AS n_reviews,
       count(*) FILTER (WHERE {_SQL_VALID}) AS n_hours,
       avg(hours) FILTER (WHERE {_SQL_VALID}) AS mean_hours,
       median(hours) FILTER (WHERE {_SQL_VALID}) AS median_hours
FROM reviews GROUP BY 1
"""

QUANTILE_PROBABILITIES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_hours_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of hours (rank error at most N / accuracy), chosen explicitly
    where an exact pass is too costly.  One partial aggregate with a mergeable sketch."""
    reviews = read_reviews(spark, data_dir)
    probs = list(QUANTILE_PROBABILITIES)
    qs = reviews.agg(
        F.percentile_approx("hours", probs, accuracy).alias("q")
    )
    return qs.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q")))
    ).select(F.col("col.p").alias("p"), F.col("col.q").alias("hours_q"))


def prepare_log_hours_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scan of reviews with hours, plus the log-hours rating of the recommender."""
    reviews = read_reviews(spark, data_dir)
    return reviews.where(F.col("hours").isNotNull()).select(
        "row_id", "username", "hours", "products", "product_id", "page_order", "date",
        "text", "early_access", "page", log_target(F.col("hours")).alias("log_hours"),
    )


PREPARE_LOG_HOURS_REVIEWS_SQL = f"""
SELECT row_id, username, hours, products, product_id, page_order, date, text, early_access,
       page, log2(hours + 1) AS log_hours
FROM reviews WHERE {_SQL_VALID}
"""
