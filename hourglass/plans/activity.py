"""Catalog and reviewer analytics over the review table.

Per-product and per-reviewer statistics group by keys that are heavily skewed
(one product holds about a tenth of the reviews, three reviewers about 5%):
counts and sums use partial aggregation, and exact medians use
:func:`~hourglass.operators.order_stats.grouped_medians_frame`, which narrows
hot groups instead of holding their values in one task.

Duplicate detection compares reviews by a SHA-256 of all their columns, so only
that hash and the row id are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import valid_year
from hourglass.operators.factors import checked_broadcast
from hourglass.operators.order_stats import grouped_medians_frame
from hourglass.operators.skew import salted_join
from hourglass.sources.tables import read_reviews, read_table

# Columns a repeated review shares with its original.
REVIEW_CONTENT = (
    "username", "hours", "products", "product_id", "page_order", "date", "text",
    "early_access", "page",
)


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, cond, how)


def product_hours_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product (NULL is a product group): reviews, reviews with hours, mean and
    exact median hours."""
    reviews = read_reviews(spark, data_dir).select("product_id", "hours")
    stats = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("hours").alias("n_hours"),
        F.avg("hours").alias("mean_hours"),
    )
    medians = grouped_medians_frame(reviews, "hours", ["product_id"]).withColumnRenamed(
        "median", "median_hours"
    )
    joined = _null_safe_join(stats, medians, ["product_id"], "left")
    return joined.select(
        stats["product_id"], "n_reviews", "n_hours", "mean_hours", "median_hours"
    )


PRODUCT_HOURS_STATS_SQL = """
SELECT product_id, count(*) AS n_reviews,
       count(*) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS n_hours,
       avg(hours) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS mean_hours,
       median(hours) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS median_hours
FROM reviews GROUP BY product_id
"""


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, distinct products, reviews with hours, exact median
    hours, and the first and last valid review year."""
    reviews = read_reviews(spark, data_dir).where(F.col("username").isNotNull()).select(
        "username", "product_id", "hours", valid_year(F.col("date")).alias("year")
    )
    stats = reviews.groupBy("username").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
        F.count("hours").alias("n_hours"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    medians = grouped_medians_frame(reviews, "hours", ["username"]).withColumnRenamed(
        "median", "median_hours"
    )
    return stats.join(medians, "username", "left").select(
        "username", "n_reviews", "n_products", "n_hours", "median_hours",
        "first_year", "last_year",
    )


REVIEWER_ACTIVITY_SQL = """
SELECT username, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       count(*) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS n_hours,
       median(hours) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS median_hours,
       min(y) AS first_year, max(y) AS last_year
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(year(try_strptime(date, '%Y-%m-%d')) AS INTEGER) END AS y
      FROM reviews WHERE username IS NOT NULL)
GROUP BY username
"""


def duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews that repeat another in every column but ``row_id`` and ``arrived_at``.

    One row per member of each repeated group: its ``row_id``, the group's first
    ``row_id`` and the group's size.  Rows are compared by a SHA-256 of their content,
    so no texts are shuffled, and the rows of a large group are spread over tasks.
    """
    reviews = read_table(spark, data_dir, "reviews")
    # Adding zero makes -0.0 the same text as 0.0.
    content = [F.col(c) + 0.0 if c == "hours" else F.col(c) for c in REVIEW_CONTENT]
    text = F.to_json(F.struct(*content), {"ignoreNullFields": "false"})
    keyed = reviews.select("row_id", F.sha2(text, 256).alias("content"))
    groups = (
        keyed.groupBy("content")
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )
    return salted_join(keyed, groups, "content").select("row_id", "first_row_id", "n_copies")


DUPLICATE_REVIEWS_SQL = """
SELECT row_id, first_row_id, n_copies FROM (
  SELECT row_id,
         min(row_id) OVER (PARTITION BY username, hours, products, product_id, page_order,
                                        date, text, early_access, page) AS first_row_id,
         count(*) OVER (PARTITION BY username, hours, products, product_id, page_order,
                                     date, text, early_access, page) AS n_copies
  FROM reviews)
WHERE n_copies > 1
"""


def product_year_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and review year (NULL for invalid dates): reviews, reviews with
    hours and exact median hours -- how playtime of each product moves over time."""
    reviews = read_reviews(spark, data_dir).select(
        "product_id", valid_year(F.col("date")).alias("year"), "hours"
    )
    keys = ["product_id", "year"]
    stats = reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("hours").alias("n_hours")
    )
    medians = grouped_medians_frame(reviews, "hours", keys).withColumnRenamed(
        "median", "median_hours"
    )
    joined = _null_safe_join(stats, medians, keys, "left")
    return joined.select(
        stats["product_id"], stats["year"], "n_reviews", "n_hours", "median_hours"
    )


PRODUCT_YEAR_HOURS_SQL = """
SELECT product_id,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(year(try_strptime(date, '%Y-%m-%d')) AS INTEGER) END AS year,
       count(*) AS n_reviews,
       count(*) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS n_hours,
       median(hours) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS median_hours
FROM reviews GROUP BY 1, 2
"""


def recommendation_coverage_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product with reviews that have hours: how many of them the stored
    recommender can score (reviewer and product both have factors), and the share."""
    reviews = read_reviews(spark, data_dir).where(F.col("hours").isNotNull()).select(
        "row_id", "username", "product_id"
    )
    users = read_table(spark, data_dir, "user_factors").select("username")
    items = read_table(spark, data_dir, "item_factors").select("product_id")
    scorable = salted_join(reviews, users, "username", "left_semi").join(
        checked_broadcast(items, 96), "product_id", "left_semi"
    )
    totals = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    covered = scorable.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_scorable"))
    joined = _null_safe_join(totals, covered, ["product_id"], "left")
    return joined.select(
        totals["product_id"],
        "n_reviews",
        F.coalesce(F.col("n_scorable"), F.lit(0)).alias("n_scorable"),
    ).withColumn("share_scorable", F.col("n_scorable") / F.col("n_reviews"))


RECOMMENDATION_COVERAGE_BY_PRODUCT_SQL = """
SELECT r.product_id, count(*) AS n_reviews,
       count(*) FILTER (WHERE u.username IS NOT NULL AND i.product_id IS NOT NULL) AS n_scorable,
       count(*) FILTER (WHERE u.username IS NOT NULL AND i.product_id IS NOT NULL) / count(*)
         AS share_scorable
FROM reviews r LEFT JOIN user_factors u ON r.username = u.username
LEFT JOIN item_factors i ON r.product_id = i.product_id
WHERE r.hours IS NOT NULL AND NOT isnan(r.hours)
GROUP BY r.product_id
"""


def reviewer_year_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer and review year (NULL for invalid dates): reviews, reviews with
    hours and exact median hours -- whether heavy reviewers play longer over time."""
    reviews = read_reviews(spark, data_dir).where(F.col("username").isNotNull()).select(
        "username", valid_year(F.col("date")).alias("year"), "hours"
    )
    keys = ["username", "year"]
    stats = reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("hours").alias("n_hours")
    )
    medians = grouped_medians_frame(reviews, "hours", keys).withColumnRenamed(
        "median", "median_hours"
    )
    joined = _null_safe_join(stats, medians, keys, "left")
    return joined.select(
        stats["username"], stats["year"], "n_reviews", "n_hours", "median_hours"
    )


REVIEWER_YEAR_HOURS_SQL = """
SELECT username,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(year(try_strptime(date, '%Y-%m-%d')) AS INTEGER) END AS year,
       count(*) AS n_reviews,
       count(*) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS n_hours,
       median(hours) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS median_hours
FROM reviews WHERE username IS NOT NULL GROUP BY 1, 2
"""
