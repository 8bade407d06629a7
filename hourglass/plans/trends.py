"""Reviews over time: bursts, streaks, distinct reviewers of any period, and subtotals.

Every job first counts by day or month, with partial aggregation.  What a window or a
single task then sees of a product or reviewer is bounded by the calendar, however many
reviews there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.functions import valid_year
from hourglass.functions.dates import month_of_date, valid_date
from hourglass.session import run_dir
from hourglass.sources.tables import read_reviews, read_table

# ---------------------------------------------------------------- bursts

WEEKS_BEFORE = 52
LEAST_BURST = 5  # reviews in a week
BURST_FACTOR = 3


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day with reviews: those of the last seven days, the usual number
    in a week of the year before, and whether the week is far above it."""
    day = valid_date(F.col("date"))
    daily = (
        read_table(spark, data_dir, "reviews")
        .select("product_id", day.alias("day"))
        .where("product_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("product_id", "day")
        .agg(F.count("*").alias("n"))
    )
    days = Window.partitionBy("product_id").orderBy(F.unix_date("day"))
    week = F.sum("n").over(days.rangeBetween(-6, 0))
    before = F.coalesce(F.sum("n").over(days.rangeBetween(-6 - 7 * WEEKS_BEFORE, -7)), F.lit(0))
    return daily.select("product_id", "day", week.alias("n_week"), before.alias("before")).select(
        "product_id",
        "day",
        "n_week",
        (F.col("before") / WEEKS_BEFORE).alias("usual_week"),
        # in whole numbers, so that rounding never decides
        ((F.col("n_week") >= LEAST_BURST) & (F.col("n_week") * WEEKS_BEFORE > F.col("before") * BURST_FACTOR)).alias("burst"),
    )


REVIEW_BURSTS_SQL = """
WITH daily AS (
  SELECT product_id, try_cast(date AS DATE) AS day, count(*) AS n FROM reviews
  WHERE product_id IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(date AS DATE) IS NOT NULL GROUP BY ALL),
weeks AS (
  SELECT a.product_id, a.day,
         CAST(sum(b.n) FILTER (WHERE b.day > a.day - 7) AS BIGINT) AS n_week,
         CAST(coalesce(sum(b.n) FILTER (WHERE b.day <= a.day - 7), 0) AS BIGINT) AS n_before
  FROM daily a JOIN daily b ON a.product_id = b.product_id AND b.day BETWEEN a.day - 370 AND a.day
  GROUP BY a.product_id, a.day)
SELECT product_id, day, n_week, n_before / 52.0::DOUBLE AS usual_week,
       n_week >= 5 AND n_week * 52 > n_before * 3 AS burst
FROM weeks
"""


# ---------------------------------------------------------------- streaks


def reviewer_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: months with a review, and the longest run of such months."""
    day = valid_date(F.col("date"))
    months = (
        read_table(spark, data_dir, "reviews")
        .select("username", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
        .where("username IS NOT NULL AND month IS NOT NULL")
        .distinct()
    )
    # Within a run, month and position grow together, so their difference stays the same.
    place = F.row_number().over(Window.partitionBy("username").orderBy("month"))
    runs = (
        months.withColumn("run", F.col("month") - place)
        .groupBy("username", "run")
        .agg(F.count("*").alias("length"), F.min("month").alias("first"))
    )
    longest = F.max_by(F.struct("length", "first"), F.struct("length", -F.col("first")))
    return runs.groupBy("username").agg(F.sum("length").alias("n_months"), longest.alias("best")).select(
        "username",
        "n_months",
        F.col("best.length").alias("streak_months"),
        _month_text(F.col("best.first")).alias("first_month"),
        _month_text(F.col("best.first") + F.col("best.length") - 1).alias("last_month"),
    )


def _month_text(month: Column) -> Column:
    """``yyyy-MM`` of a count of months since year 0."""
    return F.format_string("%04d-%02d", F.floor(month / 12).cast("int"), (F.pmod(month, F.lit(12)) + 1).cast("int"))


REVIEWER_STREAKS_SQL = """
WITH months AS (
  SELECT DISTINCT username, date_trunc('month', try_cast(date AS DATE)) AS month FROM reviews
  WHERE username IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(date AS DATE) IS NOT NULL),
runs AS (
  SELECT username, min(month) AS first, max(month) AS last, count(*) AS length
  FROM (SELECT *, datediff('month', DATE '1900-01-01', month)
                  - row_number() OVER (PARTITION BY username ORDER BY month) AS run FROM months)
  GROUP BY username, run)
SELECT username, CAST(sum(length) AS BIGINT) AS n_months, max(length) AS streak_months,
       strftime(arg_min(first, (-length, first)), '%Y-%m') AS first_month,
       strftime(arg_min(last, (-length, first)), '%Y-%m') AS last_month
FROM runs GROUP BY username
"""


# ---------------------------------------------------------------- distinct reviewers

# 2**14 registers: at most 8 kB for each summary, with a standard error below 1%.
SKETCH_BITS = 14


def reviewer_summaries(reviews: DataFrame) -> DataFrame:
    """``product_id, month, reviewers``: a sketch of the usernames of each product and month.

    Sketches have a bounded size and can be merged, so the reviews need not be read again.
    """
    return (
        reviews.select("product_id", month_of_date(F.col("date")).alias("month"), "username")
        .where("product_id IS NOT NULL AND month IS NOT NULL")
        .groupBy("product_id", "month")
        .agg(F.hll_sketch_agg("username", SKETCH_BITS).alias("reviewers"))
    )


def reviewers_between(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Distinct reviewers of every product from one month to another, both ``yyyy-MM``."""
    chosen = summaries.where(F.col("month").between(first_month, last_month))
    return chosen.groupBy("product_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("reviewers")).cast("double").alias("n_reviewers")
    )


def reviewers_of_last_months(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per product and month with a summary: distinct reviewers of the ``months`` up to it."""
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    later = F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    counted = summaries.withColumn("later", later).select(
        "product_id", F.date_format(F.add_months(first_day, F.col("later")), "yyyy-MM").alias("month"), "later", "reviewers"
    )
    return (
        counted.groupBy("product_id", "month")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("reviewers")).cast("double").alias("n_reviewers"),
            F.min("later").alias("nearest"),
        )
        .where("nearest = 0")
        .drop("nearest")
    )


def reviewers_in_twelve_months(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per product and month: distinct reviewers of the last twelve months, from summaries
    stored under ``output`` (by default a new folder)."""
    output = output or f"{run_dir(spark, 'reviewer_summaries')}/summaries"
    reviewer_summaries(read_table(spark, data_dir, "reviews")).write.parquet(output)
    return reviewers_of_last_months(spark.read.parquet(output))


# ---------------------------------------------------------------- subtotals


def hours_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and hours by product, year and early access, with every subtotal.

    ``by_*`` tell which columns a row is grouped by, so that a null value is never taken
    for a subtotal.
    """
    names = ["product_id", "year", "early_access"]
    reviews = read_reviews(spark, data_dir).select("product_id", valid_year(F.col("date")).alias("year"), "early_access", "hours")
    return (
        reviews.groupBy(*names)
        # Subtotals add up these groups; the reviews are read and shuffled once.
        .agg(F.count("*").alias("n"), F.count("hours").alias("n_h"), F.sum("hours").alias("s"))
        .cube(*names)
        .agg(
            (F.grouping("product_id") == 0).alias("by_product"),
            (F.grouping("year") == 0).alias("by_year"),
            (F.grouping("early_access") == 0).alias("by_early_access"),
            F.sum("n").alias("n_reviews"),
            F.sum("n_h").alias("n_hours"),
            F.sum("s").alias("sum_hours"),
        )
        .select(
            "by_product", "by_year", "by_early_access", *names, "n_reviews", "n_hours", "sum_hours",
            (F.col("sum_hours") / F.when(F.col("n_hours") > 0, F.col("n_hours"))).alias("mean_hours"),
        )
    )


HOURS_SUBTOTALS_SQL = """
WITH typed AS (
  SELECT product_id, early_access, CASE WHEN isnan(hours) THEN NULL ELSE hours END AS hours,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(year(try_cast(date AS DATE)) AS INTEGER) END AS year
  FROM reviews)
SELECT grouping(product_id) = 0 AS by_product, grouping(year) = 0 AS by_year,
       grouping(early_access) = 0 AS by_early_access, product_id, year, early_access,
       count(*) AS n_reviews, count(hours) AS n_hours, sum(hours) AS sum_hours, avg(hours) AS mean_hours
FROM typed GROUP BY CUBE (product_id, year, early_access)
"""
