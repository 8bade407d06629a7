"""Which version of a review a stored score was made from.

Reviewers edit their reviews, and each edit arrives as a new row of the same reviewer and
product.  A score belongs to the newest version that had arrived when it was made.

The versions and scores of a review are merged in time order.  A reviewer and product can
hold a large share of all rows, so time is cut into slices: each slice is merged on its
own and starts with the last version of the slices before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.sources.tables import read_table

SLICE = "day"


def latest_as_of(
    moments: DataFrame, versions: DataFrame, keys: list[str], at: str, since: str, order: list[str], slice_unit: str = SLICE
) -> DataFrame:
    """``moments`` with ``version``, the row of ``versions`` that held at time ``at``.

    That is the row with equal ``keys`` (null equals null) and the latest ``since`` not
    after ``at``, ties to the highest ``order``; null if there is none.  ``versions`` may
    have other columns, which ``version`` holds as a struct.
    """
    values = [c for c in versions.columns if c not in keys]
    newest: Column = F.struct(since, *order)
    sliced = versions.withColumn("__slice", F.date_trunc(slice_unit, since))
    # Of versions that arrived at one moment only the last can hold.
    sliced = sliced.groupBy(*keys, "__slice", F.col(since).alias("__time")).agg(
        F.max_by(F.struct(*values), newest).alias("__version")
    )
    last = sliced.groupBy(*keys, "__slice").agg(F.max_by("__version", "__time").alias("__version"))
    asked = moments.withColumn("__slice", F.date_trunc(slice_unit, at))
    # One row for each slice with versions or scores, so this window stays short.
    slices = asked.select(*keys, "__slice").distinct().withColumn("__asked", F.lit(True))
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        last.unionByName(slices, allowMissingColumns=True)
        .groupBy(*keys, "__slice")
        .agg(F.first("__version", ignorenulls=True).alias("__version"), F.first("__asked", ignorenulls=True).alias("__asked"))
        .withColumn("__version", F.last("__version", ignorenulls=True).over(earlier))
        .where("__asked AND __version IS NOT NULL")
        .select(*keys, "__slice", "__version", F.col("__slice").alias("__time"), F.lit(0).alias("__turn"))
    )
    rows = (
        asked.select(*keys, "__slice", F.col(at).alias("__time"), F.lit(2).alias("__turn"), F.struct(*moments.columns).alias("__row"))
        .unionByName(sliced.withColumn("__turn", F.lit(1)), allowMissingColumns=True)
        .unionByName(carried, allowMissingColumns=True)
    )
    so_far = Window.partitionBy(*keys, "__slice").orderBy("__time", "__turn").rowsBetween(Window.unboundedPreceding, 0)
    merged = rows.withColumn("version", F.last("__version", ignorenulls=True).over(so_far))
    return merged.where("__turn = 2").select("__row.*", "version")


def score_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored score with the version of its review known when the score was made.

    Versions share username and product; a review without either has only itself.  The
    version columns are null where none had arrived or the scored review is unknown.
    """
    scores = read_table(spark, data_dir, "review_scores").select("score_id", "row_id", "model", "scored_at")
    scores = scores.groupBy("score_id").agg(*[F.first(c).alias(c) for c in ("row_id", "model", "scored_at")])
    own = F.when(F.col("username").isNull() | F.col("product_id").isNull(), F.col("row_id"))
    reviews = read_table(spark, data_dir, "reviews").select(
        "username", "product_id", own.alias("own"), "row_id", "arrived_at", "hours"
    )
    known = scores.join(reviews.select("row_id", "username", "product_id", "own", F.lit(True).alias("known")), "row_id", "left")
    keys = ["username", "product_id", "own"]
    matched = latest_as_of(known.where("known"), reviews, keys, "scored_at", "arrived_at", ["row_id"])
    lost = known.where("known IS NULL").withColumn("version", F.lit(None).cast(matched.schema["version"].dataType))
    return matched.unionByName(lost).select(
        "score_id",
        "row_id",
        "model",
        "scored_at",
        F.col("version.row_id").alias("version_row_id"),
        F.col("version.arrived_at").alias("version_arrived_at"),
        F.col("version.hours").alias("version_hours"),
    )


SCORE_REVIEW_VERSIONS_SQL = """
WITH scores AS (SELECT DISTINCT score_id, row_id, model, scored_at FROM review_scores),
matched AS (
  SELECT s.*, v.row_id AS version_row_id, v.arrived_at AS version_arrived_at, v.hours AS version_hours,
         row_number() OVER (PARTITION BY s.score_id
                            ORDER BY v.arrived_at DESC NULLS LAST, v.row_id DESC NULLS LAST) AS newest
  FROM scores s LEFT JOIN reviews r ON r.row_id = s.row_id
  LEFT JOIN reviews v ON v.arrived_at <= s.scored_at AND CASE
       WHEN r.username IS NULL OR r.product_id IS NULL THEN v.row_id = r.row_id
       ELSE v.username = r.username AND v.product_id = r.product_id END)
SELECT score_id, row_id, model, scored_at, version_row_id, version_arrived_at, version_hours
FROM matched WHERE newest = 1
"""
