"""Incremental jobs over arriving feed lines, reviews and stored scores.

Each job has two parts: a ``start_*`` function that builds and starts the
Structured Streaming query against caller-owned locations (output folder and
checkpoint -- reuse them to resume after a stop), and a ``*_result`` function that
reads the committed output as a batch DataFrame.  The ``(spark, data_dir)``
functions run a job over a data folder until it has caught up and return the
result; they are what a scheduled run calls.

* Feed conversion decodes each micro-batch once and appends converted lines and
  quarantined lines through one file sink (exactly-once by its commit log).
* Review counts keep per (product, month) state with no watermark, so no late
  review is dropped; the key space is the product catalog times the months of
  the feed, so the state stays bounded.
* Current reviews keep one row of state per reviewer and product.
* Scoring appends predictions for reviews whose user and product have factors;
  the product catalog is broadcast when its checked size allows.
* Score metrics drop repeated ``score_id`` rows across batches with streaming
  deduplication state, then keep running sums per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hourglass.functions import clean_double, dot, inverse_log_target, log_target, month_of_date
from hourglass.operators.factors import checked_broadcast
from hourglass.operators.skew import salted_join
from hourglass.plans.recommendation import ALS_SCORE_PAIRS_SQL
from hourglass.plans.scores import RATING_METRICS_SQL, REGRESSION_METRICS_SQL
from hourglass.schema import RECOMMENDER_MODEL, REGRESSION_MODELS
from hourglass.session import run_dir
from hourglass.sources.literal_feed import FEED_SCHEMA, LiteralFeed
from hourglass.sources.literals import decode_lines
from hourglass.sources.tables import read_item_factors, read_reviews, read_user_factors
from hourglass.streaming.sinks import (
    latest_per_key,
    read_batches,
    table_stream,
    write_batch,
)

# ---------------------------------------------------------------- feed conversion

CONVERTED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("json", StringType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
        StructField("kind", StringType()),
    ]
)


def start_literal_conversion(lines: DataFrame, output: str, checkpoint: str, trigger=None):
    """Append converted lines (``kind=converted``) and quarantined lines
    (``kind=rejected``, with the reason) as JSON Lines under ``output``."""
    decoded = decode_lines(lines)
    ok = F.col("decoded.json").isNotNull()
    rows = decoded.select(
        "line_id",
        "source_file",
        F.col("decoded.json").alias("json"),
        F.when(~ok, F.col("line")).alias("line"),
        F.col("decoded.reason").alias("reason"),
        F.when(ok, F.lit("converted")).otherwise(F.lit("rejected")).alias("kind"),
    )
    writer = rows.writeStream.format("json").partitionBy("kind").option("path", output)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def literal_conversion_result(spark: SparkSession, output: str, kind: str = "converted"):
    data = spark.read.schema(CONVERTED_SCHEMA).json(output)
    return data.where(F.col("kind") == kind)


def incremental_literal_conversion(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Convert the feed as it arrives; returns ``line_id, source_file, json``."""
    base = run_dir(spark, "incremental_literal_conversion")
    output = output or f"{base}/output"
    checkpoint = checkpoint or f"{base}/checkpoint"
    lines = table_stream(spark, data_dir, "review_lines")
    query = start_literal_conversion(lines, output, checkpoint)
    query.awaitTermination()
    return literal_conversion_result(spark, output).select("line_id", "source_file", "json")


def stream_literal_feed(
    spark: SparkSession, path: str, output: str, checkpoint: str, on_error: str = "skip"
) -> DataFrame:
    """Append the records of feed files that are new under ``path`` to ``output``.

    Reads with the ``literal_feed`` format until it has caught up and returns all
    records so far.  Called again with the same folders, it goes on where it stopped.
    """
    spark.dataSource.register(LiteralFeed)
    records = spark.readStream.format("literal_feed").option("on_error", on_error).load(path)
    query = (
        records.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(FEED_SCHEMA).parquet(output)


# ---------------------------------------------------------------- review counts

COUNTS_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("month", StringType()),
        StructField("n_reviews", LongType()),
        StructField("n_hours", LongType()),
        StructField("sum_hours", DoubleType()),
    ]
)


def start_review_counts(reviews: DataFrame, output: str, checkpoint: str, trigger=None):
    """Running counts and hours per product and review month, in update mode."""
    hours = clean_double(F.col("hours"))
    counts = (
        reviews.select("product_id", month_of_date(F.col("date")).alias("month"), hours.alias("h"))
        .groupBy("product_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count("h").alias("n_hours"),
            F.sum("h").alias("sum_hours"),
        )
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def review_counts_result(spark: SparkSession, output: str) -> DataFrame:
    latest = latest_per_key(read_batches(spark, output, COUNTS_SCHEMA), ["product_id", "month"])
    return latest.withColumn("mean_hours", F.col("sum_hours") / F.col("n_hours"))


def stream_review_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Per product and review month: reviews, reviews with hours, sum and mean hours."""
    base = run_dir(spark, "stream_review_counts")
    output = output or f"{base}/output"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = start_review_counts(table_stream(spark, data_dir, "reviews"), output, checkpoint)
    query.awaitTermination()
    return review_counts_result(spark, output)


# ---------------------------------------------------------------- current reviews


def start_current_reviews(reviews: DataFrame, output: str, checkpoint: str, trigger=None):
    """Keep the newest review of each reviewer and product, and the number of versions.

    The newest has the latest ``arrived_at``, then the highest ``row_id``, so the order
    of arrival does not matter; each batch writes the pairs it changed.
    """
    values = [c for c in reviews.columns if c not in ("username", "product_id")]
    current = (
        reviews.where("username IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("username", "product_id")
        .agg(
            F.max_by(F.struct(*values), F.struct("arrived_at", "row_id")).alias("newest"),
            F.count(F.lit(1)).alias("n_versions"),
        )
        .select("username", "product_id", "newest.*", "n_versions")
    )
    writer = (
        current.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def current_reviews_result(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The current table; ``schema`` is that of the reviews."""
    keys = ["username", "product_id"]
    values = [f for f in schema.fields if f.name not in keys]
    stored = StructType(
        [schema[k] for k in keys] + values + [StructField("n_versions", LongType())]
    )
    return latest_per_key(read_batches(spark, output, stored), keys)


def stream_current_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Each reviewer's current review per product, as edits and copies arrive."""
    base = run_dir(spark, "stream_current_reviews")
    output = output or f"{base}/output"
    checkpoint = checkpoint or f"{base}/checkpoint"
    reviews = table_stream(spark, data_dir, "reviews")
    start_current_reviews(reviews, output, checkpoint).awaitTermination()
    return current_reviews_result(spark, output, reviews.schema)


CURRENT_REVIEWS_SQL = """
SELECT username, product_id, row_id, hours, products, page_order, date, text, early_access, page,
       arrived_at, n_versions
FROM (SELECT *, count(*) OVER (PARTITION BY username, product_id) AS n_versions,
             row_number() OVER (PARTITION BY username, product_id
                                ORDER BY arrived_at DESC NULLS LAST, row_id DESC) AS newest
      FROM reviews WHERE username IS NOT NULL AND product_id IS NOT NULL)
WHERE newest = 1
"""


# ---------------------------------------------------------------- scoring


SCORED_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("prediction", DoubleType()),
        StructField("predicted_hours", DoubleType()),
    ]
)
# A backlog is scored in batches of this many files.
SCORING_FILES_PER_BATCH = 1000


def start_review_scoring(
    reviews: DataFrame, users: DataFrame, items: DataFrame, output: str, checkpoint: str,
    trigger=None,
):
    """Score reviews with known factors: ``row_id, prediction, predicted_hours``.

    Very active reviewers of a batch are spread over several tasks.
    """
    u = users.select("username", F.col("features").alias("uf"))
    i = checked_broadcast(items.select("product_id", F.col("features").alias("if")), 8 * 10 + 96)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("row_id", "username", "product_id")
        scored = (
            salted_join(rows, u, "username")
            .join(i, "product_id")
            .select("row_id", dot(F.col("uf"), F.col("if")).alias("prediction"))
            .withColumn("predicted_hours", inverse_log_target(F.col("prediction")))
        )
        write_batch(scored, output, batch_id)

    writer = (
        reviews.writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def stream_score_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Score arriving reviews with the stored factors; each review appears once."""
    base = run_dir(spark, "stream_score_reviews")
    output = output or f"{base}/output"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = start_review_scoring(
        table_stream(spark, data_dir, "reviews", SCORING_FILES_PER_BATCH),
        read_user_factors(spark, data_dir),
        read_item_factors(spark, data_dir),
        output,
        checkpoint,
    )
    query.awaitTermination()
    return read_batches(spark, output, SCORED_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- score metrics

RATING_STATE_SCHEMA = StructType(
    [
        StructField("n", LongType()),
        StructField("n_dropped", LongType()),
        StructField("sse", DoubleType()),
        StructField("n_over", LongType()),
        StructField("n_under", LongType()),
    ]
)

REGRESSION_STATE_SCHEMA = StructType(
    [
        StructField("model", StringType()),
        StructField("n", LongType()),
        StructField("sse", DoubleType()),
        StructField("n_under", LongType()),
        StructField("n_over", LongType()),
    ]
)


def _distinct_matched(
    scores: DataFrame, reviews: DataFrame, models, copy_delay: str | None = None
) -> DataFrame:
    """Stream of first-seen scores of ``models`` joined to reviews with known hours.

    Without ``copy_delay`` every ``score_id`` seen is kept in state, so a copy is
    recognised however late it arrives.  With a delay such as ``"1 day"``, state
    is dropped once the ``scored_at`` watermark passes, bounding it for endless
    streams: retried copies share their original's ``scored_at``, so copies
    arriving within the delay are still dropped.
    """
    s = scores.where(F.col("model").isin(list(models))).select(
        "score_id", "row_id", "model", "scored_at",
        clean_double(F.col("prediction")).alias("prediction"),
    )
    if copy_delay is None:
        s = s.dropDuplicates(["score_id"])
    else:
        s = s.withWatermark("scored_at", copy_delay).dropDuplicatesWithinWatermark(["score_id"])
    r = reviews.where(F.col("hours").isNotNull()).select("row_id", "hours")
    return s.join(r, "row_id")


def start_rating_metrics(scores: DataFrame, reviews: DataFrame, output: str, checkpoint: str,
                         trigger=None, copy_delay: str | None = None):
    m = _distinct_matched(scores, reviews, [RECOMMENDER_MODEL], copy_delay)
    pred, rating = F.col("prediction"), log_target(F.col("hours"))
    err = pred - rating
    sums = m.groupBy().agg(
        F.count(pred).alias("n"),
        F.count_if(pred.isNull()).alias("n_dropped"),
        F.sum(err * err).alias("sse"),
        F.count_if(pred > rating).alias("n_over"),
        F.count_if(pred < rating).alias("n_under"),
    )
    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def rating_metrics_result(spark: SparkSession, output: str) -> DataFrame:
    latest = latest_per_key(read_batches(spark, output, RATING_STATE_SCHEMA), [])
    return latest.select(
        "n", "n_dropped", (F.col("sse") / F.col("n")).alias("mse"), "n_over", "n_under"
    )


def stream_rating_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running log-space metrics of stored recommender scores, duplicates ignored."""
    base = run_dir(spark, "stream_rating_metrics")
    output = output or f"{base}/output"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = start_rating_metrics(
        table_stream(spark, data_dir, "review_scores"), read_reviews(spark, data_dir),
        output, checkpoint,
    )
    query.awaitTermination()
    return rating_metrics_result(spark, output)


def start_regression_metrics(scores: DataFrame, reviews: DataFrame, output: str,
                             checkpoint: str, trigger=None, copy_delay: str | None = None):
    m = _distinct_matched(scores, reviews, REGRESSION_MODELS, copy_delay).where(
        F.col("prediction").isNotNull()
    )
    pred, hours = F.col("prediction"), F.col("hours")
    err = pred - hours
    sums = m.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.count_if(pred < hours).alias("n_under"),
        F.count_if(pred > hours).alias("n_over"),
    )
    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def regression_metrics_result(spark: SparkSession, output: str) -> DataFrame:
    latest = latest_per_key(read_batches(spark, output, REGRESSION_STATE_SCHEMA), ["model"])
    return latest.select(
        "model", "n", (F.col("sse") / F.col("n")).alias("mse"), "n_under", "n_over"
    )


def stream_regression_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running per-model regression metrics of stored scores, duplicates ignored."""
    base = run_dir(spark, "stream_regression_metrics")
    output = output or f"{base}/output"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = start_regression_metrics(
        table_stream(spark, data_dir, "review_scores"), read_reviews(spark, data_dir),
        output, checkpoint,
    )
    query.awaitTermination()
    return regression_metrics_result(spark, output)


# What the streaming jobs converge to, stated in SQL over the same tables: the
# running metrics equal the batch metrics over all scores seen.
STREAM_RATING_METRICS_SQL = RATING_METRICS_SQL
STREAM_REGRESSION_METRICS_SQL = REGRESSION_METRICS_SQL

SCORED_REVIEWS_SQL = (
    f"SELECT row_id, prediction, predicted_hours FROM ({ALS_SCORE_PAIRS_SQL})"
)

REVIEW_COUNTS_BY_MONTH_SQL = """
SELECT product_id,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(date, '%Y-%m-%d') IS NOT NULL THEN substr(date, 1, 7) END
         AS month,
       count(*) AS n_reviews,
       count(*) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS n_hours,
       sum(hours) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS sum_hours,
       avg(hours) FILTER (WHERE hours IS NOT NULL AND NOT isnan(hours)) AS mean_hours
FROM reviews GROUP BY 1, 2
"""
