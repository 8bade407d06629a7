"""Evaluating stored model predictions.

``review_scores`` holds predictions written by the saved models; a retried batch
wrote some rows twice as exact copies (same ``score_id``).  Every query here
matches scores to the review with their ``row_id`` whose hours are known, and
counts each ``score_id`` once.

The join shuffles both sides by ``row_id``.  Copies of a score share its
``row_id``, so removing them by ``(row_id, score_id)`` after the join needs no
further shuffle: the rows are already partitioned by ``row_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import inverse_log_target, log_target, valid_year
from hourglass.functions.dates import month_of_date
from hourglass.operators.metrics import classification_aggs, error_flags as flags
from hourglass.operators.metrics import rating_aggs, regression_aggs
from hourglass.operators.order_stats import exact_median
from hourglass.plans.prepare import classification_rows
from hourglass.schema import CLASSIFICATION_MODELS, RECOMMENDER_MODEL, REGRESSION_MODELS
from hourglass.session import fresh_path, run_dir
from hourglass.sources.reports import report_frame, write_report
from hourglass.sources.tables import read_review_scores, read_reviews


def matched_scores(
    scores: DataFrame,
    reviews: DataFrame,
    models: Sequence[str],
    review_cols: Sequence[str] = (),
) -> DataFrame:
    """Distinct scores of ``models`` joined to their review's known hours.

    Columns: ``score_id, row_id, model, prediction, hours`` plus ``review_cols``.
    ``prediction`` may be NULL (NaN is read as NULL).
    """
    s = scores.where(F.col("model").isin(list(models))).select(
        "score_id", "row_id", "model", "prediction"
    )
    r = reviews.where(F.col("hours").isNotNull()).select("row_id", "hours", *review_cols)
    return s.join(r, "row_id").dropDuplicates(["row_id", "score_id"])


def _tables(spark, data_dir):
    return read_review_scores(spark, data_dir), read_reviews(spark, data_dir)


def rating_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-space MSE and over/under counts of the stored recommender predictions."""
    scores, reviews = _tables(spark, data_dir)
    m = matched_scores(scores, reviews, [RECOMMENDER_MODEL])
    rating = log_target(F.col("hours"))
    pred = F.col("prediction")
    err = pred - rating
    return m.agg(
        F.count(pred).alias("n"),
        F.count_if(pred.isNull()).alias("n_dropped"),
        F.avg(err * err).alias("mse"),
        F.count_if(pred > rating).alias("n_over"),
        F.count_if(pred < rating).alias("n_under"),
    )


RATING_METRICS_SQL = """
WITH s AS (SELECT DISTINCT score_id, row_id, model, prediction FROM review_scores
           WHERE model = 'als'),
     m AS (SELECT CASE WHEN isnan(s.prediction) THEN NULL ELSE s.prediction END AS p,
                  log2(r.hours + 1) AS y
           FROM s JOIN reviews r USING (row_id)
           WHERE r.hours IS NOT NULL AND NOT isnan(r.hours))
SELECT count(p) AS n, count(*) FILTER (WHERE p IS NULL) AS n_dropped,
       avg((p - y) * (p - y)) AS mse, count(*) FILTER (WHERE p > y) AS n_over,
       count(*) FILTER (WHERE p < y) AS n_under
FROM m
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored regressor: MSE in hours and under/over-prediction counts."""
    scores, reviews = _tables(spark, data_dir)
    m = matched_scores(scores, reviews, REGRESSION_MODELS).where(
        F.col("prediction").isNotNull()
    )
    return m.groupBy("model").agg(*regression_aggs(F.col("hours"), F.col("prediction")))


_SQL_REGRESSION_SCORES = """
WITH s AS (SELECT DISTINCT score_id, row_id, model, prediction FROM review_scores
           WHERE model IN ('baseline_ols', 'trimmed_ols', 'log_ols', 'elastic_net')
             AND prediction IS NOT NULL AND NOT isnan(prediction))
SELECT s.*, r.hours, r.date FROM s JOIN reviews r USING (row_id)
WHERE r.hours IS NOT NULL AND NOT isnan(r.hours)
"""

REGRESSION_METRICS_SQL = f"""
SELECT model, count(*) AS n, avg((prediction - hours) * (prediction - hours)) AS mse,
       count(*) FILTER (WHERE prediction < hours) AS n_under,
       count(*) FILTER (WHERE prediction > hours) AS n_over
FROM ({_SQL_REGRESSION_SCORES}) GROUP BY model
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored classifier: accuracy against the median label, false highs and lows."""
    scores, reviews = _tables(spark, data_dir)
    train = classification_rows(reviews).train()
    _, threshold = exact_median(train.select("hours"), "hours")
    m = matched_scores(scores, reviews, CLASSIFICATION_MODELS).where(
        F.col("prediction").isNotNull()
    )
    label = (F.col("hours") > F.lit(threshold)).cast("int")
    return m.groupBy("model").agg(*classification_aggs(label, F.col("prediction")))


CLASSIFICATION_METRICS_SQL = """
WITH v AS (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS n
           FROM reviews WHERE hours IS NOT NULL AND NOT isnan(hours)),
     t AS (SELECT median(hours) AS threshold FROM v WHERE pos < floor(0.8 * n)),
     s AS (SELECT DISTINCT score_id, row_id, model, prediction FROM review_scores
           WHERE model IN ('majority', 'logistic') AND prediction IS NOT NULL),
     m AS (SELECT s.model, s.prediction, CAST(v.hours > t.threshold AS INTEGER) AS label
           FROM s JOIN v USING (row_id), t)
SELECT model, count(*) AS n, avg(CAST(prediction = label AS DOUBLE)) AS accuracy,
       count(*) FILTER (WHERE prediction = 1 AND label = 0) AS n_over,
       count(*) FILTER (WHERE prediction = 0 AND label = 1) AS n_under
FROM m GROUP BY model
"""


def error_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over/under flag per stored prediction: hours for regressors, log hours for ALS."""
    scores, reviews = _tables(spark, data_dir)
    models = list(REGRESSION_MODELS) + [RECOMMENDER_MODEL]
    m = matched_scores(scores, reviews, models).where(F.col("prediction").isNotNull())
    actual = F.when(
        F.col("model") == RECOMMENDER_MODEL, log_target(F.col("hours"))
    ).otherwise(F.col("hours"))
    m = m.withColumn("actual", actual)
    over, under = flags(F.col("actual"), F.col("prediction"))
    return m.select(
        "score_id", "row_id", "model", "actual", over.alias("over"), under.alias("under")
    )


ERROR_FLAGS_SQL = """
WITH s AS (SELECT DISTINCT score_id, row_id, model, prediction FROM review_scores
           WHERE model IN ('baseline_ols', 'trimmed_ols', 'log_ols', 'elastic_net', 'als')
             AND prediction IS NOT NULL AND NOT isnan(prediction)),
     m AS (SELECT s.score_id, s.row_id, s.model, s.prediction,
                  CASE WHEN s.model = 'als' THEN log2(r.hours + 1) ELSE r.hours END AS actual
           FROM s JOIN reviews r USING (row_id)
           WHERE r.hours IS NOT NULL AND NOT isnan(r.hours))
SELECT score_id, row_id, model, actual, CAST(prediction > actual AS INTEGER) AS over,
       CAST(prediction < actual AS INTEGER) AS under
FROM m
"""


def model_error_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored regressors' errors per review year (NULL year for invalid dates)."""
    scores, reviews = _tables(spark, data_dir)
    m = matched_scores(scores, reviews, REGRESSION_MODELS, ["date"]).where(
        F.col("prediction").isNotNull()
    )
    m = m.withColumn("year", valid_year(F.col("date")))
    return m.groupBy("model", "year").agg(
        *regression_aggs(F.col("hours"), F.col("prediction"))
    )


MODEL_ERROR_BY_YEAR_SQL = f"""
SELECT model,
       CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN CAST(year(try_strptime(date, '%Y-%m-%d')) AS INTEGER) END AS year,
       count(*) AS n, avg((prediction - hours) * (prediction - hours)) AS mse,
       count(*) FILTER (WHERE prediction < hours) AS n_under,
       count(*) FILTER (WHERE prediction > hours) AS n_over
FROM ({_SQL_REGRESSION_SCORES}) GROUP BY 1, 2
"""

def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction and mean actual value per stored model and review month.

    Both are in the model's own unit: hours, log hours for the recommender, or the class
    (1 above the median training hours) for the classifiers.  Reviews without a valid
    date share one NULL month.
    """
    scores, reviews = _tables(spark, data_dir)
    _, threshold = exact_median(classification_rows(reviews).train().select("hours"), "hours")
    models = [*REGRESSION_MODELS, *CLASSIFICATION_MODELS, RECOMMENDER_MODEL]
    hours = F.col("hours")
    actual = (
        F.when(F.col("model") == RECOMMENDER_MODEL, log_target(hours))
        .when(F.col("model").isin(list(CLASSIFICATION_MODELS)), (hours > F.lit(threshold)).cast("double"))
        .otherwise(hours)
    )
    return (
        matched_scores(scores.where(F.col("prediction").isNotNull()), reviews, models, ["date"])
        .groupBy("model", month_of_date(F.col("date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg(actual).alias("mean_actual"),
        )
    )


SCORE_DRIFT_BY_MONTH_SQL = """
WITH v AS (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS total
           FROM reviews WHERE hours IS NOT NULL AND NOT isnan(hours)),
     t AS (SELECT median(hours) AS threshold FROM v WHERE pos < floor(0.8 * total)),
     s AS (SELECT DISTINCT score_id, row_id, model, prediction FROM review_scores
           WHERE prediction IS NOT NULL AND NOT isnan(prediction))
SELECT model,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(date, '%Y-%m-%d') IS NOT NULL THEN date[1:7] END AS month,
       count(*) AS n, avg(prediction) AS mean_prediction,
       avg(CASE WHEN model = 'als' THEN log2(hours + 1)
                WHEN model IN ('majority', 'logistic') THEN CAST(hours > threshold AS DOUBLE)
                ELSE hours END) AS mean_actual
FROM s JOIN v USING (row_id), t GROUP BY 1, 2
"""


def compare_models_on_shared_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does one stored model predict hours better than another on reviews both have scored?

    One row per two models: their errors on the shared reviews, and the difference with
    its standard error.  A model's last score of a review counts.  A review's scores meet
    in one group of at most one row per model, so the scores are never joined with
    themselves, and one shuffle by review serves every step before the final sums.
    """
    scores, reviews = _tables(spark, data_dir)
    finite = lambda c: F.col(c).isNotNull() & (F.abs(c) < F.lit(float("inf")))
    known = reviews.where(finite("hours")).select("row_id", "hours")
    last = (
        scores.where(F.col("model").isin([*REGRESSION_MODELS, RECOMMENDER_MODEL]))
        .where(finite("prediction"))
        .select("row_id", "model", "prediction", "scored_at", "score_id")
        .join(known, "row_id")
        .groupBy("row_id", "model")
        .agg(F.max(F.struct("scored_at", "score_id", "prediction", "hours")).alias("last"))
    )
    p = F.col("last.prediction")
    in_hours = F.when(F.col("model") == RECOMMENDER_MODEL, inverse_log_target(p)).otherwise(p)
    error = in_hours - F.col("last.hours")
    by_review = last.groupBy("row_id").agg(
        F.array_sort(F.collect_list(F.struct("model", (error * error).alias("e")))).alias("m")
    )
    pairs = F.flatten(
        F.transform(
            "m",
            lambda a: F.transform(
                F.filter("m", lambda b: b["model"] > a["model"]),
                lambda b: F.struct(
                    a["model"].alias("model_a"),
                    b["model"].alias("model_b"),
                    a["e"].alias("a"),
                    b["e"].alias("b"),
                ),
            ),
        )
    )
    n = F.count(F.lit(1))
    difference = F.col("a") - F.col("b")
    return (
        by_review.select(F.inline(pairs))
        .groupBy("model_a", "model_b")
        .agg(
            n.alias("n"),
            F.avg("a").alias("mse_a"),
            F.avg("b").alias("mse_b"),
            F.avg(difference).alias("mean_difference"),
            F.when(n > 1, F.stddev_samp(difference) / F.sqrt(n)).alias("standard_error"),
        )
    )


COMPARE_MODELS_ON_SHARED_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT row_id, hours FROM reviews WHERE isfinite(hours)),
     s AS (SELECT row_id, model, prediction AS p FROM review_scores JOIN r USING (row_id)
           WHERE model IN ('baseline_ols', 'trimmed_ols', 'log_ols', 'elastic_net', 'als')
             AND isfinite(prediction)
           QUALIFY row_number() OVER (PARTITION BY row_id, model
                   ORDER BY scored_at DESC NULLS LAST, score_id DESC) = 1),
     e AS (SELECT row_id, model,
                  pow(CASE model WHEN 'als' THEN pow(2, p) - 1 ELSE p END - hours, 2) AS e
           FROM s JOIN r USING (row_id))
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n, avg(a.e) AS mse_a,
       avg(b.e) AS mse_b, avg(a.e - b.e) AS mean_difference,
       stddev_samp(a.e - b.e) / sqrt(count(*)) AS standard_error
FROM e a JOIN e b ON a.row_id = b.row_id AND a.model < b.model GROUP BY ALL
"""


# Report labels of the stored regressors, in report order.
REGRESSOR_LABELS = (
    ("baseline_ols", "Baseline"),
    ("trimmed_ols", "Outlier-Removed"),
    ("log_ols", "Log-Transformed"),
    ("elastic_net", "ElasticNet"),
)


def _written_report(lines: Sequence[str], spark: SparkSession, name: str, output_dir) -> DataFrame:
    """The lines as rows, also written to one text file under ``output_dir``."""
    report = report_frame(spark, lines)
    write_report(report, fresh_path(spark, output_dir or run_dir(spark, name), name))
    return report


def metrics_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The fixed-layout estimation report from the stored regressors' metrics,
    written to ``estimation_results`` and returned as rows.

    The metrics are one small aggregate; only its handful of rows is formatted.
    """
    metrics = {
        r["model"]: r for r in regression_metrics(spark, data_dir).collect()
    }
    lines = ["Estimation Task Results", "=" * 23]
    for model, label in REGRESSOR_LABELS:
        if model in metrics:
            r = metrics[model]
            lines.append(
                f"{label} MSE: {r['mse']:.2f}, Under: {r['n_under']}, Over: {r['n_over']}"
            )
    return _written_report(lines, spark, "estimation_results", output_dir)


def recommendation_report_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The fixed-layout recommendation report from the stored ALS predictions,
    written to ``recommendation_results`` and returned as rows."""
    r = rating_metrics(spark, data_dir).collect()[0]
    mse = "nan" if r["mse"] is None else f"{r['mse']:.2f}"
    lines = [
        "Recommendation Task Results",
        "=" * 28,
        f"MSE (log_hours): {mse}",
        f"Overpredicted: {r['n_over']}",
        f"Underpredicted: {r['n_under']}",
    ]
    return _written_report(lines, spark, "recommendation_results", output_dir)


METRICS_REPORT_LINES_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL}),
     l AS (SELECT CASE model WHEN 'baseline_ols' THEN 1 WHEN 'trimmed_ols' THEN 2
                             WHEN 'log_ols' THEN 3 ELSE 4 END AS ord,
                  CASE model WHEN 'baseline_ols' THEN 'Baseline'
                             WHEN 'trimmed_ols' THEN 'Outlier-Removed'
                             WHEN 'log_ols' THEN 'Log-Transformed' ELSE 'ElasticNet' END AS label,
                  mse, n_under, n_over FROM m)
SELECT 1 AS line_no, 'Estimation Task Results' AS line
UNION ALL SELECT 2, repeat('=', 23)
UNION ALL SELECT CAST(2 + row_number() OVER (ORDER BY ord) AS INTEGER),
                 label || ' MSE: ' || printf('%.2f', mse) || ', Under: ' || n_under
                 || ', Over: ' || n_over
FROM l
"""

RECOMMENDATION_REPORT_LINES_SQL = f"""
WITH m AS ({RATING_METRICS_SQL})
SELECT 1 AS line_no, 'Recommendation Task Results' AS line
UNION ALL SELECT 2, repeat('=', 28)
UNION ALL SELECT 3, 'MSE (log_hours): ' || printf('%.2f', mse) FROM m
UNION ALL SELECT 4, 'Overpredicted: ' || n_over FROM m
UNION ALL SELECT 5, 'Underpredicted: ' || n_under FROM m
"""
