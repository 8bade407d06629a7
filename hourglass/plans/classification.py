"""Classifying reviews as high or low playtime.

Reviews without hours are dropped, then the first 80% in file order train.
The label is 1 when hours exceed the exact median of training hours.  Features
are mean-imputed and min-max scaled with training statistics (a zero range is
treated as 1, so a constant feature scales to 0; dev values are not clipped).

* ``majority``  predicts the commonest training class (ties to 0);
* ``logistic``  minimises summed log loss plus half the squared weight norm
  (intercept unpenalised) by Newton steps, one aggregate pass each;
* two year-swapped experiments train on one cohort (up to 2014, or from 2015)
  and test on the other, refitting preprocessing on the training cohort but
  keeping the 80% median as the label threshold.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators.linear import LinearModel, fit_logistic
from hourglass.operators.metrics import classification_summary
from hourglass.operators.order_stats import exact_median
from hourglass.operators.rows import binarize_target
from hourglass.operators.splits import PositionCut, temporal_side
from hourglass.plans.prepare import TEMPORAL_CUTOFF, classification_rows
from hourglass.schema import FEATURES
from hourglass.session import fresh_path, run_dir
from hourglass.sources.models import linear_pipeline, save_pipeline
from hourglass.sources.reports import report_frame, write_report
from hourglass.sources.tables import read_reviews

L2_PENALTY = 1.0  # inverse of the regularisation strength C = 1


@dataclass
class MinMaxState:
    means: np.ndarray
    minimum: np.ndarray
    maximum: np.ndarray

    @property
    def range(self) -> np.ndarray:
        return self.maximum - self.minimum

    @property
    def scale(self) -> np.ndarray:
        r = self.range
        return np.where(r > 0, r, 1.0)


def fit_minmax(train: DataFrame) -> MinMaxState:
    """Training means, then min and max of the imputed values, in one aggregate."""
    aggs = []
    for f in FEATURES:
        x = F.col(f).cast("double")
        aggs += [
            F.count(x).alias(f"{f}__n"),
            F.avg(x).alias(f"{f}__mean"),
            F.min(x).alias(f"{f}__min"),
            F.max(x).alias(f"{f}__max"),
        ]
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    row = train.agg(*aggs).collect()[0]
    rows = row["__rows"]
    means, lo, hi = [], [], []
    for f in FEATURES:
        mean = row[f"{f}__mean"]
        if mean is None:  # nothing present: the feature is a constant 0
            means.append(0.0)
            lo.append(0.0)
            hi.append(0.0)
            continue
        a, b = float(row[f"{f}__min"]), float(row[f"{f}__max"])
        if row[f"{f}__n"] < rows:  # imputed rows take the mean
            a, b = min(a, mean), max(b, mean)
        means.append(float(mean))
        lo.append(a)
        hi.append(b)
    return MinMaxState(np.array(means), np.array(lo), np.array(hi))


@dataclass
class LabelledRows:
    """Reviews with hours: features, year, split and the median label.

    ``rows`` is narrow (no text); jobs that make several passes persist it, so
    the word count over the review texts runs once per job.
    """

    rows: DataFrame
    cut: PositionCut
    threshold: float
    persisted: bool = False

    def labelled(self) -> DataFrame:
        return self.rows

    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    def dev(self) -> DataFrame:
        return self.rows.where(F.col("split") == "dev")

    def release(self) -> None:
        if self.persisted:
            self.rows.unpersist()


def labelled_rows(reviews: DataFrame, persist: bool = False) -> LabelledRows:
    split = classification_rows(reviews)
    _, threshold = exact_median(split.train().select("hours"), "hours")
    rows = binarize_target(split.rows, threshold).select(
        "row_id", *FEATURES, "hours", "year", "split", "target_class"
    )
    if persist:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    return LabelledRows(rows, split.cut, threshold, persist)


def fit_classifier(train: DataFrame) -> tuple[LinearModel, MinMaxState, float]:
    """Min-max preprocessing and the L2 logistic model on ``train``; returns the fit time."""
    start = time.perf_counter()
    state = fit_minmax(train)
    model = fit_logistic(
        train, FEATURES, "target_class", state.means, state.minimum, state.scale, L2_PENALTY
    )
    return model, state, time.perf_counter() - start


def majority_class(train: DataFrame) -> tuple[int, int, int]:
    """``(n_train, n_train_high, class)``; the commonest class, 0 on a tie."""
    row = train.agg(
        F.count(F.lit(1)).alias("n"), F.sum("target_class").alias("high")
    ).collect()[0]
    n, high = row["n"], row["high"] or 0
    return n, high, 1 if high > n - high else 0


def _scored(df: DataFrame, prediction) -> DataFrame:
    return df.select(F.col("target_class").alias("label"), prediction.alias("prediction"))


# ---------------------------------------------------------------- queries


def _labelled_reviews(
    spark: SparkSession, data_dir: str, persist: bool = False
) -> LabelledRows:
    return labelled_rows(read_reviews(spark, data_dir), persist)


def majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Always predict the commonest training class and score it on dev rows."""
    rows = _labelled_reviews(spark, data_dir, persist=True)
    try:
        n, high, cls = majority_class(rows.train())
        acc, over, under, _ = classification_summary(_scored(rows.dev(), F.lit(cls)))
    finally:
        rows.release()
    return spark.createDataFrame(
        [(n, high, cls, acc, over, under)],
        "n_train bigint, n_train_high bigint, majority_class int, accuracy double, "
        "n_over bigint, n_under bigint",
    )


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic classifier and its dev accuracy."""
    rows = _labelled_reviews(spark, data_dir, persist=True)
    try:
        model, _, _ = fit_classifier(rows.train())
        prediction = (model.predict() > F.lit(0.5)).cast("int")
        acc, _, _, _ = classification_summary(_scored(rows.dev(), prediction))
    finally:
        rows.release()
    return spark.createDataFrame(
        [(term, coef, acc) for term, coef in model.coefficients()],
        "term string, coefficient double, dev_accuracy double",
    )


def logistic_dev_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of high playtime and the predicted class for each dev review."""
    rows = _labelled_reviews(spark, data_dir)
    model, _, _ = fit_classifier(rows.train())
    return (
        rows.dev()
        .select("row_id", model.predict().alias("probability"), "target_class")
        .select(
            "row_id",
            "probability",
            (F.col("probability") > F.lit(0.5)).cast("int").alias("predicted_class"),
            "target_class",
        )
    )


def minmax_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training min, max and range of each mean-imputed classification feature."""
    rows = classification_rows(read_reviews(spark, data_dir))
    state = fit_minmax(rows.train())
    return spark.createDataFrame(
        [
            (f, float(state.minimum[j]), float(state.maximum[j]), float(state.range[j]))
            for j, f in enumerate(FEATURES)
        ],
        "feature string, min double, max double, range double",
    )


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed classification features scaled to the training range, dev unclipped."""
    rows = classification_rows(read_reviews(spark, data_dir))
    state = fit_minmax(rows.train())
    shell = LinearModel(
        FEATURES, state.means, state.minimum, state.scale, 0.0, np.zeros(len(FEATURES))
    )
    return rows.rows.select(
        "row_id", "split", *[z.alias(f) for z, f in zip(shell.scaled(), FEATURES)]
    )


_SQL_WORDS = r"len(regexp_extract_all(text, '[^\s\x0b\x1c-\x1f\x85\p{Z}]+'))"
_SQL_CLS_ROWS = f"""
SELECT row_id, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'dev' END AS split, hours,
       CAST({_SQL_WORDS} AS DOUBLE) AS review_word_count, CAST(products AS DOUBLE) AS products,
       CAST(page_order AS DOUBLE) AS page_order, CAST(early_access AS DOUBLE) AS early_access,
       CAST(page AS DOUBLE) AS page
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS n
      FROM reviews WHERE hours IS NOT NULL AND NOT isnan(hours))
"""
_SQL_IMPUTED = (
    f"WITH t AS ({_SQL_CLS_ROWS}), m AS (SELECT *, "
    + ", ".join(f"avg({f}) FILTER (WHERE split = 'train') OVER () AS m_{f}" for f in FEATURES)
    + " FROM t) SELECT row_id, split, "
    + ", ".join(f"coalesce({f}, m_{f}) AS {f}" for f in FEATURES)
    + " FROM m"
)

MINMAX_STATE_SQL = f"WITH i AS ({_SQL_IMPUTED}) SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, min({f}) AS min, max({f}) AS max, max({f}) - min({f}) AS range "
    f"FROM i WHERE split = 'train'"
    for f in FEATURES
) + ")"

MINMAX_SCALED_FEATURES_SQL = (
    f"WITH i AS ({_SQL_IMPUTED}), s AS (SELECT *, "
    + ", ".join(
        f"min({f}) FILTER (WHERE split = 'train') OVER () AS lo_{f}, "
        f"max({f}) FILTER (WHERE split = 'train') OVER () AS hi_{f}"
        for f in FEATURES
    )
    + " FROM i) SELECT row_id, split, "
    + ", ".join(
        f"({f} - lo_{f}) / CASE WHEN hi_{f} - lo_{f} = 0 THEN 1 ELSE hi_{f} - lo_{f} END AS {f}"
        for f in FEATURES
    )
    + " FROM s"
)


def _experiments(rows: LabelledRows) -> list[tuple]:
    """Both year-swapped experiments over train and dev together."""
    labelled = rows.rows.withColumn(
        "cohort", temporal_side(F.col("year"), TEMPORAL_CUTOFF)
    )
    out = []
    for direction, train_side, test_side in (
        ("early_to_late", "early", "late"),
        ("late_to_early", "late", "early"),
    ):
        train = labelled.where(F.col("cohort") == train_side)
        test = labelled.where(F.col("cohort") == test_side)
        model, _, seconds = fit_classifier(train)
        prediction = (model.predict() > F.lit(0.5)).cast("int")
        acc, over, under, n_test = classification_summary(_scored(test, prediction))
        out.append((direction, model.info["n"], n_test, acc, over, under, seconds))
    return out


def temporal_cohort_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on early-year reviews and test on later ones, and the reverse."""
    rows = _labelled_reviews(spark, data_dir, persist=True)
    try:
        result = [r[:6] for r in _experiments(rows)]
    finally:
        rows.release()
    return spark.createDataFrame(
        result,
        "direction string, n_train bigint, n_test bigint, accuracy double, "
        "n_over bigint, n_under bigint",
    )


def classify_high_low_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Majority baseline, logistic classifier and two year-swapped experiments.

    Saves the logistic unit fitted on the 80% train and writes the text report
    to ``output_dir`` (by default a fresh folder under the checkpoint folder).
    """
    rows = _labelled_reviews(spark, data_dir, persist=True)
    try:
        train, dev = rows.train(), rows.dev()
        start = time.perf_counter()
        n, high, cls = majority_class(train)
        majority_seconds = time.perf_counter() - start
        maj = classification_summary(_scored(dev, F.lit(cls)))
        model, _, logistic_seconds = fit_classifier(train)
        log = classification_summary(
            _scored(dev, (model.predict() > F.lit(0.5)).cast("int"))
        )
        experiments = _experiments(rows)
    finally:
        rows.release()
    out = output_dir or run_dir(spark, "classify_high_low_hours")
    save_pipeline(linear_pipeline(model), fresh_path(spark, out, "best_classifier"))
    result = [
        ("majority", maj[3], maj[0], maj[1], maj[2], majority_seconds, "Dummy Classifier"),
        ("logistic", log[3], log[0], log[1], log[2], logistic_seconds, "Logistic Regression"),
    ]
    labels = {
        "early_to_late": ("experiment_1", "Experiment 1 (<=2014 vs >=2015)"),
        "late_to_early": ("experiment_2", "Experiment 2 (>=2015 vs <=2014)"),
    }
    for direction, _, n_test, acc, over, under, seconds in experiments:
        name, label = labels[direction]
        result.append((name, n_test, acc, over, under, seconds, label))
    lines = ["Classification Task Results", "=" * 28]
    for _, _, acc, over, under, seconds, label in result:
        accuracy = "nan" if acc is None else f"{acc:.2f}"
        lines.append(
            f"{label} Accuracy: {accuracy}, Over: {over}, Under: {under}, "
            f"Train Time: {seconds:.2f}s"
        )
    write_report(report_frame(spark, lines), fresh_path(spark, out, "classification_results"))
    return spark.createDataFrame(
        [r[:5] for r in result],
        "model string, n_test bigint, accuracy double, n_over bigint, n_under bigint",
    )
