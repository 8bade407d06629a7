"""Estimating hours played from review features.

Four regressors share one file-order split (cut by position, then reviews
without hours dropped) and mean imputation with training means:

* ``baseline``   least squares with intercept;
* ``trimmed``    least squares on training rows with hours at most the exact
                 training 90th percentile, imputed with untrimmed means;
* ``log_target`` least squares on ``log2(hours + 1)``, predicting ``2^p - 1``;
* ``elastic_net`` standardised features, alpha and l1 ratio chosen by five
                 contiguous folds with preprocessing refitted per fold.

All fits -- three least-squares models and the 45 fold fits plus the refit of
the grid search -- come from **one** aggregate pass that returns a moment matrix
per (fold, trimmed) group; the driver solves them in milliseconds.  Scoring the
held-out rows is one more pass with the fitted models as column expressions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import log_target
from hourglass.operators.linear import (
    LinearModel,
    fit_elastic_net,
    fit_least_squares,
    squared_error,
    standard_scaler,
)
from hourglass.operators.moments import Moments, combine, grouped_moments
from hourglass.operators.order_stats import exact_percentile
from hourglass.operators.rows import drop_missing_target
from hourglass.operators.splits import FoldBounds
from hourglass.operators.splits import contiguous_folds as fold_bounds
from hourglass.plans.prepare import SplitRows, regression_rows, with_features
from hourglass.schema import FEATURES
from hourglass.session import fresh_path, run_dir
from hourglass.sources.models import linear_pipeline, load_pipeline, save_pipeline
from hourglass.sources.reports import report_frame, write_report
from hourglass.sources.tables import read_reviews

ALPHAS = (0.1, 1.0, 10.0)
L1_RATIOS = (0.2, 0.5, 0.8)
N_FOLDS = 5
TRIM_PERCENTILE = 0.9
LABELS = ("hours", "log_hours")


@dataclass
class RegressionFit:
    """Everything learned from the regression training rows."""

    split: SplitRows
    train: DataFrame  # narrow training rows, persisted only while moments are summed
    folds: FoldBounds | None
    p90: float | None
    moments: dict  # (fold, kept) -> Moments
    models: dict = field(default_factory=dict)
    grid: list = field(default_factory=list)  # (alpha, l1_ratio, [fold mse], [(n_fit, n_held)])
    best: tuple = ()
    fit_seconds: dict = field(default_factory=dict)

    def all_train(self) -> Moments:
        return combine(list(self.moments.values()))

    def kept(self) -> Moments:
        return combine([m for (_, kept), m in self.moments.items() if kept])

    def fold(self, k: int) -> Moments | None:
        parts = [m for (f, _), m in self.moments.items() if f == k]
        return combine(parts) if parts else None

    def release(self) -> None:
        self.train.unpersist()


def _narrow(df: DataFrame) -> DataFrame:
    return df.select(
        "row_id", *FEATURES, "hours", log_target(F.col("hours")).alias("log_hours")
    )


def regression_training(
    reviews: DataFrame, folds: bool = True, trim: bool = True
) -> RegressionFit:
    """Split, persist the narrow training rows, and aggregate their moments.

    ``folds`` and ``trim`` ask for the contiguous folds (grid search) and the
    90th-percentile cut (trimmed model); jobs that need neither skip their passes.
    """
    split = regression_rows(reviews)
    train = _narrow(split.train()).persist(StorageLevel.MEMORY_AND_DISK)
    p90 = None
    if trim:
        _, p90 = exact_percentile(train.select("hours"), "hours", TRIM_PERCENTILE)
    bounds = fold_bounds(train.select("row_id"), "row_id", N_FOLDS) if folds else None
    grouped = train.withColumns(
        {
            "__fold": bounds.fold(F.col("row_id")) if bounds else F.lit(0),
            "__kept": F.col("hours") <= F.lit(p90) if trim else F.lit(True),
        }
    )
    moments = grouped_moments(grouped, FEATURES, LABELS, group_cols=["__fold", "__kept"])
    train.unpersist()
    return RegressionFit(split, train, bounds, p90, moments)


def fit_least_squares_models(fit: RegressionFit) -> None:
    start = time.perf_counter()
    total = fit.all_train()
    fit.models["baseline"] = fit_least_squares(total, 0)
    fit.fit_seconds["baseline"] = time.perf_counter() - start
    if fit.p90 is not None:
        start = time.perf_counter()
        fit.models["trimmed"] = fit_least_squares(fit.kept(), 0, means=total.present_means())
        fit.fit_seconds["trimmed"] = time.perf_counter() - start
    start = time.perf_counter()
    log_model = fit_least_squares(total, 1)
    log_model.link = "exp2m1"
    fit.models["log_target"] = log_model
    fit.fit_seconds["log_target"] = time.perf_counter() - start


def grid_search(fit: RegressionFit) -> None:
    """Every setting on every fold from the per-fold moments; the refit on all train."""
    start = time.perf_counter()
    fold_parts = [fit.fold(k) for k in range(N_FOLDS)]
    fit.grid = []
    best_score, best = None, None
    for alpha in ALPHAS:
        for l1_ratio in L1_RATIOS:
            errors, sizes = [], []
            for k in range(N_FOLDS):
                held = fold_parts[k]
                rest = [m for j, m in enumerate(fold_parts) if j != k and m is not None]
                if held is None or not rest:
                    errors.append(None)
                    sizes.append((sum(int(m.n) for m in rest), 0))
                    continue
                train_k = combine(rest)
                model = fit_elastic_net(train_k, alpha, l1_ratio)
                errors.append(squared_error(model, held) / held.n)
                sizes.append((int(round(train_k.n)), int(round(held.n))))
            valid = [e for e in errors if e is not None]
            score = float(np.mean(valid)) if valid else None
            fit.grid.append((alpha, l1_ratio, errors, sizes, score))
            if score is not None and (best_score is None or score < best_score):
                best_score, best = score, (alpha, l1_ratio)
    fit.best = best
    fit.models["elastic_net"] = fit_elastic_net(fit.all_train(), *best)
    fit.fit_seconds["elastic_net"] = time.perf_counter() - start


def fit_all(reviews: DataFrame) -> RegressionFit:
    fit = regression_training(reviews)
    fit_least_squares_models(fit)
    grid_search(fit)
    return fit


def fit_tuned_elastic_net(reviews: DataFrame) -> RegressionFit:
    """Only what the tuned elastic net needs: the folds, the grid and the refit."""
    fit = regression_training(reviews, trim=False)
    grid_search(fit)
    return fit


def dev_metrics(fit: RegressionFit, names) -> dict:
    """MSE, under- and over-predictions of several models in one pass over dev rows."""
    dev = fit.split.dev()
    aggs = [F.count(F.lit(1)).alias("n")]
    for name in names:
        pred = fit.models[name].predict()
        err = pred - F.col("hours")
        aggs += [
            F.avg(err * err).alias(f"{name}__mse"),
            F.count_if(pred < F.col("hours")).alias(f"{name}__under"),
            F.count_if(pred > F.col("hours")).alias(f"{name}__over"),
        ]
    row = dev.agg(*aggs).collect()[0]
    return {
        name: (row[f"{name}__mse"], row[f"{name}__under"], row[f"{name}__over"])
        for name in names
    }


def _coefficient_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    return spark.createDataFrame(model.coefficients(), "term string, coefficient double")


# ---------------------------------------------------------------- queries


def baseline_regression_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the file-order split, scored on held-out reviews."""
    fit = regression_training(read_reviews(spark, data_dir), folds=False, trim=False)
    try:
        fit_least_squares_models(fit)
        mse, under, over = dev_metrics(fit, ["baseline"])["baseline"]
    finally:
        fit.release()
    return spark.createDataFrame(
        [(mse, under, over)], "mse double, n_under bigint, n_over bigint"
    )


def _coefficients(spark, data_dir, name):
    fit = regression_training(
        read_reviews(spark, data_dir), folds=False, trim=(name == "trimmed")
    )
    try:
        fit_least_squares_models(fit)
    finally:
        fit.release()
    return _coefficient_frame(spark, fit.models[name])


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and weights of least squares on the imputed training features."""
    return _coefficients(spark, data_dir, "baseline")


def trimmed_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares after removing training rows above the training 90th percentile."""
    return _coefficients(spark, data_dir, "trimmed")


def log_target_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of log2(hours + 1); a prediction p means 2^p - 1 hours."""
    return _coefficients(spark, data_dir, "log_target")


def elastic_net_coefficients(
    spark: SparkSession, data_dir: str, alpha: float = 1.0, l1_ratio: float = 0.5
) -> DataFrame:
    """Elastic net on standardised imputed features (intercept and weights on that scale)."""
    fit = regression_training(read_reviews(spark, data_dir), folds=False, trim=False)
    fit.release()
    model = fit_elastic_net(fit.all_train(), alpha, l1_ratio)
    return _coefficient_frame(spark, model)


def elastic_net_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold MSE of every elastic-net setting; the lowest is chosen."""
    fit = regression_training(read_reviews(spark, data_dir), trim=False)
    fit.release()
    grid_search(fit)
    rows = [
        (alpha, l1, score, (alpha, l1) == fit.best)
        for alpha, l1, _, _, score in fit.grid
    ]
    return spark.createDataFrame(
        rows, "alpha double, l1_ratio double, mean_mse double, chosen boolean"
    )


def fold_mse_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MSE of every elastic-net setting on every fold."""
    fit = regression_training(read_reviews(spark, data_dir), trim=False)
    fit.release()
    grid_search(fit)
    rows = []
    for alpha, l1, errors, sizes, _ in fit.grid:
        for k, (err, (n_fit, n_held)) in enumerate(zip(errors, sizes)):
            rows.append((alpha, l1, k, n_fit, n_held, err))
    return spark.createDataFrame(
        rows,
        "alpha double, l1_ratio double, fold int, n_fit bigint, n_held bigint, mse double",
    )


def ols_dev_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline predictions for every held-out review, with over/under flags."""
    fit = regression_training(read_reviews(spark, data_dir), folds=False, trim=False)
    fit.release()
    fit_least_squares_models(fit)
    pred = fit.models["baseline"].predict()
    return (
        fit.split.dev()
        .select("row_id", "hours", pred.alias("prediction"))
        .withColumns(
            {
                "over": (F.col("prediction") > F.col("hours")).cast("int"),
                "under": (F.col("prediction") < F.col("hours")).cast("int"),
            }
        )
    )


def log_target_dev_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-target predictions for held-out reviews, mapped back to hours."""
    fit = regression_training(read_reviews(spark, data_dir), folds=False, trim=False)
    fit.release()
    fit_least_squares_models(fit)
    model = fit.models["log_target"]
    return fit.split.dev().select(
        "row_id",
        "hours",
        model.linear_predictor().alias("log_prediction"),
        model.predict().alias("prediction"),
    )


def _present_means(train: DataFrame) -> dict[str, tuple[int, float | None]]:
    aggs = []
    for f in FEATURES:
        aggs += [F.count(f).alias(f"{f}__n"), F.avg(F.col(f).cast("double")).alias(f"{f}__m")]
    row = train.agg(*aggs).collect()[0]
    return {f: (row[f"{f}__n"], row[f"{f}__m"]) for f in FEATURES}


def imputer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean of each feature's present values, with the present count."""
    means = _present_means(regression_rows(read_reviews(spark, data_dir)).train())
    return spark.createDataFrame(
        [(f, n, m) for f, (n, m) in means.items()],
        "feature string, n_present bigint, mean double",
    )


_SQL_WORDS = r"len(regexp_extract_all(text, '[^\s\x0b\x1c-\x1f\x85\p{Z}]+'))"
_SQL_REG_ROWS = f"""
SELECT row_id, CASE WHEN pos < floor(0.8 * n) THEN 'train' ELSE 'dev' END AS split, hours,
       CAST({_SQL_WORDS} AS DOUBLE) AS review_word_count, CAST(products AS DOUBLE) AS products,
       CAST(page_order AS DOUBLE) AS page_order, CAST(early_access AS DOUBLE) AS early_access,
       CAST(page AS DOUBLE) AS page
FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () AS n
      FROM reviews)
WHERE hours IS NOT NULL AND NOT isnan(hours)
"""

IMPUTER_MEANS_SQL = f"""
WITH t AS ({_SQL_REG_ROWS})
SELECT * FROM (
  SELECT 'review_word_count' AS feature, count(review_word_count) AS n_present,
         avg(review_word_count) AS mean FROM t WHERE split = 'train'
  UNION ALL SELECT 'products', count(products), avg(products) FROM t WHERE split = 'train'
  UNION ALL SELECT 'page_order', count(page_order), avg(page_order) FROM t WHERE split = 'train'
  UNION ALL SELECT 'early_access', count(early_access), avg(early_access) FROM t
            WHERE split = 'train'
  UNION ALL SELECT 'page', count(page), avg(page) FROM t WHERE split = 'train')
"""


def _imputed_sql(scaled: bool) -> str:
    """Imputed (and optionally standardised) regression features in SQL."""
    means = ", ".join(
        f"avg({f}) FILTER (WHERE split = 'train') OVER () AS m_{f}" for f in FEATURES
    )
    imputed = ", ".join(f"coalesce({f}, m_{f}) AS {f}" for f in FEATURES)
    if not scaled:
        return f"""
WITH t AS ({_SQL_REG_ROWS}), m AS (SELECT *, {means} FROM t)
SELECT row_id, split, {imputed} FROM m
"""
    sds = ", ".join(
        f"avg({f}) FILTER (WHERE split = 'train') OVER () AS c_{f}, "
        f"stddev_pop({f}) FILTER (WHERE split = 'train') OVER () AS s_{f}"
        for f in FEATURES
    )
    out = ", ".join(
        f"({f} - c_{f}) / CASE WHEN s_{f} = 0 THEN 1 ELSE s_{f} END AS {f}" for f in FEATURES
    )
    return f"""
WITH t AS ({_SQL_REG_ROWS}), m AS (SELECT *, {means} FROM t),
     i AS (SELECT row_id, split, {imputed} FROM m), s AS (SELECT *, {sds} FROM i)
SELECT row_id, split, {out} FROM s
"""


def mean_imputed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression train and dev rows with missing features filled by training means."""
    split = regression_rows(read_reviews(spark, data_dir))
    fill = {f: m for f, (_, m) in _present_means(split.train()).items()}
    return split.rows.select(
        "row_id",
        "split",
        *[
            F.coalesce(F.col(f).cast("double"), F.lit(fill[f])).alias(f)
            for f in FEATURES
        ],
    )


MEAN_IMPUTED_FEATURES_SQL = _imputed_sql(scaled=False)


def _scaler(spark, data_dir) -> tuple[RegressionFit, np.ndarray, np.ndarray, np.ndarray]:
    fit = regression_training(read_reviews(spark, data_dir), folds=False, trim=False)
    fit.release()
    total = fit.all_train()
    means = total.present_means()
    center, sd = standard_scaler(total, means)
    return fit, means, center, sd


def scaler_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population sd of each imputed feature."""
    _, _, center, sd = _scaler(spark, data_dir)
    return spark.createDataFrame(
        [(f, float(center[j]), float(sd[j])) for j, f in enumerate(FEATURES)],
        "feature string, mean double, sd double",
    )


SCALER_STATE_SQL = f"""
WITH i AS ({_imputed_sql(scaled=False)})
SELECT * FROM (
  SELECT 'review_word_count' AS feature, avg(review_word_count) AS mean,
         stddev_pop(review_word_count) AS sd FROM i WHERE split = 'train'
  UNION ALL SELECT 'products', avg(products), stddev_pop(products) FROM i WHERE split = 'train'
  UNION ALL SELECT 'page_order', avg(page_order), stddev_pop(page_order) FROM i
            WHERE split = 'train'
  UNION ALL SELECT 'early_access', avg(early_access), stddev_pop(early_access) FROM i
            WHERE split = 'train'
  UNION ALL SELECT 'page', avg(page), stddev_pop(page) FROM i WHERE split = 'train')
"""


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed features standardised with training mean and population sd (0 as 1)."""
    fit, means, center, sd = _scaler(spark, data_dir)
    scale = np.where(sd > 0, sd, 1.0)
    model = LinearModel(FEATURES, means, center, scale, 0.0, np.zeros(len(FEATURES)))
    return fit.split.rows.select(
        "row_id", "split", *[z.alias(f) for z, f in zip(model.scaled(), FEATURES)]
    )


STANDARD_SCALED_FEATURES_SQL = _imputed_sql(scaled=True)


# ---------------------------------------------------------------- workflow

REPORT_LABELS = {
    "baseline": "Baseline",
    "trimmed": "Outlier-Removed",
    "log_target": "Log-Transformed",
    "elastic_net": "ElasticNet",
}


def estimate_hours_regressors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the four regressors, save the tuned elastic net and write a report.

    Returns one row per model: dev MSE, under- and over-predictions, and the chosen
    alpha and l1 ratio for the elastic net.  The fitted elastic-net pipeline and
    the report go to ``output_dir`` (by default a fresh folder under the session's
    checkpoint folder).
    """
    fit = fit_all(read_reviews(spark, data_dir))
    try:
        names = ["baseline", "trimmed", "log_target", "elastic_net"]
        metrics = dev_metrics(fit, names)
    finally:
        fit.release()
    out = output_dir or run_dir(spark, "estimate_hours_regressors")
    best = fit.models["elastic_net"]
    save_pipeline(linear_pipeline(best), fresh_path(spark, out, "best_pipeline"))
    lines = ["Estimation Task Results", "=" * 23]
    rows = []
    for name in names:
        mse, under, over = metrics[name]
        alpha, l1 = fit.best if name == "elastic_net" else (None, None)
        rows.append((name, mse, under, over, alpha, l1))
        line = f"{REPORT_LABELS[name]} MSE: {mse:.2f}, Under: {under}, Over: {over}"
        if name == "elastic_net":
            line += f", Params: alpha={alpha}, l1_ratio={l1}"
        line += f", Train Time: {fit.fit_seconds[name]:.2f}s"
        lines.append(line)
    write_report(report_frame(spark, lines), fresh_path(spark, out, "estimation_results"))
    return spark.createDataFrame(
        rows,
        "model string, mse double, n_under bigint, n_over bigint, "
        "alpha double, l1_ratio double",
    )


def save_regression_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the tuned elastic-net unit, reload it and score the held-out rows.

    Returns ``row_id, prediction, reloaded_prediction`` so a caller can see that the
    saved unit predicts exactly what the fitted one did.
    """
    fit = fit_tuned_elastic_net(read_reviews(spark, data_dir))
    model = fit.models["elastic_net"]
    out = output_dir or run_dir(spark, "save_regression_model")
    path = save_pipeline(linear_pipeline(model), fresh_path(spark, out, "elastic_net_pipeline"))
    reloaded = load_pipeline(path)
    dev = fit.split.dev().select("row_id", *FEATURES)
    scored = reloaded.transform(dev.withColumn("fitted_prediction", model.predict()))
    return scored.select(
        "row_id",
        F.col("fitted_prediction").alias("prediction"),
        F.col("prediction").alias("reloaded_prediction"),
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every review with a saved preprocessing-plus-model unit.

    Without ``model_path`` the tuned elastic net is fitted and saved first, so the
    job is self-contained; with one, any unit saved by this package is reloaded.
    Returns ``row_id, prediction``.
    """
    reviews = read_reviews(spark, data_dir)
    if model_path is None:
        fit = fit_tuned_elastic_net(reviews)
        out = run_dir(spark, "score_with_saved_model")
        model_path = save_pipeline(
            linear_pipeline(fit.models["elastic_net"]),
            fresh_path(spark, out, "elastic_net_pipeline"),
        )
    features = with_features(reviews).select("row_id", *FEATURES)
    return load_pipeline(model_path).transform(features).select("row_id", "prediction")


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the hours regression would have done in use: every year is predicted by
    least squares on all earlier years.

    One aggregate gives each year's moments, whose running sums are the training
    sets; a second pass scores the rows with the few models.  Returns ``year, n_train,
    n_test, mse, mean_mse, n_under, n_over``, where ``mean_mse`` is the error of always
    predicting the mean.
    """
    rows = (
        with_features(drop_missing_target(read_reviews(spark, data_dir)))
        .where(F.col("year").isNotNull())
        .select("year", *FEATURES, "hours")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    by_year = grouped_moments(rows, FEATURES, ("hours",), ["year"])
    scored, past = [], None
    for (year,), moments in sorted(by_year.items()):
        if past is not None:
            model = fit_least_squares(past)
            mean_hours = past.label_shift[0] + past.matrix[0, -1] / past.n
            scored.append((
                year, int(past.n), float(mean_hours), float(model.intercept),
                model.weights.tolist(), model.means.tolist(),
            ))
        past = moments if past is None else past + moments
    models = spark.createDataFrame(
        scored,
        "year int, n_train bigint, mean_hours double, intercept double, "
        "weights array<double>, means array<double>",
    )
    prediction = F.col("intercept")
    for j, name in enumerate(FEATURES):
        value = F.coalesce(F.col(name).cast("double"), F.col("means")[j])
        prediction = prediction + F.col("weights")[j] * value
    error = F.col("prediction") - F.col("hours")
    mean_error = F.col("mean_hours") - F.col("hours")
    result = (
        rows.join(F.broadcast(models), "year")  # one row per year
        .withColumn("prediction", prediction)
        .groupBy("year")
        .agg(
            F.first("n_train").alias("n_train"),
            F.count(F.lit(1)).alias("n_test"),
            F.avg(error * error).alias("mse"),
            F.avg(mean_error * mean_error).alias("mean_mse"),
            F.count_if(error < 0).alias("n_under"),
            F.count_if(error > 0).alias("n_over"),
        )
    )
    found = spark.createDataFrame(result.collect(), result.schema)
    rows.unpersist()
    return found
