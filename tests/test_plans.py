"""Whole jobs over the sf0.01 tables, checked against SQL or a NumPy brute force."""

import math

import numpy as np
import pandas as pd
import pytest

from hourglass.plans import activity, classification, recommendation, regression, reviews, scores
from hourglass.streaming import jobs

from .conftest import sf_dir
from .oracle import assert_matches, duckdb_rows

WITH_SQL = [
    (reviews.review_word_count, reviews.REVIEW_WORD_COUNT_SQL),
    (reviews.review_features, reviews.REVIEW_FEATURES_SQL),
    (reviews.review_years, reviews.REVIEW_YEARS_SQL),
    (reviews.log_hours, reviews.LOG_HOURS_SQL),
    (reviews.regression_split, reviews.REGRESSION_SPLIT_SQL),
    (reviews.classification_split, reviews.CLASSIFICATION_SPLIT_SQL),
    (reviews.year_cohorts, reviews.YEAR_COHORTS_SQL),
    (reviews.contiguous_folds, reviews.CONTIGUOUS_FOLDS_SQL),
    (reviews.median_class_labels, reviews.MEDIAN_CLASS_LABELS_SQL),
    (reviews.trimmed_training_rows, reviews.TRIMMED_TRAINING_ROWS_SQL),
    (reviews.training_median_hours, reviews.TRAINING_MEDIAN_HOURS_SQL),
    (reviews.training_hours_p90, reviews.TRAINING_HOURS_P90_SQL),
    (reviews.hours_stats_by_year, reviews.HOURS_STATS_BY_YEAR_SQL),
    (reviews.prepare_log_hours_reviews, reviews.PREPARE_LOG_HOURS_REVIEWS_SQL),
    (regression.imputer_means, regression.IMPUTER_MEANS_SQL),
    (regression.scaler_state, regression.SCALER_STATE_SQL),
    (regression.mean_imputed_features, regression.MEAN_IMPUTED_FEATURES_SQL),
    (regression.standard_scaled_features, regression.STANDARD_SCALED_FEATURES_SQL),
    (classification.minmax_state, classification.MINMAX_STATE_SQL),
    (classification.minmax_scaled_features, classification.MINMAX_SCALED_FEATURES_SQL),
    (recommendation.user_index, recommendation.USER_INDEX_SQL),
    (recommendation.product_index, recommendation.PRODUCT_INDEX_SQL),
    (recommendation.indexed_ratings, recommendation.INDEXED_RATINGS_SQL),
    (recommendation.cold_start_coverage, recommendation.COLD_START_COVERAGE_SQL),
    (recommendation.als_score_pairs, recommendation.ALS_SCORE_PAIRS_SQL),
    (recommendation.recommender_eval_given_factors,
     recommendation.RECOMMENDER_EVAL_GIVEN_FACTORS_SQL),
    (recommendation.rating_error_by_user, recommendation.RATING_ERROR_BY_USER_SQL),
    (recommendation.rating_error_by_product, recommendation.RATING_ERROR_BY_PRODUCT_SQL),
    (recommendation.top_k_recommendations, recommendation.TOP_K_RECOMMENDATIONS_SQL),
    (recommendation.similar_products, recommendation.SIMILAR_PRODUCTS_SQL),
    (scores.rating_metrics, scores.RATING_METRICS_SQL),
    (scores.regression_metrics, scores.REGRESSION_METRICS_SQL),
    (scores.classification_metrics, scores.CLASSIFICATION_METRICS_SQL),
    (scores.error_flags, scores.ERROR_FLAGS_SQL),
    (scores.compare_models_on_shared_reviews, scores.COMPARE_MODELS_ON_SHARED_REVIEWS_SQL),
    (scores.model_error_by_year, scores.MODEL_ERROR_BY_YEAR_SQL),
    (scores.metrics_report_lines, scores.METRICS_REPORT_LINES_SQL),
    (scores.recommendation_report_lines, scores.RECOMMENDATION_REPORT_LINES_SQL),
    (activity.product_hours_stats, activity.PRODUCT_HOURS_STATS_SQL),
    (activity.reviewer_activity, activity.REVIEWER_ACTIVITY_SQL),
    (activity.duplicate_reviews, activity.DUPLICATE_REVIEWS_SQL),
    (activity.product_year_hours, activity.PRODUCT_YEAR_HOURS_SQL),
    (activity.reviewer_year_hours, activity.REVIEWER_YEAR_HOURS_SQL),
    (activity.recommendation_coverage_by_product,
     activity.RECOMMENDATION_COVERAGE_BY_PRODUCT_SQL),
    (jobs.stream_rating_metrics, jobs.STREAM_RATING_METRICS_SQL),
    (jobs.stream_regression_metrics, jobs.STREAM_REGRESSION_METRICS_SQL),
    (jobs.stream_score_reviews, jobs.SCORED_REVIEWS_SQL),
    (jobs.stream_review_counts, jobs.REVIEW_COUNTS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_sql(spark, job, sql):
    data = sf_dir("sf0.01")
    assert_matches(job(spark, data), sql, data)


def _regression_data(data):
    cols, rows = duckdb_rows(regression._SQL_REG_ROWS, data)
    df = pd.DataFrame(rows, columns=cols)
    return df[df.split == "train"], df[df.split == "dev"]


def _fit_ols(x, y):
    return np.linalg.lstsq(np.c_[np.ones(len(x)), x], y, rcond=None)[0]


def test_regressors_match_numpy(spark):
    data = sf_dir("sf0.01")
    train, dev = _regression_data(data)
    f = list(regression.FEATURES)
    mu = train[f].mean()
    xt, xd = train[f].fillna(mu).values, dev[f].fillna(mu).values
    yt, yd = train.hours.values, dev.hours.values
    base = _fit_ols(xt, yt)
    keep = yt <= np.percentile(yt, 90)
    trim = _fit_ols(xt[keep], yt[keep])
    logc = _fit_ols(xt, np.log2(yt + 1))
    preds = {
        "baseline": np.c_[np.ones(len(xd)), xd] @ base,
        "trimmed": np.c_[np.ones(len(xd)), xd] @ trim,
        "log_target": 2 ** (np.c_[np.ones(len(xd)), xd] @ logc) - 1,
    }
    got = {r.model: r for r in regression.estimate_hours_regressors(spark, data).collect()}
    for name, p in preds.items():
        assert math.isclose(got[name].mse, np.mean((p - yd) ** 2), rel_tol=1e-9)
        assert got[name].n_under == int(np.sum(p < yd))
        assert got[name].n_over == int(np.sum(p > yd))
    coefs = {r.term: r.coefficient for r in regression.ols_coefficients(spark, data).collect()}
    assert np.allclose(list(coefs.values()), base, rtol=1e-8)
    # Grid search: the chosen setting has the lowest mean fold error.
    grid = regression.elastic_net_grid_search(spark, data).collect()
    best = min(grid, key=lambda r: r.mean_mse)
    assert [r.chosen for r in grid].count(True) == 1 and best.chosen
    assert (got["elastic_net"].alpha, got["elastic_net"].l1_ratio) == (best.alpha, best.l1_ratio)
    folds = regression.fold_mse_by_setting(spark, data).collect()
    assert len(folds) == 45
    for r in grid:
        per = [f.mse for f in folds if (f.alpha, f.l1_ratio) == (r.alpha, r.l1_ratio)]
        assert math.isclose(r.mean_mse, sum(per) / 5, rel_tol=1e-12)


def test_classifiers_match_numpy(spark):
    data = sf_dir("sf0.01")
    cols, rows = duckdb_rows(classification._SQL_CLS_ROWS, data)
    df = pd.DataFrame(rows, columns=cols)
    f = list(classification.FEATURES)
    train, dev = df[df.split == "train"], df[df.split == "dev"]
    m = np.median(train.hours.values)
    mu = train[f].mean()
    xt, xd = train[f].fillna(mu).values, dev[f].fillna(mu).values
    lo, hi = xt.min(0), xt.max(0)
    scale = np.where(hi - lo > 0, hi - lo, 1)
    zt, zd = (xt - lo) / scale, (xd - lo) / scale
    yt, yd = (train.hours.values > m).astype(float), (dev.hours.values > m).astype(float)
    a = np.c_[np.ones(len(zt)), zt]
    w = np.zeros(a.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (p - yt)
        g[1:] += w[1:]
        h = (a * (p * (1 - p))[:, None]).T @ a
        h[1:, 1:] += np.eye(len(w) - 1)
        w -= np.linalg.solve(h, g)
    got = classification.logistic_classifier(spark, data).collect()
    assert np.allclose([r.coefficient for r in got], w, atol=1e-7)
    acc = np.mean(((1 / (1 + np.exp(-np.c_[np.ones(len(zd)), zd] @ w))) > 0.5) == yd)
    assert math.isclose(got[0].dev_accuracy, acc, rel_tol=1e-12)
    maj = classification.majority_class_baseline(spark, data).collect()[0]
    assert maj.majority_class == int(yt.sum() > len(yt) - yt.sum())
    assert maj.n_over == 0 or maj.majority_class == 1


def test_recommender_laws(spark):
    data = sf_dir("sf0.01")
    r = recommendation.recommend_hours_als(spark, data).collect()[0]
    cols, rows = duckdb_rows(
        "SELECT count(*) FROM reviews WHERE hours IS NOT NULL AND NOT isnan(hours)", data
    )
    n = rows[0][0]
    sampled = r.n_train + r.n_dev
    assert abs(sampled - 0.2 * n) <= 5 * math.sqrt(0.16 * n)
    assert abs(r.n_dev - 0.2 * sampled) <= 5 * math.sqrt(0.16 * sampled)
    assert r.n_scored <= r.n_dev and r.n_over + r.n_under <= r.n_scored
    factors = recommendation.als_factorization(spark, data).collect()
    assert all(len(x.features) == 10 and min(x.features) >= 0 for x in factors)
    users = {x.key: np.array(x.features, dtype=float) for x in factors if x.side == "user"}
    items = {x.key: np.array(x.features, dtype=float) for x in factors if x.side == "product"}
    cols, rows = duckdb_rows(
        "SELECT username, product_id, log2(hours + 1) FROM reviews WHERE hours IS NOT NULL "
        "AND NOT isnan(hours) AND username IS NOT NULL AND product_id IS NOT NULL", data
    )
    y = np.array([t[2] for t in rows])
    pred = np.array([users[u] @ items[p] for u, p, _ in rows])
    assert np.mean((pred - y) ** 2) < np.var(y)


def test_approximate_quantiles_keep_their_rank_bound(spark):
    data = sf_dir("sf0.01")
    cols, rows = duckdb_rows(
        "SELECT hours FROM reviews WHERE hours IS NOT NULL AND NOT isnan(hours)", data
    )
    values = np.sort(np.array([r[0] for r in rows]))
    n = len(values)
    got = reviews.approx_hours_quantiles(spark, data).orderBy("p").collect()
    assert [r.p for r in got] == list(reviews.QUANTILE_PROBABILITIES)
    previous = -np.inf
    for r in got:
        below = np.searchsorted(values, r.hours_q, side="left")
        at_or_below = np.searchsorted(values, r.hours_q, side="right")
        assert r.hours_q in set(values.tolist())
        assert below <= r.p * n + 0.001 * n and at_or_below >= r.p * n - 0.001 * n
        assert r.hours_q >= previous
        previous = r.hours_q
