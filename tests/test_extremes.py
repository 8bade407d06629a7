"""Extreme values, damaged text and whole-table fits."""

import json
import math

import numpy as np
import pytest

from hourglass.operators.linear import _least_norm_solve
from hourglass.operators.order_stats import select_ranks
from hourglass.plans import recommendation, scores
from hourglass.sources.tables import read_reviews
from tests.conftest import sf_dir
from tests.oracle import assert_matches


@pytest.mark.parametrize("kind, values", [
    ("double", [-math.inf, -math.inf, -1.7976931348623157e308, 0.0, 1.0, 2.0, math.inf]),
    ("long", [-(2**63), -(2**63) + 1, -1, 0, 5, 2**63 - 2, 2**63 - 1]),
])
def test_ranks_of_the_widest_ranges(spark, kind, values):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    _, found = select_ranks(df, "v", range, buckets=4)[()]
    assert [found[k] for k in range(len(values))] == sorted(values)


def test_one_extreme_feature_leaves_other_weights_alone():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(500, 3))
    x[0, 1] = 2147483647.0
    y = x @ np.array([3.0, 0.0, 20.0])
    assert np.allclose(_least_norm_solve(x.T @ x, x.T @ y), [3, 0, 20], atol=1e-6)
    twice = np.column_stack((x[:, 0], 2 * x[:, 0]))  # not unique: the least norm counts
    assert np.allclose(_least_norm_solve(twice.T @ twice, twice.T @ y), np.linalg.lstsq(twice, y)[0])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_and_baselines_match_sql(spark, folder):
    data = sf_dir(folder)
    assert_matches(scores.score_drift_by_month(spark, data), scores.SCORE_DRIFT_BY_MONTH_SQL, data)
    assert_matches(recommendation.rating_baselines(spark, data), recommendation.RATING_BASELINES_SQL, data)


def test_saved_recommender_knows_every_rated_reviewer_and_product(spark, tmp_path):
    data = sf_dir("sf0.001")
    recommendation.save_recommender_parts(spark, data, str(tmp_path))
    users, products, model = recommendation.load_recommender(spark, f"{tmp_path}/recommender")
    rated = read_reviews(spark, data).where("hours IS NOT NULL AND username IS NOT NULL AND product_id IS NOT NULL")
    assert rated.join(users, "username", "left_anti").isEmpty()
    assert rated.join(products, "product_id", "left_anti").isEmpty()
    assert model.userFactors.count() == rated.select("username").distinct().count()


def test_reports_are_written(spark, tmp_path):
    rows = scores.metrics_report_lines(spark, sf_dir("sf0.001"), str(tmp_path)).orderBy("line_no").collect()
    text = spark.read.text(f"{tmp_path}/estimation_results").collect()
    assert [r.value for r in text] == [r.line for r in rows]
