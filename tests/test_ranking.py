"""Recommender serving, tuning and backtests against plain NumPy versions."""

import gzip

import numpy as np
import pytest

from hourglass.plans import ranking, recommendation, regression
from hourglass.schema import FEATURES
from hourglass.session import fresh_path, latest_path, mark_complete
from hourglass.sources.tables import read_item_factors, read_reviews, read_user_factors
from hourglass.streaming import jobs
from tests.conftest import sf_dir
from tests.oracle import assert_matches


def _reviews(spark, data):
    rows = read_reviews(spark, data).select("row_id", "username", "product_id", "hours").collect()
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hit_rate_equals_full_rankings(spark, folder):
    data = sf_dir(folder)
    users = {r.username: np.array(r.features, float) for r in read_user_factors(spark, data).collect()}
    items = {r.product_id: np.array(r.features, float) for r in read_item_factors(spark, data).collect()}
    valid = [r for r in _reviews(spark, data) if r.hours is not None]
    cut = int(0.8 * len(valid))
    past = {(r.username, r.product_id) for r in valid[:cut]}
    later = {(r.username, r.product_id) for r in valid[cut:]} - past
    positions = []
    for user, product in later:
        if user in users and product in items:
            left = [p for p in items if (user, p) not in past]
            left.sort(key=lambda p: (-sum(users[user] * items[p]), p))
            positions.append(left.index(product) + 1)
    got = {r.k: (r.n_pairs, r.n_hits) for r in ranking.recommendation_hit_rate(spark, data).collect()}
    assert positions
    assert got == {k: (len(positions), sum(p <= k for p in positions)) for k in ranking.HIT_DEPTHS}


def test_new_reviewers_get_the_best_factors(spark):
    data = sf_dir("sf0.01")
    known = {r.username for r in read_user_factors(spark, data).collect()}
    items = {r.product_id: np.array(r.features, float) for r in read_item_factors(spark, data).collect()}
    rated = {}
    for r in _reviews(spark, data):
        if r.hours is not None and r.username and r.username not in known and r.product_id in items:
            rated.setdefault(r.username, []).append((np.log2(r.hours + 1), items[r.product_id]))
    rows = ranking.fold_in_new_reviewers(spark, data).collect()
    assert {r.username: r.n_ratings for r in rows} == {u: len(x) for u, x in rated.items()}
    for r in rows:
        y = np.array([x[0] for x in rated[r.username]])
        v = np.array([x[1] for x in rated[r.username]])
        u = np.array(r.features)
        assert (u >= 0).all()
        assert np.isclose(r.loss, ((y - v @ u) ** 2).sum() + 0.1 * len(y) * (u @ u))
        slope = v.T @ (v @ u - y) + 0.1 * len(y) * u  # zero, or positive where u is zero
        assert np.allclose(np.where(u > 0, slope, np.minimum(slope, 0)), 0, atol=1e-6)


def test_recommendations_are_new_to_the_reviewer(spark, tmp_path):
    data = sf_dir("sf0.001")
    got = ranking.train_and_recommend(spark, data, str(tmp_path)).collect()
    path = latest_path(spark, str(tmp_path), "recommender")
    users, products, model = recommendation.load_recommender(spark, path)
    product_ids = {r.product_index: r.product_id for r in products.collect()}
    names = {r.user_index: r.username for r in users.collect()}
    items = {product_ids[r.id]: np.array(r.features, float) for r in model.itemFactors.collect()}
    seen = {(r.username, r.product_id) for r in _reviews(spark, data)}
    lists = {}
    for r in sorted(got):
        lists.setdefault(r.username, []).append((r.rank, r.product_id, r.prediction))
    assert set(lists) == set(names.values())
    for row in model.userFactors.collect():
        name, factors = names[row.id], np.array(row.features, float)
        left = sorted((factors @ v for p, v in items.items() if (name, p) not in seen), reverse=True)
        assert [x[0] for x in lists[name]] == list(range(1, min(10, len(left)) + 1))
        assert np.allclose([x[2] for x in lists[name]], left[:10])
        assert not any((name, x[1]) in seen for x in lists[name])


def test_tuning_chooses_and_saves_the_lowest_error(spark, tmp_path):
    rows = ranking.tune_recommender(spark, sf_dir("sf0.01"), str(tmp_path)).collect()
    assert {(r.rank, r.reg) for r in rows} == {(k, g) for k in ranking.RANKS for g in ranking.REG_PARAMS}
    assert len({(r.n_train, r.n_scored) for r in rows}) == 1
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen.mse == min(r.mse for r in rows)
    saved = recommendation.load_recommender(spark, latest_path(spark, str(tmp_path), "recommender"))
    assert saved[2].rank == chosen.rank


def test_factor_blocks_follow_the_ratings_not_the_shuffle_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        sizes = [0, 300_000, 20_000_000, 10**9]
        assert [recommendation.rating_blocks(spark, n) for n in sizes] == [10, 10, 40, 200]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_equals_lstsq(spark, folder):
    data = sf_dir(folder)
    rows = regression.with_features(read_reviews(spark, data)).where(
        "hours IS NOT NULL AND year IS NOT NULL"
    ).select("year", "hours", *FEATURES).toPandas().astype(float)
    got = {r.year: r for r in regression.yearly_backtest(spark, data).collect()}
    assert set(got) == set(sorted(rows.year.unique())[1:])
    for year, r in got.items():
        train, test = rows[rows.year < year], rows[rows.year == year]
        means = train[FEATURES if isinstance(FEATURES, list) else list(FEATURES)].mean().dropna()
        x, t = (d[means.index].fillna(means) - means for d in (train, test))
        w = np.linalg.lstsq(x, train.hours - train.hours.mean(), rcond=None)[0]
        error = t @ w + train.hours.mean() - test.hours
        assert (r.n_train, r.n_test) == (len(train), len(test))
        assert np.isclose(r.mse, (error**2).mean())
        assert np.isclose(r.mean_mse, ((test.hours - train.hours.mean()) ** 2).mean())
        assert (r.n_under, r.n_over) == ((error < 0).sum(), (error > 0).sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_reviews_match_sql(spark, folder):
    data = sf_dir(folder)
    assert_matches(jobs.stream_current_reviews(spark, data), jobs.CURRENT_REVIEWS_SQL, data)


def test_latest_version_passes_over_half_written_ones(spark, tmp_path):
    base = str(tmp_path)
    for complete in (True, True, False):
        path = fresh_path(spark, base, "model")
        spark.range(1).write.parquet(f"{path}/part")
        if complete:
            mark_complete(spark, path)
    assert latest_path(spark, base, "model") == f"{base}/model-2"
