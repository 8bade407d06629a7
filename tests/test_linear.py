import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.operators.linear import (
    fit_elastic_net,
    fit_least_squares,
    fit_logistic,
    squared_error,
)
from hourglass.operators.moments import combine, grouped_moments
from hourglass.sources.models import linear_pipeline, load_pipeline, save_pipeline


def _frame(spark, x, y, group=None):
    rows = []
    for i in range(len(y)):
        vals = [None if np.isnan(v) else float(v) for v in x[i]]
        rows.append(tuple(vals) + (float(y[i]), int(group[i]) if group is not None else 0))
    return spark.createDataFrame(rows, "a double, b double, y double, g int")


def test_least_squares_recovers_exact_plane(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 2)) * [10, 3] + [100, -5]
    y = 3 + 2 * x[:, 0] - x[:, 1]
    m = grouped_moments(_frame(spark, x, y), ["a", "b"], ["y"])[()]
    model = fit_least_squares(m)
    assert np.allclose([model.intercept, *model.weights], [3, 2, -1], atol=1e-8)


def test_collinear_features_give_least_norm_solution(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=100)
    x = np.c_[a, 2 * a]
    y = 1 + 4 * a + rng.normal(scale=0.1, size=100)
    model = fit_least_squares(grouped_moments(_frame(spark, x, y), ["a", "b"], ["y"])[()])
    xc = x - x.mean(0)
    w = np.linalg.pinv(xc) @ (y - y.mean())
    assert np.allclose(model.weights, w, atol=1e-8)


def test_imputation_and_fold_errors_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 2)) * [5, 50] + [20, 400]
    x[rng.random(300) < 0.1, 0] = np.nan
    x[rng.random(300) < 0.2, 1] = np.nan
    y = 7 + 0.5 * np.nan_to_num(x[:, 0], nan=1) + rng.normal(size=300)
    group = np.arange(300) % 3
    parts = grouped_moments(_frame(spark, x, y, group), ["a", "b"], ["y"], group_cols=["g"])
    train = combine([parts[(0,)], parts[(1,)]])
    held = parts[(2,)]
    tr, te = group != 2, group == 2
    mu = np.nanmean(x[tr], axis=0)
    xt = np.where(np.isnan(x[tr]), mu, x[tr])
    xe = np.where(np.isnan(x[te]), mu, x[te])
    ols = fit_least_squares(train)
    coef = np.linalg.lstsq(np.c_[np.ones(len(xt)), xt], y[tr], rcond=None)[0]
    assert np.allclose([ols.intercept, *ols.weights], coef, rtol=1e-9)
    sse = np.sum((y[te] - np.c_[np.ones(len(xe)), xe] @ coef) ** 2)
    assert np.isclose(squared_error(ols, held), sse, rtol=1e-9)

    # Elastic net against a plain coordinate descent on the standardised data.
    enet = fit_elastic_net(train, 0.5, 0.3)
    mean, sd = xt.mean(0), xt.std(0)
    z = (xt - mean) / sd
    yc = y[tr] - y[tr].mean()
    w = np.zeros(2)
    n = len(yc)
    for _ in range(5000):
        for j in range(2):
            rho = z[:, j] @ (yc - z @ w + z[:, j] * w[j]) / n
            w[j] = np.sign(rho) * max(abs(rho) - 0.15, 0) / (z[:, j] @ z[:, j] / n + 0.35)
    assert np.allclose(enet.weights, w, atol=1e-9)
    ze = (xe - mean) / sd
    sse_enet = np.sum((y[te] - y[tr].mean() - ze @ w) ** 2)
    assert np.isclose(squared_error(enet, held), sse_enet, rtol=1e-8)


def test_logistic_matches_newton_in_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.random((400, 2))
    y = (rng.random(400) < 1 / (1 + np.exp(-(3 * x[:, 0] - 2 * x[:, 1])))).astype(float)
    df = _frame(spark, x, y)
    model = fit_logistic(df, ["a", "b"], "y", np.zeros(2), np.zeros(2), np.ones(2), l2=1.0)
    a = np.c_[np.ones(400), x]
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (p - y)
        g[1:] += w[1:]
        h = (a * (p * (1 - p))[:, None]).T @ a
        h[1:, 1:] += np.eye(2)
        w -= np.linalg.solve(h, g)
    assert np.allclose([model.intercept, *model.weights], w, atol=1e-8)


@pytest.mark.parametrize("link", ["identity", "exp2m1", "logistic"])
def test_saved_pipeline_predicts_identically(spark, tmp_path, link):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 2))
    x[::7, 1] = np.nan
    y = 1 + x[:, 0] + rng.normal(size=50)
    df = _frame(spark, x, y)
    model = fit_elastic_net(grouped_moments(df, ["a", "b"], ["y"])[()], 0.1, 0.5)
    model.link = link
    path = save_pipeline(linear_pipeline(model), str(tmp_path / "unit"))
    reloaded = load_pipeline(path).transform(df.withColumn("fitted", model.predict()))
    column = "probability" if link == "logistic" else "prediction"
    for r in reloaded.select("fitted", column).collect():
        assert r["fitted"] == r[column]
