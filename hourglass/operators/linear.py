"""Linear models: fitted state, solvers and scoring expressions.

A fitted model is a handful of numbers -- imputation means, a centre and scale
per feature, an intercept and weights -- so it is held on the Spark driver and
applied to data as a plain column expression (or as SQL text, for saving).
Fitting never moves rows:

* least squares and elastic net are solved from moment matrices
  (:mod:`hourglass.operators.moments`), one aggregate pass for any number of
  fits over any unions of groups;
* logistic regression takes Newton steps, each one aggregate pass that returns
  the gradient and Hessian (a few dozen numbers).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.operators.moments import Moments


@dataclass
class LinearModel:
    """``link(b + sum_j w_j * (coalesce(x_j, mean_j) - center_j) / scale_j)``."""

    features: tuple[str, ...]
    means: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    intercept: float
    weights: np.ndarray
    link: str = "identity"  # identity | exp2m1 (2^p - 1) | logistic
    info: dict = field(default_factory=dict)

    def imputed(self) -> list[Column]:
        return [
            F.coalesce(F.col(f).cast("double"), F.lit(float(self.means[j])))
            for j, f in enumerate(self.features)
        ]

    def scaled(self) -> list[Column]:
        return [
            (x - F.lit(float(self.center[j]))) / F.lit(float(self.scale[j]))
            for j, x in enumerate(self.imputed())
        ]

    def linear_predictor(self) -> Column:
        eta = F.lit(float(self.intercept))
        for j, z in enumerate(self.scaled()):
            eta = eta + F.lit(float(self.weights[j])) * z
        return eta

    def predict(self) -> Column:
        eta = self.linear_predictor()
        if self.link == "exp2m1":
            return F.pow(F.lit(2.0), eta) - F.lit(1.0)
        if self.link == "logistic":
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        return eta

    def coefficients(self) -> list[tuple[str, float]]:
        """Intercept and weights on the model's own (imputed, scaled) features."""
        return [("intercept", float(self.intercept))] + [
            (f, float(self.weights[j])) for j, f in enumerate(self.features)
        ]


# ---------------------------------------------------------------- moments


def _population_cov(m: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Row count, means and population covariance of the non-constant part of
    a moment matrix over ``[1, u_1, .., u_q]``."""
    n = m[0, 0]
    mean = m[0, 1:] / n
    cov = m[1:, 1:] / n - np.outer(mean, mean)
    return n, mean, cov


def _least_norm_solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least-norm solution of the normal equations ``a w = b`` (a symmetric PSD).

    Features are scaled to unit length before the rank is judged, so one with very
    large values does not make the others look like noise.
    """
    if a.size == 0:
        return np.zeros(0)
    scale = np.sqrt(np.maximum(np.diag(a), 0.0))
    scale[scale == 0] = 1.0
    vals, vecs = np.linalg.eigh(a / np.outer(scale, scale))
    keep = vals > max(vals.max(), 0.0) * 1e-12
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    w = vecs @ (inv * (vecs.T @ (b / scale))) / scale
    if not keep.all():
        # What can be added without changing any prediction, on the original scale.
        free, _ = np.linalg.qr(vecs[:, ~keep] / scale[:, None])
        w = w - free @ (free.T @ w)
    return w


def imputer_means(train: Moments) -> np.ndarray:
    """Training mean of the present values of each feature (NaN if none present)."""
    return train.present_means()


def standard_scaler(train: Moments, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population sd of the imputed training values; sd 0 becomes 1."""
    p = train.p
    m = train.imputed(means)
    n, mean, cov = _population_cov(m)
    center = train.shift + mean[:p]
    sd = np.sqrt(np.maximum(np.diag(cov)[:p], 0.0))
    center = np.where(np.isnan(means), 0.0, center)
    return center, sd


def _safe_scale(sd: np.ndarray) -> np.ndarray:
    return np.where(sd > 0, sd, 1.0)


def fit_least_squares(
    train: Moments, label_index: int = 0, means: np.ndarray | None = None
) -> LinearModel:
    """Ordinary least squares with intercept on mean-imputed, unscaled features.

    ``means`` defaults to the training means; pass other means to impute a subset
    (for example trimmed rows) with the means of the full training set.  When the
    solution is not unique the weights of least norm are returned.
    """
    p = train.p
    if means is None:
        means = train.present_means()
    m = train.imputed(means)
    n, mean, cov = _population_cov(m)
    if n <= 0:
        raise ValueError("cannot fit on an empty training set")
    cxx = cov[:p, :p]
    cxy = cov[:p, p + label_index]
    w = _least_norm_solve(cxx, cxy)
    x_bar = train.shift + mean[:p]
    y_bar = train.label_shift[label_index] + mean[p + label_index]
    b = y_bar - float(w @ x_bar)
    safe_means = np.where(np.isnan(means), 0.0, means)
    return LinearModel(
        train.features, safe_means, np.zeros(p), np.ones(p), b, w,
        info={"n": int(round(n))},
    )


def elastic_net_weights(
    czz: np.ndarray, czy: np.ndarray, alpha: float, l1_ratio: float,
    tol: float = 1e-13, max_sweeps: int = 100_000,
) -> np.ndarray:
    """Coordinate descent for ``1/2 w'Czz w - w'Czy + a r |w|_1 + a (1 - r) |w|^2 / 2``.

    This is ``RSS / (2n) + penalties`` written with the covariance of centred data;
    the intercept is the label mean.  The objective is strictly convex when
    ``a (1 - r) > 0``, so the minimiser is unique.
    """
    p = len(czy)
    w = np.zeros(p)
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            rho = czy[j] - czz[j] @ w + czz[j, j] * w[j]
            denom = czz[j, j] + l2
            new = 0.0 if denom <= 0 else np.sign(rho) * max(abs(rho) - l1, 0.0) / denom
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol * max(1.0, float(np.abs(w).max(initial=0.0))):
            return w
    raise RuntimeError(f"elastic net did not converge within {max_sweeps} sweeps")


def fit_elastic_net(
    train: Moments, alpha: float, l1_ratio: float, label_index: int = 0
) -> LinearModel:
    """Mean imputation, standardisation (population sd, 0 as 1), then elastic net."""
    p = train.p
    means = train.present_means()
    m = train.imputed(means)
    n, mean, cov = _population_cov(m)
    if n <= 0:
        raise ValueError("cannot fit on an empty training set")
    center, sd = standard_scaler(train, means)
    scale = _safe_scale(sd)
    czz = cov[:p, :p] / np.outer(scale, scale)
    czy = cov[:p, p + label_index] / scale
    w = elastic_net_weights(czz, czy, alpha, l1_ratio)
    y_bar = train.label_shift[label_index] + mean[p + label_index]
    safe_means = np.where(np.isnan(means), 0.0, means)
    return LinearModel(
        train.features, safe_means, center, scale, float(y_bar), w,
        info={"n": int(round(n)), "alpha": alpha, "l1_ratio": l1_ratio},
    )


def squared_error(model: LinearModel, held: Moments, label_index: int = 0) -> float:
    """Summed squared error of an identity-link ``model`` on the rows behind ``held``.

    Held-out rows are imputed with the model's (training) means, as at scoring time.
    """
    p = held.p
    m = held.imputed(model.means)
    # residual = (y - c_y) + c_y - b - sum_j w_j/s_j ((x~_j - c_j) + c_j - center_j)
    k = model.weights / model.scale
    h = np.zeros(m.shape[0])
    h[0] = held.label_shift[label_index] - model.intercept - float(
        k @ (held.shift - model.center)
    )
    h[1 : 1 + p] = -k
    h[1 + p + label_index] = 1.0
    return float(h @ m @ h)


# ---------------------------------------------------------------- logistic


def _sql_num(x: float) -> str:
    return f"({float(x)!r}D)"


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    means: np.ndarray,
    center: np.ndarray,
    scale: np.ndarray,
    l2: float = 1.0,
    tol: float = 1e-10,
    max_iter: int = 100,
) -> LinearModel:
    """Logistic regression minimising ``sum(log loss) + l2 / 2 * |w|^2``.

    The intercept is not penalised; features are imputed with ``means`` and scaled
    by ``(x - center) / scale`` first.  Newton's method with step halving, started
    from the log-odds of the label mean: every iteration is one aggregate pass
    returning the loss, gradient and Hessian, and the narrow training frame is
    persisted for the passes.
    """
    p = len(features)
    shell = LinearModel(tuple(features), means, center, scale, 0.0, np.zeros(p))
    cols = [z.alias(f"__x{j}") for j, z in enumerate(shell.scaled())]
    data = df.select(*cols, F.col(label).cast("double").alias("__y")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    x = ["1.0D"] + [f"__x{j}" for j in range(p)]
    aggs = ["sum(log1p(exp(-abs(__eta))) + greatest(__eta, 0.0D) - __y * __eta)", "count(1)"]
    for i in range(p + 1):
        aggs.append(f"sum((__p - __y) * {x[i]})")
        for j in range(i, p + 1):
            aggs.append(f"sum(__p * (1.0D - __p) * {x[i]} * {x[j]})")
    penalty = np.full(p + 1, float(l2))
    penalty[0] = 0.0
    try:

        def evaluate(w: np.ndarray):
            eta = " + ".join([_sql_num(w[0])] + [f"{_sql_num(w[j + 1])} * __x{j}" for j in range(p)])
            scored = data.selectExpr(
                *[f"__x{j}" for j in range(p)], "__y", f"({eta}) AS __eta"
            ).selectExpr("*", "1.0D / (1.0D + exp(-__eta)) AS __p")
            row = scored.agg(*[F.expr(a).alias(f"a{k}") for k, a in enumerate(aggs)]).collect()[0]
            values = [row[f"a{k}"] for k in range(len(aggs))]
            if not values[1]:
                raise ValueError("cannot fit on an empty training set")
            g = np.zeros(p + 1)
            h = np.zeros((p + 1, p + 1))
            k = 2
            for i in range(p + 1):
                g[i] = values[k]
                k += 1
                for j in range(i, p + 1):
                    h[i, j] = h[j, i] = values[k]
                    k += 1
            objective = float(values[0]) + 0.5 * float(np.sum(penalty * w * w))
            return objective, g + penalty * w, h + np.diag(penalty), int(values[1])

        mean_row = data.agg(F.avg("__y").alias("m"), F.count(F.lit(1)).alias("n")).collect()[0]
        if not mean_row["n"]:
            raise ValueError("cannot fit on an empty training set")
        w = np.zeros(p + 1)
        m = float(mean_row["m"])
        if 0.0 < m < 1.0:
            w[0] = float(np.log(m / (1.0 - m)))
        objective, grad, hess, n = evaluate(w)
        iterations = 0
        for iterations in range(1, max_iter + 1):
            step = np.linalg.solve(hess, grad)
            if float(np.max(np.abs(step))) < tol:
                w = w - step
                break
            t = 1.0
            while True:
                candidate = w - t * step
                c_obj, c_grad, c_hess, _ = evaluate(candidate)
                if c_obj <= objective + 1e-12 * abs(objective):
                    break
                t *= 0.5
                if t < 1e-6:
                    raise RuntimeError("no step of the logistic fit improves it")
            w, objective, grad, hess = candidate, c_obj, c_grad, c_hess
        else:
            raise RuntimeError(f"logistic fit did not converge within {max_iter} steps")
    finally:
        data.unpersist()
    return LinearModel(
        tuple(features), means, center, scale, float(w[0]), w[1:], link="logistic",
        info={"n": n, "iterations": iterations, "objective": objective},
    )
