"""Moment matrices: everything a mean imputer, a scaler and a least-squares or
elastic-net fit need, from one aggregate pass.

For each row and feature ``j`` let ``a_j = x_j - c_j`` when ``x_j`` is present and
0 when missing, and ``m_j = 1`` when missing.  With ``z = [1, a, m, y - c_y]`` the
aggregate ``sum(z z^T)`` per group (for example per cross-validation fold) is a
small ``(2p + 2)``-square matrix.  Mean imputation is linear in ``z``
(``x~_j - c_j = a_j + m_j (mu_j - c_j)``), so for any union of groups the imputed
features' means, covariances and cross-products with the label follow exactly by
matrix algebra, and so does the squared error of any linear model on any group.

The shift ``c`` (approximate column means) keeps the sums centred so that the
variances are not lost to cancellation at large row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Summed outer products of ``z = [1, a_1..a_p, m_1..m_p, y - c_y]``."""

    features: tuple[str, ...]
    labels: tuple[str, ...]
    shift: np.ndarray  # c, length p
    label_shift: np.ndarray  # c_y, one per label
    matrix: np.ndarray  # (2p + 1 + L) square

    @property
    def p(self) -> int:
        return len(self.features)

    @property
    def n(self) -> float:
        return float(self.matrix[0, 0])

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.features, self.labels, self.shift, self.label_shift, self.matrix + other.matrix
        )

    def present(self) -> np.ndarray:
        """Non-missing count of each feature."""
        p = self.p
        return self.n - self.matrix[0, 1 + p : 1 + 2 * p]

    def present_means(self) -> np.ndarray:
        """Mean of the present values of each feature (NaN when none is present)."""
        p = self.p
        present = self.present()
        with np.errstate(invalid="ignore", divide="ignore"):
            return self.shift + self.matrix[0, 1 : 1 + p] / present

    def imputed(self, means: np.ndarray) -> np.ndarray:
        """Moments of ``[1, x~ - c, y_1 - c_1, ..]`` where missing values take ``means``.

        A feature with no present value anywhere has NaN ``means``; it is imputed
        with 0 so that it drops out as a constant.
        """
        p, n_labels = self.p, len(self.labels)
        d = np.where(np.isnan(means), 0.0, means - self.shift)
        t = np.zeros((p + 1 + n_labels, 2 * p + 1 + n_labels))
        t[0, 0] = 1.0
        for j in range(p):
            t[1 + j, 1 + j] = 1.0
            t[1 + j, 1 + p + j] = d[j]
        for i in range(n_labels):
            t[p + 1 + i, 2 * p + 1 + i] = 1.0
        return t @ self.matrix @ t.T


def combine(parts: Sequence[Moments]) -> Moments:
    total = parts[0]
    for part in parts[1:]:
        total = total + part
    return total


def moment_frame(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    shift: np.ndarray,
    label_shift: np.ndarray,
    group_cols: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Project ``z`` as columns ``__z0..``; returns the frame and the length of ``z``."""
    z = ["1.0D"]
    for j, f in enumerate(features):
        z.append(f"coalesce(CAST(`{f}` AS DOUBLE) - ({float(shift[j])!r}D), 0.0D)")
    for f in features:
        z.append(f"CASE WHEN `{f}` IS NULL THEN 1.0D ELSE 0.0D END")
    for i, label in enumerate(labels):
        z.append(f"CAST(`{label}` AS DOUBLE) - ({float(label_shift[i])!r}D)")
    keep = [f"`{g}`" for g in group_cols]
    return df.selectExpr(*keep, *[f"{e} AS __z{i}" for i, e in enumerate(z)]), len(z)


def feature_shift(
    df: DataFrame, features: Sequence[str], labels: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Column means used as the centring shift (0 where a column is all missing)."""
    names = list(features) + list(labels)
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"__a{i}") for i, c in enumerate(names)]
    ).collect()[0]
    values = [row[f"__a{i}"] if row[f"__a{i}"] is not None else 0.0 for i in range(len(names))]
    p = len(features)
    return np.array(values[:p], dtype=float), np.array(values[p:], dtype=float)


def grouped_moments(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    group_cols: Sequence[str] = (),
    shift: tuple[np.ndarray, np.ndarray] | None = None,
) -> dict[tuple, Moments]:
    """Moment matrices per group, keyed by the tuple of ``group_cols`` values.

    Rows whose labels are NULL must be removed by the caller.  Two small jobs: one
    for the shift (skipped when given) and one partial aggregate whose output is
    one row per group, so the shuffle is tiny whatever the row count.
    """
    features, labels, group_cols = tuple(features), tuple(labels), list(group_cols)
    if shift is None:
        shift = feature_shift(df, features, labels)
    c, cy = shift
    projected, size = moment_frame(df, features, labels, c, cy, group_cols)
    sums = [
        F.expr(f"sum(__z{i} * __z{j})").alias(f"__s_{i}_{j}")
        for i in range(size)
        for j in range(i, size)
    ]
    rows = projected.groupBy(*group_cols).agg(*sums).collect()
    out: dict[tuple, Moments] = {}
    for row in rows:
        m = np.zeros((size, size))
        for i in range(size):
            for j in range(i, size):
                v = row[f"__s_{i}_{j}"]
                m[i, j] = m[j, i] = 0.0 if v is None else float(v)
        key = tuple(row[g] for g in group_cols)
        out[key] = Moments(features, labels, c, cy, m)
    return out
