"""Saving and reloading fitted models.

A fitted linear model is a few numbers, so it is saved as a stock
``pyspark.ml.PipelineModel`` of three ``SQLTransformer`` stages -- imputer,
scaler, model -- whose SQL holds the numbers as exact double literals.  It
reloads with ``PipelineModel.load`` anywhere, needs no code from this package on
the executors, and scores inside whole-stage code generation with exactly the
arithmetic of the in-memory model.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from hourglass.operators.linear import LinearModel
from hourglass.session import mark_complete


def sql_double(x: float) -> str:
    """A Spark SQL double literal that parses back to exactly ``x``."""
    x = float(x)
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    if math.isinf(x):
        return "CAST('Infinity' AS DOUBLE)" if x > 0 else "CAST('-Infinity' AS DOUBLE)"
    return f"({x!r}D)"


def linear_pipeline(model: LinearModel) -> PipelineModel:
    """The fitted imputer, scaler and model as one reloadable unit.

    Adds ``<feature>_imputed``, ``<feature>_scaled`` and ``prediction`` (and, for a
    logistic model, ``probability`` with ``prediction`` the class at 0.5).
    """
    f = model.features
    imputer = ", ".join(
        f"coalesce(CAST(`{c}` AS DOUBLE), {sql_double(model.means[j])}) AS `{c}_imputed`"
        for j, c in enumerate(f)
    )
    scaler = ", ".join(
        f"(`{c}_imputed` - {sql_double(model.center[j])}) / {sql_double(model.scale[j])}"
        f" AS `{c}_scaled`"
        for j, c in enumerate(f)
    )
    eta = sql_double(model.intercept)
    for j, c in enumerate(f):
        eta = f"({eta} + {sql_double(model.weights[j])} * `{c}_scaled`)"
    if model.link == "logistic":
        head = (
            f"SELECT *, CAST(probability > 0.5D AS INT) AS prediction FROM "
            f"(SELECT *, 1.0D / (1.0D + exp(-{eta})) AS probability FROM __THIS__)"
        )
    elif model.link == "exp2m1":
        head = f"SELECT *, pow(2.0D, {eta}) - 1.0D AS prediction FROM __THIS__"
    else:
        head = f"SELECT *, {eta} AS prediction FROM __THIS__"
    return PipelineModel(
        stages=[
            SQLTransformer(statement=f"SELECT *, {imputer} FROM __THIS__"),
            SQLTransformer(statement=f"SELECT *, {scaler} FROM __THIS__"),
            SQLTransformer(statement=head),
        ]
    )


def save_pipeline(pipeline: PipelineModel, path: str) -> str:
    """Write a fitted pipeline to a new ``path`` (an existing one is never replaced,
    see :func:`hourglass.session.fresh_path`); returns the path."""
    pipeline.write().save(path)
    mark_complete(SparkSession.active(), path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    return pipeline.transform(df)
