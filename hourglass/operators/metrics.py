"""Error metrics as single aggregate passes.

Every metric is a global or keyed aggregate with map-side partial aggregation,
so the shuffle carries one row per task and key, never the scored rows.
A tie between prediction and truth counts as neither over nor under.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_aggs(label: Column, prediction: Column) -> list[Column]:
    """n, mse, n_under (prediction < label), n_over (prediction > label)."""
    err = prediction - label
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.count_if(prediction < label).alias("n_under"),
        F.count_if(prediction > label).alias("n_over"),
    ]


def regression_metrics(
    df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Per group: ``n, mse, n_under, n_over``; mse is NULL for an empty input."""
    return df.groupBy(*group_cols).agg(*regression_aggs(F.col(label), F.col(prediction)))


def rating_aggs(label: Column, prediction: Column) -> list[Column]:
    """n, mse, n_over, n_under -- the recommender's order of the two counts."""
    err = prediction - label
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.count_if(prediction > label).alias("n_over"),
        F.count_if(prediction < label).alias("n_under"),
    ]


def classification_aggs(label: Column, prediction: Column) -> list[Column]:
    """n, accuracy, n_over (predicted 1, label 0), n_under (predicted 0, label 1)."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg((prediction == label).cast("double")).alias("accuracy"),
        F.count_if((prediction == 1) & (label == 0)).alias("n_over"),
        F.count_if((prediction == 0) & (label == 1)).alias("n_under"),
    ]


def classification_summary(df: DataFrame) -> tuple:
    """``(accuracy, n_over, n_under, n)`` of a frame with ``label`` and ``prediction``."""
    row = df.agg(*classification_aggs(F.col("label"), F.col("prediction"))).collect()[0]
    return row["accuracy"], row["n_over"], row["n_under"], row["n"]


def error_flags(label: Column, prediction: Column) -> tuple[Column, Column]:
    """Strict over and under flags as 0/1 integers."""
    return (
        F.when(prediction > label, 1).otherwise(0),
        F.when(prediction < label, 1).otherwise(0),
    )
