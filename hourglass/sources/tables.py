"""Typed scans of the review tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Scans are lazy: Catalyst prunes the columns a job uses and pushes its filters
(for example ``row_id < cut`` of a positional split) into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import clean_double


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed review table with NaN hours turned into NULL."""
    df = read_table(spark, data_dir, "reviews")
    return df.withColumn("hours", clean_double(F.col("hours")))


def read_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")


def read_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored model predictions with NaN predictions turned into NULL."""
    df = read_table(spark, data_dir, "review_scores")
    return df.withColumn("prediction", clean_double(F.col("prediction")))


def read_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_factors")


def read_item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_factors")
