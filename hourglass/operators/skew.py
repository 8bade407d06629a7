"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a reviewer with a third
of all reviews would make one task do a third of the work.  ``salted_join``
first finds the hot keys of the large side with one partial aggregate (only keys
above ``hot_rows`` come back, so the list is bounded by ``rows / hot_rows``),
then spreads each hot key's rows over ``ceil(count / hot_rows)`` salts by a hash
of a row key, and replicates the matching rows of the small side once per salt.
Every other key joins as usual with salt 0.  The result equals the plain join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this on the large side are spread over several tasks.
HOT_KEY_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS) -> dict:
    """``{key value: row count}`` for non-NULL keys with more than ``hot_rows`` rows."""
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > hot_rows)
        .collect()
    )
    return {r[key]: r["__n"] for r in counts}


def salted_join(
    large: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    salt_by: Sequence[str] = ("row_id",),
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` spread over salts.

    ``how`` is ``inner``, ``left_semi`` or ``left_anti``; ``salt_by`` names columns
    of ``large`` that vary within a key (a row id), so the salt is stable under
    retries.
    """
    hot = hot_keys(large, key, hot_rows)
    if not hot:
        return large.join(small, key, how)
    spark = large.sparkSession
    key_type = large.schema[key].dataType.simpleString()
    salts = spark.createDataFrame(
        [(k, math.ceil(n / hot_rows)) for k, n in hot.items()], f"{key} {key_type}, __s int"
    )
    salted_large = large.join(F.broadcast(salts), key, "left").withColumn(
        "__salt",
        F.when(
            F.col("__s").isNotNull(), F.pmod(F.xxhash64(*salt_by), F.col("__s")).cast("int")
        ).otherwise(F.lit(0)),
    ).drop("__s")
    salted_small = small.join(F.broadcast(salts), key, "left").withColumn(
        "__salt",
        F.explode(
            F.when(F.col("__s").isNotNull(), F.sequence(F.lit(0), F.col("__s") - 1)).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop("__s")
    return salted_large.join(salted_small, [key, "__salt"], how).drop("__salt")
