"""Feature derivation and the two file-order splits every model starts from.

* Regression cuts by position over **all** reviews first and drops reviews
  without hours afterwards.
* Classification drops reviews without hours first and cuts by position among
  the rest.

The boundaries can differ, so both are kept.  Each cut is one literal ``row_id``
found by exact selection; train and dev are filters on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import flag_to_int, valid_year, word_count
from hourglass.operators.parallel import spread
from hourglass.operators.rows import drop_missing_target
from hourglass.operators.splits import PositionCut, position_cut

SPLIT_RATIO = 0.8
TEMPORAL_CUTOFF = 2014


def with_features(reviews: DataFrame) -> DataFrame:
    """Add the five model features (NULLs kept) and the review year.

    The word count scans every character of every text, so an under-partitioned
    input (a table read straight from storage) is spread over the cluster first.
    """
    return spread(reviews).withColumns(
        {
            "review_word_count": word_count(F.col("text")),
            "early_access": flag_to_int(F.col("early_access")),
            "year": valid_year(F.col("date")),
        }
    )


@dataclass
class SplitRows:
    """Reviews with hours, featurised, with a ``split`` column and the cut used."""

    rows: DataFrame
    cut: PositionCut

    def train(self) -> DataFrame:
        return self.rows.where(self.cut.is_train(F.col("row_id")))

    def dev(self) -> DataFrame:
        return self.rows.where(~self.cut.is_train(F.col("row_id")))


def regression_rows(reviews: DataFrame, ratio: float = SPLIT_RATIO) -> SplitRows:
    """Cut by position over all reviews, then keep reviews with hours."""
    cut = position_cut(reviews.select("row_id"), "row_id", ratio)
    rows = drop_missing_target(with_features(reviews)).withColumn(
        "split", cut.side(F.col("row_id"))
    )
    return SplitRows(rows, cut)


def classification_rows(reviews: DataFrame, ratio: float = SPLIT_RATIO) -> SplitRows:
    """Keep reviews with hours, then cut by position among them."""
    valid = drop_missing_target(reviews)
    cut = position_cut(valid.select("row_id"), "row_id", ratio)
    rows = with_features(valid).withColumn("split", cut.side(F.col("row_id")))
    return SplitRows(rows, cut)
