import datetime
import json
import os

import pytest

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from hourglass.streaming.jobs import (
    rating_metrics_result,
    review_counts_result,
    start_rating_metrics,
    start_review_counts,
    start_literal_conversion,
    literal_conversion_result,
)
from hourglass.streaming.sinks import folder_stream

REVIEWS = (
    "row_id bigint, username string, hours double, products int, product_id string, "
    "page_order int, date string, text string, early_access boolean, page int, "
    "arrived_at timestamp"
)
SCORES = "score_id bigint, row_id bigint, model string, prediction double, scored_at timestamp"


def _land(spark, rows, schema, folder, name):
    """Drop one Parquet file into the landing folder, as a feed delivery would."""
    os.makedirs(folder, exist_ok=True)
    table = spark.createDataFrame(rows, schema).toArrow()
    pq.write_table(table, f"{folder}/{name}.parquet")


def _review(i, product, date, hours):
    """A review made up for the test."""
    return (i, f"u{i}", hours, 1, product, 0, date, "t", False, 1, None)


def test_review_counts_survive_restart_and_late_files(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], REVIEWS).schema
    _land(spark, [_review(1, "7", "2015-01-02", 1.0), _review(2, "7", "2015-01-09", None),
                  _review(3, None, "bad", float("nan"))], REVIEWS, landing, "a")
    start_review_counts(folder_stream(spark, landing, schema), out, ck).awaitTermination()
    # Restart with nothing new: no double counting.
    start_review_counts(folder_stream(spark, landing, schema), out, ck).awaitTermination()
    # A late file with an old review.
    _land(spark, [_review(4, "7", "2015-01-30", 3.0)], REVIEWS, landing, "b")
    start_review_counts(folder_stream(spark, landing, schema), out, ck).awaitTermination()
    got = {(r.product_id, r.month): r for r in review_counts_result(spark, out).collect()}
    assert got[("7", "2015-01")].n_reviews == 3
    assert got[("7", "2015-01")].n_hours == 2
    assert got[("7", "2015-01")].mean_hours == 2.0
    assert got[(None, None)].n_reviews == 1 and got[(None, None)].n_hours == 0


@pytest.mark.parametrize("copy_delay", [None, "1 day"])
def test_rating_metrics_ignore_retried_copies(spark, tmp_path, copy_delay):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    reviews = spark.createDataFrame(
        [_review(1, "7", "2015-01-01", 1.0), _review(2, "7", "2015-01-01", 3.0)], REVIEWS
    )
    schema = spark.createDataFrame([], SCORES).schema
    at = datetime.datetime(2020, 1, 1)
    first = [(10, 1, "als", 2.0, at), (11, 2, "als", None, at), (12, 2, "logistic", 1.0, at)]
    _land(spark, first, SCORES, landing, "a")
    stream = folder_stream(spark, landing, schema)
    start_rating_metrics(stream, reviews, out, ck, copy_delay=copy_delay).awaitTermination()
    # The retried batch arrives again, plus one new score.
    _land(spark, first + [(13, 2, "als", 1.0, at)], SCORES, landing, "b")
    stream = folder_stream(spark, landing, schema)
    start_rating_metrics(stream, reviews, out, ck, copy_delay=copy_delay).awaitTermination()
    r = rating_metrics_result(spark, out).collect()[0]
    assert (r.n, r.n_dropped, r.n_over, r.n_under) == (2, 1, 1, 1)
    assert abs(r.mse - ((2.0 - 1.0) ** 2 + (1.0 - 2.0) ** 2) / 2) < 1e-12


def test_incremental_conversion_appends_each_line_once(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    schema = "line_id bigint, source_file string, line_no int, arrived_at timestamp, line string"
    # Made-up feed lines.
    _land(spark, [(1, "f1", 0, None, "{'a': 1}"), (2, "f1", 1, None, "dict(a=1)")], schema,
          landing, "a")
    stream_schema = spark.createDataFrame([], schema).schema
    start_literal_conversion(folder_stream(spark, landing, stream_schema), out, ck).awaitTermination()
    _land(spark, [(3, "f2", 0, None, "{'b': [True, None]}")], schema, landing, "b")
    start_literal_conversion(folder_stream(spark, landing, stream_schema), out, ck).awaitTermination()
    start_literal_conversion(folder_stream(spark, landing, stream_schema), out, ck).awaitTermination()
    got = {r.line_id: json.loads(r.json) for r in literal_conversion_result(spark, out).collect()}
    assert got == {1: {"a": 1}, 3: {"b": [True, None]}}
    rejected = [r.line_id for r in literal_conversion_result(spark, out, "rejected").collect()]
    assert rejected == [2]
