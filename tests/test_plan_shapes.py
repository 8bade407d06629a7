"""Physical plans: no step sends all rows to one task, and filters reach the scan."""

from hourglass.plans import regression, reviews, scores
from hourglass.plans.prepare import regression_rows
from hourglass.sources.tables import read_reviews

from .conftest import sf_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_positional_split_is_a_pushed_filter_without_windows(spark):
    split = regression_rows(read_reviews(spark, sf_dir("sf0.01")))
    plan = _plan(split.train())
    assert "Window" not in plan and "SinglePartition" not in plan
    assert "LessThan(row_id," in plan


def test_folds_and_thresholds_have_no_global_window(spark):
    for job in (reviews.contiguous_folds, reviews.median_class_labels,
                reviews.trimmed_training_rows, regression.ols_dev_predictions):
        plan = _plan(job(spark, sf_dir("sf0.01")))
        assert "Window" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark):
    plan = _plan(scores.rating_metrics(spark, sf_dir("sf0.01")))
    assert "text:string" not in plan and "username" not in plan
