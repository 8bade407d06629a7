from pyspark.sql import functions as F

from hourglass.functions import (
    clean_double,
    coerce_numeric,
    inverse_log_target,
    log_target,
    month_of_date,
    valid_year,
    word_count,
    year_prefix,
)

# Review texts made up for the test: odd spacing, separators and scripts.
ODD_TEXTS = [
    "",
    " ",
    "a  b",
    " a\tb\n",
    "a b",
    "a\x1cb",
    "a​b",
    "x　y z w\u0085v u t s",
    "emoji \U0001f600 and\x0bvertical\x0cfeed\rreturn",
    "MIXED Кириллица ελληνικά 漢字",
]


def test_word_count_matches_python_split(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS] + [(None,)], "text string")
    got = [r[0] for r in df.select(word_count(F.col("text"))).collect()]
    assert got == [len(t.split()) for t in ODD_TEXTS] + [None]


def test_years_and_months(spark):
    dates = ["2015-02-28", "2015-02-30", "2016/07/04", "0000-00-00", "", None, "2016-2-3",
             "2012-12-31x", "2016-02-29"]
    df = spark.createDataFrame([(d,) for d in dates], "date string")
    rows = df.select(
        valid_year(F.col("date")), year_prefix(F.col("date")), month_of_date(F.col("date"))
    ).collect()
    assert [r[0] for r in rows] == [2015, None, None, None, None, None, None, None, 2016]
    assert [r[1] for r in rows] == [2015, 2015, 2016, 0, None, None, 2016, 2012, 2016]
    assert [r[2] for r in rows] == ["2015-02", None, None, None, None, None, None, None,
                                    "2016-02"]


def test_coerce_numeric_rejects_nan_and_java_suffixes(spark):
    df = spark.createDataFrame([("2.5",), ("x",), ("NaN",), ("1d",), (None,), (" 7 ",)], "v string")
    got = [r[0] for r in df.select(coerce_numeric(F.col("v"))).collect()]
    assert got == [2.5, None, None, None, None, 7.0]


def test_log_scale_round_trip_and_nan_cleaning(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (7.0,), (float("nan"),), (None,)], "h double")
    rows = df.select(
        clean_double(F.col("h")).alias("c"),
        log_target(clean_double(F.col("h"))).alias("l"),
        inverse_log_target(log_target(clean_double(F.col("h")))).alias("b"),
    ).collect()
    assert [r["l"] for r in rows] == [0.0, 1.0, 3.0, None, None]
    assert [r["b"] for r in rows] == [0.0, 1.0, 7.0, None, None]
    assert rows[3]["c"] is None


def test_command_line_runs_a_job(tmp_path):
    import os
    import subprocess
    import sys

    from .conftest import sf_dir

    out = tmp_path / "years"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "hourglass", "review_years", sf_dir("sf0.001"), "--output", str(out)],
        cwd=repo, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert (out / "_SUCCESS").exists()
