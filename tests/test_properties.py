"""Property tests: random inputs, each example checked in one Spark job."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourglass.functions import word_count
from hourglass.operators.order_stats import select_ranks

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
OTHER = "ab​éЖ漢\U0001f600'\""

SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@SETTINGS
@given(st.lists(st.text(alphabet=WHITESPACE + OTHER, max_size=40), min_size=1, max_size=30))
def test_word_count_is_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.n for r in df.select("i", word_count(F.col("text")).alias("n")).collect()}
    assert got == {i: len(t.split()) for i, t in enumerate(texts)}


@SETTINGS
@given(
    st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=200),
    st.lists(st.floats(min_value=0, max_value=1), min_size=1, max_size=4),
)
def test_select_ranks_is_sorting(spark, values, fractions):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    n = len(values)
    ranks = sorted({min(int(f * n), n - 1) for f in fractions})
    got = select_ranks(df, "v", lambda m: ranks, buckets=3)[()]
    ordered = sorted(float(v) for v in values)
    assert got == (n, {r: ordered[r] for r in ranks})
