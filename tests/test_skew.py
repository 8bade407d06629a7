from pyspark.sql import functions as F

from hourglass.operators.skew import hot_keys, salted_join


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    # Rows made up for the test: one reviewer holds a third of them, one has no name.
    rows = [(i, "hot" if i % 3 == 0 else f"u{i % 50}", i % 7) for i in range(900)]
    rows += [(900, None, 1)]
    large = spark.createDataFrame(rows, "row_id bigint, username string, v int")
    small = spark.createDataFrame(
        [("hot", 1.0)] + [(f"u{i}", float(i)) for i in range(0, 50, 2)],
        "username string, f double",
    )
    assert set(hot_keys(large, "username", hot_rows=100)) == {"hot"}
    for how in ("inner", "left_semi", "left_anti"):
        plain = large.join(small, "username", how)
        salted = salted_join(large, small, "username", how, hot_rows=100)
        assert "__salt" not in salted.columns
        assert _rows(salted, plain.columns) == _rows(plain, plain.columns)
    hot = salted_join(large, small, "username", hot_rows=100).where(F.col("username") == "hot")
    assert hot.count() == 300
