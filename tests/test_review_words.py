"""The text classifier against its own optimality conditions."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from hourglass.plans.review_words import fit_words, words_of_long_play
from hourglass.session import latest_path

from .conftest import sf_dir
from .oracle import duckdb_rows

TRAIN_SQL = """
WITH r AS (SELECT row_number() OVER (ORDER BY row_id) AS k, count(*) OVER () AS n, text, hours
           FROM reviews WHERE hours IS NOT NULL AND NOT isnan(hours))
SELECT text, CAST(hours > (SELECT median(hours) FROM r WHERE k <= floor(0.8 * n)) AS INT)
FROM r WHERE k <= floor(0.8 * n)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weights_solve_the_penalised_fit(spark, tmp_path, scale):
    rows = words_of_long_play(spark, sf_dir(scale), str(tmp_path)).collect()
    got = {r.word: r for r in rows}
    _, train = duckdb_rows(TRAIN_SQL, sf_dir(scale))
    texts = [set((text or "").split()) for text, _ in train]
    high = np.array([c for _, c in train])
    assert len(rows) == len(got) == len(set().union(*texts)) + 1
    weight = {w: np.log(r.odds_factor) for w, r in got.items()}
    scores = np.array([weight[""] + sum(weight[w] for w in t) for t in texts])
    rest = high - 1 / (1 + np.exp(-scores))
    assert abs(rest.sum()) < 1e-3
    sums = dict.fromkeys(got, 0.0)
    n_train, n_high = dict.fromkeys(got, 0), dict.fromkeys(got, 0)
    for text, left, c in zip(texts, rest, high):
        for word in text | {""}:
            sums[word] += left
            n_train[word] += 1
            n_high[word] += c
    assert {w: (r.n_train, r.n_high) for w, r in got.items()} == {
        w: (n_train[w], n_high[w]) for w in got
    }
    assert max(abs(sums[w] - weight[w]) for w in got if w) < 1e-3
    saved = PipelineModel.load(latest_path(spark, str(tmp_path), "word_classifier"))
    reviews = spark.createDataFrame([(None,), ("words nobody wrote",)], "text string")
    assert {r.prediction for r in saved.transform(reviews).collect()} == {float(weight[""] > 0)}
    report = spark.read.text(latest_path(spark, str(tmp_path), "word_results")).collect()
    assert report[2].value.startswith("Accuracy: 0.")


def test_too_many_words_stop_before_the_fit(spark):
    train = spark.createDataFrame([("a b c", 1), ("a", 0)], "text string, target_class int")
    with pytest.raises(ValueError, match="3 words"):
        fit_words(train, max_words=2)
