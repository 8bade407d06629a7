"""Which words of a review tell of long or short play?

The high/low hours classifier, fitted on the words themselves: one feature per word of
the training texts, whether a text holds it.  The fit is MLlib's, whose model keeps every
word and its weight in memory; the number of words is checked first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.text import WHITESPACE_CLASS
from hourglass.operators.order_stats import exact_median
from hourglass.operators.rows import binarize_target
from hourglass.plans.prepare import classification_rows
from hourglass.session import fresh_path, run_dir
from hourglass.sources.models import save_pipeline
from hourglass.sources.reports import report_frame, write_report
from hourglass.sources.tables import read_reviews

MAX_WORDS = 50_000_000  # about 4 GB of words and weights with the solver's vectors
_WORDS = f"array_distinct(regexp_extract_all(coalesce(text, ''), r'[^{WHITESPACE_CLASS}]+', 0))"


def fit_words(train: DataFrame, max_words: int = MAX_WORDS) -> PipelineModel:
    """Text to class: minimises the summed log loss plus half the squared weights.

    ``train`` has ``text`` and ``target_class``.  More than ``max_words`` words raise an
    error before the fit starts, as the model would not fit in memory.
    """
    split = SQLTransformer(statement=f"SELECT *, {_WORDS} AS words FROM __THIS__")
    rows = split.transform(train.select("text", "target_class")).drop("text")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_rows = rows.count()
        n_words = rows.select(F.explode("words").alias("word")).distinct().count()
        if n_words > max_words:
            raise ValueError(f"{n_words} words are more than the {max_words} a model may hold")
        counter = CountVectorizer(
            inputCol="words", outputCol="word_flags", binary=True, vocabSize=2**31 - 1
        ).fit(rows)
        logistic = LogisticRegression(
            featuresCol="word_flags",
            labelCol="target_class",
            regParam=1.0 / n_rows,  # MLlib weighs the penalty against the mean loss
            standardization=False,
            tol=1e-12,
            maxIter=1000,
        ).fit(counter.transform(rows))
    finally:
        rows.unpersist()
    return PipelineModel(stages=[split, counter, logistic])


def _weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``word, weight``; the word '' has the intercept."""
    _, counter, logistic = model.stages
    assert isinstance(logistic, LogisticRegressionModel)
    words = ["", *counter.vocabulary]
    weights = [logistic.intercept, *logistic.coefficients.toArray().tolist()]
    return spark.createDataFrame(list(zip(words, weights)), "word string, weight double")


def words_of_long_play(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Each word of the training reviews with the factor by which it changes the odds of
    more than median hours.

    Saves the text classifier (``word_classifier``) and a report of its accuracy on the
    later reviews (``word_results``) to ``output_dir``, by default a fresh folder.
    """
    split = classification_rows(read_reviews(spark, data_dir))
    _, threshold = exact_median(split.train().select("hours"), "hours")
    rows = binarize_target(split.rows, threshold).select("row_id", "text", "split", "target_class")
    train = rows.where("split = 'train'")
    model = fit_words(train)
    dev = model.transform(rows.where("split = 'dev'")).select(
        F.col("target_class").alias("label"), F.col("prediction").cast("int").alias("prediction")
    )
    result = dev.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("accuracy"),
        F.count_if(F.col("prediction") > F.col("label")).alias("over"),
        F.count_if(F.col("prediction") < F.col("label")).alias("under"),
    ).first()
    accuracy = "nan" if result["accuracy"] is None else f"{result['accuracy']:.2f}"
    lines = [
        "Words of Long Play",
        "=" * 18,
        f"Accuracy: {accuracy}, Over: {result['over']}, Under: {result['under']}",
    ]
    out = output_dir or run_dir(spark, "words_of_long_play")
    save_pipeline(model, fresh_path(spark, out, "word_classifier"))
    write_report(report_frame(spark, lines), fresh_path(spark, out, "word_results"))
    # Every review also counts for the word '', the row of the intercept.
    held = F.explode(F.concat(F.array(F.lit("")), F.expr(_WORDS)))
    counts = (
        train.select(held.alias("word"), "target_class")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_train"), F.sum("target_class").cast("long").alias("n_high"))
    )
    return counts.join(_weights(spark, model), "word").select(
        "word", "n_train", "n_high", F.exp("weight").alias("odds_factor")
    )
