"""Toxicity of texts by a weighted lexicon.

Texts are folded so that look-alike letters and digits count as the letters they
stand for.  One Aho-Corasick pass then finds lexicon entries at the beginnings of
words, and phrases in which such a word is harmless.  The summed weights, relative
to the length of the text, give the score.

The lexicon's weights are learned from labelled documents: the more often a word
beginning occurs in toxic rather than clean texts, the higher its weight.  A few
common insults are known from the start.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import column, read_documents, small_batches, written
from hourglass.operators.parallel import spread
from hourglass.sources.tables import read_table

THRESHOLD = 0.7
# Weights are learned from at most this many labelled documents, chosen by a hash of doc_id.
TRAINING_DOCUMENTS = 100_000
# An entry occurs in this many toxic texts at least, and is this many times likelier there.
LEAST_TEXTS = 5
LEAST_RATIO = 8
PREFIXES = (4, 5, 6, 7, 8)

# Common insults with a moderate starting weight.
INSULTS = (
    "asshole", "bastard", "bitch", "degenerate", "disgusting", "dumbass", "filthy", "idiot",
    "imbecile", "loser", "moron", "pathetic", "retard", "scum", "stupid", "trash", "vermin",
    "worthless",
)
INSULT_WEIGHT = 3.0
# Phrases in which these words are harmless.
HARMLESS = (
    "trash can", "trash bin", "take out the trash", "trash bag", "clown fish", "class clown",
    "pathetic fallacy", "sore loser", "moron test", "idiot proof", "stupid question",
    "filthy rich",
)

# Letters of other scripts and digits or signs that stand for Latin letters.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s",
    "ј": "j", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "ԁ": "d", "ɡ": "g", "ո": "n",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "ν": "v", "ι": "i", "κ": "k", "τ": "t", "υ": "u",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
    "!": "i", "|": "i", "l": "i",
}


class _Folding(dict):
    """For ``str.translate``: one letter for each letter, a space for anything else.

    Accents, and invisible characters within words, go without a trace.
    """

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code))[0]
        low = plain.lower()
        out = LOOK_ALIKES.get(low, low)
        if unicodedata.category(plain) in ("Cf", "Mn"):
            out = ""
        elif not out.isalnum() or len(out) != 1:
            out = " "
        self[code] = out
        return out


_FOLD = _Folding()


def fold(text: str) -> str:
    """``text`` in lower case with look-alikes replaced and words between single spaces.

    Signs that end a word are punctuation, not letters: "idiot!" is the word idiot.
    """
    words = text.split()
    return " " + " ".join([w.rstrip("!|@").translate(_FOLD) for w in words]) + " "


def _terms(text: str) -> set[str]:
    """The beginnings of all words, and whole short words with the space that ends them."""
    terms = set()
    for word in set(fold(text).split()):
        if len(word) <= PREFIXES[-1]:
            terms.add(word + " ")
        terms.update(word[:n] for n in PREFIXES if len(word) >= n)
    return terms


def _count_terms(sample: dict[int, int]):
    """Per batch of rows: in how many toxic and clean texts of the sample each term occurs."""

    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for doc_id, text in zip(column(batch, "doc_id").to_pylist(), column(batch, "text").to_pylist()):
                if text and doc_id in sample:
                    for term in _terms(text):
                        counts.setdefault(term, [0, 0])[sample[doc_id]] += 1
            terms = list(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(terms, pa.string()),
                    pa.array([counts[t][1] for t in terms], pa.int64()),
                    pa.array([counts[t][0] for t in terms], pa.int64()),
                ],
                ["term", "toxic", "clean"],
            )

    return task


def learn_lexicon(docs: DataFrame, sample: dict[int, int]) -> dict[str, float]:
    """Weights of word beginnings from the texts of labelled documents ``{doc_id: 0 or 1}``.

    An entry must occur in ``LEAST_TEXTS`` toxic texts, and be ``LEAST_RATIO`` times as
    frequent in toxic texts as in clean ones.  Its weight is the logarithm of that ratio.
    """
    lexicon = {fold(word).strip(): INSULT_WEIGHT for word in INSULTS}
    n_toxic = sum(sample.values())
    n_clean = len(sample) - n_toxic
    if not n_toxic or not n_clean:
        return lexicon
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (n_clean + 1) / (n_toxic + 1)
    rows = (
        spread(docs.select(F.col("doc_id").cast("long"), "text"))
        .mapInArrow(_count_terms(sample), "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_TEXTS)
        .withColumn("weight", F.log(ratio))
        .where(F.col("weight") >= math.log(LEAST_RATIO))
        .collect()
    )
    lexicon.update((r.term, r.weight) for r in rows)
    return lexicon


def build_matcher(lexicon: dict[str, float], harmless: Iterable[str] = HARMLESS) -> ahocorasick.Automaton:
    """An automaton over folded texts; entries match at word beginnings only."""
    found = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        found.add_word(" " + term, (weight, len(term)))
    for phrase in harmless:
        folded = fold(phrase)
        found.add_word(folded, (-1.0, len(folded) - 1))
    found.make_automaton()
    return found


def match_weight(text: str, matcher: ahocorasick.Automaton) -> tuple[float, int]:
    """The summed weights of the toxic words of ``text``, and its number of words.

    A word counts once, with its heaviest entry; not inside a harmless phrase.
    """
    folded = fold(text)
    words: dict[int, float] = {}
    safe: set[int] = set()
    for last, (weight, size) in matcher.iter(folded):
        start = last - size
        if weight < 0:
            safe.update(range(start, last))
        elif weight > words.get(start, 0):
            words[start] = weight
    total = sum(w for at, w in words.items() if at not in safe)
    return total, folded.count(" ") - 1


def _weigh(lexicon: dict[str, float]):
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = build_matcher(lexicon)
        for batch in small_batches(batches, "text"):
            found = [match_weight(t, matcher) if t else (0.0, 0) for t in column(batch, "text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    column(batch, "doc_id"),
                    pa.array([f[0] for f in found], pa.float64()),
                    pa.array([f[1] for f in found], pa.int64()),
                ],
                ["doc_id", "weight", "n_words"],
            )

    return task


def _inputs(weight, n_words, log):
    """The two numbers a score rests on: the weight, and the weight for each hundred words."""
    return log(weight + 1), log(100 * weight / (n_words + 20) + 1)


def calibrate(weight: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Coefficients that turn weights into probabilities (logistic regression by Newton steps).

    Without both labels, a weight of one insult in a hundred words scores one half.
    """
    if not 0 < toxic.sum() < len(toxic):
        return -2.8, 1.0, 1.0
    x = np.column_stack((np.ones(len(toxic)), *_inputs(weight, n_words, np.log)))
    ridge = np.diag([1e-3, 0.05, 0.05])
    b = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ b)
        b += np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, b))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score, weight, n_words`` for every row of ``docs``.

    ``labels`` (``doc_id, toxic``) holds the documents to learn from; rows with a null
    in either are ignored, and without toxic and clean ones the starting lexicon is
    used alone.  ``score`` lies between 0 and 1; null and empty texts get that of a text
    without toxic words.  Repeated rows get a result each; other columns are ignored.
    """
    picked = (
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .where("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(TRAINING_DOCUMENTS)
        .collect()
    )
    sample = {r.doc_id: r.toxic for r in picked}
    lexicon = learn_lexicon(docs, sample)
    weighed = written(
        spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
            _weigh(lexicon), "doc_id long, weight double, n_words long"
        ),
        "toxicity",
        "weights",
    )
    known = docs.sparkSession.createDataFrame(list(sample.items()), "doc_id long, toxic int")
    rows = weighed.join(F.broadcast(known), "doc_id").toPandas()
    a, b, c = calibrate(*(rows[n].to_numpy(float) for n in ("weight", "n_words", "toxic")))
    total, dense = _inputs(F.col("weight"), F.col("n_words"), F.log)
    return weighed.withColumn("score", 1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * total + F.lit(c) * dense)))).select(
        "doc_id", "score", "weight", "n_words"
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document serves to measure the scores, never to learn them."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of two thirds of them."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity_scores(read_documents(spark, data_dir), labels).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
