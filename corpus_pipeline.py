"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept, as written to the
session's shared folder, so a lost executor or a failed stage repeats nothing else.
All stages but the last return the columns of ``documents``; the last returns where
each piece of a document lies in which sequence.
"""

from pyspark.sql import DataFrame, SparkSession

from hourglass.llm.common import read_documents, written
from hourglass.llm.decontamination import without_benchmark_passages
from hourglass.llm.near_duplicates import keep_one_of_each
from hourglass.llm.packing import pack_documents
from hourglass.llm.quality_rules import clean_documents
from hourglass.llm.secret_spans import mask_secrets
from hourglass.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and the documents that are left with too little."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus_pipeline", name.replace(" ", "_"))
    return docs
