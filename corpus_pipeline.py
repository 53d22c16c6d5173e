"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns a DataFrame; the result is written as
Parquet and read again, so a stage starts from a stored table and a lost executor never costs more than the stage at
work.  All stages but the last return the columns of ``documents``, extra ones included.

A null text counts as empty, so the quality rules reject it.  Of repeated rows one stays, as of any near duplicates.  An empty table gives
no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.compression_rules import keep_good_documents, learn_limits
from kiln.llm.decontaminate import remove_contaminated
from kiln.llm.packing import pack_documents
from kiln.llm.secret_scan import redact_documents
from kiln.llm.simhash import keep_one_of_each_group
from kiln.session import work_path
from kiln.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the word rules and the compression limits, which all good texts by the labels in ``data_dir`` set."""
    return keep_good_documents(docs, learn_limits(docs, read_table(spark, data_dir, "labels")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated by the benchmark stored in ``data_dir``."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets replaced and ``n_chars`` counted again."""
    clean = redact_documents(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
