"""The corpus pipeline: from collected documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is
written and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import decontaminate
from ledgerline.llm.language_id import known_languages
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.packing import training_sequences
from ledgerline.llm.pseudonyms import pseudonymise, session_key
from ledgerline.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; ``lang`` becomes the language found."""
    return known_languages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its word shingles."""
    return drop_near_duplicates(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), remove="documents")


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonymise(docs, session_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return training_sequences(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_documents),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the training sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
