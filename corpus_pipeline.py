"""From raw documents to packed training sequences, in five stages.

Every stage works on all documents that its predecessor kept. All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agriledger.llm.components import stage
from agriledger.llm.decontamination import drop_leaks
from agriledger.llm.language_id import keep_known_languages, train
from agriledger.llm.near_duplicates import drop_near_duplicates
from agriledger.llm.packing import pack_documents
from agriledger.llm.personal_data import redact_personal_data


def languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no language; fill in languages that are missing."""
    return keep_known_languages(docs, train(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold test items of ``benchmark``."""
    return drop_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return redact_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_documents(spark, docs)


STAGES = [
    ("languages", languages),
    ("near duplicates", near_duplicates),
    ("benchmark leaks", benchmark_leaks),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages one after another, each written to the shared folder before the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, step in STAGES[:-1]:
        docs = stage(spark, step(spark, docs, tables), "pipeline")
    return STAGES[-1][1](spark, docs, tables)
