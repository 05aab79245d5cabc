"""From raw documents to training batches.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
has kept, and the folder of tables; each but the last returns documents with the same columns.
``run`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pathwright.llm import filters, packing
from pathwright.sources.storage import Workspace


def quality_rules(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop poor documents and the lines that a source repeats on many of its documents."""
    return filters.good_documents(documents)


def exact_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return filters.distinct_documents(documents)


def near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return filters.dissimilar_documents(documents)


def secret_scan(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Blot out credentials."""
    return filters.documents_without_secrets(documents)


def training_batches(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into batches with little padding."""
    return packing.pack_tokens(documents)


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("secret scan", secret_scan),
    ("training batches", training_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training batches of all documents in ``folder``. What a stage keeps is stored until the
    next one is complete."""
    documents, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for _, stage in STAGES[:-1]:
        space = Workspace(spark)
        documents = space.table(stage(spark, documents, folder))
        if before:
            before.close()
        before = space
    return STAGES[-1][1](spark, documents, folder)
