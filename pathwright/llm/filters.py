"""The operators' decisions applied to tables of documents, whose columns all stay.

Every row is judged by its own text, also if it has no key or shares it with other rows. A column
``n_chars`` follows changed texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from . import exact, near, quality, secrets
from .numbering import number_rows


def _free(documents: DataFrame, name: str) -> str:
    """A column name that the table doesn't have."""
    while name.lower() in map(str.lower, documents.columns):
        name += "_"
    return name


def _numbered(documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of that column."""
    row = _free(documents, "row_number")
    return number_rows(documents, row), row


def _one_of_each(documents: DataFrame, row: str, groups: DataFrame, *order: Column) -> DataFrame:
    """The first document, by ``order``, of each group. ``groups`` holds ``of``, the number of a
    row, and ``group``."""
    places = documents.select(F.col(row).alias("of"), F.struct(*order, F.col(row).alias("row")).alias("place"))
    first = places.join(groups, "of").groupBy("group").agg(F.min("place").alias("first")).select(F.col("first.row").alias(row))
    return documents.join(first, row, "left_semi")


def _with_text(documents: DataFrame, text: Column) -> DataFrame:
    changed = documents.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        if "n_chars" in documents.columns else changed


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, lines: pd.Series) -> pd.Series:
    """Texts without the lines whose hashes are given."""
    def cut(body: str | None, removed: np.ndarray | None) -> str | None:
        if body is None or removed is None or not len(removed):
            return body
        gone = set(removed.tolist())
        return "\n".join(line for line in body.split("\n") if not line.strip() or quality.normal_line(line.encode()) not in gone)

    return pd.Series([cut(*both) for both in zip(text, lines)], dtype=object)


def good_documents(documents: DataFrame) -> DataFrame:
    """Documents that pass the quality rules, without lines that their source repeats."""
    numbered, row = _numbered(documents)
    lines = _free(documents, "removed_lines")
    kept = quality.judge(numbered, row).where("kept").select(row, F.col("removed_lines").alias(lines))
    # Spark repeats a deterministic function in each expression that uses its result.
    return _with_text(numbered.join(kept, row), _without_lines.asNondeterministic()("text", lines)).select(*documents.columns)


def distinct_documents(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document of each group of equal texts: the longest original, then the smallest key."""
    numbered, row = _numbered(documents)
    groups = exact.group_equal(numbered, row).select(F.col(row).alias("of"), F.col("keep_id").alias("group"))
    longest = -F.length(F.coalesce("text", F.lit("")))
    return _one_of_each(numbered, row, groups, longest, F.col(key)).select(*documents.columns)


def dissimilar_documents(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """One document, that with the smallest key, of each class of near duplicates."""
    numbered, row = _numbered(documents)
    groups = near.near_duplicates(numbered, row).select(F.col(row).alias("of"), F.col("class_id").alias("group"))
    return _one_of_each(numbered, row, groups, F.col(key)).select(*documents.columns)


def documents_without_secrets(documents: DataFrame) -> DataFrame:
    """All documents, with a mark in the place of each secret."""
    spans = secrets.all_spans(secrets.scan(F.col("text")))
    return _with_text(documents, secrets.redact(F.col("text"), spans))
