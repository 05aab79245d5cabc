"""CSV exports with a header line: every column is read as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampType


def read_text_csv(spark: SparkSession, paths: str | Sequence[str], recursive: bool = False) -> DataFrame:
    """Read CSV files with a header; all columns are strings named by the header, empty fields
    are NULL and values are not trimmed. Quoted values may hold separators, quotes and line
    breaks. Every file's header is checked against the first one's, so a file with the same
    columns in another order fails the read instead of silently mixing columns."""
    reader = (spark.read.option("header", True)
              .option("inferSchema", False)
              .option("enforceSchema", False)
              .option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST"))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def write_text_csv(df: DataFrame, path: str, mode: str = "errorifexists",
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
                   partition_by: str | None = None) -> None:
    """Write CSV that ``read_text_csv`` reads back value for value: a header line, values
    quoted where needed (quotes doubled), NULL as an empty field, spaces kept and timestamps
    in UTC. With ``partition_by``, one folder per value of that column (the column itself is
    not written)."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    (writer.mode(mode)
       .option("header", True)
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampFormat", timestamp_format)
       .option("timeZone", "UTC")
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))


def typed(text: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Text columns as the types of ``schema``, and apart from them the records that hold a value
    of another type, as text with a ``reason``. Timestamps without a zone are UTC."""
    def value(field):
        column = F.col(field.name)
        if isinstance(field.dataType, StringType):
            return column
        if isinstance(field.dataType, TimestampType):
            return F.coalesce(F.concat(column, F.lit("+00:00")).try_cast(field.dataType), column.try_cast(field.dataType))
        return column.try_cast(field.dataType)

    wrong = F.coalesce(*(F.when(F.col(f.name).isNotNull() & value(f).isNull(), F.lit(
        f"{f.name} is no {f.dataType.simpleString()}")) for f in schema.fields))
    checked = text.withColumn("reason", wrong)
    return (checked.where("reason is null").select(*(value(f).alias(f.name) for f in schema.fields)),
            checked.where("reason is not null"))
