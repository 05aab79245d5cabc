"""The lake: Parquet folders partitioned by a day column (``datepartition`` by default).

Writes cluster rows by day (a ``rebalance`` on the day column, which adaptive execution splits
when one day is large) and append one sub-folder per day. Replacing a date range is done
without a transaction log: the batch is validated and written with dynamic partition
overwrite, and only after that write has committed are stale days removed, so a failed batch
never empties the range it was meant to fill. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathwright.functions.dates import parse_iso_date
from pathwright.sources import files
from pathwright.sources.storage import freed_shuffles

DAY = "datepartition"
# The table's merged schema, kept by the writers below so that reads and type checks need not
# open every Parquet footer. Names starting with "_" are ignored by Parquet readers.
SCHEMA_FILE = "_table_schema.json"
#: Folder value of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
log = logging.getLogger(__name__)


def _as_date(value) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return parse_iso_date(value)


def table_schema(spark: SparkSession, path: str) -> StructType | None:
    """The table's schema: from the schema file the writers keep, else by merging the schemas
    of its files; None for a missing or empty table."""
    text = files.read_text(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}")
    if text:
        return StructType.fromJson(json.loads(text))
    if not files.has_data_files(spark, path):
        return None
    return spark.read.option("mergeSchema", True).parquet(path).schema


def record_schema(spark: SparkSession, path: str, batch_schema: StructType, day: str) -> None:
    """Remember the table's schema after a committed write: the known columns plus any new
    ones, the day column last (where a partitioned read puts it)."""
    known = table_schema(spark, path) or StructType([])
    fields = {f.name: f for f in known.fields}
    for f in batch_schema.fields:
        fields.setdefault(f.name, f)
    ordered = [f for name, f in fields.items() if name != day] + ([fields[day]] if day in fields else [])
    files.write_text(spark, f"{path.rstrip('/')}/{SCHEMA_FILE}", StructType(ordered).json())


def read_lake(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a lake table with its full schema, so added columns appear (NULL on older rows).
    An empty or missing table reads as empty when a schema is given."""
    if schema is None:
        schema = table_schema(spark, path)
        if schema is None:
            return spark.read.parquet(path)
    if not files.has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan_since(spark: SparkSession, path: str, start, day: str = DAY,
               schema: StructType | None = None) -> DataFrame:
    """Rows dated on or after ``start``; the filter prunes partition folders."""
    return read_lake(spark, path, schema).where(F.col(day) >= F.lit(_as_date(start)))


def scan_range(spark: SparkSession, path: str, start, end=None, day: str = DAY,
               schema: StructType | None = None) -> DataFrame:
    """Rows dated from ``start`` to ``end`` (both included; no upper bound when ``end`` is
    None)."""
    df = scan_since(spark, path, start, day, schema)
    if end is not None:
        df = df.where(F.col(day) <= F.lit(_as_date(end)))
    return df


def cluster_by_day(df: DataFrame, day: str = DAY, clustered: bool = False) -> DataFrame:
    """Keep each day's rows together for the write without making one huge task of a big day.
    ``clustered`` rows, such as those read from day folders, lie together already and don't move."""
    return df if clustered else df.hint("rebalance", day)


def append_partitioned(df: DataFrame, path: str, day: str = DAY, clustered: bool = False) -> None:
    """Append rows, one sub-folder per day; never overwrites. ``clustered`` rows lie together by day already."""
    with freed_shuffles(df.sparkSession):
        cluster_by_day(df, day, clustered).write.partitionBy(day).mode("append").parquet(path)
    record_schema(df.sparkSession, path, df.schema, day)


def check_compatible(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Refuse a batch that changes the type of an existing column; new columns are fine."""
    existing = table_schema(spark, path)
    if existing is None:
        return
    known = {f.name: f.dataType for f in existing.fields}
    for field in df.schema.fields:
        old = known.get(field.name)
        if old is not None and old != field.dataType:
            raise TypeError(f"column {field.name!r} is {old.simpleString()} in {path}, "
                            f"batch has {field.dataType.simpleString()}")


def append_evolving(spark: SparkSession, df: DataFrame, path: str, day: str = DAY) -> None:
    """Append a batch that may carry new columns; older rows read them as NULL. A batch that
    changes a column's type is refused before anything is written."""
    check_compatible(spark, df, path)
    append_partitioned(df, path, day)


def _dated_folders(spark: SparkSession, path: str, day: str) -> dict[_dt.date, str]:
    """Folders by day, oldest first, without that of rows that have no day."""
    found = files.list_partition_values(spark, path, day)
    return {_dt.date.fromisoformat(v): found[v] for v in sorted(found) if v != NO_DAY}


def replace_days(df: DataFrame, path: str, days: list[_dt.date | None], day: str = DAY) -> int:
    """Make the table hold, for each of ``days`` (None: rows without a day), exactly the rows of
    ``df``, so that a rerun gives the same table. Returns the number of rows written."""
    spark = df.sparkSession
    seen = Observation("written_rows")
    batch = cluster_by_day(df, day).observe(seen, F.count(F.lit(1)).alias("rows"), F.collect_set(
        F.coalesce(F.col(day).cast("string"), F.lit(NO_DAY))).alias("days"))
    with freed_shuffles(spark):
        (batch.write.partitionBy(day).mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").parquet(path))
    record_schema(spark, path, df.schema, day)
    folders = files.list_partition_values(spark, path, day)
    for value in {NO_DAY if d is None else d.isoformat() for d in days} - set(seen.get["days"]):
        if value in folders:
            files.delete_folder(spark, folders[value])
    return seen.get["rows"]


def delete_since(spark: SparkSession, path: str, start, day: str = DAY) -> list[str]:
    """Delete the day folders dated on or after ``start``. A missing table is no error and
    nothing is created. Returns the days removed."""
    start_day = _as_date(start)
    removed = []
    for value, folder in _dated_folders(spark, path, day).items():
        if value >= start_day:
            files.delete_folder(spark, folder)
            removed.append(value.isoformat())
    return removed


def _validated(df: DataFrame, start_day: _dt.date, day: str) -> DataFrame:
    c = F.col(day)
    bad = c.isNull() | (c < F.lit(start_day))
    message = F.concat(F.lit(f"batch row dated before {start_day.isoformat()} or NULL: "),
                       F.coalesce(c.cast("string"), F.lit("NULL")))
    return df.withColumn(day, F.when(bad, F.raise_error(message)).otherwise(c))


def replace_since(spark: SparkSession, df: DataFrame, path: str, start, day: str = DAY,
                  clustered: bool = False) -> list[str]:
    """Make the table hold, from ``start`` on, exactly the batch ``df``; days before ``start``
    are untouched and later days the batch lacks are removed. Rerunning with the same batch
    gives the same table.

    A batch row dated NULL or before ``start`` fails the job in the same pass that writes it;
    a failing batch leaves the table unchanged (the dynamic-overwrite write only publishes on
    commit). ``clustered`` rows lie together by day already. Returns the days written.
    """
    start_day = _as_date(start)
    check_compatible(spark, df, path)
    observed = Observation("written_days")
    # The observation sits directly above the write, so it sees exactly the rows written.
    batch = cluster_by_day(_validated(df, start_day, day), day, clustered).observe(
        observed, F.collect_set(F.col(day).cast("string")).alias("days"))
    with freed_shuffles(spark):
        (batch.write.partitionBy(day).mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").parquet(path))
    written = set(observed.get.get("days") or [])
    record_schema(spark, path, df.schema, day)
    for value, folder in _dated_folders(spark, path, day).items():
        if value >= start_day and value.isoformat() not in written:
            files.delete_folder(spark, folder)
    log.info("replaced %s from %s: %d days written", path, start_day, len(written))
    return sorted(written)
