"""The warehouse: day-partitioned tables in the session's catalog.

Partition drops are one blocking DDL statement, so every drop has finished before the next
step starts.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pathwright.functions.dates import parse_iso_date
from pathwright.sources import lake
from pathwright.sources.csv import read_text_csv

DAY = "datepartition"
#: Errors that mean that a table isn't there.
NOT_FOUND = {"TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND"}
log = logging.getLogger(__name__)


def read_table(spark: SparkSession, name: str, format: str | None = None, **options: str) -> DataFrame:
    """A table or view by (qualified) name; an unknown name raises ``AnalysisException``. With
    ``format``, a connector's, ``name`` is what that connector loads, with its ``options``."""
    return spark.read.format(format).options(**options).load(name) if format else spark.read.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return bool(spark.catalog.tableExists(name))


def read_with_fallback(spark: SparkSession, name: str, csv_path: str) -> tuple[DataFrame, str]:
    """Read ``name`` from the warehouse; only when the name cannot be resolved read the CSV
    copy (header line, all columns as text) instead. Returns the frame and the source used.
    Errors after resolution are raised, not hidden behind the fallback."""
    try:
        df = spark.read.table(name)
        df.schema  # resolve now, so an unknown table is detected here
        log.info("read %s from the warehouse", name)
        return df, "warehouse"
    except AnalysisException as exc:
        if exc.getCondition() not in NOT_FOUND:
            raise
        log.warning("warehouse table %s unavailable (%s); reading %s", name,
                    getattr(exc, "getCondition", lambda: None)() or "analysis error", csv_path)
        return read_text_csv(spark, csv_path), "csv"


def write_table(df: DataFrame, name: str, mode: str = "overwrite", day: str = DAY,
                format: str | None = None, **options: str) -> None:
    """Write a day-partitioned warehouse table, creating it when missing. ``overwrite``
    (default) replaces the whole table, ``append`` adds rows. With ``format``, a connector's,
    ``name`` is where that connector saves, with its ``options``."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be overwrite or append, not {mode!r}")
    writer = lake.cluster_by_day(df, day).write.format(format or "parquet").options(**options).partitionBy(day).mode(mode)
    writer.save(name) if format else writer.saveAsTable(name)


def _partition_days(spark: SparkSession, name: str, day: str) -> list[_dt.date]:
    days = []
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        for part in row[0].split("/"):
            key, _, value = part.partition("=")
            if key == day and value not in ("", "__HIVE_DEFAULT_PARTITION__"):
                days.append(_dt.date.fromisoformat(value))
    return days


def drop_partitions(spark: SparkSession, name: str, start, end=None, day: str = DAY) -> list[str]:
    """Drop every daily partition from ``start`` to ``end``, both included (no upper bound when
    ``end`` is None). Days without data are no error; start after end drops nothing. Returns
    the days dropped."""
    start_day = start if isinstance(start, _dt.date) else parse_iso_date(start)
    end_day = None if end is None else (end if isinstance(end, _dt.date) else parse_iso_date(end))
    if end_day is not None and start_day > end_day:
        return []
    if not table_exists(spark, name):
        return []
    doomed = sorted(d for d in _partition_days(spark, name, day)
                    if d >= start_day and (end_day is None or d <= end_day))
    if doomed:
        specs = ", ".join(f"PARTITION ({day} = DATE'{d.isoformat()}')" for d in doomed)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")
    return [d.isoformat() for d in doomed]


def replace_days(df: DataFrame, name: str, days: list[_dt.date | None], day: str = DAY) -> None:
    """Make a day-partitioned catalog table hold, for each of ``days`` (None: rows without a day),
    exactly the rows of ``df``. Days that ``df`` has change in one commit; the others are dropped."""
    spark = df.sparkSession
    seen = Observation("published_days")
    batch = lake.cluster_by_day(df.select(spark.read.table(name).columns), day).observe(
        seen, F.collect_set(F.coalesce(F.col(day).cast("string"), F.lit(lake.NO_DAY))).alias("days"))
    # Inserts take this mode from the session only.
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        batch.write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    gone = [d for d in days if (lake.NO_DAY if d is None else d.isoformat()) not in seen.get["days"]]
    if gone:
        specs = ", ".join(f"PARTITION ({day} = {'NULL' if d is None else f"DATE'{d.isoformat()}'"})" for d in gone)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {specs}")


def sync_from_lake(spark: SparkSession, lake_path: str, name: str, start, end=None,
                   day: str = DAY) -> int:
    """Publish lake days ``start``..``end`` to the warehouse: resolve the lake rows of the
    range, drop those warehouse days, then append the rows (creating the table if missing).
    Running it twice gives the same table; start after end changes nothing. Returns the number
    of days dropped."""
    start_day = parse_iso_date(start) if not isinstance(start, _dt.date) else start
    end_day = None if end is None else (parse_iso_date(end) if not isinstance(end, _dt.date) else end)
    if end_day is not None and start_day > end_day:
        return 0
    rows = lake.scan_range(spark, lake_path, start_day, end_day, day)
    rows.schema  # resolve the source before touching the warehouse
    dropped = drop_partitions(spark, name, start_day, end_day, day)
    write_table(rows, name, mode="append", day=day)
    return len(dropped)


def read_text_with_fallback(spark: SparkSession, name: str, csv_path: str) -> tuple[DataFrame, str]:
    """Like ``read_with_fallback`` but every column as text, whichever source was read, so both
    sources give the same rows (booleans read ``true``/``false``, NULL stays NULL)."""
    df, source = read_with_fallback(spark, name, csv_path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns]), source
