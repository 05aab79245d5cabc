"""Visitors' rights over their data: erasure from every table that names them, and a copy of all of it."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathwright.sources import erasure, lake
from pathwright.sources.storage import freed_shuffles

REPORT = "table_name string, datepartition date, deleted_rows long, kept_rows long"


def erase_visitors(spark: SparkSession, tables: Mapping[str, tuple[str, str]], visitors: DataFrame,
                   key: str = "user_id") -> DataFrame:
    """Delete the rows of the listed visitors from stored tables. ``tables`` maps a name to the table's
    folder and partition column. Returns one row per table and day that lost rows; a table that isn't
    partitioned by day has one row without a day. A rerun completes a stopped run, and returns nothing
    once all is deleted."""
    report = []
    for name, (path, partition) in tables.items():
        found = erasure.erase(spark, path, visitors, key, partition)
        if partition == lake.DAY:
            report += [(name, value and _dt.date.fromisoformat(value), gone, left) for value, gone, left in found]
        elif found:
            total = lake.read_lake(spark, path).count()
            report.append((name, None, sum(gone for _, gone, _ in found), total))
    return spark.createDataFrame(report, REPORT)


def store_for_lookup(rows: DataFrame, path: str, partition: str = lake.DAY, key: str = "user_id", page_rows: int = 1000) -> None:
    """Append rows to a partitioned table so that one visitor's rows are found without reading the
    others': each file is sorted by ``key``, cut into pages of ``page_rows`` rows whose ranges Parquet
    records, and has a Bloom filter of the keys in each row group, as large as their number needs."""
    with freed_shuffles(rows.sparkSession):
        (lake.cluster_by_day(rows, partition).sortWithinPartitions(partition, key).write.partitionBy(partition).mode("append")
         .option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
         .option("parquet.page.row.count.limit", str(page_rows)).parquet(path))
    lake.record_schema(rows.sparkSession, path, rows.schema, partition)


#: Keys in one condition that reaches the files, and in all such conditions; more are looked up by a join.
KEYS_IN_CONDITION, KEYS_IN_QUERY = 10, 1000


def rows_of_visitors(spark: SparkSession, path: str, visitors: DataFrame, key: str = "user_id") -> DataFrame:
    """The stored rows of the listed visitors, as often as they are stored. Up to ``KEYS_IN_QUERY``
    visitors are named in the scan itself, which then skips what holds none of them."""
    table, listed = lake.read_lake(spark, path), visitors.select(key).where(F.col(key).isNotNull()).distinct()
    names = [r[0] for r in listed.limit(KEYS_IN_QUERY + 1).collect()]
    if len(names) > KEYS_IN_QUERY:
        return table.join(listed, key, "left_semi").select(table.columns)
    names.sort()
    groups = [F.col(key).isin(names[k:k + KEYS_IN_CONDITION]) for k in range(0, len(names), KEYS_IN_CONDITION)]
    return table.where(reduce(Column.__or__, groups, F.lit(False)))


def export_visitors(spark: SparkSession, tables: Mapping[str, str], visitors: DataFrame, key: str = "user_id") -> DataFrame:
    """Everything that the tables, given as name and folder, hold about the listed visitors. The result
    has the columns of all tables, those of the same name once; what a table lacks is NULL."""
    found = [rows_of_visitors(spark, path, visitors, key).select(F.lit(name).alias("table_name"), "*") for name, path in tables.items()]
    return reduce(lambda some, more: some.unionByName(more, allowMissingColumns=True), found)
