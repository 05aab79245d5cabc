"""Replacing partitions of a table by rows that were made from the table itself.

The new rows are staged inside the table's folder, where readers don't look, in a folder for each
partition, so that they need not move again to be published. With them lies a plan that lists the
partitions. A run that stops before the plan is written has changed nothing; one that stops later is
completed by the next, from the staged rows, so no row can get lost. One writer per table is assumed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from pathwright.sources import files, lake
from pathwright.sources.storage import freed_shuffles

STAGING = "_staged"


def complete(spark: SparkSession, path: str, partition: str = lake.DAY) -> list[list]:
    """Finish the replacement that a stopped run has left, if any, and return its plan."""
    staging = f"{path.rstrip('/')}/{STAGING}"
    text = files.read_text(spark, f"{staging}/plan.json")
    if text is None:
        return []
    plan = json.loads(text)
    if any(step[1] for step in plan):
        rows = lake.read_lake(spark, f"{staging}/rows")
        lake.cluster_by_day(rows, partition, clustered=True).write.partitionBy(partition).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").parquet(path)
        lake.record_schema(spark, path, rows.schema, partition)
    folders = files.list_partition_values(spark, path, partition)
    for value, kept, *_ in plan:
        if not kept and (name := lake.NO_DAY if value is None else value) in folders:
            files.delete_folder(spark, folders[name])
    files.delete_folder(spark, staging)
    return plan


def replace(rows: DataFrame, path: str, plan: list[list], partition: str = lake.DAY, clustered: bool = False) -> list[list]:
    """Replace partitions by ``rows``. The plan has a list for each: its value as text (None for NULL), how
    many rows it will have, and anything else that a later run should know. ``clustered`` rows lie together
    by partition already, as those read from the table do. Returns the plan."""
    spark, staging = rows.sparkSession, f"{path.rstrip('/')}/{STAGING}"
    rows = rows if clustered else lake.cluster_by_day(rows, partition)
    with freed_shuffles(spark):
        rows.write.partitionBy(partition).mode("overwrite").parquet(f"{staging}/rows")
    lake.record_schema(spark, f"{staging}/rows", rows.schema, partition)
    files.write_text(spark, f"{staging}/plan.json", json.dumps(plan))
    return complete(spark, path, partition)
