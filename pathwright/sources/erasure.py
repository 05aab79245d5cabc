"""Deletion of single rows from partitioned Parquet tables. Only partitions that hold such rows are
rewritten, and a stopped run is completed by the next (see ``staging``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathwright.sources import lake, staging

#: Up to so many keys are sent to every task, so that the table's rows stay where they are read.
KEYS_EVERYWHERE = 1_000_000


def erase(spark: SparkSession, path: str, wanted: DataFrame, key: str, partition: str = lake.DAY) -> list[tuple[str | None, int, int]]:
    """Delete the rows whose ``key`` equals one in ``wanted``; rows with a NULL key stay. Returns, for
    each partition that lost rows, its value as text, the rows deleted and the rows left."""
    plan = staging.complete(spark, path, partition)
    table = lake.read_lake(spark, path)
    listed = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    few = listed.limit(KEYS_EVERYWHERE + 1).count() <= KEYS_EVERYWHERE
    listed = F.broadcast(listed) if few else listed
    value = F.col(partition).cast("string")
    # One row per partition at most.
    hit = {r[0]: r[1] for r in table.join(listed, key, "left_semi").groupBy(value.alias("p")).count().collect()}
    if hit:
        named = value.isin([v for v in hit if v is not None])
        touched = table.where(named | F.col(partition).isNull() if None in hit else named)
        totals = {r[0]: r[1] for r in touched.groupBy(value.alias("p")).count().collect()}
        kept = touched.join(listed, key, "left_anti").select(table.columns)
        plan += staging.replace(kept, path, [[v, totals[v] - n, n] for v, n in sorted(hit.items(), key=str)], partition, clustered=few)
    return [(value, gone, left) for value, left, gone in plan]
