"""Numbers for rows: different ones for all rows, or gapless ones within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathwright.sources.storage import stored


def number_rows(rows: DataFrame, name: str) -> DataFrame:
    """Add ``name``, a number that no other row has and that stays the same when rows are computed anew.

    A row read from a file is known by its file and its place there: a 64-bit hash of the path, changed
    in its lowest bits by the place. Among a million files with 100,000 rows each, the chance that any
    two rows share a number is below 1 %. Other rows are numbered and stored.
    """
    if rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation":
        return rows.select("*", F.xxhash64("_metadata.file_path").bitwiseXOR(F.col("_metadata.row_index")).alias(name))
    return stored(rows.withColumn(name, F.monotonically_increasing_id()))


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``.

    Rows of a group are dealt by a hash of ``order`` into as many blocks as the session has
    shuffle partitions, numbered inside their block, and shifted by the size of the blocks
    before. ``order`` should tell rows apart, else rows with equal values swap numbers on a
    rerun. ``rows`` is read twice.
    """
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_of")).count()
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", "_of", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_block").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(inside) - 1)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
            .withColumn(name, F.col("_start") + F.col("_place"))
            .drop("_block", "_group", "_of", "_start", "_place"))
