"""Differences between a lake table and its copy in the warehouse, and their repair.

Each day's rows are summed up to a fingerprint that doesn't depend on their order and counts repeats,
so days that agree cost one narrow aggregate. Only where fingerprints differ are the rows
themselves compared, as multisets, and only those days are written again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathwright.sources import lake, warehouse
from pathwright.sources.storage import stored

DAY = lake.DAY


def fingerprint(columns: list[str]) -> Column:
    """A fingerprint of all rows of a group: their number, and sums over two 64-bit hashes of each."""
    # Hashes skip NULLs, so where they stand is hashed as well.
    nulls = F.concat_ws("", *(F.col(c).isNull().cast("int").cast("string") for c in columns))
    sums = [F.count("*")]
    for seed in (1, 2):
        row = F.xxhash64(F.lit(seed), nulls, *columns)
        # Halves can't overflow.
        sums += [F.sum(F.shiftrightunsigned(row, 32)), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return F.struct(*(s.alias(f"s{k}") for k, s in enumerate(sums)))


def of_days(rows: DataFrame, days: list[_dt.date | None], day: str = DAY) -> DataFrame:
    """The rows of some days; None stands for rows without a day."""
    dated = F.col(day).isin([d for d in days if d is not None])
    return rows.where(dated | F.col(day).isNull() if None in days else dated)


def differing_days(first: DataFrame, second: DataFrame, day: str = DAY) -> list[_dt.date | None]:
    """Days whose rows differ between two tables with the same columns; None for rows without a day."""
    columns = [c for c in first.columns if c != day]
    sums = [rows.groupBy(F.col(day).alias("day")).agg(fingerprint(columns).alias("rows")) for rows in (first, second)]
    other = sums[1].select(F.col("day").alias("other_day"), F.col("rows").alias("other_rows"))
    found = (sums[0].join(other, F.col("day").eqNullSafe(F.col("other_day")), "full_outer")
             .where(~F.col("rows").eqNullSafe(F.col("other_rows"))).select(F.coalesce("day", "other_day")))
    return [row[0] for row in found.collect()]  # one value per day of the tables at most


def differences(first: DataFrame, second: DataFrame, day: str = DAY) -> DataFrame:
    """Per day: rows of both tables, ``missing_rows`` that the second lacks and ``extra_rows`` that the
    first lacks. Rows are equal when all columns are, NULLs too, and repeats count."""
    signed = first.withColumn("_side", F.lit(1)).unionByName(second.select(first.columns).withColumn("_side", F.lit(-1)))
    count = lambda side: F.count_if(F.col("_side") == side)
    per_row = signed.groupBy(*first.columns).agg(count(1).alias("_first"), count(-1).alias("_second"))
    surplus = F.col("_first") - F.col("_second")
    return per_row.groupBy(day).agg(
        F.sum("_first").alias("lake_rows"), F.sum("_second").alias("warehouse_rows"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-surplus, F.lit(0))).alias("extra_rows"))


def repair(rows: DataFrame, table: str, day: str = DAY) -> DataFrame:
    """Make the day-partitioned warehouse ``table`` equal the lake's ``rows``, and return how the days
    that had drifted apart differed (see ``differences``). Days that agree aren't written. A run that
    stopped is completed by the next, which finds the days that still differ."""
    copy = warehouse.read_table(rows.sparkSession, table)
    days = differing_days(rows, copy, day)
    report = stored(differences(of_days(rows, days, day), of_days(copy, days, day), day))
    if days:
        warehouse.replace_days(of_days(rows, days, day), table, days, day)
    return report
