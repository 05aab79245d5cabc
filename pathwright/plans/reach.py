"""How many different people came or bought, for any range of days, from stored daily summaries.

A summary is a sketch of limited size (16 KB) that Spark can merge, so a range of days costs one small
row per day, however many hits the days have. Estimates lie within 5 % (their standard error is below
1 %)."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathwright.sources import lake

DAY = lake.DAY
#: Logarithm of the registers of a sketch.
REGISTERS = 14
PERIODS = (1, 7, 28)


def summarise(rows: DataFrame, person: Column, path: str, days: Sequence[_dt.date] | None = None) -> None:
    """Store one summary per day of the people in ``rows``; NULL is nobody. With ``days``, only these are
    read and replaced."""
    if days is not None:
        rows = rows.where(F.col(DAY).isin(list(days)))
    sketches = rows.groupBy(DAY).agg(F.hll_sketch_agg(person, REGISTERS).alias("people"))
    lake.replace_days(sketches, path, list(days or []))


def people(spark: SparkSession, path: str, start: str, end: str) -> int:
    """Different people of the days from ``start`` to ``end``, both included."""
    merged = lake.scan_range(spark, path, start, end).agg(F.hll_sketch_estimate(F.hll_union_agg("people")))
    return merged.first()[0] or 0


def by_period(spark: SparkSession, paths: dict[str, str], periods: Sequence[int] = PERIODS) -> DataFrame:
    """For every day that any summary has, and every length of period that ends on it: the number of
    different people, one column per entry of ``paths``."""
    stored = None
    for name, path in paths.items():
        some = lake.read_lake(spark, path).select(F.col(DAY).alias("of"), F.lit(name).alias("name"), "people")
        stored = some if stored is None else stored.unionByName(some)
    days = stored.select(F.col("of").alias("day")).distinct()
    # Each summary goes to all periods that it is a part of.
    parts = (stored.withColumn("period_days", F.explode(F.array(*map(F.lit, periods))))
             .withColumn("day", F.explode(F.sequence("of", F.date_add("of", F.col("period_days") - 1)))))
    merged = parts.groupBy("day", "period_days").pivot("name", list(paths)).agg(F.hll_sketch_estimate(F.hll_union_agg("people")))
    return days.join(merged, "day").select("day", "period_days", *(F.coalesce(name, F.lit(0)).alias(name) for name in paths))
