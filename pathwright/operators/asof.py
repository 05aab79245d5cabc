"""As-of look-ups: the latest event of a key up to a moment, for keys with any number of rows.

A key's rows are cut into time chunks. A window finds the latest event inside each chunk, and a
table with one row per chunk carries the latest event of earlier chunks forward, so a busy key is
never one task's work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathwright.operators.sessions import CHUNK, chunked


def latest_before(rows: DataFrame, at: str, events: DataFrame, event: Sequence[str], key: str, out: str,
                  chunk_seconds: int = 3600) -> DataFrame:
    """Add ``out``: the columns ``event`` of the latest event with the same ``key`` that isn't after
    ``at``, as a struct; NULL without one, or where ``key`` or ``at`` is NULL. ``event[0]`` must be the
    event's timestamp, and the columns after it decide between events of the same time."""
    usable = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = rows.where(usable).select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*rows.columns).alias("_row"))
    seen = events.where(F.col(key).isNotNull() & F.col(event[0]).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event[0]).alias("_at"), F.struct(*event).alias("_event"))
    both = chunked(seen.unionByName(asked, allowMissingColumns=True), "_at", chunk_seconds)

    # An event at the very moment of a row comes before it.
    inside = (Window.partitionBy("_key", CHUNK).orderBy("_at", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("_key").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_key", CHUNK).agg(F.max("_event").alias("_last")).select(
        "_key", CHUNK, F.max("_last").over(earlier).alias("_carried"))
    found = (both.withColumn("_inside", F.max("_event").over(inside)).where(F.col("_row").isNotNull())
             .join(carried, ["_key", CHUNK]).select("_row.*", F.coalesce("_inside", "_carried").alias(out)))
    return found.unionByName(rows.where(~usable).withColumn(out, F.lit(None).cast(found.schema[out].dataType)))
