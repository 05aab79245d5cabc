"""How late hits change what journeys said before.

A journey that is built on landing day ``e`` sees only hits landed until then. The page after a view
can therefore change whenever hits land: a hit may slip in between, or the view may go on. Instead of
one journey per landing day, every view gets its whole history in one pass over its session, from
the last hit to the first. Of the hits after a view, only those that landed earlier than all nearer
ones can ever have been next, so a short staircase of candidates, one per landing day at most,
answers every day at once.

Hits are sorted by session and time over the whole cluster, so a session can span any number of
tasks. A task passes on only the staircase at its beginning and the few views that it can't answer,
at most one each for a landing day, and a second small pass brings them together.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathwright.operators import virtual
from pathwright.operators.journeys import HIT_ORDER, JOURNEY_ORDER, SESSION, VIEW
from pathwright.operators.sessions import SESSION_END
from pathwright.sources.storage import stored

#: Columns that the journey's order, views and rules need.
NARROW = (SESSION, VIEW, *HIT_ORDER, "page_type", "view_type", "view_subtype", "tracker_id")
#: Kinds of records: a hit, a question what follows a view's last hit, and the answer from a day on.
HIT, QUESTION, ANSWER = 0, 1, 2
RECORD = pa.schema([("session", pa.string()), ("view", pa.string()), ("day", pa.int32()), ("page", pa.string()),
                    ("until", pa.int32()), ("kind", pa.int32()), ("place", pa.int64())])
NEVER = (1 << 31) - 1


def _answers(batches: Iterator[pa.RecordBatch], complete: bool) -> Iterator[pa.RecordBatch]:
    """Answer the questions among records that come session by session, each from its end to its
    beginning. Unless sessions are ``complete``, the first may go on in another task and the last may
    have begun in one; what those need comes back as questions and hits."""
    task = 0 if complete else TaskContext.get().partitionId()
    session, goes_on, stairs = None, not complete, None
    for batch in batches:
        out = []
        for now, view, day, page, until, kind in zip(*(batch.column(k).to_pylist() for k in range(6))):
            if stairs is None or now != session:
                goes_on = goes_on and stairs is None
                session, stairs = now, []
            if kind == HIT:
                while stairs and stairs[-1][0] >= day:
                    stairs.pop()
                stairs.append((day, page))
                continue
            seen = bisect_right(stairs, day, key=lambda step: step[0])
            if seen:
                out.append((session, view, day, stairs[seen - 1][1], None, ANSWER, 0))
            elif goes_on:
                out.append((session, view, day, None, min(until, stairs[0][0] if stairs else until), QUESTION, -2 * task - 1))
            else:
                out.append((session, view, day, SESSION_END, None, ANSWER, 0))
            out += [(session, view, landed, then, None, ANSWER, 0) for landed, then in stairs[seen:] if landed < until]
        yield _records(out)
    if stairs and not complete:
        yield _records([(session, None, day, page, NEVER, HIT, -2 * task) for day, page in stairs])


def _records(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(RECORD)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, RECORD)], schema=RECORD)


def next_view_history(rows: DataFrame) -> DataFrame:
    """``session, view, day, page``: from landing day ``day`` on, ``page`` follows the view, until the next
    such row. ``rows`` are journey rows, virtual ones included, each once. Days are numbers."""
    key = F.struct(*JOURNEY_ORDER)
    hits = rows.select(F.col(SESSION).alias("session"), F.col(VIEW).alias("view"), F.unix_date("datepartition").alias("day"),
                       F.col("page_type").alias("page"), key.alias("key"))
    # The last hit of a view that had landed by each day: it changes when a later one lands.
    per_day = hits.groupBy("session", "view", "day").agg(F.max("key").alias("key"))
    by_day = Window.partitionBy("session", "view").orderBy("day")
    before = F.max("key").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    ends = per_day.withColumn("before", before).where("before is null or key > before")
    questions = ends.select("session", "view", "day", F.lit(None).cast("string").alias("page"),
                            F.lead("day", 1, NEVER).over(by_day).alias("until"), F.lit(QUESTION).alias("kind"), "key")
    records = questions.unionByName(hits.select("session", F.lit(None).cast("string").alias("view"), "day", "page",
                                                F.lit(NEVER).alias("until"), F.lit(HIT).alias("kind"), "key"))
    kinds = "session string, view string, day int, page string, until int, kind int, place long"
    order = [F.col(c).desc() for c in ("session", "key", "kind")]
    found = stored(records.repartitionByRange("session", "key").sortWithinPartitions(*order).drop("key")
                   .mapInArrow(lambda batches: _answers(batches, False), kinds))
    # Within a task's staircase, the farthest step landed first.
    rest = (found.where(F.col("kind") != ANSWER).repartition("session").sortWithinPartitions("session", "place", "day")
            .mapInArrow(lambda batches: _answers(batches, True), kinds))
    return found.where(F.col("kind") == ANSWER).unionByName(rest).select("session", "view", "day", "page")


def late_hit_impact(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Per landing day: ``journey_rows`` of that day when it was the last one, ``changed_rows``, those
    whose ``next_view_page`` is another by now, and ``window_days``, after how many days the last such
    change came. A load that rebuilds that many days back misses no change."""
    rows = virtual.with_virtual_views(hits.select(*NARROW).distinct(), rules).select(SESSION, VIEW, *JOURNEY_ORDER).distinct()
    counts = rows.groupBy(F.col(SESSION).alias("session"), F.col(VIEW).alias("view"), F.unix_date("datepartition").alias("day")).agg(
        F.count("*").alias("n"))
    steps = next_view_history(rows).select("session", "view", "day", F.struct("page").alias("page"))
    by_day = Window.partitionBy("session", "view").orderBy("day")
    whole = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = (counts.join(steps, ["session", "view", "day"], "full_outer")
            .withColumn("page", F.last("page", True).over(by_day))
            .withColumn("changed", ~F.col("page").eqNullSafe(F.lag("page").over(by_day)))
            .select("day", "n", (~F.col("page").eqNullSafe(F.last("page").over(whole))).alias("stale"),
                    F.max(F.when(F.col("changed"), F.col("day"))).over(whole).alias("last_change")))
    return days.where("n is not null").groupBy("day").agg(
        F.sum("n").alias("journey_rows"), F.sum(F.when(F.col("stale"), F.col("n")).otherwise(0)).alias("changed_rows"),
        F.greatest(F.max(F.col("last_change") - F.col("day")), F.lit(0)).alias("window_days")).select(
        F.date_from_unix_date("day").alias("datepartition"), "journey_rows", "changed_rows", "window_days")
