"""Clickstream journeys: raw page hits become journey rows.

The journey of a session is its hits in session order plus virtual views from rules. Every row
learns the page the visitor went to after its view (``next_view_page``) and four interaction
flags; repeated rows are removed last.

Plan shape: the wide hit rows are shuffled once, by view and time chunk, where they meet the table
of view exits and are de-duplicated in the same partitioning. That table itself is computed from a
narrow projection (keys, order columns, page) by the chunked session operators. Journeys that are
to be stored by day move in ranges of days instead, so that they can be written where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathwright.functions import flags
from pathwright.operators import sessions, virtual

SESSION = "session_final_id"
VIEW = "unique_view_id"
DAY = "datepartition"
# Session order of raw hits, and of journey rows (real before virtual, then by page).
HIT_ORDER = ("event_ts", "hit_seq", "hit_id", DAY)
JOURNEY_ORDER = HIT_ORDER + ("is_virtual", "page_type")

JOURNEY_FLAGS = ("is_filter", "is_listing_page", "is_back", "is_background")


def transform_chain(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply table steps left to right; each sees the previous step's output."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def add_flags(df: DataFrame) -> DataFrame:
    """Append the four interaction flags, never NULL."""
    return df.withColumns({
        "is_filter": flags.is_filter_event("view_type", "view_subtype"),
        "is_listing_page": flags.is_listing_page("page_type"),
        "is_back": flags.is_back("exit_interaction"),
        "is_background": flags.is_background("exit_interaction"),
    })


def journey_transform(hits: DataFrame, rules: DataFrame,
                      chunk_seconds: int = sessions.DEFAULT_CHUNK_SECONDS, by_day: bool = False) -> DataFrame:
    """Journey rows of raw hits: real and virtual views, ``next_view_page``, flags, each
    distinct row once. Columns: the hit columns, ``is_virtual``, ``next_view_page``, flags.
    ``by_day`` puts the rows of a day together, for tables that are stored by day."""
    rows = virtual.with_virtual_views(hits, rules)
    exits = sessions.view_exits(rows, SESSION, VIEW, JOURNEY_ORDER, "page_type", chunk_seconds=chunk_seconds,
                                by_chunk=True, apart=DAY if by_day else None).drop("last_page")
    chunked = sessions.chunked(rows, JOURNEY_ORDER[0], chunk_seconds)
    keys = [SESSION, VIEW, sessions.CHUNK]
    # Either way leaves rows clustered by columns of the rows that are made distinct, so that step
    # needs no further shuffle.
    joined = (sessions.spread_in_ranges(chunked, exits, keys, "next_view_page", DAY) if by_day
              else chunked.join(exits, keys, "left")).distinct()
    return add_flags(joined.select(*rows.columns, "next_view_page"))


def journey_views(journey_rows: DataFrame) -> DataFrame:
    """One row per journey view: session, view, first and last hit time, hits, page of the
    last row (``last_page``), ``next_view_page``, virtual flag and back/background exits."""
    last_key = F.struct(*[F.col(c) for c in JOURNEY_ORDER])
    return journey_rows.groupBy(SESSION, VIEW).agg(
        F.min("user_id").alias("user_id"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("hits"),
        F.max_by("page_type", last_key).alias("last_page"),
        F.max_by("next_view_page", last_key).alias("next_view_page"),
        F.max("is_virtual").alias("is_virtual"),
        F.max("is_back").alias("back_exit"),
        F.max("is_background").alias("background_exit"),
        F.min("datepartition").alias("first_day"),
    )


def page_groups(mapping: DataFrame) -> DataFrame:
    """``_page, page_group``: one group for each page type of a hand-kept mapping, whose spelling may
    differ in case and outer spaces; the first group where it names several."""
    return (mapping.where(F.col("page_group").isNotNull())
            .groupBy(page_name("page_type").alias("_page")).agg(F.min("page_group").alias("page_group")))


def page_name(column: str) -> Column:
    """A page type as ``page_groups`` spells it."""
    return F.lower(F.trim(F.col(column)))


def with_page_group(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add the ``page_group`` of each row's page type, NULL where the mapping has none."""
    return rows.join(page_groups(mapping), page_name("page_type") == F.col("_page"), "left").select(*rows.columns, "page_group")


COUNTS = ("views", "virtual_views", "hits", "back_exits", "background_exits")


def view_level(journey_rows: DataFrame) -> DataFrame:
    """The second journey table: one row per session, view and ``is_virtual``, with the page and next
    page of its last row, first and last time, counts, and the first and last day that it has rows on.
    A virtual view counts in ``virtual_views`` only."""
    last_key = F.struct(*[F.col(c) for c in JOURNEY_ORDER])
    real = lambda n: F.when(F.col("is_virtual"), F.lit(0)).otherwise(n).cast("long")
    found = journey_rows.groupBy(SESSION, VIEW, "is_virtual").agg(
        F.max_by("page_type", last_key).alias("page_type"), F.max_by("next_view_page", last_key).alias("next_view_page"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
        F.countDistinct("hit_id").alias("hits"), F.count_if("is_back").alias("back_exits"),
        F.count_if("is_background").alias("background_exits"),
        F.min("datepartition").alias("first_day"), F.max("datepartition").alias("last_day"))
    counts = {"views": F.lit(1), **{c: F.col(c) for c in COUNTS[2:]}}
    return found.withColumns({"virtual_views": F.col("is_virtual").cast("long"), **{c: real(n) for c, n in counts.items()}})


def session_level(views: DataFrame) -> DataFrame:
    """The third journey table: one row per session, with the counts of its views summed."""
    return views.groupBy(SESSION).agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), *(F.sum(c).alias(c) for c in COUNTS),
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
