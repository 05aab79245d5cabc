"""Ordered look-ups within clickstream sessions, built to survive skewed sessions.

A plain ``lead(...).over(Window.partitionBy(session))`` sends a whole session to one task, so a
crawler session holding a large share of all hits becomes one giant, spilling task. Here a
session is cut into time chunks (``chunk_seconds`` of the session-order timestamp): the window
runs per (session, chunk), and only the first row of each chunk moves to a small stitch table
that tells the last row of a chunk what comes next. The stitch table has one row per chunk, so
even the hottest session contributes at most ``span / chunk_seconds`` rows to it.

A view's last value is found per (view, chunk) first and then over the view's chunks, and rows
meet it again by view and chunk, so a view that holds most rows is never one task's work either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
SESSION_END = "0"
DEFAULT_CHUNK_SECONDS = 600


def _chunk_of(ts: str, chunk_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(float(chunk_seconds) * 1_000_000.0)).cast("long")


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def next_in_session(df: DataFrame, session: str, order: Sequence[str], value: str, out: str,
                    end_value: str | None = SESSION_END,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                    with_tie_flag: str | None = None) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same session in ``order`` (ascending, NULLs
    first), or ``end_value`` after the session's last row. A NULL next value stays NULL.

    ``order[0]`` must be a timestamp; it defines the chunks. Rows equal in every order key are
    adjacent in some order, so a row's exact copy may be its next row. With ``with_tie_flag``
    a boolean column of that name marks the last row of each run of equal order keys, i.e. the
    copy whose next row really is a different one.
    """
    ts = order[0]
    w = Window.partitionBy(session, CHUNK).orderBy(*_order_cols(order))
    key = F.struct(*[F.col(c) for c in order])
    window_cols = [F.lead(F.col(value)).over(w).alias("_next_local"),
                   F.lead(F.lit(True), 1, False).over(w).alias("_has_next"),
                   (F.row_number().over(w) == 1).alias("_is_first")]
    if with_tie_flag:
        window_cols.append(F.coalesce(F.lead(key).over(w) != key, F.lit(True)).alias(with_tie_flag))
    rows = chunked(df, ts, chunk_seconds).select("*", *window_cols)
    # Stitch table: first value of each chunk, and for each chunk the next chunk's first value.
    firsts = rows.where(F.col("_is_first")).select(session, CHUNK, F.col(value).alias("_first"))
    following = Window.partitionBy(session).orderBy(CHUNK)
    chunk_next = (F.lead(F.col("_first"), 1, end_value) if end_value is not None
                  else F.lead(F.col("_first"))).over(following)
    stitch = firsts.select(session, CHUNK, chunk_next.alias("_chunk_next"))
    joined = rows.join(stitch, [session, CHUNK], "left")
    keep = [c for c in df.columns] + ([with_tie_flag] if with_tie_flag else [])
    nxt = F.when(F.col("_has_next"), F.col("_next_local")).otherwise(F.col("_chunk_next"))
    return joined.select(*keep, nxt.alias(out))


def last_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  out: str) -> DataFrame:
    """Per group of ``keys``: ``value`` of the group's last row in ``order``, NULL included, as
    a table with one row per group."""
    return df.groupBy(*keys).agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias(out))


def last_by_chunk(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: dict[str, str],
                  tie: Sequence[str] = (), chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                  apart: str | None = None) -> DataFrame:
    """Per group and time chunk: the values, given as ``{output: column}``, of the group's last
    row in ``order`` (then ``tie``), NULL included. ``order[0]`` must be a timestamp. With ``apart``
    there is a row for each value that this column has in the chunk."""
    key = F.struct(*[F.col(c) for c in (*order, *tie)])
    per_chunk = chunked(df, order[0], chunk_seconds).groupBy(*keys, CHUNK).agg(
        *(F.max_by(F.col(c), key).alias(out) for out, c in values.items()),
        *([F.collect_set(F.struct(apart)).alias("_apart")] if apart else []))
    whole = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = per_chunk.withColumns({out: F.last(out).over(whole) for out in values})
    return found.select(*keys, CHUNK, *values, *([F.inline("_apart")] if apart else []))


def spread_last_in_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                         out: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Give every row of a group the group's last ``value`` in ``order``, NULL included. The
    group rows need not be adjacent; ``order[0]`` must be a timestamp."""
    narrow = df.select(*dict.fromkeys([*keys, *order, value]))
    last = last_by_chunk(narrow, keys, order, {out: value}, chunk_seconds=chunk_seconds)
    return chunked(df, order[0], chunk_seconds).join(last, [*keys, CHUNK], "left").select(*df.columns, out)


def view_exits(df: DataFrame, session: str, view: str, order: Sequence[str], page: str,
               end_value: str | None = SESSION_END, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
               by_chunk: bool = False, apart: str | None = None) -> DataFrame:
    """One row per view (session, view), or with ``by_chunk`` one for each of its time chunks (and
    each value of ``apart``, one of the order columns, in the chunk):
    ``last_page``, the page of the view's last row in session order, and ``next_view_page``, the page
    of the row right after that last row in the session (``end_value`` at the session's end; NULL when
    that page is NULL).

    Interleaved views look past each other: for views A, B, A, C the first A gets C.
    """
    narrow = df.select(session, view, *[c for c in order if c not in (session, view)],
                       *([page] if page not in order else []))
    # The chunk stays a column, so the rows that the look-up of the next page has brought together
    # by session and chunk need not move again to be grouped by view and chunk.
    narrow = chunked(narrow, order[0], chunk_seconds)
    nxt = next_in_session(narrow, session, order, page, "_next_page", end_value=end_value,
                          chunk_seconds=chunk_seconds, with_tie_flag="_tie_last")
    # The view's last row is the row with the greatest order key; among exact copies of it the
    # one flagged tie-last is the copy followed by a different row.
    if by_chunk:
        return last_by_chunk(nxt, [session, view], order, {"last_page": page, "next_view_page": "_next_page"},
                             ["_tie_last"], chunk_seconds, apart)
    last_key = F.struct(*[F.col(c) for c in order], F.col("_tie_last"))
    return nxt.groupBy(session, view).agg(
        F.max_by(F.col(page), last_key).alias("last_page"),
        F.max_by(F.col("_next_page"), last_key).alias("next_view_page"))


def next_view_value(df: DataFrame, session: str, view: str, order: Sequence[str], page: str,
                    out: str = "next_view_page", end_value: str | None = SESSION_END,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Give every row the ``next_view_page`` of its view (see ``view_exits``)."""
    exits = view_exits(df, session, view, order, page, end_value, chunk_seconds, by_chunk=True)
    exits = exits.select(session, view, CHUNK, F.col("next_view_page").alias(out))
    return chunked(df, order[0], chunk_seconds).join(exits, [session, view, CHUNK], "left").select(*df.columns, out)


def spread_in_ranges(df: DataFrame, groups: DataFrame, keys: Sequence[str], value: str, apart: str) -> DataFrame:
    """Give every row the ``value`` of its group, as a left join with ``groups`` by ``keys`` does. These have
    a row for each value of ``apart`` in a group, NULL included. The rows move once, in ranges of that
    column and the keys, and lie together by it afterwards."""
    given = groups.dropna(subset=list(keys)).select(apart, *keys, value, F.lit(True).alias("_given"))
    both = df.withColumn("_given", F.lit(False)).unionByName(given, allowMissingColumns=True)
    return (both.repartitionByRange(apart, *keys).withColumn(value, F.max(value).over(Window.partitionBy(apart, *keys)))
            .where(~F.col("_given")).select(*df.columns, value))


def chunked(df: DataFrame, ts: str, chunk_seconds: int) -> DataFrame:
    """Add the time chunk of each row, unless the rows have it."""
    return df if CHUNK in df.columns else df.withColumn(CHUNK, _chunk_of(ts, chunk_seconds))


def ordinal_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str,
                     chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in ``order`` (ties in
    some order). ``order[0]`` is a timestamp; a group is cut into time chunks, numbered per
    chunk, and offset by the row counts of the group's earlier chunks (a table with one row
    per chunk), so one huge group is never numbered by a single task."""
    rows = chunked(df, order[0], chunk_seconds)
    local = rows.withColumn("_local", F.row_number().over(
        Window.partitionBy(*group, CHUNK).orderBy(*_order_cols(order))))
    earlier = Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(*group, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
               .select(*group, CHUNK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    joined = local.join(offsets, [*group, CHUNK], "inner")
    return joined.select(*df.columns, (F.col("_local") + F.col("_offset")).alias(out))


def prefix_extremes(df: DataFrame, group: Sequence[str], order: Sequence[str], x: str,
                    chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per group: ``total``, the sum of ``x``, and ``min_prefix``, the smallest running sum of
    ``x`` in ``order`` (over non-empty prefixes). Computed per time chunk and combined over
    the chunk table, so a huge group is spread over many tasks."""
    rows = chunked(df, order[0], chunk_seconds)
    running = F.sum(x).over(Window.partitionBy(*group, CHUNK).orderBy(*_order_cols(order))
                            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_chunk = (rows.withColumn("_run", running).groupBy(*group, CHUNK)
                 .agg(F.sum(x).alias("_tot"), F.min("_run").alias("_min")))
    earlier = Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    shifted = per_chunk.withColumn("_offset", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)))
    return shifted.groupBy(*group).agg(F.sum("_tot").alias("total"),
                                       F.min(F.col("_offset") + F.col("_min")).alias("min_prefix"))
