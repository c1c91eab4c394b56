"""Neighbours in ordered sequences without funnelling a hot key into one task.

A plain ``lead`` over ``Window.partitionBy(key)`` sends every row of a key to
one task.  Here each key's sequence is cut into segments of a monotone
segment expression (for example the hour of a timestamp); the window runs per
(key, segment), and the last row of a segment takes its successor from a
small per-segment table: the first value of the key's next non-empty
segment.  The result equals the unsegmented ``lead`` / ``lag`` whenever the segment
is non-decreasing in the sort order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _neighbour(df, partition_by, order_by, value, out, segment, forward: bool) -> DataFrame:
    keys = list(partition_by)
    order = [F.col(c).asc_nulls_last() for c in order_by]
    shift = F.lead if forward else F.lag
    if segment is None:
        return df.withColumn(out, shift(value).over(Window.partitionBy(*keys).orderBy(*order)))
    seg = "__segment"
    with_seg = df.withColumn(seg, segment)
    w_inner = Window.partitionBy(*keys, seg).orderBy(*order)
    with_inner = with_seg.withColumns(
        {"__inner": shift(value).over(w_inner), "__edge_row": shift(F.lit(1)).over(w_inner).isNull()}
    )
    # The first (or last) row of each segment under the full order.
    rank_key = F.struct(*[x for c in order_by for x in (F.col(c).isNull(), F.col(c))])
    edge = F.min_by(value, rank_key) if forward else F.max_by(value, rank_key)
    edges = with_seg.groupBy(*keys, seg).agg(edge.alias("__edge"))
    seg_order = Window.partitionBy(*keys).orderBy(F.col(seg).asc_nulls_last())
    names = {c: f"__of_{c}" for c in [*keys, seg]}
    across = edges.select(*[F.col(c).alias(n) for c, n in names.items()], shift("__edge").over(seg_order).alias("__across"))
    # A NULL key is a sequence of its own.
    same = [with_inner[c].eqNullSafe(across[n]) for c, n in names.items()]
    joined = with_inner.join(across, on=same, how="left")
    # A segment's edge row has no neighbour inside the segment; it takes the
    # neighbouring segment's edge value.
    result = F.when(F.col("__edge_row"), F.col("__across")).otherwise(F.col("__inner"))
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], result.alias(out))


def next_in_sequence(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    segment: Column | None = None,
) -> DataFrame:
    """Add ``out`` = ``value`` of the next row per partition under ``order_by``.

    ``order_by`` columns sort ascending with NULLs last and should make the
    order total (add a unique tie-breaker).  ``segment`` is a column
    non-decreasing in that order; without one each partition is one window.
    """
    return _neighbour(df, partition_by, order_by, value, out, segment, forward=True)


def previous_in_sequence(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    segment: Column | None = None,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row per partition under ``order_by``."""
    return _neighbour(df, partition_by, order_by, value, out, segment, forward=False)
