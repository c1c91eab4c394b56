"""Statistics over whole tables: global aggregates attached to rows,
equal-width histograms, top-n with ranks, global ranks and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tapline.storage import checkpoint_root


def with_global_aggregates(df: DataFrame, **aggs: Column) -> DataFrame:
    """Attach one-row aggregates of ``df`` to every row of ``df``.

    ``df`` is computed once and kept in the cluster's checkpoint folder, from
    where both its rows and their aggregate are read; it is meant for rows
    that are small beside what they were made from.  The aggregate is a
    single row, so broadcasting it is always safe.
    """
    checkpoint_root(df.sparkSession)
    rows = df.checkpoint()
    return rows.crossJoin(F.broadcast(rows.agg(*[c.alias(n) for n, c in aggs.items()])))


def equal_width_histogram(df: DataFrame, value: str, bins: int, count_name: str = "n") -> DataFrame:
    """Counts of non-NULL ``value`` in ``bins`` equal-width bins from min to max.

    ``bin = floor((x - lo) / w) + 1`` capped at ``bins`` so the maximum lands
    in the last bin; with ``lo == hi`` everything is in bin 1 and ``w = 0``.
    One row per non-empty bin: ``bin``, ``bin_start``, ``bin_end`` and the
    count.  No rows when there are no values.
    """
    vals = df.select(F.col(value).cast("double").alias("__x")).where(F.col("__x").isNotNull())
    vals = with_global_aggregates(vals, __lo=F.min("__x"), __hi=F.max("__x"))
    w = (F.col("__hi") - F.col("__lo")) / F.lit(float(bins))
    raw_bin = F.floor((F.col("__x") - F.col("__lo")) / w) + 1
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins))).cast("int")
    binned = vals.select(b.alias("bin"), "__lo", w.alias("__w"))
    return binned.groupBy("bin").agg(
        (F.first("__lo") + (F.col("bin") - 1) * F.first("__w")).alias("bin_start"),
        (F.first("__lo") + F.col("bin") * F.first("__w")).alias("bin_end"),
        F.count(F.lit(1)).alias(count_name),
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows under ``order``, with their position 1..n.

    Runs as a distributed top-k (``TakeOrderedAndProject``); the rank is
    numbered over the at most ``n`` surviving rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def count_greater(df: DataFrame, value: str, out: str, smaller: bool = False) -> DataFrame:
    """For every row, how many rows of ``df`` have a larger (or smaller) ``value``.

    Computed on the distinct values only: rows are counted per value, a
    running sum over the (far fewer) distinct values gives the count beyond
    each value, and the result joins back on the value.  NULL values get NULL.
    """
    per_value = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__k"))
    order = F.col(value).asc() if smaller else F.col(value).desc()
    running = F.sum("__k").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    beyond = per_value.select(F.col(value).alias("__v"), F.coalesce(running, F.lit(0)).cast("long").alias(out))
    return df.join(beyond, df[value].eqNullSafe(beyond["__v"]), "left").drop("__v")


def exact_quantiles(df: DataFrame, group_by: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    Uses Spark's ``percentile`` aggregate (position ``q * (n - 1)``,
    interpolated), which keeps the group's distinct values with their counts.
    """
    aggs = [F.count(value).alias("n_values")]
    for name, q in quantiles.items():
        aggs.append(F.percentile(F.col(value).cast("double"), F.lit(q)).alias(name))
    return df.groupBy(*group_by).agg(*aggs)


def approx_quantiles(
    df: DataFrame, group_by: Sequence[str], value: str, quantiles: dict[str, float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles per group with bounded rank error.

    ``percentile_approx`` keeps a fixed-size summary per group (relative rank
    error about ``1 / accuracy``), so memory does not grow with the group and
    the summaries merge map-side.  Each result is one of the group's values.
    """
    aggs = [F.count(value).alias("n_values")]
    for name, q in quantiles.items():
        aggs.append(F.percentile_approx(F.col(value).cast("double"), q, accuracy).alias(name))
    return df.groupBy(*group_by).agg(*aggs)


def column_values(
    df: DataFrame | None,
    column: str,
    order_by: str = "count desc",
    max_records: int | None = None,
    where=None,
    default: Sequence | None = None,
) -> DataFrame | list:
    """Distinct values of a column, most frequent first by default.

    ``order_by`` is ``count desc``, ``count asc``, ``value asc`` or ``value
    desc`` (ties by value); ``where`` filters rows first.  Returns a
    DataFrame of ``value`` and ``n``; when the table is missing (None) the
    ``default`` list is returned instead.  Use it to feed a pivot's value list:
    the values are collected only by the caller, and ``max_records`` bounds
    them.
    """
    if df is None:
        return list(default or [])
    rows = df if where is None else df.where(F.expr(where) if isinstance(where, str) else where)
    counts = rows.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    orders = {
        "count desc": [F.col("n").desc(), F.col("value").asc_nulls_first()],
        "count asc": [F.col("n").asc(), F.col("value").asc_nulls_first()],
        "value asc": [F.col("value").asc_nulls_first()],
        "value desc": [F.col("value").desc_nulls_last()],
    }
    out = counts.orderBy(*orders[order_by])
    return out.limit(max_records) if max_records is not None else out
