"""Periods in which a group's figure leaves its usual range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Expressions that number the periods one by one and turn a number back into a date.
PERIODS = {
    "day": ("unix_date({date})", "date_from_unix_date({number})"),
    "week": ("floor((unix_date({date}) + 3) / 7)", "date_from_unix_date(int({number} * 7 - 3))"),
    "month": ("year({date}) * 12 + month({date}) - 1", "make_date(int({number} div 12), int({number} % 12) + 1, 1)"),
}
#: Deviations below this are rounding, not spread.
NO_SPREAD = 1e-9


def moving_deviations(
    df: DataFrame,
    value: Column,
    date_column: str,
    group_by: Sequence[str],
    period: str = "day",
    lookback: int = 1,
    trend: int = 7,
    logs: bool = False,
    differences: bool = True,
    fall: float = 3.0,
    rise: float = 3.0,
) -> DataFrame:
    """Periods whose figure lies far from the mean of the ``trend`` before it.

    ``value`` is aggregated by group and day, week (from Monday) or month.
    Every group gets every period from the table's first to its last, with 0
    where it has no rows.  What is judged is the figure itself, or with
    ``differences`` its change since ``lookback`` periods earlier; ``logs``
    takes the logarithm first, a figure of 0 or less counting as 0 there.

    A period is reported when it lies more than ``fall`` standard deviations
    below or ``rise`` above the mean.  Periods with a shorter history than the
    trend needs, or without any spread in it, aren't judged.

    Columns: the group, ``period`` (its first day), ``total``, ``judged`` and
    ``sigma``.  Only the aggregated rows are windowed.
    """
    numbered, dated = PERIODS[period]
    number = F.expr(numbered.format(date=f"`{date_column}`")).cast("long")
    totals = df.where(F.col(date_column).isNotNull()).groupBy(*group_by, number.alias("number")).agg(value.alias("total"))
    span = totals.agg(F.min("number").alias("first"), F.max("number").alias("last"))
    groups = totals.select(*group_by).distinct()
    # The span is one row.
    grid = groups.crossJoin(F.broadcast(span)).select(*group_by, F.explode(F.sequence("first", "last")).alias("number"))
    zero = totals.select(*group_by, "number", "total").unionByName(grid.withColumn("total", F.lit(None)))
    filled = zero.groupBy(*group_by, "number").agg(F.coalesce(F.max("total"), F.lit(0)).alias("total"))

    order = Window.partitionBy(*group_by).orderBy("number")
    before = order.rowsBetween(-trend, -1)
    level = F.when(F.col("total") > 0, F.ln("total")).otherwise(0.0) if logs else F.col("total")
    levels = filled.withColumn("level", level)
    judged = levels.withColumn("judged", F.col("level") - F.lag("level", lookback).over(order) if differences else F.col("level"))
    usual = judged.withColumns(
        {"known": F.count("judged").over(before), "mean": F.avg("judged").over(before), "spread": F.stddev_samp("judged").over(before)}
    )
    sigma = F.when((F.col("known") == trend) & (F.col("spread") >= NO_SPREAD), (F.col("judged") - F.col("mean")) / F.col("spread"))
    scored = usual.withColumn("sigma", sigma).where((F.col("sigma") < -fall) | (F.col("sigma") > rise))
    return scored.select(*group_by, F.expr(dated.format(number="number")).alias("period"), "total", "judged", "sigma")
