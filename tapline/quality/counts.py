"""Comparing two tables by how many rows they have per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def count_differences(one: DataFrame, other: DataFrame, by: Sequence[str], factor: float = 1.0) -> DataFrame:
    """Groups in which ``one`` doesn't have ``factor`` times the rows of ``other``.

    Both tables go through one aggregation as counts with opposite signs, so
    each group meets once and one shuffle of small sums suffices.  A group that
    only one side has is compared with 0 rows; a NULL key is a group.  With all
    columns as ``by``, the result is the rows that the tables don't share.

    Columns: the keys, ``rows``, ``other_rows`` and ``difference``.
    """
    counted = one.select(*by, F.lit(1).alias("rows"), F.lit(0).alias("other_rows")).unionByName(
        other.select(*by, F.lit(0).alias("rows"), F.lit(1).alias("other_rows"))
    )
    sums = counted.groupBy(*by).agg(F.sum("rows").alias("rows"), F.sum("other_rows").alias("other_rows"))
    return sums.withColumn("difference", F.col("rows") - F.col("other_rows") * F.lit(factor)).where("difference != 0")
