"""Joins with tables whose size is known only once they are computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows up to which a table of short rows is sent to every executor.
SMALL = 50_000


def sized(short_rows: DataFrame, most: int = SMALL) -> DataFrame:
    """The table, computed once and marked for a broadcast if it has at most
    ``most`` rows; a larger one is joined by a shuffle."""
    kept = short_rows.checkpoint()
    return F.broadcast(kept) if kept.limit(most + 1).count() <= most else kept
