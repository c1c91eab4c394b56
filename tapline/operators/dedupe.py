"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, functions as F


def file_position(df: DataFrame) -> tuple[Column, Column] | None:
    """Source file and row position of each row, when the rows come straight
    from Parquet files (Spark's hidden ``_metadata`` columns); else None."""
    try:
        df.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return None
    return F.col("_metadata.file_path"), F.col("_metadata.row_index")


def latest_versions(
    df: DataFrame, key: str | Sequence[str], version_col: str, position: tuple[Column, Column] | None = None
) -> DataFrame:
    """Keep exactly one row per key: the one with the greatest ``version_col``.

    One scan and one shuffle of the columns used downstream; each task keeps
    only its best row of a key before the shuffle, so groups of copies and hot
    keys shrink there.  Rows of equal version are told apart by their file and
    row (given, or read from Parquet metadata) where there is one, so that
    repeated runs keep the same row; otherwise any of them stays.
    """
    keys = [key] if isinstance(key, str) else list(key)
    position = position if position is not None else file_position(df)
    order = [F.col(f"`{version_col}`").desc_nulls_last()]
    if position is not None:
        # The file's name isn't shuffled, only its hash.
        df = df.withColumns({"__file": F.xxhash64(position[0]), "__row": position[1]})
        order += [F.col("__file").desc(), F.col("__row").desc()]
    latest = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return df.withColumn("__place", F.row_number().over(latest)).where("__place = 1").drop("__place", "__file", "__row")


def deduplicate(
    df: DataFrame, partition_by: str | Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """First row per partition key under an explicit order.

    Ascending order puts NULLs last (as most SQL engines do); rows holding
    NULLs are kept.  Ties beyond ``order_by`` are broken arbitrarily, so pass
    a unique tie-breaker for repeatable output.
    """
    keys = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    order = [F.col(o).asc_nulls_last() if isinstance(o, str) else o for o in order_by]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
