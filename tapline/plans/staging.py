"""Staging: one current version per transaction, renamed and typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tapline.operators.dedupe import latest_versions

# Column order of the staged taps table.
CLEAN_COLUMNS = [
    "transaction_id", "card_id", "card_bank", "card_sex", "birth_year", "age_years",
    "corridor_id", "corridor_name", "direction", "tap_in_stop_id", "tap_in_stop_name",
    "tap_in_lat", "tap_in_lon", "tap_in_seq", "tap_in_time", "tap_out_stop_id",
    "tap_out_stop_name", "tap_out_lat", "tap_out_lon", "tap_out_seq", "tap_out_time",
    "pay_amount", "has_tap_out",
]


def dedupe_taps(taps: DataFrame) -> DataFrame:
    """Latest delivered version of every transaction, raw columns unchanged.

    The feed re-sends a transaction once it is complete; the version with the
    latest ``loadedAt`` is the truth.  Exact copies collapse to one row.
    """
    return latest_versions(taps, "transID", "loadedAt")


def _to_int(c: str):
    # Doubles rounded half away from zero, then narrowed to int.
    return F.round(F.col(c)).try_cast("int")


def stage_columns(latest: DataFrame, age_year: int = 2023, extra=()) -> DataFrame:
    """Rename, type and derive the staged columns from raw rows.

    ``card_bank`` is lower-cased but not trimmed; ``age_years`` is
    ``age_year - birth_year``; ``has_tap_out`` means a tap-out stop id exists.
    ``extra`` columns are appended after the staged ones.
    """
    return latest.select(
        F.col("transID").alias("transaction_id"),
        F.col("payCardID").alias("card_id"),
        F.lower("payCardBank").alias("card_bank"),
        F.col("payCardSex").alias("card_sex"),
        F.col("payCardBirthDate").cast("int").alias("birth_year"),
        (F.lit(age_year) - F.col("payCardBirthDate")).cast("int").alias("age_years"),
        F.col("corridorID").alias("corridor_id"),
        F.col("corridorName").alias("corridor_name"),
        _to_int("direction").alias("direction"),
        F.col("tapInStops").alias("tap_in_stop_id"),
        F.col("tapInStopsName").alias("tap_in_stop_name"),
        F.col("tapInStopsLat").alias("tap_in_lat"),
        F.col("tapInStopsLon").alias("tap_in_lon"),
        _to_int("stopStartSeq").alias("tap_in_seq"),
        F.col("tapInTime").alias("tap_in_time"),
        F.col("tapOutStops").alias("tap_out_stop_id"),
        F.col("tapOutStopsName").alias("tap_out_stop_name"),
        F.col("tapOutStopsLat").alias("tap_out_lat"),
        F.col("tapOutStopsLon").alias("tap_out_lon"),
        _to_int("stopEndSeq").alias("tap_out_seq"),
        F.col("tapOutTime").alias("tap_out_time"),
        F.col("payAmount").alias("pay_amount"),
        F.col("tapOutStops").isNotNull().alias("has_tap_out"),
        *extra,
    )


def clean_taps(taps: DataFrame, age_year: int = 2023) -> DataFrame:
    """Stage the raw feed.

    Keeps the latest version of each transaction first and only then drops
    rows without a corridor id, so a re-sent version lacking the corridor
    removes the transaction.  Nothing else is dropped.
    """
    latest = dedupe_taps(taps)
    return stage_columns(latest.where(F.col("corridorID").isNotNull()), age_year)


def clean_stops(stops: DataFrame) -> DataFrame:
    """Stop dimension rows with an id."""
    return stops.where(F.col("stop_id").isNotNull()).select("stop_id", "stop_name", "lat", "lon")


def clean_corridors(corridors: DataFrame) -> DataFrame:
    """Corridor dimension rows with an id."""
    return corridors.where(F.col("corridor_id").isNotNull()).select("corridor_id", "corridor_name")
