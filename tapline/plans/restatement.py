"""Changes of published daily figures after their closing time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from tapline.functions import ntz_literal, round_half_away
from tapline.plans.marts import daily_ridership
from tapline.plans.staging import clean_taps
from tapline.plans.trips import enrich_trips

KEYS = ["trip_date", "corridor_id"]
FIGURES = ["trips", "complete_trips", "riders", "revenue"]


def _figures(taps: DataFrame, version: str) -> DataFrame:
    daily = daily_ridership(enrich_trips(clean_taps(taps)))
    return daily.select(
        *[F.col(k).alias(f"{version}_{k}") for k in KEYS],
        F.col("total_trips").alias(f"{version}_trips"),
        F.col("complete_trips").alias(f"{version}_complete_trips"),
        F.col("unique_riders").alias(f"{version}_riders"),
        round_half_away("total_revenue", 2).alias(f"{version}_revenue"),
    )


def month_end_restatement(taps: DataFrame, closing: _dt.datetime) -> DataFrame:
    """Daily figures that late and re-sent taps changed after ``closing``.

    Compares the daily ridership of the taps loaded before ``closing`` with
    that of all taps.  Each side keeps the latest version of a transaction
    among its own rows.  One row per day and corridor that differs, with the
    figures of both sides and ``status``: added, removed or changed.
    """
    first = _figures(taps.where(F.col("loadedAt") < ntz_literal(closing)), "first")
    final = _figures(taps, "final")
    matched = F.lit(True)
    for k in KEYS:
        matched = matched & (F.col(f"first_{k}") == F.col(f"final_{k}"))
    same = F.lit(True)
    for n in FIGURES:
        same = same & F.col(f"first_{n}").eqNullSafe(F.col(f"final_{n}"))
    status = (
        F.when(F.col("first_trips").isNull(), "added").when(F.col("final_trips").isNull(), "removed").otherwise("changed")
    )
    return first.join(final, matched, "full").where(~same).select(
        *[F.coalesce(f"first_{k}", f"final_{k}").alias(k) for k in KEYS],
        status.alias("status"),
        *[f"{version}_{n}" for n in FIGURES for version in ("first", "final")],
    )
