"""Column expressions shared by the jobs: rounding, safe arithmetic,
zone-free time arithmetic, great-circle distance and text helpers.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation.
"""

from tapline.functions.numeric import exact_mean_rounded, round_half_away, safe_add, safe_divide, safe_subtract
from tapline.functions.geo import haversine
from tapline.functions.time import (
    days_between,
    epoch_ntz,
    epoch_seconds,
    floor_div,
    from_epoch_seconds,
    iso_day_of_week,
    iso_week_start,
    micros_since_epoch,
    minutes_between,
    ntz_literal,
    round_to_midnight,
    week_start_sunday,
)

__all__ = [
    "days_between",
    "epoch_ntz",
    "exact_mean_rounded",
    "epoch_seconds",
    "floor_div",
    "from_epoch_seconds",
    "haversine",
    "iso_day_of_week",
    "iso_week_start",
    "micros_since_epoch",
    "minutes_between",
    "ntz_literal",
    "round_half_away",
    "round_to_midnight",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "week_start_sunday",
]
