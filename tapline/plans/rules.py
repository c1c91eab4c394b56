"""The pipeline's data rules: 62 rules over staging, dimensions, trips and marts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tapline.quality.rules import WARN, Rule, accepted_values, custom, expression, in_range, not_null, unique

# Accepted card issuers (lower-case after staging), sexes and directions.
ACCEPTED_BANKS = ["dki", "emoney", "brizzi", "bni", "online", "flazz"]
ACCEPTED_SEXES = ["F", "M"]
ACCEPTED_DIRECTIONS = [0, 1]


def clean_taps_rules(table: str = "clean_taps") -> list[Rule]:
    """The seventeen rules of the staged taps."""
    rules = [
        not_null(table, c)
        for c in ["transaction_id", "card_bank", "card_sex", "birth_year", "age_years", "corridor_id", "direction"]
    ]
    rules.append(not_null(table, "tap_in_stop_id", severity=WARN))
    rules += [not_null(table, c) for c in ["tap_in_time", "has_tap_out"]]
    rules.append(unique(table, "transaction_id"))
    rules += [
        accepted_values(table, "card_bank", ACCEPTED_BANKS),
        accepted_values(table, "card_sex", ACCEPTED_SEXES),
        accepted_values(table, "direction", ACCEPTED_DIRECTIONS),
        in_range(table, "birth_year", 1920, 2020),
        in_range(table, "age_years", 3, 103),
        in_range(table, "pay_amount", 0, 20000),
    ]
    return rules


def dimension_rules() -> list[Rule]:
    """Seven stop rules and three corridor rules."""
    rules = [not_null("stops", c) for c in ["stop_id", "stop_name", "lat", "lon"]]
    rules += [unique("stops", "stop_id"), in_range("stops", "lat", -8, -5), in_range("stops", "lon", 106, 107.5)]
    rules += [not_null("corridors", c) for c in ["corridor_id", "corridor_name"]]
    rules.append(unique("corridors", "corridor_id"))
    return rules


def trips_rules() -> list[Rule]:
    """Ten rules of the trips table."""
    rules = [not_null("trips", c) for c in ["transaction_id", "hour_of_day", "day_of_week", "trip_date", "is_complete_trip"]]
    rules += [
        unique("trips", "transaction_id"),
        in_range("trips", "hour_of_day", 0, 23),
        in_range("trips", "day_of_week", 1, 7),
        in_range("trips", "duration_min", 0, 300),
        in_range("trips", "distance_km", 0, 100),
    ]
    return rules


def mart_rules() -> list[Rule]:
    """Twenty-five rules of the four marts, including the two custom assertions."""
    d, c, s, g = "daily_ridership", "corridor_stats", "stop_performance", "surge_analysis"
    rules = [not_null(d, x) for x in ["trip_date", "corridor_id", "total_trips"]]
    rules += [in_range(d, "total_trips", 1, 10000), in_range(d, "total_revenue", 0, 50_000_000)]
    rules += [not_null(c, x) for x in ["corridor_id", "total_trips"]]
    rules += [
        unique(c, "corridor_id"),
        in_range(c, "total_trips", 1, 50000),
        in_range(c, "completion_rate_pct", 0, 100),
        custom(c, "assert_positive_revenue", lambda df: df.where(F.col("total_revenue") < 0)),
    ]
    rules += [not_null(s, x) for x in ["stop_id", "total_boardings", "performance_score"]]
    rules += [
        unique(s, "stop_id"),
        in_range(s, "total_boardings", 1, 100000),
        in_range(s, "performance_score", 0, 100),
        custom(
            s,
            "assert_stop_score_range",
            lambda df: df.where((F.col("performance_score") < 0) | (F.col("performance_score") > 100)),
        ),
    ]
    rules += [not_null(g, x) for x in ["corridor_id", "hour_of_day", "day_of_week", "demand_index"]]
    rules += [in_range(g, "hour_of_day", 0, 23), in_range(g, "day_of_week", 1, 7), in_range(g, "demand_index", 0, 20)]
    return rules


def pipeline_rules() -> list[Rule]:
    """All 62 rules of the build."""
    return clean_taps_rules() + dimension_rules() + trips_rules() + mart_rules()


__all__ = ["clean_taps_rules", "dimension_rules", "expression", "mart_rules", "pipeline_rules", "trips_rules"]
