"""Reports that judge whole tables by a few figures, one row per rule."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, functions as F

from tapline.functions.numeric import parse_number
from tapline.plans.rules import ACCEPTED_BANKS, ACCEPTED_SEXES


def _rows(figures: DataFrame, rules: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """One row per rule from a single row of figures."""
    structs = [F.struct(F.lit(rule).alias("rule"), *[c.alias(n) for n, c in cols.items()]) for rule, cols in rules.items()]
    return figures.select(F.inline(F.array(*structs)))


# Inclusive limits of each figure of the trips.
TRIP_LIMITS = {
    "unnamed_corridors": (0, 0),
    "tap_out_leftovers": (0, 0),
    "zero_distance": (0, 0),
    "missing_banks": (0, 0),
    "sex_set": (0, 0),
    "covered_days": (30, 30),
    "median_fare": (0, 20_000),
    "duration_p95": (0, 300),
    "max_daily_revenue": (0, 50_000_000),
}


def trip_expectations(trips: DataFrame, limits: Mapping[str, tuple[float, float]] = TRIP_LIMITS) -> DataFrame:
    """Judge the trips by figures of whole columns; a missing figure passes.

    ``unnamed_corridors``: corridors without any name; ``tap_out_leftovers``:
    tap-out times without a tap-out stop; ``zero_distance``: complete trips of
    no length; ``missing_banks``: accepted issuers that no card has;
    ``sex_set``: values found only in the data or only in the accepted set;
    ``covered_days``; ``median_fare``; ``duration_p95``; ``max_daily_revenue``
    of a corridor.

    All but the quantiles come from one row per day, corridor and sex.  The
    exact quantiles keep a count per distinct fare and minute.
    """
    groups = trips.groupBy("trip_date", "corridor_id", "card_sex").agg(
        F.count("corridor_name").alias("named"),
        F.count_if(~F.col("has_tap_out") & F.col("tap_out_time").isNotNull()).alias("leftovers"),
        F.count_if(F.col("is_complete_trip") & (F.col("distance_km") == 0)).alias("unmoved"),
        F.sum("pay_amount").alias("revenue"),
        *[F.count_if(F.col("card_bank") == b).alias(f"bank_{b}") for b in ACCEPTED_BANKS],
    )
    day = Window.partitionBy("trip_date", "corridor_id")
    sex = F.col("card_sex")

    def absent(found: Column) -> Column:
        return F.when(F.coalesce(F.max(found), F.lit(False)), 0).otherwise(1)

    unexpected = F.count_distinct(F.when(~sex.isin(ACCEPTED_SEXES), sex)) + 1 - absent(sex.isNull())
    totals = groups.withColumn("day_revenue", F.sum("revenue").over(day)).agg(
        (F.count_distinct("corridor_id") - F.count_distinct(F.when(F.col("named") > 0, F.col("corridor_id")))).alias(
            "unnamed_corridors"
        ),
        F.coalesce(F.sum("leftovers"), F.lit(0)).alias("tap_out_leftovers"),
        F.coalesce(F.sum("unmoved"), F.lit(0)).alias("zero_distance"),
        sum((absent(F.col(f"bank_{b}") > 0) for b in ACCEPTED_BANKS), F.lit(0)).alias("missing_banks"),
        sum((absent(sex == s) for s in ACCEPTED_SEXES), unexpected).alias("sex_set"),
        F.count_distinct("trip_date").alias("covered_days"),
        F.max("day_revenue").alias("max_daily_revenue"),
    )
    quantiles = trips.agg(
        F.median("pay_amount").alias("median_fare"), F.percentile("duration_min", F.lit(0.95)).alias("duration_p95")
    )
    rules = {
        rule: {
            "observed": F.col(rule).cast("double"),
            "passed": F.coalesce(F.col(rule).between(lo, hi), F.lit(True)),
        }
        for rule, (lo, hi) in limits.items()
    }
    return _rows(totals.crossJoin(quantiles), rules)


def _column_figures(df: DataFrame, side: str) -> DataFrame:
    """One row with the row count, mean fare and shares of missing data."""
    return df.agg(
        F.count(F.lit(1)).alias(f"{side}_transactions"),
        F.avg("fare").alias(f"{side}_mean_fare"),
        F.avg(F.col("fare").isNull().cast("int")).alias(f"{side}_missing_fares"),
        F.avg(F.col("tapOutStops").isNull().cast("int")).alias(f"{side}_missing_tap_outs"),
    )


def _values(df: DataFrame, side: str) -> DataFrame:
    """Distinct corridors, stops and card issuers of one export."""
    found = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), value.alias("value"))
            for kind, value in [
                ("corridors", F.col("corridorID")), ("stops", F.col("tapInStops")),
                ("stops", F.col("tapOutStops")), ("banks", F.lower("payCardBank")),
            ]
        ]
    )
    return df.select(F.inline(found)).where("value IS NOT NULL").distinct().withColumn("side", F.lit(side))


def export_comparison(taps: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare an older export with the current feed before they are stacked.

    Both hold one row per transaction; the archive's fares are text.
    ``corridors``, ``stops`` and ``banks`` count the values that only one
    export has; ``shared_transactions`` the ids in both.  Means may differ by a
    tenth of the feed's, shares of missing data by 0.05, and the archive must
    have fewer rows.  A mean or share over no rows is NULL and passes.
    """
    sides = {"taps": taps.withColumn("fare", F.col("payAmount")), "archive": archive.withColumn("fare", parse_number("payAmount"))}
    owners = (
        _values(sides["taps"], "taps").unionByName(_values(sides["archive"], "archive"))
        .groupBy("kind", "value").agg(F.min("side").alias("first"), F.max("side").alias("last"))
    )
    only = owners.where(F.col("first") == F.col("last")).agg(
        *[
            F.count_if((F.col("kind") == kind) & (F.col("first") == side)).alias(f"{side}_{kind}")
            for kind in ("corridors", "stops", "banks") for side in sides
        ]
    )
    shared = taps.select("transID").join(archive.select("transID"), "transID", "left_semi").agg(
        F.count(F.lit(1)).alias("taps_shared_transactions")
    ).withColumn("archive_shared_transactions", F.col("taps_shared_transactions"))
    figures = only.crossJoin(shared)
    for side, df in sides.items():
        figures = figures.crossJoin(_column_figures(df, side))

    def none(new: Column, old: Column) -> Column:
        return (new == 0) & (old == 0)

    def near(new: Column, old: Column) -> Column:
        return F.abs(new - old) <= 0.05

    tests = {
        "corridors": none,
        "stops": none,
        "banks": none,
        "shared_transactions": none,
        "transactions": lambda new, old: old < new,
        "mean_fare": lambda new, old: F.abs(new - old) <= 0.1 * new,
        "missing_fares": near,
        "missing_tap_outs": near,
    }
    rules = {}
    for rule, test in tests.items():
        new, old = F.col(f"taps_{rule}").cast("double"), F.col(f"archive_{rule}").cast("double")
        rules[rule] = {"taps_value": new, "archive_value": old, "passed": F.coalesce(test(new, old), F.lit(True))}
    return _rows(figures, rules)


# What a corridor id may look like: 1, 6A, F11, F11B, M.001 or R1A.
CORRIDOR_ID = r"[0-9]+[A-Z]?|F[0-9]{2}[A-Z]?|M\.[0-9]{3}|R[0-9][A-Z]"


def _whole(column: str, pattern: str) -> tuple[str, Column]:
    return column, F.col(column).rlike(rf"\A(?:{pattern})\z")


def _text_report(df: DataFrame, rules: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """Values checked and failing per rule (a column and what must hold), in one pass."""
    counts = df.agg(
        *[F.count(column).alias(f"{rule}_checked") for rule, (column, _) in rules.items()],
        *[F.count_if(~holds).alias(f"{rule}_failures") for rule, (_, holds) in rules.items()],
    )
    return _rows(
        counts,
        {
            rule: {
                "checked": F.col(f"{rule}_checked"),
                "failures": F.col(f"{rule}_failures"),
                "passed": F.col(f"{rule}_failures") == 0,
            }
            for rule in rules
        },
    )


def text_expectations(taps: DataFrame, archive: DataFrame) -> DataFrame:
    """Check text columns of both exports against their formats.

    Finds values that would fail to convert or to match once the exports are
    stacked.  NULL is not checked; the whole value must fit, line breaks
    included.
    """
    bank = F.col("payCardBank")
    feed = {
        "corridor_id": _whole("corridorID", CORRIDOR_ID),
        "corridor_name": ("corridorName", F.col("corridorName").contains(" - ")),
        "card_name_filled": ("payCardName", F.trim("payCardName") != ""),
        "card_name_length": ("payCardName", F.length("payCardName") <= 255),
        "bank_blanks": ("payCardBank", ~(bank.startswith(" ") | bank.endswith(" "))),
    }
    older = {
        "gate_id": _whole("gateId", "G-[0-9]{4}"),
        "direction": _whole("direction", "[01]"),
        "birth_year": _whole("payCardBirthDate", "[0-9]{4}"),
        "fare": _whole("payAmount", r"[0-9]+(\.0)?"),
    }
    return _text_report(taps, feed).unionByName(_text_report(archive, older))
