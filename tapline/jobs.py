"""Runnable jobs: each takes a Spark session and the folder holding the
source tables (``taps.parquet``, ``stops.parquet`` ...) and returns the job's
result as a DataFrame.  Jobs that publish tables write them through a
:class:`~tapline.storage.Warehouse` rooted in the session's shared
checkpoint folder.

These are the functions the command line and schedulers call; the
DataFrame-to-DataFrame building blocks live in :mod:`tapline.plans`,
:mod:`tapline.operators` and :mod:`tapline.quality`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from tapline.plans import analyses as A
from tapline.plans import deliveries, expectations, forecast, months, riders, stations, usage
from tapline.plans import marts as M
from tapline.plans import reports as R
from tapline.plans.build import build, mart_row_counts, publish_mart, publish_trips
from tapline.plans.rules import ACCEPTED_BANKS, clean_taps_rules, pipeline_rules
from tapline.plans.staging import CLEAN_COLUMNS
from tapline.plans.staging import clean_taps as _clean_taps
from tapline.plans.staging import dedupe_taps as _dedupe_taps
from tapline.plans.trips import attach_stop_positions, enrich_trips as _enrich
from tapline.quality import checks as Q
from tapline.quality.deviations import moving_deviations
from tapline.quality.rules import ERROR, broken_rules, validate
from tapline.sources.tables import read_table, read_taps, table_path
from tapline.storage import Warehouse
from tapline.operators import calendar as C
from tapline.operators.keys import bucket_number, distance_miles_km, surrogate_key, url_breakdown as _url_breakdown
from tapline.operators.reshape import blank_to_null as _blank_to_null, pivot, select_except, unpivot
from tapline.plans.history import corridor_history as build_history, corridor_renames as _corridor_renames
from tapline.plans.history import empty_history, merge_snapshots
from tapline.plans.incremental import RUN_COLUMNS, TripStore, refresh, weekly_run
from tapline.plans.restatement import month_end_restatement as _restatement
from tapline.sources.dimensions import extract_corridors as _extract_corridors
from tapline.sources.dimensions import extract_stops as _extract_stops, publish_dimension_csv
from tapline.sources.gate import enforce_gate, gate_report
from tapline.sources.schema import check_schema
from tapline.sources.unions import source_tables, union_relations
from tapline.storage import checkpoint_root, new_version, stored
from tapline.streaming.taps import read_tap_stream, start_tap_ingest
from tapline.functions import epoch_seconds, from_epoch_seconds, round_to_midnight, safe_divide, safe_subtract

# Reference time standing for "now" in the freshness and age jobs.
AS_OF = _dt.datetime(2023, 5, 1)
ONE_DAY = _dt.timedelta(days=1)
FLAGSHIP_CORRIDOR = "1"
# Source and target zones of the tap clock (a fixed +07:00 offset).
NETWORK_ZONE = "Asia/Pontianak"


# ------------------------------------------------------------------ inputs


def taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw tap feed under its declared schema."""
    return read_taps(spark, table_path(source_dir, "taps"))


def staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return _clean_taps(taps(spark, source_dir))


def trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return _enrich(staged(spark, source_dir))


def once(rows: DataFrame) -> DataFrame:
    """Narrow or few rows that a job reads several times: computed once and
    kept in the cluster's checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def _mart(spark, source_dir, name):
    return M.MARTS[name](trips(spark, source_dir))


# ------------------------------------------------------------- the pipeline


def dedupe_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest delivered version of every transaction, raw columns unchanged."""
    return _dedupe_taps(taps(spark, source_dir))


def clean_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged taps."""
    return staged(spark, source_dir)


def enrich_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, persisted once and partitioned by trip date; returns the stored table."""
    return publish_trips(taps(spark, source_dir), Warehouse(spark))


def _published_mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One mart straight from the taps; the stored trips stay as they are."""
    return publish_mart(trips(spark, source_dir), name, Warehouse(spark))


def daily_ridership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ridership mart, written as a table; returns the stored mart."""
    return _published_mart(spark, source_dir, "daily_ridership")


def corridor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corridor statistics mart, written as a table; returns the stored mart."""
    return _published_mart(spark, source_dir, "corridor_stats")


def stop_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop performance mart, written as a table; returns the stored mart."""
    return _published_mart(spark, source_dir, "stop_performance")


def surge_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday-hour demand mart, written as a table; returns the stored mart."""
    return _published_mart(spark, source_dir, "surge_analysis")


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-refresh build; one row per written mart with its row count.

    Rule failures are logged and kept in the build result rather than
    raised, because the feed's known dirt (stray issuer spellings, absurd
    birth years, stops under two names) fails error-level rules on every
    real extract; call :func:`tapline.plans.build.build` with
    ``fail_on_error=True`` for a gated build.
    """
    result = build(
        spark,
        taps(spark, source_dir),
        read_table(spark, source_dir, "stops"),
        read_table(spark, source_dir, "corridors"),
        fail_on_error=False,
    )
    return mart_row_counts(result)


def validate_clean_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged taps' seventeen rules: failures, severity and status per rule."""
    report = validate({"clean_taps": staged(spark, source_dir)}, clean_taps_rules())
    return report.select("rule", "severity", "failures", "status")


def validate_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 62 rules of the build over staging, dimensions, trips and marts.

    The trips are published first, as in a build, so that each rule reads only
    its columns.
    """
    t = publish_trips(taps(spark, source_dir), Warehouse(spark))
    tables = {
        "clean_taps": t.select(*CLEAN_COLUMNS),
        "stops": read_table(spark, source_dir, "stops"),
        "corridors": read_table(spark, source_dir, "corridors"),
        "trips": t,
        **{name: once(mart(t)) for name, mart in M.MARTS.items()},
    }
    return validate(tables, pipeline_rules())


def quarantine_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged taps that break a data rule, with the rules they break.

    Stores the taps fit for the marts as ``staging.accepted_taps`` and the
    others, with their broken rules, as ``staging.quarantined_taps``.
    """
    rules = [r for r in clean_taps_rules() if r.severity == ERROR and r.breaks is not None]
    judged = staged(spark, source_dir).withColumn("broken_rules", broken_rules(rules))
    accepted = F.size("broken_rules") == 0
    tables = {"accepted_taps": (accepted, ["broken_rules"]), "quarantined_taps": (~accepted, [])}
    quarantined = Warehouse(spark).publish_split(judged, "staging", tables)["quarantined_taps"]
    return quarantined.select("transaction_id", "corridor_id", "broken_rules")


def trip_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trips judged by figures of whole columns, one row per rule."""
    return expectations.trip_expectations(trips(spark, source_dir))


def export_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """The older export compared with the current feed, one row per rule."""
    compared = ["transID", "corridorID", "tapInStops", "tapOutStops", "payCardBank", "payAmount"]
    archive = read_table(spark, source_dir, "taps_archive").dropDuplicates(["transID"])
    feed = _dedupe_taps(taps(spark, source_dir))
    return expectations.export_comparison(once(feed.select(*compared)), once(archive.select(*compared)))


def text_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text columns of both exports checked against their formats."""
    return expectations.text_expectations(taps(spark, source_dir), read_table(spark, source_dir, "taps_archive"))


def mart_assertions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corridors with negative revenue and stops scoring outside 0-100."""
    t = trips(spark, source_dir)
    neg = M.corridor_stats(t).where(F.col("total_revenue") < 0).select(
        F.lit("negative_revenue").alias("check"), F.col("corridor_id").alias("id"), F.col("total_revenue").alias("value")
    )
    score = F.col("performance_score")
    out = M.stop_performance(t).where((score < 0) | (score > 100)).select(
        F.lit("score_out_of_range").alias("check"), F.col("stop_id").alias("id"), score.alias("value")
    )
    return neg.unionByName(out)


# ----------------------------------------------------------------- reports


def top_corridors(spark, source_dir):
    """The ten corridors with the most trips."""
    return R.top_corridors(_mart(spark, source_dir, "corridor_stats"))


def top_corridor_revenue(spark, source_dir):
    """Revenue of the fifteen busiest corridors by trip count."""
    return R.top_corridor_revenue(_mart(spark, source_dir, "corridor_stats"))


def top_stops(spark, source_dir):
    """The 200 best-scoring stops with positions."""
    return R.top_stops(_mart(spark, source_dir, "stop_performance"))


def network_demand(spark, source_dir):
    """Network trips per weekday and hour with an unrounded demand index."""
    return R.network_demand(_mart(spark, source_dir, "surge_analysis"))


def peak_slots(spark, source_dir):
    """The ten busiest network slots by demand index."""
    return R.peak_slots(network_demand(spark, source_dir))


def daily_ridership_page(spark, source_dir):
    """First 1000 rows of the daily mart in report order."""
    return R.daily_ridership_page(_mart(spark, source_dir, "daily_ridership"))


def network_slot_rank(spark, source_dir):
    """Every corridor slot ranked among all network slots."""
    return R.network_slot_rank(_mart(spark, source_dir, "surge_analysis"))


def stop_score_percentile(spark, source_dir):
    """Percentile ranks of stops by boardings and revenue."""
    return R.stop_score_percentile(_mart(spark, source_dir, "stop_performance"))


def network_kpis(spark, source_dir):
    """Headline network figures in one row."""
    return R.network_kpis(trips(spark, source_dir))


def daily_totals(spark, source_dir):
    """Network trips and revenue per day."""
    return R.daily_totals(_mart(spark, source_dir, "daily_ridership"))


def completion_histogram(spark, source_dir):
    """Corridor completion rates in twenty bins."""
    return R.completion_histogram(_mart(spark, source_dir, "corridor_stats"))


def score_histogram(spark, source_dir):
    """Stop performance scores in twenty-five bins."""
    return R.score_histogram(_mart(spark, source_dir, "stop_performance"))


def corridor_demand(spark, source_dir):
    """The flagship corridor's weekday-hour slots."""
    return R.corridor_demand(_mart(spark, source_dir, "surge_analysis"), FLAGSHIP_CORRIDOR)


def demand_heatmap(spark, source_dir):
    """Weekday-by-hour matrix of the network demand index."""
    return R.demand_heatmap(network_demand(spark, source_dir))


def hourly_profile(spark, source_dir):
    """Network trips per hour of day."""
    return R.hourly_profile(network_demand(spark, source_dir))


def corridor_report(spark, source_dir):
    """The corridor table of the report with display labels."""
    return R.corridor_report(_mart(spark, source_dir, "corridor_stats"))


def corridor_list(spark, source_dir):
    """Corridor ids offered in the corridor selector."""
    return R.corridor_list(_mart(spark, source_dir, "surge_analysis"))


# ---------------------------------------------------------------- analyses


def origin_destination_matrix(spark, source_dir):
    """Trips between tap-in and tap-out stops."""
    return A.origin_destination_matrix(trips(spark, source_dir))


def rider_summary(spark, source_dir):
    """Per-card trips, days, corridors, spending and first/last tap-in."""
    return A.rider_summary(trips(spark, source_dir))


def frequent_corridors(spark, source_dir):
    """The twenty most frequent raw corridor codes."""
    return A.frequent_values(taps(spark, source_dir), "corridorID", 20)


def duration_quantiles(spark, source_dir):
    """Exact median and 90th percentile of duration per corridor."""
    return A.duration_quantiles(trips(spark, source_dir))


def approx_duration_quantiles(spark, source_dir):
    """Approximate duration quantiles per corridor."""
    return A.approx_duration_quantiles(trips(spark, source_dir))


def approx_unique_riders(spark, source_dir):
    """Approximate distinct riders per day and corridor."""
    return A.approx_unique_riders(trips(spark, source_dir))


def late_arrival_profile(spark, source_dir):
    """Per load day, how late rows reach the feed."""
    return A.late_arrival_profile(taps(spark, source_dir))


def stop_flow_balance(spark, source_dir):
    """Boardings against alightings per trip day and stop."""
    return A.stop_flow_balance(trips(spark, source_dir))


def card_fare_profile(spark, source_dir):
    """Per card, trips at each fare level."""
    return A.card_fare_profile(trips(spark, source_dir))


def fare_class_revenue(spark, source_dir):
    """Daily revenue by the fare class each corridor had on that day."""
    history = build_history(read_table(spark, source_dir, "corridor_snapshots"))
    return A.fare_class_revenue(trips(spark, source_dir), history)


def corridor_revenue_per_km(spark, source_dir):
    """Revenue per kilometre of every corridor, free corridors marked."""
    return A.corridor_revenue_per_km(trips(spark, source_dir))


def rider_demographics(spark, source_dir):
    """Riders, trips and spending by corridor, sex and age band."""
    return riders.rider_demographics(trips(spark, source_dir))


def rider_retention(spark, source_dir):
    """Riders of the older export that each corridor kept, gained and lost."""
    archive = read_table(spark, source_dir, "taps_archive")
    earlier = archive.select(F.col("payCardID").alias("card_id"), F.col("corridorID").alias("corridor_id"))
    return riders.rider_retention(staged(spark, source_dir), earlier)


def corridor_flow(spark, source_dir):
    """Changes between corridors, written as a mart; returns the stored mart."""
    return Warehouse(spark).publish(riders.corridor_flow(trips(spark, source_dir)), "marts", "corridor_flow")


def corridor_load_profile(spark, source_dir):
    """Passengers aboard each corridor and direction, stop by stop."""
    return riders.corridor_load_profile(trips(spark, source_dir))


def month_end_restatement(spark, source_dir):
    """Daily figures that late and re-sent taps changed after the month was closed."""
    return _restatement(taps(spark, source_dir), AS_OF)


def corridor_renames(spark, source_dir):
    """Names that renamed corridors' taps carry before and after each renaming."""
    history = build_history(read_table(spark, source_dir, "corridor_snapshots"))
    return _corridor_renames(staged(spark, source_dir), history)


def _months(spark, source_dir):
    """Trips of the current feed and of the older export in one layout, by source."""
    archive, stops = (read_table(spark, source_dir, name) for name in ("taps_archive", "stops"))
    return {"taps": months.feed_trips(trips(spark, source_dir)), "taps_archive": months.archive_trips(archive, stops)}


def multi_month_trips(spark, source_dir):
    """Trips of both months in one stored table, each month loaded by itself."""
    store = months.MonthlyTrips(spark, f"{checkpoint_root(spark)}/tapline/monthly_trips")
    by_source = _months(spark, source_dir)
    for source, rows in by_source.items():
        store.load(rows, source)
    stored = store.read()
    return by_source["taps"].limit(0) if stored is None else stored


def weekly_revenue_anomalies(spark, source_dir):
    """Weeks in which a corridor's revenue leaves the trend of the weeks before."""
    by_source = _months(spark, source_dir)
    return months.weekly_revenue_anomalies(by_source["taps"].unionByName(by_source["taps_archive"]))


def transfer_journeys(spark, source_dir):
    """Trips linked into journeys (next tap-in within an hour of the tap-out)."""
    return A.transfer_journeys(once(trips(spark, source_dir).select(*A.JOURNEY_COLUMNS)))


def trips_with_stop_positions(spark, source_dir):
    """Staged taps beside the stop dimension's position of their tap-in stop."""
    joined = attach_stop_positions(staged(spark, source_dir), read_table(spark, source_dir, "stops"))
    return joined.select(
        "transaction_id", "tap_in_stop_id", "tap_in_lat", "tap_in_lon", "tap_in_stop_lat", "tap_in_stop_lon"
    )


def stop_id_backfill(spark, source_dir):
    """Missing tap-in stop ids filled from an unambiguous stop name."""
    return A.stop_id_backfill(staged(spark, source_dir), read_table(spark, source_dir, "stops"))


def corridor_name_backfill(spark, source_dir):
    """Missing corridor names filled from the corridor dimension."""
    return A.corridor_name_backfill(staged(spark, source_dir), read_table(spark, source_dir, "corridors"))


# ------------------------------------------------------------------ checks


def tap_time_order(spark, source_dir):
    """Staged taps whose tap-out is not after the tap-in."""
    bad = Q.column_pair_greater(staged(spark, source_dir), "tap_out_time", "tap_in_time")
    return bad.select("transaction_id", "tap_in_time", "tap_out_time")


def tap_out_share(spark, source_dir):
    """Corridors where under 90% of staged taps have a tap-out stop."""
    return Q.not_null_proportion(staged(spark, source_dir), "tap_out_stop_id", 0.9, 1.0, ["corridor_id"])


def daily_sum_consistency(spark, source_dir):
    """Dates where complete plus incomplete trips differ from total trips."""
    daily = _mart(spark, source_dir, "daily_ridership")
    out = Q.multicolumn_sum_to_equal(
        daily, ["complete_trips", "incomplete_trips"], F.sum("total_trips"), ["trip_date"]
    )
    return out.select("trip_date", F.col("parts_total").cast("long"), F.col("total").cast("long"))


def daily_row_count_bounds(spark, source_dir):
    """Corridor-days with a trip count outside 1-10000."""
    return Q.row_count_between(trips(spark, source_dir), 1, 10000, ["trip_date", "corridor_id"])


def most_common_corridor(spark, source_dir):
    """The busiest staged corridor, reported when it is not the flagship corridor."""
    return Q.most_common_value_in_set(staged(spark, source_dir), "corridor_id", [FLAGSHIP_CORRIDOR], top_n=1)


def corridor_name_consistency(spark, source_dir):
    """Staged taps whose corridor name differs from the dimension's current name."""
    s = staged(spark, source_dir)
    dim = read_table(spark, source_dir, "corridors").select(
        F.col("corridor_id").alias("__id"), F.col("corridor_name").alias("current_name")
    )
    joined = s.join(dim, s["corridor_id"] == dim["__id"], "inner")
    return joined.where(F.col("corridor_name") != F.col("current_name")).select(
        "transaction_id", "corridor_id", "corridor_name", "current_name"
    )


def same_stop_trips(spark, source_dir):
    """Staged taps whose two stop ids are not two different known values."""
    bad = Q.unique_within_record(staged(spark, source_dir), ["tap_in_stop_id", "tap_out_stop_id"])
    return bad.select("transaction_id", "tap_in_stop_id", "tap_out_stop_id")


def corridor_count_match(spark, source_dir):
    """Distinct corridors in staged taps against the corridor dimension."""
    out = Q.distinct_count_equal(
        staged(spark, source_dir), "corridor_id", read_table(spark, source_dir, "corridors"), "corridor_id"
    )
    return out.select(
        F.col("left_count").alias("taps_corridors"), F.col("right_count").alias("dimension_corridors"), "passed"
    )


def corridor_direction_variety(spark, source_dir):
    """Corridors whose staged taps all run in one direction."""
    out = Q.not_constant(staged(spark, source_dir), "direction", ["corridor_id"])
    return out.select("corridor_id", F.col("value").cast("int").alias("direction"), "rows")


def mart_reconciliation(spark, source_dir, daily: DataFrame | None = None):
    """Trips per date in the trips table against the daily mart.

    ``daily`` is the mart to judge, such as the published table, which may be
    stale; by default it is made from the same trips.
    """
    t = trips(spark, source_dir)
    return R.mart_reconciliation(t, M.daily_ridership(t) if daily is None else daily)


def tap_stop_relationships(spark, source_dir):
    """Staged taps whose tap-in stop id is missing from the stop dimension."""
    bad = Q.relationships(staged(spark, source_dir), "tap_in_stop_id", read_table(spark, source_dir, "stops"), "stop_id")
    return bad.select("transaction_id", "tap_in_stop_id")


def corridor_volume_outliers(spark, source_dir):
    """Corridors whose revenue lies over three standard deviations from the mean."""
    return Q.within_n_stdevs(trips(spark, source_dir), "pay_amount", ["corridor_id"], 3.0)


def bank_casing_consistency(spark, source_dir):
    """Raw issuer spellings that differ only by case."""
    return Q.consistent_casing(taps(spark, source_dir), "payCardBank")


def bank_set_check(spark, source_dir):
    """Distinct staged issuers outside the accepted set (NULL included)."""
    return Q.distinct_values_in_set(staged(spark, source_dir), "card_bank", ACCEPTED_BANKS).select(
        F.col("card_bank").alias("value")
    )


def repeated_card_taps(spark, source_dir):
    """Cards that tapped in twice at the same instant."""
    return Q.compound_unique(staged(spark, source_dir), ["card_id", "tap_in_time"])


def stop_name_hygiene(spark, source_dir):
    """Raw tap-in stop names with doubled, leading or trailing blanks."""
    t = taps(spark, source_dir)
    bad = t.where(Q.like_any("tapInStopsName", ["%  %", " %", "% "]))
    return bad.groupBy(F.col("tapInStopsName").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def feed_freshness(spark, source_dir):
    """Corridors with no rows loaded within a day before the reference time."""
    out = Q.grouped_recent_data(taps(spark, source_dir), ["corridorID"], "loadedAt", AS_OF, ONE_DAY)
    return out.select(F.col("corridorID").alias("corridor_id"), F.col("latest").alias("latest_loaded_at"))


def feed_recency(spark, source_dir):
    """Whether the whole feed's latest load is over a day old at the reference time."""
    out = Q.recent_data(taps(spark, source_dir), "loadedAt", AS_OF, ONE_DAY)
    return out.select(F.col("latest").alias("latest_loaded_at"), "stale")


def source_profile(spark, source_dir):
    """Row count and the earliest and latest tap-in time of the raw feed."""
    return taps(spark, source_dir).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("tapInTime").alias("first_tap_in"),
        F.max("tapInTime").alias("last_tap_in"),
    )


# ------------------------------------------------------- sources and sinks


def ingest_taps(spark, source_dir, min_rows: int = 100_000, strict: bool = False):
    """Gate the raw feed and publish it as the raw table when the gate passes.

    Returns the gate report (one row per rule).  Failed rules are listed
    together in the log, or raised with ``strict``; the raw table is only
    written when every rule passes.
    """
    path = table_path(source_dir, "taps")
    report = gate_report(spark.read.parquet(path), min_rows=min_rows)
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        import logging

        logging.getLogger(__name__).error(
            "raw feed not published; failed gate rules: %s", ", ".join(r["rule"] for r in failed)
        )
        if strict:
            enforce_gate(rows)
    else:
        Warehouse(spark).publish(read_taps(spark, path), "raw", "taps")
    return report


def extract_stops(spark, source_dir):
    """Stop dimension from the tap-in side of the feed, published as CSV."""
    dim = _extract_stops(taps(spark, source_dir))
    return publish_dimension_csv(dim, "stops", Warehouse(spark))


def extract_corridors(spark, source_dir):
    """Corridor dimension from the feed, published as CSV."""
    dim = _extract_corridors(taps(spark, source_dir))
    return publish_dimension_csv(dim, "corridors", Warehouse(spark))


def stop_dimension_equality(spark, source_dir):
    """Rows of the published stop dimension and the feed-derived one found on one side only."""
    stops = read_table(spark, source_dir, "stops").select("stop_id", "stop_name", "lat", "lon")
    return Q.equality(stops, _extract_stops(taps(spark, source_dir)), ["stop_id", "stop_name", "lat", "lon"])


def raw_schema_contract(spark, source_dir):
    """Missing, mistyped and unexpected columns of the raw feed."""
    return check_schema(spark, spark.read.parquet(table_path(source_dir, "taps")))


def union_tap_exports(spark, source_dir):
    """The current feed and the older export stacked by column name."""
    return union_relations(
        [("taps", read_table(spark, source_dir, "taps")), ("taps_archive", read_table(spark, source_dir, "taps_archive"))]
    )


def union_by_pattern(spark, source_dir, pattern: str = "taps%"):
    """Every table of the source folder whose name matches ``pattern``, stacked by column name."""
    names = source_tables(spark, source_dir, pattern)
    if not names:
        raise ValueError(f"no table in {source_dir} matches {pattern!r}")
    return union_relations([(n, read_table(spark, source_dir, n)) for n in names])


def taps_without_personal_data(spark, source_dir):
    """The raw feed without card holder name and birth year."""
    return select_except(read_table(spark, source_dir, "taps"), ["payCardName", "payCardBirthDate"])


def blank_to_null(spark, source_dir):
    """The older export with empty strings turned into NULL."""
    return _blank_to_null(read_table(spark, source_dir, "taps_archive"))


# ------------------------------------------------------- derived columns


def trip_surrogate_keys(spark, source_dir):
    """A hashed journey key of card, corridor and tap-in stop per staged tap."""
    s = staged(spark, source_dir)
    return s.select("transaction_id", surrogate_key(["card_id", "corridor_id", "tap_in_stop_id"]).alias("journey_key"))


def safe_corridor_metrics(spark, source_dir):
    """NULL-safe differences and ratios on corridor statistics."""
    cs = _mart(spark, source_dir, "corridor_stats")
    return cs.select(
        "corridor_id",
        safe_subtract("total_trips", "complete_trips").cast("long").alias("incomplete_trips"),
        safe_divide(F.col("total_revenue"), F.col("total_trips")).alias("revenue_per_trip"),
        safe_divide(F.col("total_revenue"), F.col("unique_riders")).alias("revenue_per_rider"),
    )


def trip_distance_miles(spark, source_dir):
    """Unrounded trip distance on the mile sphere, in miles and km."""
    mi, km = distance_miles_km("tap_in_lat", "tap_in_lon", "tap_out_lat", "tap_out_lon")
    return trips(spark, source_dir).select("transaction_id", mi.alias("distance_mi"), km.alias("distance_km"))


def fare_buckets(spark, source_dir):
    """Staged taps per fare bucket (four 5000-rupiah buckets, 0 and 5 outside)."""
    s = staged(spark, source_dir)
    return s.groupBy(bucket_number("pay_amount", 0, 20000, 4).alias("bucket")).agg(F.count(F.lit(1)).alias("taps"))


def url_breakdown(spark, source_dir):
    """Host, path and id parameter of every page address."""
    pages = read_table(spark, source_dir, "pages")
    return _url_breakdown(pages, "url", ["id"]).select("page_id", "url_host", "url_path", "url_id")


# --------------------------------------------------------------- calendar


def _trip_dates(spark, source_dir):
    return trips(spark, source_dir).select("trip_date").distinct()


def trip_day_attributes(spark, source_dir):
    """Calendar attributes of every trip date."""
    return C.day_attributes(_trip_dates(spark, source_dir), "trip_date")


def trip_week_attributes(spark, source_dir):
    """Sunday-start and ISO week bounds and numbers of every trip date."""
    return C.week_attributes(_trip_dates(spark, source_dir), "trip_date")


def relative_period_tags(spark, source_dir):
    """Distance of every trip date from the reference date in days, weeks and months."""
    return C.relative_period_tags(_trip_dates(spark, source_dir), "trip_date", AS_OF.date())


def tap_age_days(spark, source_dir):
    """Midnights between each tap-in and the reference time."""
    s = staged(spark, source_dir)
    age = F.datediff(F.lit(AS_OF.date()), F.to_date("tap_in_time")).cast("long")
    return s.select("transaction_id", age.alias("days_since"))


def localize_tap_times(spark, source_dir):
    """Tap times moved from network time to UTC wall-clock time."""
    s = staged(spark, source_dir)
    src, dst = F.lit(NETWORK_ZONE), F.lit("UTC")
    return s.select(
        "transaction_id",
        F.convert_timezone(src, dst, F.col("tap_in_time")).alias("tap_in_time_utc"),
        F.convert_timezone(src, dst, F.col("tap_out_time")).alias("tap_out_time_utc"),
    )


def epoch_conversion(spark, source_dir):
    """Tap-in times as epoch seconds and back."""
    s = staged(spark, source_dir).select("transaction_id", epoch_seconds("tap_in_time").alias("tap_in_epoch"))
    return s.withColumn("tap_in_from_epoch", from_epoch_seconds("tap_in_epoch"))


def round_to_day(spark, source_dir):
    """Tap-in times rounded to the nearest midnight."""
    return staged(spark, source_dir).select("transaction_id", round_to_midnight("tap_in_time").alias("tap_in_day"))


def _feed_years(spark, source_dir, years_before: int = 0, years_after: int = 0):
    t = taps(spark, source_dir)
    return t.agg(
        F.make_date(F.year(F.min("tapInTime")) - years_before, F.lit(1), F.lit(1)).alias("lo"),
        F.make_date(F.year(F.max("tapInTime")) + years_after, F.lit(12), F.lit(31)).alias("hi"),
    )


def date_dimension(spark, source_dir):
    """The 36-column calendar dimension over the calendar years the feed covers."""
    return C.date_dimension(C.dates_between(_feed_years(spark, source_dir), "lo", "hi"))


def fiscal_calendar(spark, source_dir):
    """The fiscal years the feed falls in, whole: 52 or 53 weeks in 4-5-4 periods."""
    ends = taps(spark, source_dir).agg(F.to_date(F.min("tapInTime")).alias("lo"), F.to_date(F.max("tapInTime")).alias("hi"))
    first = C.fiscal_year_dates(ends.select(F.col("lo").alias("date_day"))).select(F.col("fiscal_year_start_date").alias("lo"))
    last = C.fiscal_year_dates(ends.select(F.col("hi").alias("date_day"))).select(F.col("fiscal_year_end_date").alias("hi"))
    return C.fiscal_periods(C.dates_between(first.crossJoin(last), "lo", "hi"))


# ------------------------------------------------------------- reshaping


def bank_by_corridor_pivot(spark, source_dir):
    """Staged taps per accepted card issuer, one column per issuer, per corridor."""
    return pivot(staged(spark, source_dir), ["corridor_id"], "card_bank", ACCEPTED_BANKS)


def corridor_stats_long(spark, source_dir):
    """Corridor statistics as one row per corridor and measure."""
    cs = _mart(spark, source_dir, "corridor_stats")
    return unpivot(cs, ["corridor_id"], remove=["corridor_name"], cast_to="double")


# ---------------------------------------------------------- ordered checks


def overlapping_card_trips(spark, source_dir):
    """Trips of one card that are inverted, empty or overlap the card's next trip.

    The per-card sequence is split by the hour of the tap-in, so a card with
    a very large share of all taps is spread over many tasks.
    """
    from tapline.functions.time import floor_div, micros_since_epoch

    rows = staged(spark, source_dir).where(F.col("tap_out_time").isNotNull())
    hour = floor_div(micros_since_epoch("tap_in_time"), 3_600_000_000)
    flagged = Q.range_overlaps(rows, "tap_in_time", "tap_out_time", ["card_id"], ["transaction_id"], segment=hour)
    bad = flagged.where(F.col("is_inverted") | F.col("is_zero_length") | F.col("overlaps_next"))
    return bad.select(
        "transaction_id", "card_id", "tap_in_time", "tap_out_time",
        F.col("next_lower").alias("next_tap_in"), "is_inverted", "is_zero_length", "overlaps_next",
    )


def daily_volume_anomalies(spark, source_dir):
    """Corridor-days whose growth in trips leaves three deviations of the week before."""
    found = Q.unusual_days(trips(spark, source_dir), F.lit(1), "trip_date", ["corridor_id"])
    return found.withColumnsRenamed({"day": "trip_date", "total": "trips"})


def id_format_checks(spark, source_dir):
    """Raw identifiers breaking their format, with how often each value occurs."""
    t = taps(spark, source_dir)
    return Q.failing_values(
        t,
        {
            "trans_id_length": ("transID", F.length("transID") != 13),
            "card_id_digits": ("payCardID", ~F.col("payCardID").rlike(r"^[0-9]{16}\z")),
            "stop_id_format": ("tapInStops", ~F.col("tapInStops").rlike(r"^H[0-9]{5}\z")),
        },
    )


def corridor_fare_checks(spark, source_dir):
    """Corridors whose fare minimum, maximum, mean or spread is out of bounds."""
    fare = F.col("pay_amount")
    return Q.aggregates_between(
        staged(spark, source_dir),
        ["corridor_id"],
        {
            "min_fare": (F.min(fare), 0, 20000),
            "max_fare": (F.max(fare), 0, 20000),
            "mean_fare": (F.avg(fare), 0, 20000),
            "stdev_fare": (F.stddev_samp(fare), 0, 10000),
        },
    )


def snapshot_day_gaps(spark, source_dir):
    """Days without any corridor snapshot between the first and last snapshot day."""
    return Q.missing_days(read_table(spark, source_dir, "corridor_snapshots"), "snapshot_date")


def snapshot_date_sequence(spark, source_dir):
    """Corridor snapshots that do not follow the previous one by exactly a day."""
    out = Q.sequential_values(read_table(spark, source_dir, "corridor_snapshots"), "snapshot_date", ["corridor_id"], 1, "day")
    return out.select("corridor_id", "snapshot_date", F.col("previous_value").alias("previous_date"))


# ---------------------------------------------- history, increments, streams


def _midpoint(df, column):
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row["lo"] is None:
        return None
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def corridor_history(spark, source_dir):
    """Corridor validity ranges, built in two merges of the daily snapshots.

    The first merge takes the snapshots up to the middle day, the second all
    of them (days already merged change nothing), and each result is stored as
    a new version of ``history.corridor_history``.
    """
    snaps = read_table(spark, source_dir, "corridor_snapshots")
    wh = Warehouse(spark)
    mid = _midpoint(snaps, "snapshot_date")
    first = snaps if mid is None else snaps.where(F.col("snapshot_date") <= F.lit(mid))
    stored = wh.publish(merge_snapshots(empty_history(spark), first), "history", "corridor_history")
    stored = wh.publish(merge_snapshots(stored, snaps), "history", "corridor_history")
    return stored.select("corridor_id", "corridor_name", "fare_class", "is_active", "valid_from", "valid_to")


def _fresh_store(spark, kind):
    return TripStore(spark, f"{checkpoint_root(spark)}/tapline/{kind}/{new_version()}")


def incremental_daily_ridership(spark, source_dir):
    """Daily mart maintained by two incremental runs split at the middle load time."""
    raw = taps(spark, source_dir)
    store = _fresh_store(spark, "incremental")
    cut = _midpoint(raw, "loadedAt")
    if cut is not None:
        refresh(store, raw, upto=cut)
    stored = refresh(store, raw)
    return _mart(spark, source_dir, "daily_ridership").limit(0) if stored is None else stored


def incremental_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and marts brought up to date week by week; one row per weekly run."""
    feed = taps(spark, source_dir)
    store = _fresh_store(spark, "weekly")
    weeks = feed.select(F.trunc(F.to_date("loadedAt"), "week").alias("week")).distinct().orderBy("week").collect()
    for row in weeks:
        weekly_run(store, feed, row["week"], Warehouse(spark))
    runs = stored(spark, store.path("runs"))
    return spark.createDataFrame([], RUN_COLUMNS) if runs is None else runs


def _stream_all(spark, source_dir, with_daily):
    store = _fresh_store(spark, "streams")
    # The table is a file or a folder of part files; both are read whole.
    stream = read_tap_stream(spark, table_path(source_dir, "taps"))
    query = start_tap_ingest(stream, store, f"{store.root}/_checkpoint", with_daily=with_daily)
    query.awaitTermination()
    return store


def streaming_trip_ingest(spark, source_dir):
    """Trips kept current from the tap stream; returns the trips table after the stream drains."""
    stored = _stream_all(spark, source_dir, with_daily=False).trips()
    return trips(spark, source_dir).limit(0) if stored is None else stored


def streaming_daily_ridership(spark, source_dir):
    """Daily mart kept current from the tap stream; returns it after the stream drains."""
    stored = _stream_all(spark, source_dir, with_daily=True).daily_ridership()
    return _mart(spark, source_dir, "daily_ridership").limit(0) if stored is None else stored


# ------------------------------------------------------ deliveries and usage


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feed against the published trips, per load day."""
    published = enrich_trips(spark, source_dir)
    return deliveries.delivery_reconciliation(taps(spark, source_dir), published)


def redelivered_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions that a delivery repeats from earlier ones.

    The deliveries are stored in two batches, and each batch is checked against
    what was stored by then.
    """
    feed = taps(spark, source_dir)
    days = [r["load_date"] for r in feed.select(deliveries.load_date()).distinct().orderBy("load_date").collect()]
    name = f"delivered_transactions_{new_version().replace('-', '_')}"
    log = deliveries.DeliveredTransactions(spark, name, expected_rows=feed.count())
    found = log.repeated(AS_OF.date(), AS_OF.date()).limit(0)
    for batch in (days[: len(days) // 2], days[len(days) // 2 :]):
        if batch:
            log.store(feed.where(F.to_date("loadedAt").between(F.lit(batch[0]), F.lit(batch[-1]))))
            found = found.unionByName(log.repeated(batch[0], batch[-1]))
    return found


def out_of_order_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taps delivered more than a day behind newer ones."""
    return deliveries.out_of_order_taps(taps(spark, source_dir))


def feed_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed exported as CSV and compared with itself, per day."""
    feed = taps(spark, source_dir)
    exported = deliveries.export_csv(feed, "taps", Warehouse(spark))
    names = ["feed_rows", "csv_rows", "missing_rows", "extra_rows"]
    return deliveries.table_differences(feed, exported, "tapInTime", names).withColumnRenamed("day", "tap_date")


def stop_boarding_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days with unusually many or few boardings at a stop for that weekday."""
    boarded = trips(spark, source_dir).where(F.col("tap_in_stop_id").isNotNull())
    found = moving_deviations(boarded, F.count("*"), "trip_date", ["tap_in_stop_id"], lookback=7)
    return found.select("tap_in_stop_id", F.col("period").alias("trip_date"), F.col("total").alias("boardings"), F.col("judged").alias("change"), "sigma")


def active_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Riders of each corridor per day, week and month, from stored daily
    summaries."""
    daily = Warehouse(spark).publish(usage.rider_sketches(trips(spark, source_dir)), "marts", "corridor_day_riders")
    return usage.active_riders(daily)


def off_route_taps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taps at stops that their corridor didn't serve in the older export."""
    return usage.off_route_taps(staged(spark, source_dir), read_table(spark, source_dir, "taps_archive"))


def trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's peak of trips under way at once, and the hours travelled."""
    return usage.trips_under_way(trips(spark, source_dir))


def feed_file_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in each file of the feed against the number that most files have."""
    return deliveries.file_row_counts(spark.read.parquet(table_path(source_dir, "taps")))


def interchange_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops joined into stations, with their riders."""
    return stations.interchange_stations(read_table(spark, source_dir, "stops"), trips(spark, source_dir))


def infer_tap_outs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where riders without a tap-out got off.

    Also publishes all trips as ``intermediate.trips_with_inferred_stops``,
    with the inferred stop beside the recorded one.
    """
    warehouse = Warehouse(spark)
    published = publish_trips(taps(spark, source_dir), warehouse)
    inferred = once(stations.inferred_tap_outs(published, read_table(spark, source_dir, "stops")))
    extended = stations.with_inferred_stops(published, inferred)
    warehouse.publish(extended, "intermediate", "trips_with_inferred_stops", partition_by=["trip_date"], gathered=True)
    return inferred


def ridership_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each corridor's trips in the week after 23 April, from the days before.

    The total error, beside that of plain weekday means, is published as
    ``reports.forecast_errors``.
    """
    daily = once(_mart(spark, source_dir, "daily_ridership").select("corridor_id", "trip_date", "total_trips"))
    found = forecast.ridership_forecast(daily, "2023-04-23")
    Warehouse(spark).publish(forecast.forecast_errors(found, daily), "reports", "forecast_errors")
    return found
