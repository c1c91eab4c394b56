"""Assertions on physical plans: the jobs stay in built-in expressions, read
only the columns they use, and avoid single-partition windows over trips."""

import re

import pytest

from tapline import jobs
from tapline.plans import marts as M
from tapline.plans.staging import clean_taps
from tapline.plans.trips import enrich_trips
from tapline.sources.tables import read_taps


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan_text(df))


@pytest.mark.parametrize(
    "name",
    ["clean_taps", "tap_time_order", "overlapping_card_trips", "origin_destination_matrix", "rider_summary",
     "network_slot_rank", "daily_volume_anomalies", "url_breakdown", "fare_buckets", "epoch_conversion"],
)
def test_no_python_udfs(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_staged_queries_read_only_needed_columns(spark, sf0001):
    df = jobs.tap_time_order(spark, sf0001)
    schemas = read_schemas(df)
    assert schemas, plan_text(df)
    for s in schemas:
        assert "payCardName" not in s and "tapInStopsName" not in s and "payAmount" not in s


def test_stop_scores_aggregate_the_trips_once(spark, sf0001):
    trips = enrich_trips(clean_taps(read_taps(spark, f"{sf0001}/taps.parquet")))
    text = plan_text(M.stop_performance(trips))
    # Only the kept stop rows are read for the scores and their range.
    assert "FileScan" not in text and "Scan ExistingRDD" in text


def test_staging_scans_and_shuffles_once(spark, sf0001, scratch_dir):
    many = f"{scratch_dir}/taps.parquet"
    read_taps(spark, f"{sf0001}/taps.parquet").repartition(5).write.parquet(many)
    for path in (f"{sf0001}/taps.parquet", many):
        text = plan_text(clean_taps(read_taps(spark, path)))
        assert text.count("FileScan") == 1 and text.count("Exchange") == 1, text


def test_no_unpartitioned_window_over_trips(spark, sf0001):
    trips = enrich_trips(clean_taps(read_taps(spark, f"{sf0001}/taps.parquet")))
    frames = {
        "surge_analysis": M.surge_analysis(trips),
        "overlapping_card_trips": jobs.overlapping_card_trips(spark, sf0001),
        "daily_volume_anomalies": jobs.daily_volume_anomalies(spark, sf0001),
    }
    for name, df in frames.items():
        text = plan_text(df)
        assert "Window" in text and "SinglePartition" not in text, name


def test_checks_store_no_copy_of_the_trips(spark, sf0001):
    """Each feed is read once, or only in the columns that a check needs."""
    from tapline import jobs

    for job, scans in ((jobs.network_kpis, 1), (jobs.mart_reconciliation, 2)):
        plan = job(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan") == scans
        assert "Scan ExistingRDD" not in plan and "payCardName" not in plan
    for job in (jobs.export_comparison, jobs.transfer_journeys):
        assert "FileScan" not in job(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
