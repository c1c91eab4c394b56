"""Zone-less tap times give the same results whatever the session time zone."""

import pytest

from tapline import jobs
from tapline.plans.staging import clean_taps
from tapline.plans.trips import enrich_trips
from tapline.sources.tables import read_taps


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize(
    "name", ["epoch_conversion", "round_to_day", "tap_age_days", "localize_tap_times", "relative_period_tags",
             "trip_week_attributes", "feed_recency", "feed_freshness", "daily_volume_anomalies",
             "incremental_daily_ridership", "date_dimension"]
)
def test_jobs_ignore_session_zone(spark, sf0001, name):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = collect_sorted(getattr(jobs, name)(spark, sf0001))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = collect_sorted(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert utc == other


def test_trips_ignore_session_zone(spark, sf0001):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = collect_sorted(enrich_trips(clean_taps(read_taps(spark, f"{sf0001}/taps.parquet"))))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = collect_sorted(enrich_trips(clean_taps(read_taps(spark, f"{sf0001}/taps.parquet"))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert utc == other
