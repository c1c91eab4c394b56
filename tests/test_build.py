"""The full build and the published dimensions."""

import os

import pytest
from tapline.plans.staging import clean_taps
from tapline.plans.trips import enrich_trips
from tapline.sources.tables import read_table, read_taps


def inputs(spark, source):
    return read_taps(spark, f"{source}/taps.parquet"), read_table(spark, source, "stops"), read_table(spark, source, "corridors")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_ingest_gate_publishes_only_when_it_passes(spark, sf001):
    from tapline import jobs
    from tapline.sources.gate import GateFailure

    before = spark.catalog.tableExists("raw.taps") and spark.table("raw.taps").inputFiles()
    report = {r["rule"]: r for r in jobs.ingest_taps(spark, sf001).collect()}
    assert not report["min_rows"]["passed"] and report["required_columns"]["passed"]
    after = spark.catalog.tableExists("raw.taps") and spark.table("raw.taps").inputFiles()
    assert after == before
    with pytest.raises(GateFailure, match="min_rows"):
        jobs.ingest_taps(spark, sf001, strict=True)
    passed = {r["rule"]: r["passed"] for r in jobs.ingest_taps(spark, sf001, min_rows=1000).collect()}
    assert all(passed.values())
    published = spark.table("raw.taps")
    assert published.count() == read_taps(spark, f"{sf001}/taps.parquet").count()
