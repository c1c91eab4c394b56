"""Each expectation with a passing and a failing made-up input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F, types as T

from tapline.quality import checks as Q, expectations as X
from tapline.quality.counts import count_differences
from tapline.sources import schema as S
from tapline.sources.gate import GateFailure, enforce_gate, gate_report


@pytest.fixture(scope="module")
def data(spark):
    # Made-up rows; the addresses are invented for the test.
    rows = [(1, "a", 10.0, "x@y.org"), (2, "a", 20.0, "bad"), (3, "b", None, None), (4, "b", 40.0, " ")]
    return spark.createDataFrame(rows, "id int, g string, v double, s string")


def n(df):
    return df.count()


def test_row_counts_of_two_tables(spark, data):
    assert n(count_differences(data, data, ["g"])) == 0
    only_a = data.where("g = 'a'").unionByName(data.where("g = 'a'"))
    found = {r["g"]: (r["rows"], r["other_rows"], r["difference"]) for r in count_differences(data, only_a, ["g"]).collect()}
    assert found == {"a": (2, 4, -2), "b": (2, 0, 2)}
    assert {r["g"] for r in count_differences(data, only_a, ["g"], factor=0.5).collect()} == {"b"}
    # A NULL key is a group, and whole rows can be keys.
    assert n(count_differences(data, data.where("s IS NOT NULL"), ["s"])) == 1
    assert n(count_differences(data, data.where("id < 4"), data.columns)) == 1


def test_value_checks(spark, data):
    assert n(X.accepted_range(data, "v", 0, 40)) == 0
    assert n(X.accepted_range(data, "v", 0, 40, inclusive=False)) == 1
    assert n(X.accepted_range(data, "v")) == 0
    assert n(X.expression_between(data, F.col("v") * 2, 0, 60)) == 1
    assert n(X.expression_between(data, F.sum("v"), 0, 40, group_by=["g"])) == 0
    assert n(X.aggregate_between(data, "v", F.max, 0, 30)) == 1
    assert n(X.aggregate_between(data, "v", F.median, 0, 30, group_by=["g"])) == 1
    assert n(X.aggregate_between(data, "v", F.stddev_samp, 0, 100)) == 0
    assert n(X.distinct_count_compare(data, "g", "==", 2)) == 0
    assert n(X.distinct_count_compare(data, "g", ">", 2)) == 1
    assert n(X.proportion_unique_between(data, "g", 0.6, 1)) == 1
    assert n(X.values_null(data, "s")) == 3 and n(X.values_not_null(data, "s")) == 1
    assert n(X.values_unique(data, "g")) == 2 and n(X.values_unique(data, "id")) == 0
    assert n(X.values_not_in_set(data, "g", ["b"])) == 2
    assert n(X.not_accepted_values(data, "g", ["b", "z"])) == 1
    assert n(X.not_empty_string(data, "s")) == 1 and n(X.not_empty_string(data, "s", trim_whitespace=False)) == 0
    assert n(X.distinct_values_contain_set(data, "g", ["a", "c"])) == 1
    assert n(X.distinct_values_equal_set(data, "g", ["a", "b"])) == 0
    assert n(X.pair_equal(data, "id", "id")) == 0
    assert n(X.pair_in_set(data, "id", "g", [(1, "a"), (2, "a")])) == 2


def test_casing_summary(spark):
    same = spark.createDataFrame([("dki",), ("emoney",)], "b string")
    mixed = spark.createDataFrame([("dki",), ("DKI",)], "b string")
    with_null = spark.createDataFrame([("dki",), (None,)], "b string")
    assert n(X.consistent_casing_summary(same, "b")) == 0
    assert n(X.consistent_casing_summary(mixed, "b")) == 1
    assert n(X.consistent_casing_summary(with_null, "b")) == 1


def test_monotonic(spark):
    df = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (4, None), (5, 5)], "i int, x int")
    assert n(X.values_monotonic(df, "x", "i")) == 1
    assert n(X.values_monotonic(df, "x", "i", strictly=False)) == 0
    assert n(X.values_monotonic(df, "x", "i", increasing=False)) == 3
    assert n(X.values_monotonic(df, "x", "i", step=1)) == 2
    seg = F.floor(F.col("i") / 2)
    assert n(X.values_monotonic(df, "x", "i", segment=seg)) == 1


def test_strings(spark, data):
    assert n(X.value_lengths_between(data, "s", 1, 3)) == 1
    assert n(X.value_lengths_equal(data, "s", 3)) == 2
    assert n(X.like_patterns(data, "s", ["%@%"])) == 2
    assert n(X.like_patterns(data, "s", ["%@%", "%.org"], match_on="all")) == 2
    assert n(X.like_patterns(data, "s", ["%@%", "b%"], negate=True)) == 0
    assert n(X.like_patterns(data, "s", ["%@%", "b%"], match_on="all", negate=True)) == 2
    assert n(X.regex_patterns(data, "s", ["^[a-z]+@"])) == 2
    assert n(X.regex_patterns(data, "s", ["^BAD$"], flags="i", negate=True)) == 1
    back = data.sparkSession.createDataFrame([("a\\b",)], "s string")
    assert n(X.like_patterns(back, "s", ["a\\b"])) == 0


def test_row_counts(spark, data):
    assert n(X.row_count_equal(data, 4)) == 0 and n(X.row_count_equal(data, 2, ["g"])) == 0
    assert n(Q.row_count_between(data, 5, None)) == 1


def test_schema_rules():
    schema = T.StructType([T.StructField("A", T.StringType()), T.StructField("b", T.IntegerType())])
    assert S.column_to_exist(schema, "a") and not S.column_to_exist(schema, "a", case_sensitive=True)
    assert S.column_to_exist(schema, "b", 2) and not S.column_to_exist(schema, "b", 1)
    assert S.column_of_type(schema, "b", ["int", "bigint"]) and not S.column_of_type(schema, "a", ["int"])
    assert S.column_of_type(schema, "zzz", ["int"])
    assert S.column_count_between(schema, 2, 2) and not S.column_count_between(schema, 3)
    assert S.columns_missing(schema, ["a", "c"]) == ["c"]
    assert S.columns_present(schema, ["a", "c"]) == ["a"]
    assert S.columns_match_set(schema, ["a", "b"]) == [] and S.columns_match_set(schema, ["a"]) == ["b"]
    assert S.columns_match_ordered(schema, ["b", "a"]) == [("a", 1), ("a", 2), ("b", 1), ("b", 2)]
    bad = S.schema_violations(schema, T.StructType([T.StructField("a", T.LongType()), T.StructField("c", T.StringType())]))
    assert sorted(bad) == sorted([("wrong_type", "a", "bigint", "string"), ("missing_column", "c", "string", None),
                                  ("unexpected_column", "b", None, "int")])


def test_gate(spark):
    df = spark.createDataFrame(
        [(None, 1.0), (dt.datetime(2023, 4, 1), None)], "tapInTime timestamp_ntz, payAmount double"
    )
    rows = {r["rule"]: r for r in gate_report(df, min_rows=2).collect()}
    assert rows["min_rows"]["passed"] and not rows["required_columns"]["passed"]
    assert rows["required_columns"]["observed"] == 13.0
    assert rows["tap_in_time_nulls"]["observed"] == 0.5 and not rows["tap_in_time_nulls"]["passed"]
    with pytest.raises(GateFailure, match="required_columns.*tap_in_time_nulls.*pay_amount_nulls"):
        enforce_gate(list(rows.values()))
    empty = {r["rule"]: r for r in gate_report(df.limit(0), min_rows=0).collect()}
    assert empty["tap_in_time_nulls"]["observed"] == 0.0 and empty["min_rows"]["passed"]


def test_time_helpers(spark):
    from tapline.functions.time import from_epoch, localize, periods_between, to_epoch

    df = spark.createDataFrame(
        [(dt.datetime(2023, 4, 30, 23, 59, 59, 500000), dt.datetime(2023, 5, 1, 0, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    r = df.select(
        periods_between("a", "b", "day").alias("d"), periods_between("a", "b", "month").alias("m"),
        periods_between("a", "b", "second").alias("s"), periods_between("a", "b", "week").alias("w"),
        to_epoch("a", "millisecond").alias("ms"), from_epoch(to_epoch("a"), "second").alias("back"),
        localize("b", "Asia/Jakarta").alias("jkt"),
    ).first()
    assert (r["d"], r["m"], r["s"], r["w"]) == (1, 1, 1, 1)
    assert r["ms"] == 1682899199500
    assert r["back"] == dt.datetime(2023, 4, 30, 23, 59, 59)
    assert r["jkt"] == dt.datetime(2023, 5, 1, 7, 0)


def test_more_table_rules(spark):
    from tapline.operators.stats import column_values

    d = dt.date(2024, 1, 1)
    df = spark.createDataFrame(
        [(d, "a", 1), (d + dt.timedelta(2), "b", 2), (d + dt.timedelta(9), "b", 3)], "day date, k string, x int"
    )
    gaps = [r[0] for r in X.missing_periods(df, "day").collect()]
    assert len(gaps) == 9 - 2
    weekly = [r[0] for r in X.missing_periods(df, "day", "week").collect()]
    assert weekly == []
    assert sorted(r[0] for r in X.missing_periods(df, "day", "day", interval=3).collect()) == [dt.date(2024, 1, 4), dt.date(2024, 1, 7)]
    assert n(X.expression_is_true(df, F.sum("x") > 1, ["k"])) == 1
    parent = spark.createDataFrame([("a", True), ("b", False)], "k string, live boolean")
    assert n(Q.relationships(df, "k", parent, "k")) == 0
    assert n(Q.relationships(df, "k", parent, "k", parent_condition="live")) == 2
    stale = X.recency(df, "day", dt.datetime(2024, 1, 20), dt.timedelta(days=5), ["k"], ignore_time_component=True)
    assert n(stale) == 2 and n(X.recency(df.limit(0), "day", dt.datetime(2024, 1, 20), dt.timedelta(days=5))) == 0
    vals = column_values(df, "k", max_records=1).collect()
    assert [tuple(r) for r in vals] == [("b", 2)]
    assert column_values(None, "k", default=["x"]) == ["x"]
