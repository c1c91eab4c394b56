"""Operators against brute-force versions on small made-up inputs."""

import datetime as dt

from pyspark.sql import Window, functions as F

from tapline.operators.reshape import blank_to_null, generate_series, pivot, select_except, unpivot
from tapline.operators.sequence import next_in_sequence, previous_in_sequence
from tapline.operators.stats import count_greater, equal_width_histogram
from tapline.plans.history import corridor_history, empty_history, merge_snapshots
from tapline.quality import checks as Q
from tapline.sources.unions import like_to_regex, union_relations


def test_segmented_lead_equals_plain_lead(spark):
    base = dt.datetime(2023, 4, 1)
    data = []
    for i in range(400):
        card = "hot" if i % 3 else f"c{i % 7}"
        data.append((f"t{i:04d}", card, base + dt.timedelta(minutes=(i * 37) % 900), None if i % 50 == 0 else i))
    data.append(("dup1", "hot", base, 1))
    data.append(("dup2", "hot", base, 1))
    df = spark.createDataFrame(data, "id string, card string, ts timestamp_ntz, v int")
    seg = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / 3.6e9)
    got = next_in_sequence(df, ["card"], ["ts", "id"], "ts", "nxt", seg)
    want = df.withColumn("nxt", F.lead("ts").over(Window.partitionBy("card").orderBy("ts", "id")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # A value column with NULLs, looking backwards.
    got_v = previous_in_sequence(df, ["card"], ["ts", "id"], "v", "prev", seg)
    want_v = df.withColumn("prev", F.lag("v").over(Window.partitionBy("card").orderBy("ts", "id")))
    assert sorted(map(tuple, got_v.collect()), key=str) == sorted(map(tuple, want_v.collect()), key=str)


def test_count_greater_matches_rank(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 3, 5, None, 1, 9, 9, 9])], "i int, v int")
    got = {r["i"]: r["n"] for r in count_greater(df, "v", "n").collect()}
    vals = dict(df.collect())
    for i, v in vals.items():
        expect = None if v is None else sum(1 for w in vals.values() if w is not None and w > v)
        assert got[i] == expect


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "x double")
    bins = {r["bin"]: r["n"] for r in equal_width_histogram(df, "x", 4).collect()}
    assert bins == {1: 1, 3: 1, 4: 1}
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    assert [tuple(r) for r in equal_width_histogram(same, "x", 4).collect()] == [(1, 2.0, 2.0, 2)]


def test_pivot_fills_absent_with_zero_and_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("a", "red"), ("a", "blue"), ("b", "red"), ("b", "it's")], "k string, c string")
    p = {r["k"]: r.asDict() for r in pivot(df, ["k"], "c", ["red", "blue", "it's"]).collect()}
    assert p["b"]["blue"] == 0 and p["a"]["red"] == 1 and p["b"]["it's"] == 1
    wide = spark.createDataFrame([("x", 1, None)], "id string, a int, b int")
    long = unpivot(wide, ["id"], cast_to="double").collect()
    assert sorted((r["field_name"], r["value"]) for r in long) == [("a", 1.0), ("b", None)]


def test_select_except_blank_to_null_and_series(spark):
    df = spark.createDataFrame([("", " ", 1)], "a string, B string, n int")
    assert select_except(df, ["b"]).columns == ["a", "n"]
    assert tuple(blank_to_null(df).first()) == (None, " ", 1)
    assert [r[0] for r in generate_series(spark, 3).collect()] == [1, 2, 3]


def test_union_relations_types_and_missing(spark):
    a = spark.createDataFrame([(1, "x")], "id int, name string")
    b = spark.createDataFrame([("2", "blue"), ("oops", None)], "ID string, color string")
    u = union_relations([("a", a), ("b", b)])
    assert u.columns == ["_dbt_source_relation", "id", "name", "color"]
    assert sorted(map(tuple, u.collect()), key=str) == sorted(
        [("a", 1, "x", None), ("b", 2, None, "blue"), ("b", None, None, None)], key=str
    )
    assert like_to_regex("taps%").match("TAPS_archive") and not like_to_regex("taps%").match("stops")


def test_history_merge_day_by_day_equals_full_build_and_reruns_change_nothing(spark, sf0001):
    snaps = spark.read.parquet(f"{sf0001}/corridor_snapshots.parquet")
    days = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    hist = empty_history(spark)
    for d in days[:10]:
        hist = spark.createDataFrame(merge_snapshots(hist, snaps.where(F.col("snapshot_date") == d)).collect(), hist.schema)
    hist = spark.createDataFrame(merge_snapshots(hist, snaps).collect(), hist.schema)
    again = merge_snapshots(hist, snaps.where(F.col("snapshot_date") <= days[5]))
    cols = ["corridor_id", "corridor_name", "fare_class", "is_active", "valid_from", "valid_to"]
    full = sorted(map(tuple, corridor_history(snaps).collect()), key=str)
    assert sorted(map(tuple, hist.select(*cols).collect()), key=str) == full
    assert sorted(map(tuple, again.select(*cols).collect()), key=str) == full


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(1, 2, "a"), (3, 3, "a"), (None, 1, "b")], "x int, y int, g string")
    assert Q.column_pair_greater(df, "y", "x").count() == 1
    assert Q.column_pair_greater(df, "y", "x", or_equal=True).count() == 0
    assert Q.values_in_set(df, "x", [1, 3]).count() == 1
    assert Q.not_constant(df, "g").count() == 0
    assert Q.not_constant(df, "x", ["g"]).count() == 0
    assert Q.compound_unique(df, ["g"]).count() == 1
    assert Q.row_count_between(df, 1, 1, ["g"]).count() == 1
    assert Q.most_common_value_in_set(df, "g", ["a"]).count() == 0
    assert Q.most_common_value_in_set(df, "g", ["b"]).count() == 1


def test_sequential_values_and_missing_days(spark):
    d = dt.date(2023, 4, 1)
    df = spark.createDataFrame(
        [("c", d), ("c", d + dt.timedelta(1)), ("c", d + dt.timedelta(1)), ("c", d + dt.timedelta(3))],
        "k string, day date",
    )
    assert Q.sequential_values(df, "day", ["k"], 1, "day").count() == 2
    assert [r[0] for r in Q.missing_days(df, "day").collect()] == [d + dt.timedelta(2)]


def test_transfer_journeys_against_brute_force(spark):
    import random

    from tapline.plans.analyses import transfer_journeys

    # Made-up trips: two cards, legs chained across hour boundaries, gaps,
    # a tap-in before the previous tap-out, and a trip without a tap-out.
    rng = random.Random(7)
    rows, t = [], dt.datetime(2023, 4, 3, 6, 0)
    for i in range(300):
        card = "hot" if i % 4 else "cold"
        t += dt.timedelta(minutes=rng.choice([5, 20, 45, 59, 61, 90, 200]))
        out = None if i % 37 == 0 else t + dt.timedelta(minutes=rng.choice([-3, 10, 25]))
        rows.append((card, f"T{i:04d}", t, out, f"S{i % 9}", f"S{(i + 3) % 9}", f"C{i % 5}", 3500.0))
    df = spark.createDataFrame(
        rows,
        "card_id string, transaction_id string, tap_in_time timestamp_ntz, tap_out_time timestamp_ntz, "
        "tap_in_stop_id string, tap_out_stop_id string, corridor_id string, pay_amount double",
    )
    found = transfer_journeys(df)
    got = {(r["card_id"], r["journey_id"]): (r["legs"], r["end_time"], r["last_stop_id"]) for r in found.collect()}
    # The same when the busier card is spread over tasks.
    assert sorted(transfer_journeys(df, busy_card=100).collect()) == sorted(found.collect())
    want = {}
    for card in ("hot", "cold"):
        seq = sorted([r for r in rows if r[0] == card], key=lambda r: (r[2], r[1]))
        start, prev_out = None, None
        for r in seq:
            cont = prev_out is not None and prev_out <= r[2] <= prev_out + dt.timedelta(minutes=60)
            if not cont:
                start = r[1]
            legs, _, _ = want.get((card, start), (0, None, None))
            want[(card, start)] = (legs + 1, r[3], r[5])
            prev_out = r[3]
    assert got == want
    assert max(v[0] for v in want.values()) >= 3
