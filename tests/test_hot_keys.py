"""Test that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from civitally.operators.joins import (
    join_as_of,
    join_lookup,
    prefilter_by_parent_keys,
    cross_join_catalogue,
)
from civitally.operators.ordered import (
    SlicedWindow,
    ForwardFill,
    Lead,
    Lag,
    RowNumber,
    RunningTotal,
    rank_rows,
)
from civitally.operators.skew import MIN_SLICE_ROWS_SETTING, JoinSide, join_spread
from civitally.plans.citizens import lookalikes
from civitally.plans.exports.file_exports import join_current_owners
from civitally.plans.sync.vehicle_facts import count_vehicle_facts, vehicle_facts
from civitally.plans.systems import REPORT_DATE
from tests.conftest import LARGE_DATA_SETTINGS
from tests.frames import assert_rows, frame, get_query_plan, rows_of
from tests.sample_sources import january, payment, make_history_row, sources


def generate_skewed_keys(rng, count, *hot_keys):
    return [
        rng.choice(hot_keys) if rng.random() < 0.6 else rng.randrange(40)
        for _ in range(count)
    ]


def side(spark, value_column, keys):
    return frame(
        spark,
        f"key int, {value_column} int",
        *((key, i // 2) for i, key in enumerate(keys)),
    )


@pytest.mark.parametrize(
    ("second", "third"), [("inner", "left"), ("left", "left"), ("left", "inner")]
)
def test_join_spread_matches_standard_join(spark_at_scale, second, third):
    rng = random.Random(1)
    a = side(spark_at_scale, "a", generate_skewed_keys(rng, 400, 1, None, 77))
    b = side(spark_at_scale, "b", generate_skewed_keys(rng, 400, 1, 2, None))
    c = side(spark_at_scale, "c", generate_skewed_keys(rng, 400, 2, 3, 88))
    joined = join_spread("key", JoinSide(a), JoinSide(b, second), JoinSide(c, third))
    assert "_cell" in get_query_plan(joined)
    assert rows_of(joined) == rows_of(a.join(b, "key", second).join(c, "key", third))


def test_join_spread_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    for setting, value in (
        LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ).items():
        session.conf.set(setting, value)
    parents = session.range(100).toDF("key")
    children = session.range(20_000).selectExpr(
        "if(id % 2 = 0, 7, id % 100) AS key", "id"
    )
    joined = join_spread(
        "key", JoinSide(parents, may_be_hot=False), JoinSide(children, "left")
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    unmatched_parent_count = 50
    assert sum(partition_sizes) == 20_000 + unmatched_parent_count
    assert max(partition_sizes) < 20_000 / 4


def test_vehicle_facts_handles_skewed_owners_vouchers_and_histories(spark_at_scale):
    child_ids = range(100, 200)
    application_ids = (1, 2, 3, 4)
    tables = sources(
        spark_at_scale,
        vehicle_applications=[{"id": i, "vehicle_id": i} for i in application_ids],
        owners=[{"id": i, "vehicle_id": 1, "is_current": 2} for i in child_ids],
        vouchers=[
            payment(i, i if i in application_ids else 2, i, "vehicle")
            for i in [*application_ids, *child_ids]
        ],
        application_history_latest=[
            {"application_id": i} for i in [*application_ids, *[3] * len(child_ids)]
        ],
        application_histories=[
            make_history_row(i, 4, 1, january(1), "vehicle") for i in child_ids
        ],
    )
    counts = vehicle_facts(tables, REPORT_DATE).groupBy("application_id").count()
    assert_rows(counts, [(1, 100), (2, 101), (3, 101), (4, 100)])
    assert (count_vehicle_facts(tables), count_vehicle_facts(tables, after_id=2)) == (
        402,
        201,
    )


def test_join_side_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="inner and left"):
        JoinSide(spark.range(1), "full")


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_window_matches_standard_window(spark_at_scale, by):
    rng = random.Random(2)
    keys = generate_skewed_keys(rng, 1200, 1, None)
    rows = [
        (key, rng.choice([None, *range(9)]), i, rng.choice([None] * 60 + [3, -5]))
        for i, key in enumerate(keys)
    ]
    df = frame(spark_at_scale, "key int, time int, id int, value int", *rows)
    sliced_window = SlicedWindow(df, by, ["time", "id"])
    scans = {
        "number": RowNumber(),
        "before": Lag("value"),
        "after": Lead("id"),
        "total": RunningTotal("value"),
        "known": ForwardFill("value"),
    }
    window = Window.partitionBy(*by).orderBy("time", "id")
    window_funcs = [
        F.row_number(),
        F.lag("value"),
        F.lead("id"),
        F.sum(F.zeroifnull("value")),
        F.last("value", True),
    ]
    assert sliced_window.most_slices > 4
    expected = df.select("id", *(func.over(window) for func in window_funcs))
    assert rows_of(sliced_window.scan(df, **scans).select("id", *scans)) == rows_of(
        expected
    )


def test_sliced_window_balances_thousands_of_slices_with_small_query_plan(spark):
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS_SETTING, "50")
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    df = session.range(200_000).selectExpr("1 AS key", "id")
    sliced_window = SlicedWindow(df, ["key"], ["id"])
    session.conf.set("spark.sql.shuffle.partitions", "8")
    result = sliced_window.scan(df, number=RowNumber())
    assert sliced_window.most_slices > 3000
    assert len(get_query_plan(result)) < 100_000
    stats = result.groupBy(sliced_window.slice_column).agg(
        F.count("id"), F.count_if(F.col("number") != F.col("id") + 1)
    )
    assert {tuple(row[1:]) for row in stats.collect()} == {(50, 0)}


def test_rank_rows_assigns_consecutive_positions_in_large_report(spark_at_scale):
    report = spark_at_scale.range(500).selectExpr("id", "id % 7 AS apps")
    expected = sorted(range(500), key=lambda row_id: (-(row_id % 7), row_id))
    assert_rows(
        rank_rows(report, [-F.col("apps"), "id"]).select("position", "id"),
        enumerate(expected, start=1),
    )


def test_join_as_of_matches_brute_force(either_spark):
    rng = random.Random(3)
    times = [None, *range(12)]
    queries = [
        (key, rng.choice(times), i)
        for i, key in enumerate(generate_skewed_keys(rng, 400, 1, None))
    ]
    events = [
        (key, rng.choice(times), i)
        for i, key in enumerate(generate_skewed_keys(rng, 600, 1, None))
    ]

    def get_latest_event(key, as_of):
        candidates = [
            (ts, i)
            for k, ts, i in events
            if None not in (key, as_of, ts) and k == key and ts <= as_of
        ]
        return max(candidates, default=(None, None))

    queries_df = frame(either_spark, "key int, asked int, question int", *queries)
    events_df = frame(either_spark, "key int, happened int, event int", *events)
    joined = join_as_of(queries_df, events_df, ["key"], "asked", "happened", ["event"])
    assert_rows(
        joined,
        [(key, as_of, i, *get_latest_event(key, as_of)) for key, as_of, i in queries],
    )


@pytest.mark.parametrize(("codes", "is_broadcast"), [(5, True), (6, False)])
def test_join_lookup_broadcasts_only_up_to_row_limit(
    spark_at_scale, codes, is_broadcast
):
    lookup = frame(
        spark_at_scale,
        "id int, title string",
        *((code, f"t{code}") for code in range(codes)),
    )
    joined = join_lookup(
        frame(spark_at_scale, "code int", (1,), (99,), (None,)),
        lookup,
        "code",
        "name",
        "known",
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined)) == is_broadcast
    assert_rows(
        joined.select("code", "known", "name"),
        [(1, 1, "t1"), (99, None, None), (None, None, None)],
    )


@pytest.mark.parametrize("entries", [0, 3, 17])
def test_cross_join_catalogue_handles_any_catalogue_size(spark_at_scale, entries):
    joined = cross_join_catalogue(
        spark_at_scale.range(4), spark_at_scale.range(entries).toDF("entry")
    )
    assert_rows(joined, product(range(4), range(entries)))


@pytest.mark.parametrize("parents", [5, 6])
def test_prefilter_by_parent_keys_at_and_above_broadcast_limit(spark_at_scale, parents):
    assert (
        prefilter_by_parent_keys(
            spark_at_scale.range(100), spark_at_scale.range(parents), "id"
        ).count()
        == parents
    )


def rows_per_task(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


def test_citizens_with_same_name_and_dob_are_paired_once_without_skew(
    spark, monkeypatch
):
    joins = []
    monkeypatch.setattr(
        lookalikes,
        "join_spread",
        lambda *args: joins.append(join_spread(*args)) or joins[-1],
    )
    citizens = [(f"{i:013d}", date(1990, 1, 1), "a name") for i in range(1, 1501)]
    pairs = lookalikes.find_similar_citizens(
        frame(spark, "cnic string, dob date, applicant_name string", *citizens)
    )
    assert (
        pairs.filter("citizen_a < citizen_b AND name_distance = 0").count()
        == 1500 * 1499 // 2
    )
    assert any(
        "citizen <" in line
        for line in get_query_plan(pairs).splitlines()
        if line.startswith("Join condition")
    )
    partition_sizes = rows_per_task(joins[-1])
    assert max(partition_sizes) <= sum(partition_sizes) / 4


def test_many_to_many_owner_join_distributes_hot_key_across_partitions(spark):
    ids = range(1000)
    tables = sources(
        spark,
        vehicle_applications=[{"id": i, "vehicle_id": 7} for i in ids],
        owners=[{"id": i, "vehicle_id": 7, "is_current": 2} for i in ids],
        vouchers=[payment(0, 0, system="vehicle")],
        application_history_latest=[{"application_id": 0}],
        application_histories=[
            make_history_row(i, 0, 1, january(1), "vehicle") for i in ids
        ],
    )
    exported = join_current_owners(tables["vehicle_applications"], tables["owners"])
    for partition_sizes in map(
        rows_per_task, (exported, vehicle_facts(tables, REPORT_DATE))
    ):
        assert (
            sum(partition_sizes) == 1000**2
            and max(partition_sizes) <= sum(partition_sizes) / 4
        )
