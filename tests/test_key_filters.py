"""Test Bloom filter semi-joins and range checksums against plain set operations."""

import pytest
from pyspark.sql import functions as F

from civitally.operators.bloom import MAX_FILTER_BYTES_KEY, BloomFilter
from civitally.operators.checksums import (
    RangeLevelStats,
    find_mismatched_keys,
    reconcile_ranges,
)
from civitally.operators.joins import (
    DEFAULT_MAX_BROADCAST_ROWS,
    MAX_BROADCAST_ROWS_SETTING,
    prefilter_by_parent_keys,
)
from civitally.operators.key_sets import key_set_for
from tests.frames import assert_rows, frame, get_query_plan, count_shuffled_rows


def test_prefilter_reduces_shuffle_when_delta_exceeds_broadcast_limit(spark):
    session = spark.newSession()
    parent_count = DEFAULT_MAX_BROADCAST_ROWS + 1
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    children = session.range(0, 100 * parent_count, 1, 16)
    delta = session.range(0, 100 * parent_count, 100)
    joined = (
        delta.join(prefilter_by_parent_keys(children, delta, "id"), "id")
        .groupBy()
        .count()
    )
    assert 2 * parent_count < count_shuffled_rows(joined) < 0.025 * 100 * parent_count
    assert joined.collect()[0][0] == parent_count and "Python" not in get_query_plan(
        joined
    )


@pytest.mark.parametrize(
    "kinds",
    [("int", "bigint"), ("bigint", "string"), ("string", "string"), ("double", "int")],
)
def test_bloom_filter_has_no_false_negatives_with_mixed_types_and_nulls(spark, kinds):
    numbers = spark.range(-500, 500).select(F.nullif("id", F.lit(3)).alias("id"))
    keys = numbers.filter("id % 3 = 0 OR id IS NULL").select(
        F.col("id").cast(kinds[0]).alias("a.key")
    )
    df = numbers.select(F.col("id").cast(kinds[1]).alias("a key"), "id")
    assert_rows(
        BloomFilter(keys, 400).matches(df, "a key").select("id"),
        zip(set(range(-498, 500, 3)) - {3}),
    )
    assert BloomFilter(keys.limit(0), 0).candidates(df, "a key").isEmpty()


@pytest.mark.parametrize(
    ("max_bytes", "least", "most"),
    [(1 << 20, 1000, 1030), (640, 1100, 4000), (64, 10**4, 10**4)],
)
def test_smaller_bloom_filter_yields_more_false_positives(
    spark, max_bytes, least, most
):
    session = spark.newSession()
    session.conf.set(MAX_FILTER_BYTES_KEY, max_bytes)
    bloom_filter = BloomFilter(session.range(1000), 1000)
    df = session.range(10_000)
    assert least <= bloom_filter.candidates(df, "id").count() <= most
    assert bloom_filter.matches(df, "id").count() == 1000


@pytest.mark.parametrize(
    ("max_bytes", "nulls", "is_joined"),
    [(640, 0, False), (1 << 20, 2, False), (64, 1, True)],
)
def test_key_set_is_exact_regardless_of_false_positive_rate(
    spark, max_bytes, nulls, is_joined
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, 900)
    session.conf.set(MAX_FILTER_BYTES_KEY, max_bytes)
    key_ids = [*range(1000), *[None] * nulls]
    row_ids = [*range(500, 3000), None] * 2
    keys, df = (frame(session, "id bigint", *zip(ids)) for ids in (key_ids, row_ids))
    with key_set_for(df, keys, len(key_ids)) as key_set:
        assert_rows(
            key_set.inside(df), [(row_id,) for row_id in row_ids if row_id in key_ids]
        )
        assert_rows(
            key_set.outside(df),
            [(row_id,) for row_id in row_ids if row_id not in key_ids],
        )
        assert ("SortMergeJoin" in get_query_plan(key_set.outside(df))) == is_joined


def test_equal_tables_reconcile_at_coarsest_level(spark):
    schema = "id bigint, x double, y string"
    nan = float("nan")
    source = frame(spark, schema, (-(2**63), nan, None), (2**63 - 1, 0.0, ""))
    target = frame(spark, schema, (2**63 - 1, -0.0, ""), (-(2**63), nan, None))
    result = reconcile_ranges(source, target.select("y", "x", "id"), "id", [7, 1])
    assert result.ranges.isEmpty() and result.levels == [
        RangeLevelStats(7, 2, 4, 0),
        RangeLevelStats(1, 0, 0, 0),
    ]
    for invalid_widths in ([], [10, 3], [1, 10], [5, 5], [0]):
        with pytest.raises(ValueError):
            reconcile_ranges(source, target, "id", invalid_widths)


def test_find_mismatched_keys_detects_different_duplicate_counts(spark):
    source = frame(
        spark,
        "k int, v string",
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, None),
        (None, "c"),
        (3, "d"),
        (3, "e"),
    )
    target = frame(
        spark,
        "k int, v string",
        (1, "a"),
        (1, "b"),
        (1, "b"),
        (2, ""),
        (3, "e"),
        (3, "d"),
    )
    assert_rows(
        find_mismatched_keys(source, target, "k"), [(1, 3, 3), (2, 1, 1), (None, 1, 0)]
    )
