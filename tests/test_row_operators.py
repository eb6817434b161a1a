"""Tests for schema conformance, deduplication, upserts, high-water marks and validation."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.operators import incremental, merge, shaping
from civitally.operators.dedup import keep_first, keep_last
from civitally.operators.incremental import HighWaterMarks
from civitally.operators.validation import derive_validation_rules
from civitally.sources.source import Source
from tests.frames import assert_rows, frame, rows_of


def ids(spark, *values):
    return frame(spark, "id bigint", *((value,) for value in values))


def test_conform_to_schema_reorders_casts_fills_and_drops_columns(spark):
    source_df = frame(spark, "extra int, b string, a int", (9, "7", 1))
    conformed_df = shaping.conform_to_schema(
        source_df,
        "a bigint, b int, absent date, c int",
        {"c": "a", "a": F.col("extra") + 1},
    )
    assert conformed_df.dtypes == [
        ("a", "bigint"),
        ("b", "int"),
        ("absent", "date"),
        ("c", "int"),
    ]
    assert_rows(conformed_df, [(10, 7, None, 1)])


def test_deduplicate_column_names_skips_existing_suffixes(spark):
    duplicate_names_df = frame(spark, "a int, b int, c int, d int", (1, 2, 3, 4)).toDF(
        "a", "A_2", "A", "a_2"
    )
    assert shaping.deduplicate_column_names(duplicate_names_df).columns == [
        "a",
        "A_2",
        "A_3",
        "a_2_2",
    ]


def test_normalize_nulls_is_idempotent_and_preserves_whitespace(spark):
    raw_df = frame(
        spark,
        "text string, score double, fee int",
        ("", float("nan"), None),
        (" ", 1.5, 3),
    )
    cleaned_df = shaping.normalize_nulls(raw_df, {"fee": 0})
    assert_rows(cleaned_df, [(None, None, 0), (" ", 1.5, 3)])
    assert rows_of(shaping.normalize_nulls(cleaned_df, {"fee": 0})) == rows_of(
        cleaned_df
    )


def test_deduplication_keeps_whole_rows_and_groups_null_keys(spark):
    rows = [(1, 1, "old"), (1, 2, None), (None, None, "a"), (None, 5, "b")]
    versions_df = frame(spark, "key int, seq int, value string", *rows)
    assert_rows(
        keep_last(versions_df, ["key"], ["seq"], copies=row_count()),
        [(1, 2, None, 2), (None, 5, "b", 2)],
    )
    assert_rows(
        keep_first(versions_df, ["key"], ["seq"]), [(1, 1, "old"), (None, None, "a")]
    )


def test_upsert_overwrites_with_nulls_and_is_idempotent(spark):
    schema = "key int, a string, b string"
    target_df = frame(spark, schema, (1, "a", "b"), (2, "a", "b"), (None, "a", "b"))
    delta_df = frame(spark, schema, (1, None, "B"), (3, "A", "B"), (None, "A", "B"))
    merged_df = merge.upsert(target_df, delta_df, ["key"])
    assert_rows(
        merged_df, [(1, None, "B"), (2, "a", "b"), (3, "A", "B"), (None, "A", "B")]
    )
    assert rows_of(merge.upsert(merged_df, delta_df, ["key"])) == rows_of(merged_df)
    partial_update_df = merge.upsert(target_df, delta_df, ["key"], update=["a"])
    assert_rows(
        partial_update_df,
        [(1, None, "b"), (2, "a", "b"), (3, "A", "B"), (None, "A", "b")],
    )


def test_high_water_marks_compare_string_ids_numerically_and_are_independent(spark):
    df = frame(
        spark,
        "id string, changed date",
        ("9", date(2025, 5, 1)),
        ("10", date(2025, 1, 1)),
    )
    assert incremental.get_high_water_marks(df, "id", "changed") == HighWaterMarks(
        2, 9, 10, date(2025, 5, 1)
    )
    assert incremental.get_high_water_marks(
        df.limit(0), "id", "changed"
    ) == HighWaterMarks(0, None, None, None)
    assert_rows(incremental.delta_by_id(df, "id", 9).select("id"), [("10",)])


def test_delta_without_high_water_mark_includes_zero_and_negative_ids(spark):
    assert_rows(
        incremental.delta_by_id(ids(spark, -1, 0, 1), "id", None), [(-1,), (0,), (1,)]
    )
    assert_rows(incremental.delta_by_id(ids(spark, -1, 0, 1), "id", 0), [(1,)])


def test_timestamp_high_water_mark_is_exclusive_and_timezone_naive(spark_at_scale):
    high_water_mark = datetime(2025, 3, 9, 2, 30)
    later_timestamp = high_water_mark.replace(microsecond=1)
    df = frame(
        spark_at_scale,
        "changed timestamp_ntz",
        (high_water_mark,),
        (later_timestamp,),
        (None,),
    )
    assert_rows(
        incremental.delta_since(df, "changed", high_water_mark), [(later_timestamp,)]
    )


def test_chunks_cover_every_id_once_and_skip_gaps(spark):
    source = Source(ids(spark, -2, 0, 1, 10**12, 10**12 + 1, 10**13))
    chunks = source.chunks("id", -2, 10**12 + 5, width=3)
    ids_per_chunk = [
        sorted(row.id for row in source.between("id", *chunk).collect())
        for chunk in chunks
    ]
    assert ids_per_chunk == [[-2, 0], [1], [10**12, 10**12 + 1]]
    with pytest.raises(ValueError, match="at least one id"):
        list(source.chunks("id", 0, 5, width=0))


def test_validation_rules_are_derived_from_destination_schema(spark):
    rows = [
        (1, "ab", "2000-01-01"),
        (None, "abc", None),
        (3, "abc", None),
        (4, None, "0000-00-00"),
    ]
    df = frame(spark, "id int, code string, born string", *rows)
    rules = derive_validation_rules(
        df.schema,
        shaping.to_struct_type("id bigint, code varchar(2), born date"),
        ["id"],
    )
    assert_rows(rules.accepted(df), [(1, "ab", date(2000, 1, 1))])
    expected_reasons = [(None, "missing_id"), (3, "code_too_long"), (4, "bad_born")]
    assert_rows(rules.rejected(df).select("id", "reason"), expected_reasons)
