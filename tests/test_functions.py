"""Edge case tests for column expressions. All IDs and phone numbers are synthetic."""

import random
import struct
from datetime import date, datetime
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from civitally.functions import dates, identity, labels, money, text
from civitally.functions.columns import quoted, sql_string_literal
from tests.frames import assert_expression_results, assert_rows, frame


def test_age_years_truncates_toward_zero(spark):
    ages = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 12, 1): 0,
        date(2026, 2, 28): -1,
        None: None,
    }
    assert_expression_results(
        spark, "date", dates.age_years("x", F.lit(date(2025, 2, 28))), ages
    )


def test_days_between_ignores_time_of_day(spark):
    days = {
        datetime(2025, 1, 1, 23, 59): 1,
        datetime(2025, 1, 2, 23, 59): 0,
        datetime(2025, 1, 4): -2,
    }
    assert_expression_results(
        spark,
        "timestamp_ntz",
        dates.days_between("x", F.lit("2025-01-02 00:00:01")),
        days,
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark_at_scale):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 900_000)
    midnight = F.lit("2025-03-09").cast("timestamp_ntz")
    assert_expression_results(
        spark_at_scale,
        "timestamp_ntz",
        dates.hours_between(midnight, "x"),
        {datetime(2025, 3, 9, 12): 12.0},
    )
    truncated = {
        ts: ts.replace(microsecond=0)
        for ts in (dst_gap_time, datetime(1969, 12, 31, 23, 59, 59, 1))
    }
    assert_expression_results(
        spark_at_scale, "timestamp_ntz", dates.truncate_to_seconds("x"), truncated
    )


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "0000-00-00",
        "0000-01-01",
        "2023-02-29",
        "2024-2-9",
        " 2024-02-29",
        "2024-02-29\n",
        "29/02/2024",
        "",
    ]
    assert_expression_results(
        spark,
        "string",
        dates.parse_strict_date("x"),
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_month_key_to_index_requires_valid_month_key(spark):
    months = {
        "2024-01": 24288,
        "2023-12": 24287,
        "2024-13": None,
        "2024": None,
        "2024-01-05": None,
    }
    assert_expression_results(spark, "string", dates.month_key_to_index("x"), months)


def test_decode_gender_maps_codes_to_titles(spark):
    titles = {1: "Male", 2: "Female", 3: "Transgender", 0: None, None: None}
    assert_expression_results(spark, "int", identity.decode_gender("x"), titles)


def test_national_id_normalization_keeps_leading_zeros_and_strips_punctuation(spark):
    valid = {"01234-5678901-2": "0123456789012", " 01234 5678901 2\n": "0123456789012"}
    invalid = [
        "00000-0000000-0",
        "123456789012",
        "12345678901234",
        "9" * 40,
        "123456789012٣",
        "",
        None,
    ]
    normalized_id = identity.format_national_id(identity.parse_national_id("x"))
    assert_expression_results(
        spark, "string", normalized_id, valid | dict.fromkeys(invalid)
    )


def test_resolve_party_returns_owner_unless_ids_match(spark):
    person_type = "struct<cnic: string, name: string>"
    pairs = frame(
        spark,
        f"label string, applicant {person_type}, owner {person_type}",
        ("equal", ("1", "applicant"), ("1", "owner")),
        ("different", ("1", "applicant"), ("2", "owner")),
        ("both missing", (None, "applicant"), (None, "owner")),
        ("no owner", ("1", "applicant"), None),
    )
    assert_rows(
        pairs.select("label", identity.resolve_party("applicant", "owner")["name"]),
        [
            ("equal", "applicant"),
            ("different", "owner"),
            ("both missing", "owner"),
            ("no owner", None),
        ],
    )


def test_round_to_cents_rounds_half_up_and_nulls_non_finite_values(spark):
    cents = {
        0.125: Decimal("0.13"),
        -0.375: Decimal("-0.38"),
        float("inf"): None,
        float("nan"): None,
    }
    assert_expression_results(spark, "float", money.round_to_cents("x"), cents)


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    ratios = {
        1: Decimal("0.13"),
        -1: Decimal("-0.13"),
        3: Decimal("0.38"),
        0: Decimal("0.00"),
    }
    assert_expression_results(
        spark, "bigint", money.rounded_ratio(F.col("x"), F.lit(8), 2), ratios
    )
    assert_expression_results(
        spark, "bigint", money.rounded_ratio(F.lit(1), F.col("x"), 2), {0: None}
    )


def test_is_paid_requires_date_and_ignores_case_but_not_whitespace(spark):
    statuses = {"paid": True, "PAID": True, " paid": False, "unpaid": False}
    assert_expression_results(
        spark, "string", money.is_paid("x", F.current_date()), statuses
    )
    assert_expression_results(
        spark, "date", money.is_paid(F.lit("paid"), "x"), {None: False}
    )


def test_label_unit_is_selected_before_rounding(spark):
    amounts = {
        999_999_999: "PKR 1000.0M",
        10**9: "PKR 1.00B",
        1_005_000_000: "PKR 1.01B",
        350_000: "PKR 0.4M",
    }
    assert_expression_results(
        spark, "bigint", labels.format_money(F.col("x"), "PKR"), amounts
    )
    distances = {999_999: "999,999 KM", 10**6: "1.00M KM", 0: "0 KM"}
    assert_expression_results(
        spark, "bigint", labels.format_quantity(F.col("x"), "KM"), distances
    )


def test_contains_ignore_case_matches_literally_and_folds_unicode_case(spark):
    expected = {
        "Σ": True,
        "σ": True,
        "is": True,
        "(N": True,
        "": True,
        "%": False,
        ".": False,
    }
    assert_expression_results(
        spark,
        "string",
        text.contains_ignore_case(F.lit("İS ΟΔΟΣ (north)"), F.col("x")),
        expected,
    )


def test_canonicalize_value_converts_binary_to_flag_or_hex(spark):
    expected = {
        b"\x00": "0",
        b"\x07": "1",
        b"": "",
        b"\x00\x00": "0000",
        b"\xab\x01": "ab01",
        None: None,
    }
    assert_expression_results(
        spark, "binary", text.canonicalize_value(F.col("x"), BinaryType()), expected
    )


def test_bulk_fields_are_escaped_exactly_once(spark):
    fields = {
        None: r"\N",
        r"\N": r"\\N",
        "a\tb\r\n": r"a\tb\r\n",
        "": "",
        ' "x" ': ' "x" ',
    }
    assert_expression_results(
        spark, "string", text.format_bulk_field(F.col("x"), StringType()), fields
    )


def test_format_plain_decimal_uses_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(100)]
    numbers = [
        0.0,
        2e23,
        1e7,
        1e-5,
        0.1 + 0.2,
        -72.5,
        *random_doubles,
        *(rng.uniform(0, 100) for _ in range(100)),
    ]
    expected = {
        number: np.format_float_positional(number, trim="0") for number in numbers
    }
    assert_expression_results(
        spark,
        "double",
        text.format_plain_decimal(F.col("x")),
        expected | {float("-inf"): "-inf", None: None},
    )


def test_sql_quoting_escapes_special_characters(spark):
    name = "it's a `odd`.name\\"
    assert_rows(
        spark.range(1).toDF(name).selectExpr(quoted(name), sql_string_literal(name)),
        [(0, name)],
    )
