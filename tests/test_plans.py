"""Query plan tests for predicate pushdown, column pruning and partial aggregation before shuffles."""

import re

from civitally.operators.dedup import keep_last
from civitally.operators.ordered import keyset_page
from civitally.plans.audits.sampling import district_audit_sample
from civitally.plans.impact.districts import arms_district_totals
from civitally.plans.impact.filters import tally_slice
from civitally.plans.sync.hunting_history import sync_hunting_history
from civitally.plans.sync.vehicle_facts import vehicle_facts
from civitally.plans.systems import REPORT_DATE
from civitally.sources.catalog import ParquetTables, read_table
from civitally.sources.parquet_table import ParquetTable
from tests.frames import get_query_plan, watching_writes


def get_pushed_filters(df) -> list[str]:
    return re.findall(r"PushedFilters: (.*)", get_query_plan(df))


def test_id_high_water_mark_is_pushed_down_to_all_four_vehicle_tables(spark, small_dir):
    plan = get_query_plan(
        vehicle_facts(ParquetTables(spark, small_dir), REPORT_DATE, after_id=123)
    )
    scans = re.findall(r"(\w+)\.parquet\]\nPushedFilters: (.*)", plan)
    assert (
        len({table for table, pushed_filters in scans if "id,123)" in pushed_filters})
        == 4
    )
    assert {
        table for table, pushed_filters in scans if "id,123)" not in pushed_filters
    } == {"owners", "lookups"}


def test_dashboard_filters_are_pushed_down(spark, small_dir):
    (pushed_filters,) = get_pushed_filters(tally_slice(spark, small_dir))
    assert "EqualTo(system_name,vehicle)" in pushed_filters
    assert "StringStartsWith(ym,2025)" in pushed_filters


def test_keyset_page_pushes_down_cursor_and_avoids_global_sort(spark, small_dir):
    page_df = keyset_page(
        read_table(spark, small_dir, "arms_applications"), "id", 10, after=50
    )
    assert "GreaterThan(id,50)" in get_pushed_filters(page_df)[0]
    assert "TakeOrderedAndProject" in get_query_plan(page_df)


def test_arms_district_totals_prunes_scan_to_four_columns(spark, small_dir):
    plan = get_query_plan(
        arms_district_totals(read_table(spark, small_dir, "arms_applications"))
    )
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, small_dir):
    assert "partial_max_by" in get_query_plan(
        keep_last(read_table(spark, small_dir, "vouchers"), ["application_id"], ["id"])
    )


def test_audit_sample_applies_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_query_plan(district_audit_sample(spark, small_dir)),
    )


def test_incremental_hunting_sync_scans_history_once(spark, small_dir, tmp_path):
    tables = ParquetTables(spark, small_dir)
    destination = ParquetTable(spark, str(tmp_path))
    plans = []
    sync_hunting_history(tables, destination, REPORT_DATE)
    with watching_writes(spark, plans.append):
        assert sync_hunting_history(
            tables, destination, REPORT_DATE, reread_mark_day=True
        ).loaded
    assert "".join(plans).count("application_histories.parquet") == 1
