"""Test impact measures against known values and verify the output written by the publishing jobs."""

import json
from decimal import Decimal

import pytest

from civitally.plans.impact import allocation
from civitally.plans.impact.cube import TotalsMismatchError, publish_cube, refresh_cube
from civitally.plans.impact.cube_store import StoredCube
from civitally.plans.impact.dashboard import publish_dashboard
from civitally.plans.impact.districts import explore_districts, publish_district_profile
from civitally.plans.impact.filters import CubeFilters
from civitally.plans.impact.measures import (
    ImpactRates,
    rounded_measure,
    with_impact_measures,
)
from civitally.plans.impact.refresh import refresh_impact
from civitally.sources.catalog import read_table
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.schemas import CUBE_RECORDS
from tests.frames import (
    FAILURE_MESSAGE,
    assert_rows,
    inject_failure,
    frame,
    rows_of,
    create_sparse_df,
)
from tests.sample_sources import payment, source_table, sources

TARGET_SCHEMA = (
    "system_name string, service string, target_apps bigint, target_revenue bigint"
)
CELL_SCHEMA = "cell string, apps bigint, rev decimal(25,2)"


def load_json_records(directory) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(directory.glob("*.json"))
        for line in file.read_text().splitlines()
    ]


@pytest.fixture
def arms(spark):
    north_row = {
        "district_id_applied_from_title": "north",
        "is_payment_done": 1,
        "total_amount": 50.0,
    }
    return source_table(spark, "arms_applications", north_row, north_row, north_row, {})


def test_impact_measures_match_known_values(spark):
    totals = with_impact_measures(
        frame(spark, "apps bigint, male_apps bigint", (105_124, 104_869), (1, 1))
    )
    integer_measures = [
        "out_of_pocket",
        "visits",
        "hours_saved",
        "paper_saved",
        "water_saved",
        "km_saved",
    ]
    assert_rows(
        totals.select(
            *integer_measures,
            rounded_measure("co2_saved", 2),
            rounded_measure("trees_saved", 2),
        ),
        [
            (
                263_192_500,
                210_248,
                2_522_976,
                315_372,
                9_461_160,
                3_153_720,
                Decimal("1199.99"),
                Decimal("37.85"),
            ),
            (2_500, 2, 24, 3, 90, 30, Decimal("0.01"), 0),
        ],
    )


def test_district_profile_is_written_in_rank_order_with_custom_rates(
    spark, small_dir, tmp_path
):
    applications = read_table(spark, small_dir, "arms_applications")
    publish_district_profile(
        applications, str(tmp_path), ImpactRates(hours=10), rank_by="revenue"
    )
    districts = load_json_records(tmp_path / "districts")
    assert [district["position"] for district in districts] == list(
        range(1, len(districts) + 1)
    )
    assert districts == sorted(districts, key=lambda district: -district["revenue"])
    assert all(
        district["hours_saved"] == 10 * district["apps"] for district in districts
    )
    assert load_json_records(tmp_path / "top_districts") == districts[:15]


def test_explore_districts_estimates_only_when_no_records_match(spark, arms):
    record = {"system_name": "hunting", "ym": "2025-01", "district": "north", "apps": 6}
    cube = create_sparse_df(spark, CUBE_RECORDS, record)
    targets = frame(spark, TARGET_SCHEMA, ("hunting", "permit", 10, 0))

    def query_districts(**filters):
        districts = explore_districts(
            cube, arms, targets, CubeFilters(system="hunting", **filters)
        )
        return districts.select(
            "position", "district", "apps", "is_estimated", "revenue"
        )

    assert_rows(
        query_districts(),
        [(1, "north", 6, False, 300), (2, "Unknown", 3, True, 3 * 930)],
    )
    assert_rows(
        query_districts(period="2024", district="north"), [(1, "north", 8, True, 400)]
    )


def test_publish_dashboard_filters_json_array_input(spark, arms, tmp_path):
    record = {
        "system_name": "arms",
        "ym": "2025-01",
        "district": "north",
        "payment": "Paid",
        "apps": 50_000,
        "rev": 7,
    }
    excluded = [
        record | {"payment": "Pending", "status": "Paid"},
        record | {"system_name": "vehicle"},
    ]
    (tmp_path / "cube.json").write_text(json.dumps([record, *excluded], indent=1))
    filters = CubeFilters(system="arms", payment="Paid")
    output = tmp_path / "out"
    sections = publish_dashboard(
        str(tmp_path / "cube.json"),
        arms,
        frame(spark, TARGET_SCHEMA),
        str(output),
        filters,
    )

    assert_rows(
        sections.filter("section = 'total'").select("tab", "apps", "rev"),
        [("arms", 50_000, 7)],
    )
    assert {
        row["period"]: row["visits"] for row in load_json_records(output / "measures")
    }["2025"] == 100_000
    assert {row["hours_label"] for row in load_json_records(output / "labels")} == {
        "1.20M hrs"
    }
    assert {
        row["district"]: row["apps"] for row in load_json_records(output / "districts")
    }["north"] == 50_000


def test_allocation_truncates_in_double_precision_and_keeps_every_cell(spark, arms):
    targets = frame(
        spark, TARGET_SCHEMA, ("arms", "new", 360, 3600), ("vehicle", "new", 5, 5)
    )
    cube = allocation.allocate_systems(
        targets, arms, ["arms"], {2023: 1.0, 2024: 0.0}, paid_share=0.7
    )
    north = cube.filter("district = 'north' AND ym IN ('2023-10', '2024-01')").select(
        "ym", "payment", "apps", "rev"
    )
    assert_rows(
        north,
        [
            ("2023-10", "Paid", 62, 620),
            ("2023-10", "Pending", 28, 0),
            ("2024-01", "Pending", 1, 0),
        ],
    )
    with pytest.raises(ValueError, match="outside the period"):
        allocation.allocate_systems(targets, arms, year_weights={1999: 1.0})


def test_publish_cube_rejects_mismatched_totals(spark, tmp_path):
    stored = StoredCube(spark, str(tmp_path))
    with pytest.raises(TotalsMismatchError):
        publish_cube(
            frame(spark, CELL_SCHEMA, ("a", 1, Decimal(0))),
            frame(spark, "apps bigint", (2,)),
            stored,
        )
    assert not stored.exists()


def test_refresh_cube_removes_empty_cells_and_is_idempotent(spark, tmp_path):
    stored = ParquetTable(spark, str(tmp_path))
    new_cube = frame(spark, CELL_SCHEMA, ("paid", 1, Decimal(9)))
    stored.replace(frame(spark, CELL_SCHEMA, (None, 1, Decimal(0))))
    assert_rows(
        refresh_cube(stored, new_cube, ["cell"]),
        [(None, 0, 0, -1, 0), ("paid", 1, 9, 1, 9)],
    )
    version = stored.version()
    refresh_cube(stored, new_cube, ["cell"])
    assert (stored.version(), rows_of(stored.read())) == (version, rows_of(new_cube))


def test_refresh_impact_can_be_rerun_after_failure(spark, tmp_path):
    tables = sources(
        spark,
        hunting_applications=[{"id": 1}],
        vouchers=[payment(1, 1, 30), payment(2, 1, 12)],
    )
    failing_tables = tables | {
        "vouchers": inject_failure(tables["vouchers"], "payment_mode", "id = 2")
    }
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        refresh_impact(spark, failing_tables, str(tmp_path))
    impact = refresh_impact(spark, tables, str(tmp_path))
    assert_rows(
        impact.select("system_name", "district", "apps", "revenue"),
        [("hunting", "Unknown", 1, 42)],
    )
    assert (
        ParquetTable(spark, str(tmp_path / "copies" / "hunting_applications"))
        .read()
        .count()
        == 1
    )


@pytest.mark.parametrize("district", ["north", "Unknown"])
def test_district_filter_is_consistent_with_unfiltered_results(
    spark, arms, tmp_path, district
):
    app_counts = (("north", 1), (None, 20), ("Unknown", 300))
    records = [
        {"system_name": "arms", "ym": "2025-01", "district": name, "apps": apps}
        for name, apps in app_counts
    ]
    cube = create_sparse_df(spark, CUBE_RECORDS, *records)
    targets = frame(spark, TARGET_SCHEMA)
    filters = CubeFilters(district=district)
    expected = (
        explore_districts(cube, arms, targets, CubeFilters())
        .filter(f"district = '{district}'")
        .drop("position")
    )
    assert rows_of(
        explore_districts(cube, arms, targets, filters).drop("position")
    ) == rows_of(expected)
    sections = publish_dashboard(cube, arms, targets, str(tmp_path), filters).filter(
        "section = 'total'"
    )
    published_counts = {
        row["apps"]
        for row in [*load_json_records(tmp_path / "districts"), *sections.collect()]
    }
    assert (
        published_counts
        == {expected.first().apps}
        == {1 if district == "north" else 320}
    )
