"""Tests for the stored cube: partition pruning when slicing and partition overwrites when restating."""

from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from civitally.plans.impact.cube import TotalsMismatchError, publish_cube
from civitally.plans.impact.cube_store import RestatedMonth, StoredCube
from civitally.plans.impact.filters import CubeFilters, slice_cube
from civitally.plans.impact.restatement import aggregate_to_cells, restate_months
from civitally.sources.destination import DestinationError
from civitally.sources.schemas import CUBE_RECORDS
from tests.frames import (
    FAILURE_MESSAGE,
    assert_rows,
    inject_failure,
    frame,
    rows_of,
    create_sparse_df,
)

MONTHS = list(product(["arms", "vehicle"], ["2024-12", "2025-01", "2025-02"]))
# Partition values that can't be used directly as directory names.
EDGE_CASE_MONTHS = [
    ("arms", None),
    ("arms", ""),
    ("arms", "2025-01\n"),
    ("Arms", "2025-01"),
    ("../é=" * 99, "2025/1"),
]


def records(spark, months, apps=1):
    cells = product(months, [("north", "Female"), (None, "Male")])
    rows = (
        {"system_name": s, "ym": ym, "district": d, "gender": g, "apps": apps}
        for (s, ym), (d, g) in cells
    )
    return create_sparse_df(
        spark, CUBE_RECORDS, *(row | {"rev": Decimal(apps)} for row in rows)
    )


def get_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


@pytest.fixture
def cube(spark, tmp_path):
    cube = StoredCube(spark, str(tmp_path / "the cube"))
    assert cube.replace(
        aggregate_to_cells(records(spark, [*MONTHS, *MONTHS]))
    ) == 2 * len(MONTHS)
    return cube


def test_slice_prunes_partitions_by_system_and_period(cube):
    def list_partitions(**filters):
        return sorted(
            file.split("/")[-3:-1]
            for file in cube.slice(CubeFilters(**filters)).inputFiles()
        )

    assert list_partitions(system="arms", period="2025") == [
        ["system=arms", f"month=2025-0{month}"] for month in (1, 2)
    ]
    assert [
        len(list_partitions(system="vehicle")),
        len(list_partitions(period="2024-1")),
        len(list_partitions(gender="Male")),
    ] == [3, 2, 6]
    assert list_partitions(system="hunting") == []


def test_slices_match_plain_filters_with_edge_case_partition_values(spark, cube):
    restate_months(cube, records(spark, EDGE_CASE_MONTHS))
    expected_df = aggregate_to_cells(
        records(spark, [*MONTHS, *MONTHS, *EDGE_CASE_MONTHS])
    )
    for system, period, gender in [
        ("ALL", "ALL", "ALL"),
        ("arms", "2025-01", "Male"),
        ("Arms", "", "ALL"),
    ]:
        filters = CubeFilters(system, period, gender)
        assert rows_of(cube.slice(filters).drop("restated")) == rows_of(
            slice_cube(expected_df, filters)
        )


def test_restatement_overwrites_only_affected_month_partitions(spark, cube):
    before_df = cube.read()
    mtimes = get_file_mtimes(cube.name)
    corrections_df = records(
        spark, [("arms", "2025-01"), ("driving", None)], apps=7
    ).filter("gender = 'Male'")
    expected = [
        RestatedMonth("arms", "2025-01", 2, 1),
        RestatedMonth("driving", None, 0, 1),
    ]
    assert restate_months(cube, corrections_df) == expected
    restated_df = (
        cube.read().filter("restated").select("system_name", "ym", "district", "apps")
    )
    assert_rows(
        restated_df,
        [("arms", "2025-01", "Unknown", 7), ("driving", None, "Unknown", 7)],
    )
    unaffected_df = before_df.filter("system_name != 'arms' OR ym != '2025-01'")
    assert rows_of(cube.read().filter("NOT restated")) == rows_of(unaffected_df)
    assert len(set(before_df.inputFiles()) - set(cube.read().inputFiles())) == 1
    assert mtimes.items() <= get_file_mtimes(cube.name).items()

    mtimes = get_file_mtimes(cube.name)
    assert (
        restate_months(cube, corrections_df)
        == restate_months(cube, records(spark, []))
        == []
    )
    assert get_file_mtimes(cube.name) == mtimes


def test_failed_run_leaves_existing_cube_unchanged(spark, cube):
    mtimes = get_file_mtimes(cube.name)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        restate_months(
            cube,
            inject_failure(records(spark, MONTHS, apps=9), "apps", "ym = '2025-02'"),
        )
    with pytest.raises(TotalsMismatchError):
        publish_cube(records(spark, MONTHS), frame(spark, "apps bigint", (0,)), cube)
    assert get_file_mtimes(cube.name) == mtimes
    with pytest.raises(DestinationError, match="doesn't exist"):
        restate_months(StoredCube.in_workspace(spark), records(spark, MONTHS))
