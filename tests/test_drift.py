"""Tests for schema evolution across extracts and rejection of incompatible changes."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from civitally.operators.drift import can_represent_losslessly
from civitally.operators.shaping import to_struct_type
from civitally.plans.exports.drifting_load import (
    DriftLoadResult,
    get_drift_report_table,
    load_extracts,
)
from civitally.sources.parquet_table import ParquetTable
from tests.frames import assert_rows, frame

# Maps each target type to the other listed types that it can represent losslessly.
SAFE_SOURCE_TYPES = {
    "tinyint": "decimal(2,0)",
    "smallint": "tinyint decimal(2,0)",
    "int": "tinyint smallint decimal(2,0) decimal(8,0)",
    "bigint": "tinyint smallint int decimal(2,0) decimal(8,0) decimal(18,0)",
    "float": "tinyint smallint decimal(2,0)",
    "double": "tinyint smallint int float decimal(2,0) decimal(8,0)",
    "decimal(2,0)": "",
    "decimal(8,0)": "tinyint smallint decimal(2,0)",
    "decimal(18,0)": "tinyint smallint int decimal(2,0) decimal(8,0)",
    "decimal(19,0)": "tinyint smallint int bigint decimal(2,0) decimal(8,0) decimal(18,0)",
    "decimal(11,2)": "tinyint smallint decimal(2,0) decimal(8,0)",
    "decimal(12,4)": "tinyint smallint decimal(2,0) decimal(8,0)",
    "decimal(14,4)": "tinyint smallint int decimal(2,0) decimal(8,0) decimal(11,2) decimal(12,4)",
    "timestamp_ntz": "date",
    "array<struct<a:bigint>>": "array<struct<a:int>>",
    **dict.fromkeys(
        "date timestamp string binary boolean array<struct<a:int>> array<struct<b:int>>".split(),
        "",
    ),
}


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "table"))


@pytest.fixture
def extract(spark, tmp_path_factory):
    def write_extract(schema, *rows):
        path = str(tmp_path_factory.mktemp("extract") / "an extract")
        frame(spark, schema, *rows).write.parquet(path)
        return path

    return write_extract


def test_lossless_type_compatibility(spark):
    types = {
        name: to_struct_type(f"x {name}")[0].dataType for name in SAFE_SOURCE_TYPES
    }
    for name, target in types.items():
        assert {
            source
            for source in types
            if can_represent_losslessly(target, types[source])
        } == {name, *SAFE_SOURCE_TYPES[name].split()}


def test_loads_added_dropped_and_widened_columns_and_rejects_lossy_changes(
    table, extract, caplog
):
    paths = [
        extract("id int, fee decimal(5,2), note string", (1, Decimal("0.25"), "")),
        extract(
            "day date, FEE decimal(9,4), id bigint",
            (date(2025, 3, 9), Decimal("0.0001"), 2**63 - 1),
        ),
        extract("id double, note int, unseen string", (3.0, 3, "refused")),
        extract(
            "id smallint, day timestamp_ntz", (4, datetime(2025, 3, 9, 2, 30, 0, 1))
        ),
        extract("id bigint, `a.b` binary"),
        extract("id bigint, extract_no int", (6, 6)),
    ]
    assert load_extracts(paths, table) == DriftLoadResult(
        3, [1, 2, 4, 5], {3: ["id", "note"], 6: ["extract_no"]}, []
    )
    assert (
        "column='id', change='refused', table_type='bigint', offered_type='double'"
        in caplog.text
    )
    assert table.layout() == to_struct_type(
        "id bigint, fee decimal(9,4), note string, extract_no int, day timestamp_ntz, `a.b` binary"
    )
    assert_rows(
        table.read().drop("a.b"),
        [
            (1, Decimal("0.25"), "", 1, None),
            (2**63 - 1, Decimal("0.0001"), None, 2, datetime(2025, 3, 9)),
            (4, None, None, 4, datetime(2025, 3, 9, 2, 30, 0, 1)),
        ],
    )
    assert_rows(
        get_drift_report_table(table).read().filter("extract_no < 4"),
        [
            (2, "id", "widened", "int", "bigint"),
            (2, "fee", "widened", "decimal(5,2)", "decimal(9,4)"),
            (2, "note", "dropped", "string", None),
            (2, "day", "added", None, "date"),
            (3, "id", "refused", "bigint", "double"),
            (3, "note", "refused", "string", "int"),
        ],
    )


def test_subsequent_runs_skip_loaded_extracts_and_rewrite_only_to_widen_types(
    table, extract
):
    first = extract("id int", (1,))
    second = extract("id int, name string", (2, "two"))
    load_extracts([first], table)
    files = set(table.read().inputFiles())
    assert load_extracts([first, second, second], table) == DriftLoadResult(
        1, [2], {}, [f"file:{first}"]
    )
    assert load_extracts([extract("id string", ("x",))], table).refused == {3: ["id"]}
    assert files < set(table.read().inputFiles())
    version = table.version()
    assert load_extracts([second], table).rows == 0 and table.version() == version
    assert load_extracts([extract("id bigint", (2**40,))], table).rows == 1
    assert_rows(table.read(), [(1, 1, None), (2, 2, "two"), (2**40, 4, None)])
    assert_rows(
        get_drift_report_table(table).read().select("extract_no"), zip([2, 3, 4, 4])
    )
