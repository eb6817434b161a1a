"""Lossless round-trip tests for CSV, JSON and bulk-load text. Edge-case and malformed inputs are synthetic."""

import json
import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from civitally.plans.exports.file_exports import export_sorted, extract_id_windows
from civitally.sources.bulk_text import write_bulk_text
from civitally.sources.csv_staging import read_csv, write_csv
from civitally.sources.json_records import (
    read_json_records,
    write_json_arrays,
    write_json_lines,
)
from tests.frames import assert_rows, frame
from tests.hard_tables import EDGE_CASE_TEXTS

TEXTS = [
    None,
    *EDGE_CASE_TEXTS,
    "\r",
    '"',
    '""',
    "#note",
    "\x00",
    "a\x00b",
    "\ufeff",
    "\x85\u2028",
    "x" * 100_000,
]
SCHEMA = "id int, text string, at timestamp_ntz, amount decimal(15,2)"
ROWS = [
    (n, text, datetime(2025, 3, 9, 2, 30, 0, n), Decimal("9999999999999.99"))
    for n, text in enumerate(TEXTS)
]


def test_csv_round_trip(spark_at_scale, tmp_path):
    write_csv(
        frame(spark_at_scale, SCHEMA, *ROWS), str(tmp_path / "csv"), rows_per_file=2
    )
    assert_rows(read_csv(spark_at_scale, str(tmp_path / "csv"), SCHEMA), ROWS)
    assert all(
        file.read_bytes().startswith(b"id,text,at,amount\n")
        for file in tmp_path.glob("csv/*.csv")
    )


def test_json_arrays_and_json_lines_round_trip(spark_at_scale, tmp_path):
    df = frame(spark_at_scale, SCHEMA, *ROWS)
    folder = tmp_path / "json records"
    write_json_arrays(df, str(folder / "arrays"), records_per_file=3)
    write_json_lines(df, str(folder / "lines"))
    assert sum(
        len(json.loads(file.read_bytes())) for file in folder.glob("arrays/part-*")
    ) == len(ROWS)
    assert_rows(read_json_records(spark_at_scale, str(folder), SCHEMA), ROWS * 2)


def test_reads_json_from_external_writers(spark, tmp_path):
    (tmp_path / "indented.json").write_text(
        json.dumps([{"id": 1}, {"id": 2, "text": None}], indent=2)
    )
    (tmp_path / "one line.json").write_text(
        json.dumps([{"id": 3, "text": "é"}, {"id": 4, "unknown": 0}])
    )
    df = read_json_records(spark, str(tmp_path), "id int, text string")
    assert_rows(df, [(1, None), (2, None), (3, "é"), (4, None)])


@pytest.mark.parametrize(
    "content",
    [
        '{"id": 1}\n{"id": ',
        '{"id": "one"}',
        '[\n{"id": 1},\n{"id": 2}',
        '[\n{"id": 1}\n]\n{"id": 2}',
    ],
)
def test_malformed_json_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.json").write_text(content)
    with pytest.raises(Exception, match="damaged.json"):
        read_json_records(spark, str(tmp_path), "id int").collect()


def test_bulk_text_can_be_split_and_unescaped(spark, tmp_path):
    def unescape(field):
        escapes = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}
        return (
            None
            if field == r"\N"
            else re.sub(r"\\(.)", lambda match: escapes[match[1]], field)
        )

    write_bulk_text(frame(spark, SCHEMA, *ROWS), str(tmp_path / "bulk"))
    lines = [
        line
        for file in tmp_path.glob("bulk/part-*")
        for line in file.read_bytes().decode().split("\n")[:-1]
    ]
    parsed_rows = Counter(tuple(map(unescape, line.split("\t"))) for line in lines)
    assert parsed_rows == Counter(
        (str(n), text, "2025-03-09 02:30:00", str(amount))
        for n, text, _, amount in ROWS
    )


def test_sorted_export_is_globally_ordered_by_file_name(spark_at_scale, tmp_path):
    df = spark_at_scale.range(900).selectExpr(
        "if(id % 3 = 0, 5, nullif(id % 11, 0)) AS key", "id"
    )
    export_sorted(df, ["key", "id"], str(tmp_path / "export"))
    files = sorted(tmp_path.glob("export/*/*.parquet"))
    written = [
        tuple(row.values())
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 10
    assert written == [
        (position, *row)
        for position, row in enumerate(df.orderBy("key", "id").collect(), start=1)
    ]


def test_extract_respects_id_bounds(spark, tmp_path):
    source_df = frame(spark, "id bigint", *zip([-9, -3, -3, 1, 2, 40, 41]))
    windows = extract_id_windows(
        source_df, str(tmp_path / "landing"), width=5, first=-3, last=40
    )
    assert_rows(
        windows, [(-3, 1, 3, 2, -3, 1), (2, 6, 1, 1, 2, 2), (37, 41, 1, 1, 40, 40)]
    )
