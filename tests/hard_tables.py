"""Generate empty and adversarial variants of the test tables. All edge-case values are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Maps each table to its (non-nullable columns, key columns). All other columns are unconstrained.
TABLE_CONSTRAINTS = {
    "vehicle_applications": (["id"], ["id"]),
    "hunting_applications": (["id"], ["id"]),
    "application_histories": (["id", "source_db"], ["id"]),
    "application_history_latest": (["application_id"], []),
    "vouchers": (["id", "source_db"], ["id"]),
    "owners": (["id"], ["id"]),
    "lookups": (["id", "list_name"], ["id", "list_name"]),
    "arms_applications": (["id"], ["id"]),
    "arms_mirror": (["id"], ["id"]),
    "driving_licenses": (["id", "updated_at"], ["id", "updated_at"]),
    "office_tallies": (["apps", "payment", "rev", "status", "system_name", "ym"], []),
    "service_targets": (
        ["service", "system_name", "target_apps", "target_revenue"],
        ["service", "system_name"],
    ),
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "ALL",
        "Unknown",
        "NULL",
        "\\N",
        "a\tb\r\nc\\",
        "\"q\", 'r'",
        "[\n",
        "Ünï😀",
        "é",
        "%_",
        "male",
    ),
    *(
        "PAID",
        " paid",
        "2025",
        "2025-13",
        "2024-02\n",
        "0000-01-01",
        "2001-02-29",
        "12\n",
        "٣",
        "0000000000000",
    ),
    *("İZ ΟΔΟΣ", "9999-12", "0001-01-01"),
]
EDGE_CASE_VALUES = {
    pa.string(): EDGE_CASE_TEXTS,
    pa.int64(): [0, -1, 1, 2, 10**12],
    pa.int32(): [0, -1, 2, 3, 2**31 - 1],
    pa.int16(): [0, -1, 1, 2, 3],
    pa.float32(): [
        float("nan"),
        float("inf"),
        float("-inf"),
        0.125,
        -0.375,
        1.005,
        3e9,
    ],
    pa.float64(): [
        float("nan"),
        float("inf"),
        float("-inf"),
        0.1 + 0.2,
        1e15,
        0.0005,
        -12345678.5,
    ],
    pa.decimal128(15, 2): [
        Decimal("0.00"),
        Decimal("-0.01"),
        Decimal("999999999.99"),
        Decimal("-50000.00"),
    ],
    pa.date32(): [
        date(1500, 3, 1),
        date(1582, 10, 10),
        date(2000, 2, 29),
        date(2026, 1, 1),
        date(2999, 12, 31),
    ],
    pa.timestamp("us"): [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30, 0, 1),
        datetime(2026, 1, 1),
        datetime(2026, 8, 31, 23, 59, 59, 999_999),
        datetime(1582, 10, 10, 12),
    ],
    pa.binary(): [b"", b"\x00", b"\x02", b"\x00\x00", b"\xff\x0a"],
    pa.bool_(): [True, False],
}

# Columns in which a single hot key is assigned to about a third of the rows.
SKEWED_COLUMNS = {
    "application_histories": ["application_id"],
    "vehicle_applications": ["vehicle_id", "contact", "dob"],
    "owners": ["cnic"],
    "driving_licenses": ["previous_id"],
}

_ID_COLUMNS = ("id", "application_id", "previous_id")


def write_empty_tables(source: Path, target: Path) -> None:
    for name in TABLE_CONSTRAINTS:
        pq.write_table(
            pq.read_schema(source / f"{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )


def write_adversarial_tables(source: Path, target: Path, seed: int = 0) -> None:
    """Write shuffled tables with negative ids, hot keys, nulls and edge-case values, preserving their constraints."""
    rng = random.Random(seed)
    for name, (required_cols, key_cols) in TABLE_CONSTRAINTS.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        hot_keys = {
            column: next(row[column] for row in rows if row[column])
            for column in SKEWED_COLUMNS.get(name, [])
        }
        for row in rows:
            row |= {
                column: value
                for column, value in hot_keys.items()
                if rng.random() < 1 / 3
            }
            if name != "lookups":
                row |= {
                    column: row[column] - 3000
                    for column in _ID_COLUMNS
                    if row.get(column) is not None
                }
            for field in (
                field for field in table.schema if field.name not in key_cols
            ):
                if rng.random() < 0.08:
                    row[field.name] = rng.choice(EDGE_CASE_VALUES[field.type])
                elif field.name not in required_cols and rng.random() < 0.05:
                    row[field.name] = None
        if key_cols:
            # Rows that share a key must remain exact duplicates.
            first_row_by_key: dict[tuple, dict] = {}
            rows = [
                first_row_by_key.setdefault(
                    tuple(row[column] for column in key_cols), row
                )
                for row in rows
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
