"""Tests that incrementally syncing joined tables from source changes matches a full rebuild."""

from collections import ChainMap
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from civitally.operators.changes import Changes
from civitally.operators.shaping import union_with_source
from civitally.plans.sync import vehicle_changes
from civitally.plans.sync.hunting_backfill import backfill_hunting_history
from civitally.plans.sync.hunting_history import (
    build_paid_history,
    sync_hunting_history,
)
from civitally.plans.sync.hunting_snapshot import build_snapshot, sync_hunting_snapshot
from civitally.plans.sync.vehicle_backfill import backfill_vehicle_facts
from civitally.plans.sync.vehicle_changes import (
    sync_vehicle_changes,
    get_affected_applications,
)
from civitally.plans.sync.vehicle_facts import (
    FACT_SCHEMA,
    sync_vehicle_facts,
    vehicle_facts,
)
from civitally.plans.systems import REPORT_DATE
from civitally.sources.catalog import ParquetTables
from civitally.sources.destination import DestinationError, SwapCounts
from civitally.sources.parquet_table import ParquetTable
from tests.frames import (
    FAILURE_MESSAGE,
    assert_rows,
    inject_failure,
    get_query_plan,
    rows_of,
)
from tests.sample_sources import (
    january,
    payment,
    make_history_row,
    source_table,
    sources,
)


def make_vehicle_voucher(voucher_id, application_id, **overrides):
    return payment(voucher_id, application_id, system="vehicle") | overrides


def step(history_id, application_id, **overrides):
    return (
        make_history_row(history_id, application_id, 1, january(2), "vehicle")
        | overrides
    )


def owner(owner_id, vehicle_id, is_current=1, cnic="1"):
    return {
        "id": owner_id,
        "vehicle_id": vehicle_id,
        "is_current": is_current,
        "cnic": cnic,
    }


UNCHANGED = {
    "vehicle_applications": [
        {"id": app_id, "vehicle_id": min(app_id, 13)} for app_id in range(15)
    ],
    "application_history_latest": [{"application_id": app_id} for app_id in range(15)],
}
# Each case is (row before, row after, affected application IDs). None means the row does not exist.
CHANGES = {
    "vouchers": [
        (
            make_vehicle_voucher(0, 0),
            make_vehicle_voucher(0, 0, voucher_payment_status="refunded"),
            [0],
        ),
        (
            make_vehicle_voucher(1, 1, payment_date=None),
            make_vehicle_voucher(1, 1),
            [1],
        ),
        (make_vehicle_voucher(20, 2), make_vehicle_voucher(20, 3), [2, 3]),
        (None, make_vehicle_voucher(21, 4, voucher_payment_status="unpaid"), []),
        (None, payment(22, 4), []),
        (None, make_vehicle_voucher(23, None), []),
        *(
            (
                make_vehicle_voucher(app_id, app_id),
                make_vehicle_voucher(app_id, app_id),
                [],
            )
            for app_id in range(2, 15)
        ),
    ],
    "application_histories": [
        (None, step(1, 5), [5]),
        (step(2, 6), None, [6]),
        (step(3, 7), step(3, 7, updated_at=january(2, 23)), []),
        (step(4, 8), step(5, 8), [8]),
    ],
    "owners": [
        (owner(1, 9), owner(1, 10), [9, 10]),
        (owner(2, 11), owner(2, 11, is_current=2), []),
        (owner(3, 12, is_current=0), owner(3, 12, is_current=0, cnic="2"), []),
        (owner(4, 13), owner(4, 13, is_current=0), [13, 14]),
    ],
}
AFFECTED_IDS = sorted(
    app_id
    for cases in CHANGES.values()
    for *_, affected in cases
    for app_id in affected
)


def states(spark):
    for side in (0, 1):
        yield sources(
            spark,
            **UNCHANGED,
            **{n: [c[side] for c in cases if c[side]] for n, cases in CHANGES.items()}
        )


def test_change_sync_matches_rebuild_and_joins_only_affected_applications(
    either_spark, tmp_path
):
    (before, after), destination = states(either_spark), ParquetTable(
        either_spark, str(tmp_path)
    )
    changes = {name: Changes.between(before[name], after[name]) for name in CHANGES}
    with pytest.raises(DestinationError, match="doesn't exist"):
        sync_vehicle_changes(after, changes, destination, REPORT_DATE)
    destination.append(vehicle_facts(before, REPORT_DATE), ["application_id"])

    with mock.patch.object(
        vehicle_changes, "vehicle_facts", wraps=vehicle_facts
    ) as facts_spy:
        report = sync_vehicle_changes(after, changes, destination, REPORT_DATE)
    ((inputs, _),) = (call.args for call in facts_spy.call_args_list)
    assert_rows(inputs["vehicle_applications"].select("id"), zip(AFFECTED_IDS))
    assert {
        app_id for (app_id,) in inputs["vouchers"].select("application_id").collect()
    } <= set(AFFECTED_IDS)
    assert rows_of(destination.read()) == rows_of(vehicle_facts(after, REPORT_DATE))
    assert_rows(report.reloaded, zip(set(AFFECTED_IDS) - {8}))
    assert (report.applications_touched, report.swapped) == (
        len(AFFECTED_IDS),
        SwapCounts(removed=10, added=10),
    )

    version = destination.version()
    assert sync_vehicle_changes(
        after, changes, destination, REPORT_DATE
    ).swapped == SwapCounts(0, 0)
    assert (
        sync_vehicle_changes(after, {}, destination, REPORT_DATE).applications_touched
        == 0
    )
    failing_tables = before | {
        "vouchers": inject_failure(before["vouchers"], "payment_mode", "id = 0")
    }
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        sync_vehicle_changes(failing_tables, changes, destination, REPORT_DATE)
    assert destination.version() == version


def test_large_change_set_writes_facts_once_without_sort_merge_join(
    spark_at_scale, tmp_path
):
    (before, after), destination = states(spark_at_scale), ParquetTable(
        spark_at_scale, str(tmp_path)
    )
    destination.append(vehicle_facts(before, REPORT_DATE), ["application_id"])
    changes = {name: Changes(before[name], after[name]) for name in CHANGES}
    stored_df = destination.read()
    original_write = type(stored_df).write.fget
    plans = []

    def capture_write_plan(df):
        if set(stored_df.columns) <= set(df.columns):
            plans.append(get_query_plan(df))
        return original_write(df)

    with mock.patch.object(type(stored_df), "write", property(capture_write_plan)):
        sync_vehicle_changes(after, changes, destination, REPORT_DATE)
    # Expect two writes: the affected applications' facts, then the other facts in the same key ranges.
    assert len(plans) == 2 and "SortMergeJoin" not in plans[1]


def test_change_feed_supports_multiple_changes_per_row(spark):
    tables = sources(spark, **UNCHANGED)
    rows_by_op = {
        "insert": [make_vehicle_voucher(1, 1), make_vehicle_voucher(2, 5)],
        "update_before": [make_vehicle_voucher(1, 1), make_vehicle_voucher(1, 2)],
        "update_after": [make_vehicle_voucher(1, 2), make_vehicle_voucher(1, 3)],
        "delete": [make_vehicle_voucher(2, 5), make_vehicle_voucher(3, 7)],
    }
    feed = union_with_source(
        {op: source_table(spark, "vouchers", *rows) for op, rows in rows_by_op.items()},
        "change",
    )
    assert_rows(
        get_affected_applications(tables, {"vouchers": Changes.from_feed(feed)}),
        zip([3, 7]),
    )
    with pytest.raises(Exception, match="unknown kind of change: upsert"):
        Changes.from_feed(feed.replace("insert", "upsert")).keys("id").collect()
    with pytest.raises(ValueError, match="can't be traced"):
        get_affected_applications(
            tables, {"lookups": Changes(tables["lookups"], tables["lookups"])}
        )


def test_backfill_of_adjacent_applications_rewrites_few_ranges(
    spark, data_root, tmp_path
):
    tables = ParquetTables(spark, str(data_root / "sf0.01"))
    destination = ParquetTable(spark, str(tmp_path))
    ids = sorted(
        app_id for (app_id,) in tables["vehicle_applications"].select("id").collect()
    )[1000:1040]
    destination.create(FACT_SCHEMA)
    overrides = {
        "vouchers": tables["vouchers"].filter(~F.col("application_id").isin(ids))
    }
    sync_vehicle_facts(ChainMap(overrides, tables), destination, REPORT_DATE)
    files_before = set(destination.read().inputFiles())
    assert (
        backfill_vehicle_facts(tables, destination, REPORT_DATE).applications_reloaded
        >= 25
    )
    files_after = set(destination.read().inputFiles())
    assert (
        len(files_before) >= 8
        and len({file.split("/")[-2] for file in files_before ^ files_after}) <= 2
    )


def test_limited_run_loads_complete_applications_and_next_run_resumes(spark, tmp_path):
    (tables, _), destination = states(spark), ParquetTable(spark, str(tmp_path))
    destination.create(FACT_SCHEMA)
    sync_vehicle_facts(tables, destination, REPORT_DATE, limit=2)
    assert_rows(destination.read().select("application_id"), zip([0, 2, 2]))
    sync_vehicle_facts(tables, destination, REPORT_DATE)
    assert rows_of(destination.read()) == rows_of(vehicle_facts(tables, REPORT_DATE))


def test_incremental_snapshot_picks_up_history_and_voucher_only_changes(
    spark, tmp_path
):
    applications = [{"id": app_id, "updated_at": january(1)} for app_id in range(5)]
    before = sources(
        spark,
        hunting_applications=applications,
        vouchers=[payment(1, 1), payment(2, 2)],
    )
    after = sources(
        spark,
        hunting_applications=[*applications[:4], {"id": 4, "updated_at": january(9)}],
        vouchers=[payment(1, 1) | {"payment_mode": "not in the snapshot"}],
        application_histories=[
            make_history_row(1, 3, 1, january(2)),
            make_history_row(2, 0, 1, january(2), "vehicle"),
        ],
    )
    destination = ParquetTable(spark, str(tmp_path))
    sync_hunting_snapshot(before, destination, now=january(5))
    changes = {
        name: Changes(before[name], after[name])
        for name in ("vouchers", "application_histories")
    }
    assert (
        sync_hunting_snapshot(
            after, destination, incremental=True, changes=changes
        ).extracted
        == 3
    )
    assert rows_of(destination.read()) == rows_of(build_snapshot(after))


def test_hunting_backfill_removes_obsolete_keys(spark, tmp_path):
    applications = [
        {"id": app_id, "applicant_dob": date(2000, 1, 1)} for app_id in range(4)
    ]
    before = sources(
        spark,
        hunting_applications=applications,
        vouchers=[payment(n, n) for n in (1, 2, 3)],
    )
    after = before | {
        "vouchers": source_table(
            spark, "vouchers", *(payment(n, n) for n in (0, 1, 3))
        ),
        "application_histories": source_table(
            spark, "application_histories", make_history_row(1, 1, 1, january(2))
        ),
    }
    destination = ParquetTable(spark, str(tmp_path))
    sync_hunting_history(before, destination, REPORT_DATE)
    version = destination.version()
    planned = backfill_hunting_history(after, destination, REPORT_DATE, dry_run=True)
    assert (
        planned.applications_reloaded,
        planned.rows_to_reload,
        destination.version(),
    ) == (3, 2, version)
    assert backfill_hunting_history(
        after, destination, REPORT_DATE
    ).swapped == SwapCounts(removed=2, added=2)
    assert rows_of(destination.read()) == rows_of(
        build_paid_history(after, REPORT_DATE)
    )
    assert (
        backfill_hunting_history(after, destination, REPORT_DATE).applications_reloaded
        == 0
    )
    assert destination.version() == version + 1
