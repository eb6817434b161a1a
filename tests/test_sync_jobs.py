"""Tests for sync jobs across multiple runs: high-water marks, options, error handling and restarts."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from civitally.operators.dedup import DuplicateKeyError
from civitally.plans.exports.typed_load import (
    driving_validation_rules,
    validate_and_load,
)
from civitally.plans.sync import (
    arms_mirror,
    hunting_snapshot,
    licensing_summary,
    vehicle_facts,
)
from civitally.plans.sync.arms_mirror import (
    fill_mirror_gaps,
    refresh_mirror,
    remove_deleted,
    sync_mirror,
)
from civitally.plans.sync.driving_replica import build_replica_rows, sync_insert_only
from civitally.plans.sync.hunting_history import sync_hunting_history
from civitally.plans.sync.hunting_snapshot import sync_hunting_snapshot
from civitally.plans.sync.licensing_summary import (
    SummaryNotLoadedError,
    export_licensing_summary,
)
from civitally.plans.sync.runs import read_run_log, quarantine
from civitally.plans.sync.vehicle_backfill import backfill_vehicle_facts
from civitally.plans.sync.version_archive import (
    LoadReport,
    archive_snapshot,
    read_snapshot_as_of,
)
from civitally.plans.systems import REPORT_DATE
from civitally.sources.catalog import MissingSourceError, read_table
from civitally.sources.destination import DestinationError, SwapCounts
from civitally.sources.ledger import ConcurrentRunError
from civitally.sources.parquet_table import ParquetTable
from tests.comparison import assert_matches_sql
from tests.frames import FAILURE_MESSAGE, assert_rows, inject_failure, frame, rows_of
from tests.sample_sources import (
    january,
    payment,
    make_history_row,
    source_table,
    sources,
)


@pytest.fixture
def destination(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "destination"))


def create_named_ids_df(spark, name, *ids):
    return frame(spark, "id bigint, name string", *((row_id, name) for row_id in ids))


def test_mirror_dry_run_writes_nothing(spark, destination, tmp_path):
    report = sync_mirror(
        create_named_ids_df(spark, "new", 0, 1, 2), destination, "dry_run", batch_size=2
    )
    assert (
        report.plan.verdict,
        report.plan.pending_rows,
        report.plan.full_batches,
    ) == ("missing", 3, 2)
    assert not list(tmp_path.iterdir())
    with pytest.raises(ValueError, match="mode must be one of"):
        sync_mirror(create_named_ids_df(spark, "new"), destination, "everything")


def test_interrupted_mirror_sync_resumes_after_last_completed_chunk(spark, destination):
    destination.append(create_named_ids_df(spark, "stale", 1))
    source_df = create_named_ids_df(spark, "new", 0, 1, 2, 3, 40, 41)
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        sync_mirror(
            inject_failure(source_df, "name", "id = 41"),
            destination,
            "incremental",
            chunk_size=10,
        )
    assert_rows(destination.read().select("id"), zip([1, 2, 3]))
    report = sync_mirror(source_df, destination, "incremental", chunk_size=10)
    assert (report.run.mark_id, report.run.loaded, report.check.verdict) == (
        3,
        2,
        "missing",
    )
    assert_rows(
        destination.read(),
        [(1, "stale"), (2, "new"), (3, "new"), (40, "new"), (41, "new")],
    )


def test_replica_sync_loads_late_ids_only_with_force_full(spark, destination):
    def create_licenses_df(*versions):
        rows = [
            {"id": license_id, "updated_at": january(day), "status": f"day {day}"}
            for license_id, day in versions
        ]
        return source_table(spark, "driving_licenses", *rows)

    initial_df = create_licenses_df((5, 2), (5, 1))
    full_df = create_licenses_df((5, 2), (5, 1), (3, 8), (6, 9), (6, 9))
    with pytest.raises(DestinationError, match="doesn't exist"):
        sync_insert_only(initial_df, destination)
    destination.create(build_replica_rows(full_df).schema)
    with ParquetTable(spark, destination.name).exclusive(), pytest.raises(
        ConcurrentRunError
    ):
        sync_insert_only(initial_df, destination)

    sync_insert_only(initial_df, destination)
    dry_run_report = sync_insert_only(full_df, destination, dry_run=True)
    assert (
        dry_run_report.extracted,
        dry_run_report.first_id,
        dry_run_report.last_id,
        dry_run_report.loaded,
    ) == (2, 6, 6, 0)
    sync_insert_only(full_df, destination)
    sync_insert_only(full_df, destination, force_full=True, chunk_size=2)
    assert_rows(
        destination.read().select("id", "status"),
        [(3, "day 8"), (5, "day 1"), (6, "day 9")],
    )
    assert_rows(
        read_run_log(destination).select(
            "run_no", "mode", "mark_id", "extracted", "net_new", "duplicate_skips"
        ),
        [
            (1, "incremental", None, 2, 1, 1),
            (2, "incremental", 5, 2, 1, 1),
            (3, "force_full", 6, 5, 1, 4),
        ],
    )
    assert_rows(
        destination.statistics().filter("column_name = 'id'"), [("id", 3, 0, 3)]
    )


def test_history_rows_on_high_water_mark_date_require_reread_mark_day(
    spark, destination
):
    def create_tables(*history_rows):
        return sources(
            spark,
            hunting_applications=[{"id": 1}],
            vouchers=[payment(1, 1)],
            application_histories=history_rows,
        )

    morning_row = make_history_row(1, 1, None, january(2, 9))
    evening_row = make_history_row(2, 1, None, january(2, 18)) | {
        "created_at": january(1)
    }
    sync_hunting_history(create_tables(morning_row), destination, REPORT_DATE)
    assert (
        sync_hunting_history(
            create_tables(morning_row, evening_row),
            destination,
            REPORT_DATE,
            dry_run=True,
        ).extracted
        == 0
    )
    report = sync_hunting_history(
        create_tables(morning_row, evening_row),
        destination,
        REPORT_DATE,
        reread_mark_day=True,
    )
    assert (report.loaded, report.net_new) == (1, 0)
    assert_rows(destination.read().select("status_created_date"), [(date(2026, 1, 1),)])


def test_history_sync_deduplicates_destination_before_loading(
    spark, destination, caplog
):
    tables = sources(
        spark,
        hunting_applications=[{"id": 1}],
        vouchers=[payment(1, 1, 10), payment(2, 1, 20)],
    )
    sync_hunting_history(tables, destination, REPORT_DATE)
    destination.append(destination.read())
    assert sync_hunting_history(tables, destination, REPORT_DATE).shrank
    assert "shrank from 2 to 1" in caplog.text
    assert_rows(
        destination.read().select("application_id", "status_id", "total_amount"),
        [(1, None, 20)],
    )


def test_snapshot_high_water_mark_advances_only_after_successful_load(
    spark, destination
):
    def create_tables(*changes):
        rows = [
            {"id": application_id, "updated_at": january(day), "user_id": day}
            for application_id, day in changes
        ]
        return sources(
            spark, hunting_applications=rows, vouchers=[payment(1, 1, len(changes))]
        )

    sync_hunting_snapshot(
        create_tables((1, 1)), destination, incremental=True, now=january(2)
    )
    updated_tables = create_tables((1, 1), (2, 3))
    failing_tables = updated_tables | {
        "hunting_applications": inject_failure(
            updated_tables["hunting_applications"], "applicant_cnic", "id = 2"
        )
    }
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        sync_hunting_snapshot(
            failing_tables, destination, incremental=True, now=january(4)
        )
    report = sync_hunting_snapshot(
        updated_tables, destination, incremental=True, now=january(5)
    )
    assert (report.extracted, report.rows_after) == (1, 2)
    assert_rows(
        destination.read().select("application_id", "total_amount"), [(1, 1), (2, None)]
    )

    destination.replace(destination.read().limit(0))
    assert (
        sync_hunting_snapshot(
            updated_tables, destination, incremental=True, now=january(6)
        ).loaded
        == 2
    )


def test_rows_violating_snapshot_schema_are_quarantined(spark, destination):
    destination.create(
        hunting_snapshot.SNAPSHOT_SCHEMA.replace(
            "permanent_address string", "permanent_address varchar(5)"
        )
    )
    applications = [
        {"id": 1, "permanent_address": "short"},
        {"id": 2, "permanent_address": "too long"},
    ]
    report = sync_hunting_snapshot(
        sources(spark, hunting_applications=applications), destination
    )
    assert (report.extracted, report.loaded, report.failed, report.skipped) == (
        2,
        1,
        1,
        0,
    )
    rejected_row = quarantine(destination).read().first()
    assert (rejected_row.reason, "too long" in rejected_row.record) == (
        "permanent_address_too_long",
        True,
    )


def test_snapshot_warns_on_missing_optional_inputs_but_requires_applications_and_join_keys(
    spark, caplog
):
    tables = sources(spark)
    partial_tables = {
        "hunting_applications": tables["hunting_applications"].drop("updated_at"),
        "lookups": tables["lookups"],
    }
    hunting_snapshot.build_snapshot(partial_tables, updated_after=january(1))
    for warning in (
        "no table vouchers",
        "no table application_histories",
        "no column updated_at",
        "is a full load",
    ):
        assert caplog.text.count(warning) == 1
    with pytest.raises(MissingSourceError, match="no table hunting_applications"):
        hunting_snapshot.build_snapshot({})
    with pytest.raises(MissingSourceError, match="application_id"):
        hunting_snapshot.build_snapshot(
            tables | {"vouchers": tables["vouchers"].drop("application_id")}
        )


def test_vehicle_facts_sync_appends_all_rows_of_applications_above_high_water_mark(
    spark, destination
):
    def create_tables(*paid_ids):
        return sources(
            spark,
            vehicle_applications=[
                {"id": application_id} for application_id in (1, 2, 3)
            ],
            application_history_latest=[
                {"application_id": application_id} for application_id in (1, 2, 3)
            ],
            application_histories=[
                make_history_row(n, 3, 1, january(n), "vehicle") for n in (1, 2)
            ],
            vouchers=[
                payment(paid_id, paid_id, system="vehicle") for paid_id in paid_ids
            ],
        )

    with pytest.raises(DestinationError, match="doesn't exist"):
        vehicle_facts.sync_vehicle_facts(create_tables(2), destination, REPORT_DATE)
    destination.create(vehicle_facts.FACT_SCHEMA)
    dry_run_report = vehicle_facts.sync_vehicle_facts(
        create_tables(1, 3), destination, REPORT_DATE, dry_run=True
    )
    assert (dry_run_report.extracted, dry_run_report.loaded, destination.count()) == (
        3,
        0,
        0,
    )
    run_inputs = [create_tables(2), create_tables(1, 2, 3), create_tables(1, 2, 3)]
    assert [
        vehicle_facts.sync_vehicle_facts(tables, destination, REPORT_DATE).loaded
        for tables in run_inputs
    ] == [1, 2, 0]
    assert_rows(destination.read().select("application_id"), zip([2, 3, 3]))
    vehicle_facts.sync_vehicle_facts(
        create_tables(1, 2, 3), destination, REPORT_DATE, force_full=True
    )
    assert_rows(destination.read().select("application_id"), zip([1, 2, 3, 3]))


def test_choose_license_table_returns_first_name_match():
    assert (
        licensing_summary.choose_license_table(["users", "old_licenses", "ARMS_2024"])
        == "ARMS_2024"
    )
    assert (
        licensing_summary.choose_license_table(["users"])
        == licensing_summary.DEFAULT_TABLE
    )


def test_summary_preserves_other_groups_and_falls_back_without_dates(
    spark, destination, tmp_path
):
    delayed_license = {
        "status": "issued",
        "applied_date": date(2020, 1, 1),
        "issued_date": date(2025, 1, 1),
    }
    licenses_df = source_table(
        spark, "driving_licenses", delayed_license, {"licensing_fee": Decimal(5)}
    )
    export_licensing_summary(
        {"licenses": licenses_df}, destination, str(tmp_path), REPORT_DATE
    )
    undated_df = licenses_df.filter("status IS NULL").drop("issued_date")
    report = export_licensing_summary(
        {"licenses": undated_df}, destination, str(tmp_path), REPORT_DATE
    )
    assert report.is_fallback
    assert len(spark.read.csv(report.staged_at, header=True).columns) == 5
    expected_groups = [
        (None, None, "issued", 1, 0, 1827, REPORT_DATE),
        (None, None, None, 1, 5, 0, None),
    ]
    assert_rows(destination.read(), expected_groups)
    with pytest.raises(MissingSourceError, match="licensing_fee"):
        licensing_summary.summarize_licenses(
            licenses_df.drop("licensing_fee"), REPORT_DATE
        )


def test_summary_stays_staged_when_load_fails(spark, destination, tmp_path):
    destination.create("something_else int")
    tables = {"licenses": source_table(spark, "driving_licenses", {"status": "issued"})}
    with pytest.raises(SummaryNotLoadedError) as exc_info:
        export_licensing_summary(tables, destination, str(tmp_path), REPORT_DATE)
    assert (
        spark.read.csv(exc_info.value.staged_at, header=True).first().status == "issued"
    )


def mirror_rows(source_predicate: str, mirror_predicate: str) -> str:
    return f"FROM arms_applications WHERE {source_predicate} UNION ALL FROM arms_mirror WHERE {mirror_predicate}"


MIRROR_JOBS = {
    "full": (partial(sync_mirror, mode="full"), mirror_rows("true", "false")),
    "tail": (
        partial(sync_mirror, mode="incremental"),
        mirror_rows("id > (SELECT max(id) FROM arms_mirror)", "true"),
    ),
    "dry run": (partial(sync_mirror, mode="dry_run"), mirror_rows("false", "true")),
    "upsert": (
        refresh_mirror,
        mirror_rows("true", "id NOT IN (SELECT id FROM arms_applications)"),
    ),
    "gaps": (
        fill_mirror_gaps,
        mirror_rows("id NOT IN (SELECT id FROM arms_mirror)", "true"),
    ),
    "deletes": (
        remove_deleted,
        mirror_rows("false", "id IN (SELECT id FROM arms_applications)"),
    ),
}


@pytest.mark.parametrize("name", MIRROR_JOBS)
def test_mirror_preserves_source_schema(spark, small_dir, name):
    (job, sql), mirror = MIRROR_JOBS[name], arms_mirror.create_writable_mirror(
        spark, small_dir
    )
    job(read_table(spark, small_dir, "arms_applications"), mirror)
    assert len(mirror.layout()) == 86
    assert_matches_sql(
        spark.read.parquet(*mirror.read().inputFiles()).toArrow(), sql, small_dir
    )


@pytest.mark.parametrize("name", ["full", "tail", "upsert", "gaps"])
def test_mirror_never_stores_duplicate_ids(spark, destination, name):
    (job, _), source_df = MIRROR_JOBS[name], frame(
        spark, "id bigint, name string", (1, "a"), (1, "b"), (2, "a")
    )
    destination.create(source_df.schema)
    with pytest.raises(DuplicateKeyError, match="'id': 1"):
        job(source_df, destination)
    job(source_df, destination, version="name")
    assert_rows(destination.read(), [(1, "b"), (2, "a")])


def test_deleted_ids_are_removed_even_when_row_counts_match(spark, destination):
    source_df = create_named_ids_df(spark, "new", 1, 2, 3, 4)
    with pytest.raises(DestinationError, match="doesn't exist"):
        remove_deleted(source_df, destination)
    destination.append(create_named_ids_df(spark, "stale", -1, 0, 1, 9))
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        remove_deleted(inject_failure(source_df, "id", "name = 'new'"), destination)
    dry_run_report = remove_deleted(source_df, destination, dry_run=True)
    assert (
        dry_run_report.obsolete,
        dry_run_report.removed,
        dry_run_report.check.verdict,
    ) == (3, 0, "in sync")
    report = remove_deleted(source_df, destination)
    version = destination.version()
    assert (
        report.run.rows_before,
        report.removed,
        report.run.rows_after,
        report.check.verdict,
    ) == (4, 3, 1, "missing")
    assert_rows(destination.read(), [(1, "stale")])
    assert (remove_deleted(source_df, destination).removed, destination.version()) == (
        0,
        version,
    )


def test_backfill_matches_full_rebuild_and_reloads_only_changed_applications(
    either_spark, tmp_path
):
    def create_tables(*paid_ids):
        return sources(
            either_spark,
            vehicle_applications=[
                {"id": application_id} for application_id in range(12)
            ],
            application_history_latest=[
                {"application_id": application_id} for application_id in range(12)
            ],
            vouchers=[
                payment(voucher_id, paid_id, system="vehicle")
                for voucher_id, paid_id in enumerate(paid_ids)
            ],
        )

    destination = ParquetTable(either_spark, str(tmp_path))
    updated_tables = create_tables(0, 1, 2, 2, 4, 5, 6, 9, 11)
    with pytest.raises(DestinationError, match="doesn't exist"):
        backfill_vehicle_facts(updated_tables, destination, REPORT_DATE)
    destination.append(
        vehicle_facts.vehicle_facts(create_tables(2, 3, 4, 9), REPORT_DATE)
    )
    dry_run_report = backfill_vehicle_facts(
        updated_tables, destination, REPORT_DATE, dry_run=True
    )
    assert (
        dry_run_report.new_rows,
        dry_run_report.rows_to_reload,
        dry_run_report.applications_reloaded,
    ) == (1, 6, 6)
    assert destination.count() == 4

    report = backfill_vehicle_facts(updated_tables, destination, REPORT_DATE)
    version = destination.version()
    assert_rows(report.reloaded, zip([0, 1, 2, 3, 5, 6]))
    assert report.swapped == SwapCounts(removed=2, added=7)
    assert rows_of(destination.read()) == rows_of(
        vehicle_facts.vehicle_facts(updated_tables, REPORT_DATE)
    )
    rerun_report = backfill_vehicle_facts(updated_tables, destination, REPORT_DATE)
    assert (rerun_report.applications_reloaded, destination.version()) == (0, version)


def test_archive_reconstructs_every_snapshot(spark, destination):
    schema = "id bigint, name string"
    snapshots = [
        [],
        [(1, "a"), (2, None), (3, "c")],
        [(1, "a"), (2, "")],
        [(1, "a"), (2, "")],
        [(2, None), (3, "c")],
    ]
    loads = {
        load_number: frame(spark, schema, *rows)
        for load_number, rows in enumerate(snapshots, start=1)
    }
    reports = [
        archive_snapshot(df, destination, number=load_number)
        for load_number, df in loads.items()
    ]
    version = destination.version()
    assert (
        archive_snapshot(loads[5], destination, number=5)
        == archive_snapshot(loads[5], destination)
        == reports[-1]
    )
    with pytest.raises(DestinationError, match="would be load 6"):
        archive_snapshot(loads[4], destination, number=5)
    assert destination.version() == version
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        archive_snapshot(
            inject_failure(create_named_ids_df(spark, "x", 1, 2), "name", "id = 2"),
            destination,
        )
    assert reports[2:] == [
        LoadReport(3, 0, 1, 1, 1),
        LoadReport(4, 0, 0, 0, 2),
        LoadReport(5, 1, 1, 1, 0),
    ]
    assert (destination.count(), destination.note()["load"]) == (6, 5)
    for load_number, rows in enumerate(snapshots, start=1):
        assert_rows(read_snapshot_as_of(destination.read(), load_number), rows)


def test_validate_and_load_quarantines_invalid_rows_unchanged_and_reports_counts(
    spark, destination
):
    valid_row = {"id": 1, "cnic": "1", "dob": "2000-02-29", "remarks": ""}
    invalid_row = {"id": 2, "cnic": "1", "dob": "0000-00-00"}
    df = source_table(
        spark,
        "driving_licenses",
        valid_row,
        invalid_row | {"remarks": ""},
        {"id": 3, "validity_years": "5 yrs"},
    )
    report = validate_and_load(
        df, driving_validation_rules(), destination, quarantine(destination)
    )
    assert (report.extracted, report.loaded, report.failed, report.skipped) == (
        3,
        1,
        2,
        0,
    )
    assert_rows(
        destination.read().select("dob", "remarks"), [(date(2000, 2, 29), None)]
    )
    assert rows_of(quarantine(destination).read().select(df.columns)) == rows_of(
        df.filter("id > 1")
    )
    assert_rows(
        quarantine(destination).read().select("id", "reason"),
        [(2, "bad_dob"), (3, "missing_cnic")],
    )
