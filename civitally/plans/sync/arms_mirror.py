"""Sync jobs for the reporting mirror of the wide arms table.

The source already has one row per application, so the mirror copies all of its columns as they are.
"""

import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators.dedup import keep_last, require_unique_keys
from civitally.operators.incremental import HighWaterMarks
from civitally.operators.merge import null_safe_anti_join
from civitally.operators.reconcile import (
    IN_SYNC,
    SYNC_PLAN_LAYOUT,
    Reconciliation,
    SyncPlan,
    plan_sync,
    reconcile,
)
from civitally.operators.shaping import create_literal_df
from civitally.plans.sync.runs import Mode, RunReport, finish_run
from civitally.session import run_together
from civitally.sources.catalog import read_table, table_path
from civitally.sources.destination import Destination, MergeCounts
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.source import Source, as_source
from civitally.workspace import materialize

log = logging.getLogger(__name__)

BATCH_SIZE = 1500
MODES = (Mode.FULL, Mode.INCREMENTAL, Mode.DRY_RUN)

# Columns that identify the applicant and track the application's progress.
PROGRESS_COLUMNS = """
    id arms_license_uuid applicant_cnic applicant_dob application_type_title is_police_verified
    application_created_at approved_by_user_id dc_user_id so_user_id is_gop_verified is_rejected is_deficient
    is_payment_done total_amount payment_paid_at is_printed print_queued_at print_completed_at print_dispatched_at
    print_batch_received_at print_card_received_at application_closed_at is_application_completed applicant_name
    applicant_contact_no
""".split()

# Applicant name and contact columns.
PERSONAL_COLUMNS = ("applicant_name", "applicant_father_name", "applicant_contact_no")


@dataclass(frozen=True)
class MirrorReport:
    """Result of a mirror sync: the pre-run plan, the run report and the post-run reconciliation."""

    plan: SyncPlan
    run: RunReport
    check: Reconciliation

    def as_dict(self) -> dict:
        return {
            "plan": asdict(self.plan),
            "run": self.run.as_dict(),
            "check": asdict(self.check),
        }


@dataclass(frozen=True)
class DeletionReport:
    """Result of a delete sync: counts of ``obsolete`` rows found and rows ``removed`` (zero in a dry run)."""

    run: RunReport
    obsolete: int
    removed: int
    check: Reconciliation

    def as_dict(self) -> dict:
        return asdict(self) | {"run": self.run.as_dict()}


def sync_mirror(
    source: DataFrame | Source,
    destination: Destination,
    mode: Mode | str,
    key: str = "id",
    batch_size: int = BATCH_SIZE,
    chunk_size: int | None = None,
    version: str | None = None,
) -> MirrorReport:
    """Sync the mirror in the given mode, then reconcile it with the source.

    'full' overwrites the destination. 'incremental' upserts the rows above its maximum id, committing every
    ``chunk_size`` ids if set. 'dry_run' writes nothing and reports the pending work in batches of ``batch_size``.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {', '.join(MODES)}, not {mode!r}")
    source = as_source(source)
    destination_marks = destination.marks(key)
    source_marks, pending_marks = source.marks_and_pending(
        key, destination_marks.max_id
    )
    plan = plan_sync(source_marks, destination_marks, pending_marks, batch_size)
    log.info(
        "%s holds %d rows and its source %d",
        destination.name,
        plan.target_rows,
        plan.source_rows,
    )

    loaded_count = 0
    destination.expect_ids(key, source_marks)
    if mode == Mode.FULL:
        loaded_count = destination.replace(
            deduplicate_by_key(source.rows, key, version)
        )
    elif mode == Mode.INCREMENTAL and pending_marks.max_id is not None:
        for chunk in source.chunks(
            key, pending_marks.min_id, pending_marks.max_id, chunk_size
        ):
            loaded_count += destination.upsert(
                deduplicate_by_key(source.between(key, *chunk), key, version), [key]
            ).total
    if mode == Mode.FULL or loaded_count:
        reconciliation = _reconcile(
            destination,
            source.marks(key) if source.is_live else source_marks,
            destination.marks(key),
        )
    else:
        reconciliation = _reconcile(destination, source_marks, destination_marks)

    report = RunReport(
        mode=Mode(mode),
        rows_before=plan.target_rows,
        rows_after=reconciliation.target_rows,
        extracted=plan.source_rows if mode == Mode.FULL else plan.pending_rows,
        loaded=loaded_count,
        mark_id=destination_marks.max_id,
    )
    return MirrorReport(plan, finish_run(destination, report), reconciliation)


def deduplicate_by_key(df: DataFrame, key: str, version: str | None) -> DataFrame:
    """Keep the row with the highest ``version`` per key. Without a version column, duplicate keys raise an error."""
    if version is not None:
        return keep_last(df, [key], [version])
    require_unique_keys(df, [key])
    return df


def refresh_mirror(
    source: DataFrame,
    destination: Destination,
    key: str = "id",
    keep: Sequence[str] = (),
    version: str | None = None,
) -> MergeCounts:
    """Upsert the entire source, which also updates stale rows below the high-water mark. Nothing is deleted.

    Columns listed in ``keep`` are not overwritten in existing rows.
    """
    update_columns = source.drop(key, *keep).columns if keep else None
    counts = destination.upsert(
        deduplicate_by_key(source, key, version), [key], update_columns
    )
    log.info(
        "%s: %d ids inserted, %d matched",
        destination.name,
        counts.inserted,
        counts.matched,
    )
    return counts


def fill_mirror_gaps(
    source: DataFrame,
    destination: Destination,
    key: str = "id",
    version: str | None = None,
) -> MergeCounts:
    """Insert ids missing from the destination, regardless of the high-water mark. Existing ids are skipped."""
    deduplicated_df = deduplicate_by_key(source, key, version)
    inserted_count = destination.insert_missing(deduplicated_df, [key])
    counts = MergeCounts(
        inserted=inserted_count, matched=deduplicated_df.count() - inserted_count
    )
    log.info(
        "%s: %d rows inserted, %d skipped",
        destination.name,
        counts.inserted,
        counts.matched,
    )
    return counts


def remove_deleted(
    source: DataFrame | Source,
    destination: Destination,
    key: str = "id",
    dry_run: bool = False,
) -> DeletionReport:
    """Delete destination rows whose id is no longer in the source. Only ids are compared; other rows are unchanged."""
    source = as_source(source)
    destination.require_exists()
    with nullcontext() if dry_run else destination.exclusive():
        rows_before = destination.count()
        with materialize(
            null_safe_anti_join(destination.read().select(key), source.rows, [key])
        ) as obsolete_keys:
            removed_count = (
                destination.swap(obsolete_keys.frame).removed
                if obsolete_keys.rows and not dry_run
                else 0
            )
        marks = run_together(
            destination.spark, lambda: source.marks(key), lambda: destination.marks(key)
        )
        reconciliation = _reconcile(destination, *marks)
        report = RunReport(
            Mode.DRY_RUN if dry_run else Mode.DELETE,
            rows_before,
            reconciliation.target_rows,
            extracted=0,
        )
        return DeletionReport(
            finish_run(destination, report),
            obsolete_keys.rows,
            removed_count,
            reconciliation,
        )


def _reconcile(
    destination: Destination,
    source_marks: HighWaterMarks,
    destination_marks: HighWaterMarks,
) -> Reconciliation:
    reconciliation = reconcile(source_marks, destination_marks)
    level = logging.INFO if reconciliation.verdict == IN_SYNC else logging.WARNING
    log.log(
        level,
        "%s against its source: %s (%+d rows)",
        destination.name,
        reconciliation.verdict,
        -reconciliation.row_difference,
    )
    return reconciliation


def select_application_progress(mirror_df: DataFrame) -> DataFrame:
    return mirror_df.select(PROGRESS_COLUMNS).withColumn(
        "total_amount", F.col("total_amount").cast("double")
    )


def create_writable_mirror(spark: SparkSession, data_dir: str) -> ParquetTable:
    """Create a writable table seeded from the mirror in ``data_dir``, leaving the original unchanged."""
    return ParquetTable.in_workspace(spark, "arms_mirror").adopt(
        table_path(data_dir, "arms_mirror")
    )


def arms_mirror_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the mirror with the source and return the result."""
    mirror = create_writable_mirror(spark, data_dir)
    sync_mirror(read_table(spark, data_dir, "arms_applications"), mirror, Mode.FULL)
    return select_application_progress(mirror.read())


def arms_mirror_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows above the mirror's maximum id and return the result. Rows at or below that id are unchanged."""
    mirror = create_writable_mirror(spark, data_dir)
    sync_mirror(
        read_table(spark, data_dir, "arms_applications"), mirror, Mode.INCREMENTAL
    )
    return select_application_progress(mirror.read())


def arms_mirror_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sync plan from a dry run: how the source and mirror compare, and what a sync would load."""
    source_df = read_table(spark, data_dir, "arms_applications")
    report = sync_mirror(
        source_df, create_writable_mirror(spark, data_dir), Mode.DRY_RUN
    )
    return create_literal_df(spark, [asdict(report.plan).values()], SYNC_PLAN_LAYOUT)


def arms_mirror_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every source row into the mirror and return the result."""
    mirror = create_writable_mirror(spark, data_dir)
    refresh_mirror(read_table(spark, data_dir, "arms_applications"), mirror)
    return select_application_progress(mirror.read())


def arms_mirror_stage_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirror after an upsert that updates every stage but preserves existing names and phone numbers."""
    mirror = create_writable_mirror(spark, data_dir)
    refresh_mirror(
        read_table(spark, data_dir, "arms_applications"), mirror, keep=PERSONAL_COLUMNS
    )
    return select_application_progress(mirror.read())


def arms_mirror_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing rows, both below and above the mirror's maximum id, and return the result."""
    mirror = create_writable_mirror(spark, data_dir)
    fill_mirror_gaps(read_table(spark, data_dir, "arms_applications"), mirror)
    return select_application_progress(mirror.read())


def arms_mirror_delete_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate source deletes to the mirror and return the result."""
    mirror = create_writable_mirror(spark, data_dir)
    remove_deleted(read_table(spark, data_dir, "arms_applications"), mirror)
    return select_application_progress(mirror.read())
