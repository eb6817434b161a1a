"""The hunting snapshot: one row per application, with its current status, latest history row and latest voucher.

The source schema has drifted over time, so this job loads the available columns and warns about missing ones.
"""

import logging
from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import struct_of
from civitally.functions.dates import age_years
from civitally.functions.identity import decode_gender
from civitally.operators.bloom import BloomFilter
from civitally.operators.changes import Changes
from civitally.operators.incremental import delta_since
from civitally.operators.joins import join_latest, join_lookup, prefilter_by_parent_keys
from civitally.operators.shaping import to_struct_type, union_all
from civitally.operators.validation import derive_validation_rules
from civitally.plans.sync.runs import Mode, RunReport, finish_run, quarantine
from civitally.plans.systems import HUNTING, REPORT_DATE, get_lookup, filter_by_system
from civitally.sources.catalog import MissingSourceError, ParquetTables, Tables
from civitally.sources.destination import Destination
from civitally.sources.parquet_table import ParquetTable
from civitally.workspace import materialize

log = logging.getLogger(__name__)

KEY = "application_id"
APPLICATIONS = "hunting_applications"
CHILD_TABLES = ("application_histories", "vouchers")

# Reporting table schema. Downstream consumers expect the birth date in age and the raw code in gender.
SNAPSHOT_SCHEMA = """
    application_id bigint, user_id bigint, application_type_id bigint, age date, permanent_address string,
    gender int, application_start_date timestamp_ntz, application_last_updated timestamp_ntz, status_id bigint,
    status_title string, status_created_date timestamp_ntz, status_update_date timestamp_ntz, district_id bigint,
    district_title string, citizen_id string, profession_id bigint, profession_title string, qualification string,
    total_amount decimal(15,2), payment_date date, voucher_payment_status string
"""

# Required join columns for each source table.
JOIN_COLUMNS = {
    APPLICATIONS: ["id"],
    "application_histories": ["id", "source_db", "application_id"],
    "vouchers": ["id", "source_db", "application_id"],
    "lookups": ["id", "list_name"],
}

# Mapping from snapshot column to source column for each source table.
COLUMN_MAPPINGS = {
    APPLICATIONS: {
        "user_id": "user_id",
        "application_type_id": "application_type_id",
        "age": "applicant_dob",
        "permanent_address": "permanent_address",
        "gender": "applicant_gender_id",
        "application_start_date": "created_at",
        "application_last_updated": "updated_at",
        "status_id": "application_status",
        "district_id": "permanent_district_id",
        "citizen_id": "applicant_cnic",
    },
    "application_histories": {
        "status_created_date": "created_at",
        "status_update_date": "updated_at",
    },
    "vouchers": {
        name: name
        for name in ("total_amount", "payment_date", "voucher_payment_status")
    },
    "lookups": {"title": "title"},
}


def build_snapshot(
    tables: Tables,
    updated_after: datetime | None = None,
    changes: Mapping[str, Changes] | None = None,
) -> DataFrame:
    """Build the snapshot of all applications, or only those updated after ``updated_after`` or affected by ``changes``.

    "Latest" means the highest id, not the newest timestamp. History rows and vouchers don't update their
    application's timestamp, so they are detected only through their table's ``changes``. Columns keep their source
    types; those without a source are typed nulls.
    """
    source_dfs = {
        name: _select_available_columns(tables, name) for name in JOIN_COLUMNS
    }
    applications_df = source_dfs[APPLICATIONS].withColumnRenamed("id", KEY)
    if (
        updated_after is not None
        and "application_last_updated" not in applications_df.columns
    ):
        log.warning(
            "%s can't tell what changed, so this incremental run is a full load",
            APPLICATIONS,
        )
        updated_after = None
    updated_df = delta_since(applications_df, "application_last_updated", updated_after)
    if updated_after is not None and changes:
        affected_keys = materialize(
            union_all(
                [
                    updated_df.select(KEY),
                    *map(_get_affected_applications, changes, changes.values()),
                ]
            ).distinct()
        )
        updated_df = BloomFilter(affected_keys.frame, affected_keys.rows).matches(
            applications_df, KEY
        )
    snapshot_df = applications_df = updated_df

    for name in CHILD_TABLES:
        if source_dfs[name] is not None:
            child_df = filter_by_system(source_dfs[name], HUNTING).drop("source_db")
            if updated_after is not None:
                child_df = prefilter_by_parent_keys(child_df, applications_df, KEY)
            snapshot_df = join_latest(snapshot_df, child_df, KEY, "id")
    if (
        source_dfs["lookups"] is not None
        and "title" in source_dfs["lookups"].columns
        and "status_id" in snapshot_df.columns
    ):
        snapshot_df = join_lookup(
            snapshot_df,
            get_lookup(source_dfs["lookups"], "application_statuses"),
            "status_id",
            "status_title",
        )

    schema = to_struct_type(SNAPSHOT_SCHEMA)
    null_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in snapshot_df.columns
    }
    return snapshot_df.withColumns(null_columns).select(schema.fieldNames())


def decode_snapshot(snapshot_df: DataFrame, as_of: date) -> DataFrame:
    """Convert the birth date to age in years and the gender code to a label, matching the history table."""
    return snapshot_df.withColumns(
        {"age": age_years("age", F.lit(as_of)), "gender": decode_gender("gender")}
    )


def _select_available_columns(tables: Tables, name: str) -> DataFrame | None:
    """Select the table's join columns and any available mapped columns, aliased to their snapshot names."""
    if name not in tables:
        if name == APPLICATIONS:
            raise MissingSourceError(f"the source has no table {name}")
        log.warning("the source has no table %s; its columns will be null", name)
        return None
    source_df = tables[name]
    if missing_columns := [
        column for column in JOIN_COLUMNS[name] if column not in source_df.columns
    ]:
        raise MissingSourceError(f"{name} can't be linked without {missing_columns}")
    mapped_columns = []
    for target_column, column in COLUMN_MAPPINGS[name].items():
        if column in source_df.columns:
            mapped_columns.append(F.col(column).alias(target_column))
        else:
            log.warning("%s has no column %s; it will be null", name, column)
    return source_df.select(*JOIN_COLUMNS[name], *mapped_columns)


def _get_affected_applications(name: str, changed: Changes) -> DataFrame:
    """Return the ids of applications whose rows in a source table changed in a column used by the snapshot."""
    if name not in (APPLICATIONS, *CHILD_TABLES):
        raise ValueError(
            f"changes to {name} can't be traced to applications; run a full load instead"
        )
    projected_changes = changed.through(
        lambda df: _select_available_columns({name: df}, name)
    )
    if name == APPLICATIONS:
        return projected_changes.keys("id").toDF(KEY)
    return projected_changes.through(lambda df: filter_by_system(df, HUNTING)).keys(KEY)


def sync_hunting_snapshot(
    tables: Tables,
    destination: Destination,
    incremental: bool = False,
    dry_run: bool = False,
    since: datetime | None = None,
    now: datetime | None = None,
    changes: Mapping[str, Changes] | None = None,
) -> RunReport:
    """Upsert every application or, if ``incremental``, those updated since the last successful run started.

    An incremental run also includes applications affected by the source tables' ``changes``. ``since`` overrides the
    stored watermark. ``now`` is the source's wall-clock time at the start of the run, in UTC by default. Rows that
    fail validation against the destination schema are written to its ``quarantine`` table, and the rest are loaded.
    """
    started_at = now or datetime.now(UTC).replace(tzinfo=None)
    rows_before = destination.count()
    watermark = (
        (since or _get_stored_watermark(destination, rows_before))
        if incremental
        else None
    )
    snapshot_df = build_snapshot(tables, watermark, changes)
    if dry_run:
        return finish_run(
            destination,
            RunReport(Mode.DRY_RUN, rows_before, rows_before, snapshot_df.count()),
        )

    destination.create(SNAPSHOT_SCHEMA)
    destination.require_columns(snapshot_df.columns)
    validator = derive_validation_rules(snapshot_df.schema, destination.layout(), [KEY])
    with materialize(snapshot_df, failed=F.count(validator.reason)) as extract:
        if failed_count := extract.measures["failed"]:
            _quarantine_rows(validator.rejected(extract.frame), destination, started_at)
        loaded_count = destination.upsert(
            validator.accepted(extract.frame), [KEY]
        ).total
    report = RunReport(
        mode=Mode.INCREMENTAL if incremental else Mode.FULL,
        rows_before=rows_before,
        rows_after=destination.count(),
        extracted=extract.rows,
        loaded=loaded_count,
        failed=failed_count,
        read_up_to=started_at,
    )
    return finish_run(destination, report)


def _quarantine_rows(
    rejected_df: DataFrame, destination: Destination, started_at: datetime
) -> None:
    """Quarantine rejected rows, storing each raw ``record`` as JSON because source types may change between runs."""
    record_json = F.to_json(struct_of(rejected_df.drop("reason").columns))
    quarantine_table = quarantine(destination)
    rejected_count = quarantine_table.append(
        rejected_df.select(
            F.lit(str(started_at)).alias("run"), "reason", record_json.alias("record")
        )
    )
    log.warning(
        "%s refused %d rows; see %s",
        destination.name,
        rejected_count,
        quarantine_table.name,
    )


def _get_stored_watermark(
    destination: Destination, current_count: int
) -> datetime | None:
    """Return the last successful run's start time, or None (full load) if there is none or the table has lost rows."""
    last_run = destination.run_log.latest()
    if (
        last_run is None
        or last_run["read_up_to"] is None
        or current_count < last_run["rows_after"]
    ):
        return None
    return datetime.fromisoformat(last_run["read_up_to"])


def hunting_snapshot_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot of every hunting application into a new table and return its contents."""
    destination = ParquetTable.in_workspace(spark, "hunting_snapshot")
    sync_hunting_snapshot(ParquetTables(spark, data_dir), destination)
    return destination.read()


def hunting_snapshot_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot for analysts, with age in years as of the report date and gender as a label."""
    return decode_snapshot(build_snapshot(ParquetTables(spark, data_dir)), REPORT_DATE)
