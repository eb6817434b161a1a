"""Archive successive table snapshots as row versions (SCD Type 2), so figures can be reproduced after rows change."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators.dedup import require_unique_keys
from civitally.operators.reconcile import CHANGED, EXTRA, MISSING, differing_keys
from civitally.operators.shaping import conform_to_schema, to_dataframe_schema
from civitally.sources.catalog import read_table
from civitally.sources.destination import DestinationError
from civitally.sources.parquet_table import ParquetTable
from civitally.workspace import materialize

log = logging.getLogger(__name__)

VERSION_COLUMNS = {
    "opened_by": "integer",
    "closed_by": "integer",
    "closed_as": "string",
}

# Columns used by the published arms figures, plus those that identify the applicant.
REPORTED_COLUMNS = """
    district_id_applied_from_title application_type_title applicant_gender_id application_created_at is_police_verified
    is_payment_done total_amount payment_paid_at is_printed is_application_completed applicant_name applicant_contact_no
""".split()


@dataclass(frozen=True)
class LoadReport:
    """A load's number and its counts of new, changed, deleted and unchanged ids."""

    load: int
    new: int
    changed: int
    deleted: int
    unchanged: int


def archive_snapshot(
    snapshot: DataFrame,
    archive: ParquetTable,
    key: str = "id",
    number: int | None = None,
) -> LoadReport:
    """Merge a full table snapshot into the archive as its next load, in one commit.

    An open version is closed as 'deleted' if its id is missing from the snapshot, and as 'changed' if any column
    differs. A new version is then opened for every row that has no open one. Unchanged rows are only hashed, and
    neither shuffled nor rewritten unless they share an id range with a closed version.

    Rerunning the latest load is a no-op. A snapshot identical to the latest load is treated as a rerun, unless
    ``number`` identifies it as the next load.
    """
    require_unique_keys(snapshot, [key])
    schema = to_dataframe_schema(snapshot.schema)
    for name, data_type in VERSION_COLUMNS.items():
        schema.add(name, data_type)
    with archive.exclusive():
        if archive.exists():
            archive.require_columns(schema.names)
        last_report = archive.note()
        current_versions = archive.read_or_empty(schema).filter("closed_by IS NULL")
        load_number = last_report.get("load", 0) + 1
        change_types = {"new": MISSING, "changed": CHANGED, "deleted": EXTRA}
        count_exprs = {
            name: F.count_if(F.col("kind") == change_type)
            for name, change_type in change_types.items()
        }
        with materialize(
            differing_keys(snapshot, current_versions.select(snapshot.columns), key),
            **count_exprs,
        ) as changes:
            if last_report and not changes.rows and number in (None, load_number - 1):
                return LoadReport(**last_report)
            if number not in (None, load_number):
                raise DestinationError(
                    f"this snapshot would be load {load_number} of {archive.name}, not load {number}"
                )
            change_counts = changes.measures
            report = LoadReport(
                load_number,
                **change_counts,
                unchanged=snapshot.count()
                - change_counts["new"]
                - change_counts["changed"],
            )
            close_reasons = changes.frame.selectExpr(
                key, f"if(kind = '{EXTRA}', 'deleted', 'changed') AS closed_as"
            )
            closed_versions = conform_to_schema(
                current_versions.drop("closed_as").join(close_reasons, key),
                schema,
                {"closed_by": F.lit(load_number)},
            )
            new_versions = conform_to_schema(
                snapshot.join(close_reasons, key, "left_semi"),
                schema,
                {"opened_by": F.lit(load_number)},
            )
            archive.upsert(
                closed_versions.unionByName(new_versions),
                [key, "opened_by"],
                note=asdict(report),
            )
    log.info("%s: %s", archive.name, report)
    return report


def read_snapshot_as_of(archive: DataFrame, load_number: int) -> DataFrame:
    """Reconstruct the snapshot as of the given load, without the version columns."""
    was_open = (F.col("opened_by") <= load_number) & (
        F.isnull("closed_by") | (F.col("closed_by") > load_number)
    )
    return archive.filter(was_open).drop(*VERSION_COLUMNS)


def arms_version_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stale mirror and then the source, and return every version of the arms applications."""
    archive = ParquetTable.in_workspace(spark, "arms_versions")
    for name in ("arms_mirror", "arms_applications"):
        archive_snapshot(read_table(spark, data_dir, name), archive)
    versions = archive.read().select("id", *VERSION_COLUMNS, *REPORTED_COLUMNS)
    return versions.withColumn("total_amount", F.col("total_amount").cast("double"))
