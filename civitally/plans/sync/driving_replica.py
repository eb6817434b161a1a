"""Sync job for the insert-only replica of the wide driving-licence table."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.operators.dedup import keep_first, keep_last
from civitally.operators.shaping import canonicalize_values, add_source_column
from civitally.plans.sync.runs import Mode, RunReport, finish_run
from civitally.sources.catalog import read_table
from civitally.sources.destination import Destination
from civitally.sources.source import Source, as_source

SOURCE_TABLE = "driving_licenses"
LINEAGE_COLUMN = "source_table"


def build_replica_rows(
    source_df: DataFrame, source_name: str = SOURCE_TABLE
) -> DataFrame:
    """Canonicalize source values and add the lineage column. Create the destination with the resulting schema."""
    return add_source_column(
        canonicalize_values(source_df), LINEAGE_COLUMN, source_name
    )


def sync_insert_only(
    source: DataFrame | Source,
    destination: Destination,
    source_name: str = SOURCE_TABLE,
    key: str = "id",
    version: str = "updated_at",
    force_full: bool = False,
    dry_run: bool = False,
    chunk_size: int | None = None,
) -> RunReport:
    """Insert the earliest version of each id above the destination's maximum id. Existing rows are never updated.

    Late-arriving ids below the high-water mark are missed until a ``force_full`` run rereads every row.
    With ``chunk_size``, each chunk of ids is committed separately, so an interruption loses at most one chunk's work.
    """
    source = as_source(source)
    destination.require_columns([*source.rows.columns, LINEAGE_COLUMN])
    order_by = [version] if version in source.rows.columns else [key]
    with nullcontext() if dry_run else destination.exclusive():
        destination_marks = destination.marks(key)
        source_marks = source.marks(
            key, above=None if force_full else destination_marks.max_id
        )
        loaded_count = 0
        if source_marks.max_id is not None and not dry_run:
            destination.expect_ids(key, source_marks)
            for chunk in source.chunks(
                key, source_marks.min_id, source_marks.max_id, chunk_size
            ):
                earliest_df = build_replica_rows(
                    keep_first(source.between(key, *chunk), [key], order_by),
                    source_name,
                )
                loaded_count += destination.insert_missing(
                    earliest_df, [key], within=chunk
                )
        if loaded_count:
            # Computing statistics scans each column in full, so refresh them only for the replica's join columns.
            destination.refresh_statistics([key, *order_by])
        report = RunReport(
            mode=Mode.of_flags(force_full, dry_run),
            rows_before=destination_marks.row_count,
            rows_after=(
                destination.count() if loaded_count else destination_marks.row_count
            ),
            extracted=source_marks.row_count,
            loaded=loaded_count,
            mark_id=destination_marks.max_id,
            first_id=source_marks.min_id,
            last_id=source_marks.max_id,
        )
        return finish_run(destination, report)


def get_latest_versions(
    extracts_df: DataFrame, key: str = "id", version: str = "updated_at"
) -> DataFrame:
    """Return the latest full row per id, with counts of its distinct ``versions`` and total ``deliveries``."""
    # Count on the key and version columns alone so that the wide rows are shuffled only once.
    counts_df = extracts_df.groupBy(key).agg(
        F.count_distinct(version).alias("versions"), row_count().alias("deliveries")
    )
    return (
        keep_last(extracts_df, [key], [version])
        .join(counts_df, key)
        .select(*extracts_df.columns, "versions", "deliveries")
    )


def driving_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driving-licence extracts deduplicated to one row per id, ready for an upsert."""
    return get_latest_versions(read_table(spark, data_dir, SOURCE_TABLE))
