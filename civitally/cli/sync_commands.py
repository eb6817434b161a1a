"""Subcommands that load and maintain destination tables."""

from dataclasses import asdict
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from civitally.cli.options import (
    JobContext,
    add_job,
    destination_options,
    output_option,
    parquet_destination_option,
    positive,
    source_option,
)
from civitally.operators.changes import Changes
from civitally.operators.incremental import ID_WINDOW_WIDTH
from civitally.plans.audits.mirror import RANGE_WIDTHS, reconcile_mirror
from civitally.plans.citizens.enriched_facts import publish_enriched_facts
from civitally.plans.citizens.master import publish_citizens
from civitally.plans.exports.drifting_load import load_extracts
from civitally.plans.exports.typed_load import (
    driving_validation_rules,
    validate_and_load,
)
from civitally.plans.sync import arms_mirror, driving_replica, vehicle_facts
from civitally.plans.sync.database_replica import catch_up_replica
from civitally.plans.sync.hunting_backfill import backfill_hunting_history
from civitally.plans.sync.hunting_history import sync_hunting_history
from civitally.plans.sync.hunting_snapshot import sync_hunting_snapshot
from civitally.plans.sync.hunting_tables import (
    build_hunting_tables,
    copy_hunting_sources,
)
from civitally.plans.sync.licensing_summary import export_licensing_summary
from civitally.plans.sync.runs import quarantine
from civitally.plans.sync.vehicle_backfill import backfill_vehicle_facts
from civitally.plans.sync.vehicle_changes import sync_vehicle_changes
from civitally.plans.sync.version_archive import archive_snapshot, read_snapshot_as_of
from civitally.sources.bucketed import BucketedCopy
from civitally.sources.catalog import ParquetTables
from civitally.sources.parquet_table import ParquetTable

_CHUNK_SIZE_OPTION = {
    "type": positive,
    "help": "commit every so many ids, so that a stop loses less work",
}
_DRY_RUN_OPTION = {"action": "store_true", "help": "only report what would be loaded"}
_FORCE_FULL_OPTION = {
    "action": "store_true",
    "help": "ignore the marks and offer every row",
}
_CREATE_OPTION = {
    "action": "store_true",
    "help": "create the destination if it is absent, instead of refusing to run",
}
_AS_OF_OPTION = {
    "type": date.fromisoformat,
    "default": date.today(),
    "help": "YYYY-MM-DD, by default today",
}
_CHANGES_HELP = "a folder of <table>.parquet whose column 'change' is insert, delete, update_before or update_after"


def add_to(subparsers) -> None:
    io_options = (source_option, destination_options)

    parser = add_job(subparsers, "mirror", mirror, *io_options)
    parser.add_argument("--table", default="arms_applications")
    parser.add_argument(
        "--mode",
        required=True,
        choices=[*map(str, arms_mirror.MODES), "upsert", "insert_missing"],
    )
    parser.add_argument("--chunk-size", **_CHUNK_SIZE_OPTION)
    parser.add_argument(
        "--version-column",
        help="of an id's rows, take the greatest by this; else repeats are refused",
    )

    parser = add_job(subparsers, "mirror-deletes", mirror_deletes, *io_options)
    parser.add_argument("--table", default="arms_applications")
    parser.add_argument(
        "--dry-run",
        action="store_true",
        help="only count the rows that would be removed",
    )

    parser = add_job(subparsers, "reconcile", reconcile, *io_options, output_option)
    parser.add_argument("--table", default="arms_applications")
    parser.add_argument(
        "--widths",
        nargs="+",
        type=positive,
        default=RANGE_WIDTHS,
        help="default: %(default)s",
    )

    parser = add_job(
        subparsers, "archive", archive, source_option, parquet_destination_option
    )
    parser.add_argument("--table", default="arms_applications")
    parser.add_argument(
        "--load", type=positive, help="this load's number, which makes a retry safe"
    )

    parser = add_job(
        subparsers, "restore", restore, parquet_destination_option, output_option
    )
    parser.add_argument(
        "--load",
        required=True,
        type=positive,
        help="the number that the archive job reported",
    )

    parser = add_job(subparsers, "catch-up", catch_up, *io_options)
    parser.add_argument("--table", default=driving_replica.SOURCE_TABLE)
    parser.add_argument(
        "--width",
        type=positive,
        default=ID_WINDOW_WIDTH,
        help="ids per window; default: %(default)s",
    )
    parser.add_argument("--dry-run", **_DRY_RUN_OPTION)
    parser.add_argument("--create", **_CREATE_OPTION)

    parser = add_job(subparsers, "replicate", replicate, *io_options)
    parser.add_argument("--table", default=driving_replica.SOURCE_TABLE)
    parser.add_argument("--force-full", **_FORCE_FULL_OPTION)
    parser.add_argument("--dry-run", **_DRY_RUN_OPTION)
    parser.add_argument("--chunk-size", **_CHUNK_SIZE_OPTION)
    parser.add_argument("--create", **_CREATE_OPTION)

    parser = add_job(subparsers, "hunting-history", hunting_history, *io_options)
    parser.add_argument("--as-of", **_AS_OF_OPTION)
    parser.add_argument("--force-full", **_FORCE_FULL_OPTION)
    parser.add_argument("--dry-run", **_DRY_RUN_OPTION)
    parser.add_argument(
        "--reread-mark-day",
        action="store_true",
        help="also take the last stored day again",
    )

    parser = add_job(subparsers, "hunting-snapshot", hunting_snapshot, *io_options)
    parser.add_argument(
        "--incremental",
        action="store_true",
        help="only applications updated since the last run",
    )
    parser.add_argument(
        "--source-time-zone",
        type=ZoneInfo,
        default=UTC,
        help="of the source's times; default: UTC",
    )
    parser.add_argument("--changes", help=f"with --incremental: {_CHANGES_HELP}")
    parser.add_argument("--dry-run", **_DRY_RUN_OPTION)

    parser = add_job(subparsers, "hunting-backfill", hunting_backfill, *io_options)
    parser.add_argument("--as-of", **_AS_OF_OPTION)
    parser.add_argument("--dry-run", **_DRY_RUN_OPTION)

    parser = add_job(subparsers, "hunting-tables", hunting_tables, source_option)
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder for sources/, history/, snapshot/, crosscheck/",
    )
    parser.add_argument("--as-of", **_AS_OF_OPTION)
    parser.add_argument(
        "--force-full",
        action="store_true",
        help="copy the sources anew, with edits and deletions",
    )

    parser = add_job(subparsers, "vehicle-facts", vehicle, *io_options)
    parser.add_argument(
        "--limit",
        type=positive,
        help="for a trial, load only the first so many applications",
    )
    parser.add_argument("--as-of", **_AS_OF_OPTION)
    parser.add_argument("--force-full", **_FORCE_FULL_OPTION)
    parser.add_argument("--dry-run", **_DRY_RUN_OPTION)
    parser.add_argument("--create", **_CREATE_OPTION)

    parser = add_job(subparsers, "vehicle-backfill", vehicle_backfill, *io_options)
    parser.add_argument("--as-of", **_AS_OF_OPTION)
    parser.add_argument("--dry-run", **_DRY_RUN_OPTION)

    parser = add_job(subparsers, "vehicle-changes", vehicle_changes, *io_options)
    parser.add_argument("--changes", required=True, help=_CHANGES_HELP)
    parser.add_argument("--as-of", **_AS_OF_OPTION)

    add_job(subparsers, "citizens", citizens, source_option, parquet_destination_option)

    parser = add_job(subparsers, "enriched-facts", enriched_facts, *io_options)
    parser.add_argument(
        "--citizens", required=True, help="the destination of the citizens job"
    )
    parser.add_argument("--as-of", **_AS_OF_OPTION)

    parser = add_job(subparsers, "licensing-summary", summary, *io_options)
    parser.add_argument(
        "--table", help="by default, the first whose name contains 'license' or 'arms'"
    )
    parser.add_argument(
        "--staging",
        required=True,
        help="the folder under which the CSV files are staged",
    )
    parser.add_argument("--as-of", **_AS_OF_OPTION)

    add_job(subparsers, "typed-load", typed_load, *io_options)

    parser = add_job(subparsers, "load-extracts", extracts, parquet_destination_option)
    parser.add_argument(
        "extracts",
        nargs="+",
        metavar="EXTRACT",
        help="Parquet files or folders, the oldest first",
    )

    parser = add_job(subparsers, "adopt", adopt, parquet_destination_option)
    parser.add_argument(
        "--files", required=True, help="a Parquet file, or a folder of them"
    )

    parser = add_job(subparsers, "compact", compact, parquet_destination_option)
    parser.add_argument("--key", required=True, nargs="+")

    parser = add_job(subparsers, "analyze", analyze, parquet_destination_option)
    parser.add_argument(
        "--name",
        help="the table's name in Spark's catalog; by default the last one used",
    )


def mirror(run: JobContext) -> dict:
    """Sync the reporting mirror of a wide table with its source.

    'full' overwrites the mirror and 'incremental' appends ids above its maximum id; both then compare it with the
    source. 'dry_run' only compares. 'upsert' also updates stale rows, and 'insert_missing' fills id gaps.
    """
    options = run.options
    mode = run.options.mode
    version_column = run.options.version_column
    merge_fns = {
        "upsert": arms_mirror.refresh_mirror,
        "insert_missing": arms_mirror.fill_mirror_gaps,
    }
    if mode in merge_fns:
        return asdict(
            merge_fns[mode](run.table.rows, run.destination, version=version_column)
        )
    size_kwargs = {
        "batch_size": options.batch_size or arms_mirror.BATCH_SIZE,
        "chunk_size": options.chunk_size,
    }
    return arms_mirror.sync_mirror(
        run.table, run.destination, mode, **size_kwargs, version=version_column
    ).as_dict()


def mirror_deletes(run: JobContext) -> dict:
    """Delete mirror rows whose id no longer exists in the source."""
    return arms_mirror.remove_deleted(
        run.table, run.destination, dry_run=run.options.dry_run
    ).as_dict()


def reconcile(run: JobContext) -> dict:
    """Compare a mirror with its source over successively narrower id ranges, and write mismatched ranges as Parquet."""
    reconciliation = reconcile_mirror(
        run.table.rows, run.destination.read(), run.options.widths
    )
    reconciliation.ranges.write.parquet(run.options.output)
    return {"levels": list(map(asdict, reconciliation.levels))}


def archive(run: JobContext) -> dict:
    """Add a table's current snapshot to its row version archive."""
    return asdict(
        archive_snapshot(run.table.rows, run.destination, number=run.options.load)
    )


def restore(run: JobContext) -> None:
    """Write an archived table's snapshot as of a given load, as Parquet."""
    read_snapshot_as_of(run.destination.read(), run.options.load).write.parquet(
        run.options.output
    )


def catch_up(run: JobContext) -> dict:
    """Copy a database table's new rows unchanged, fetching only the id windows that contain them."""
    options = run.options
    if options.create and not options.dry_run:
        run.destination.create(run.table.rows.schema.toNullable())
    return catch_up_replica(
        run.table, run.destination, width=options.width, dry_run=options.dry_run
    ).as_dict()


def replicate(run: JobContext) -> dict:
    """Append rows with new ids to an insert-only replica that records each row's lineage."""
    options, source = run.options, run.table
    if options.create and not options.dry_run:
        run.destination.create(
            driving_replica.build_replica_rows(source.rows).schema.toNullable()
        )
    return driving_replica.sync_insert_only(
        source,
        run.destination,
        options.table,
        force_full=options.force_full,
        dry_run=options.dry_run,
        chunk_size=options.chunk_size,
    ).as_dict()


def hunting_history(run: JobContext) -> dict:
    """Sync the status history of paid hunting applications."""
    options = run.options
    flags = (options.force_full, options.dry_run, options.reread_mark_day)
    return sync_hunting_history(
        run.source, run.destination, options.as_of, *flags
    ).as_dict()


def hunting_snapshot(run: JobContext) -> dict:
    """Write one row per hunting application, with its latest status post and voucher."""
    options = run.options
    now = datetime.now(options.source_time_zone).replace(tzinfo=None)
    flags = (options.incremental, options.dry_run)
    return sync_hunting_snapshot(
        run.source, run.destination, *flags, now=now, changes=_read_change_feeds(run)
    ).as_dict()


def hunting_backfill(run: JobContext) -> dict:
    """Reload the hunting applications whose stored history differs from the result of a full load."""
    return backfill_hunting_history(
        run.source, run.destination, run.options.as_of, run.options.dry_run
    ).as_dict()


def hunting_tables(run: JobContext) -> dict:
    """Append new hunting rows to a bucketed copy, rebuild the history and snapshot from it, and cross-check them."""
    options = run.options
    bucketed_copy = BucketedCopy(run.spark, f"{options.warehouse}/sources")
    table_names = ("history", "snapshot", "crosscheck")
    *output_tables, crosscheck_table = (
        ParquetTable(run.spark, f"{options.warehouse}/{name}") for name in table_names
    )
    copy_hunting_sources(run.source, bucketed_copy, options.force_full)
    crosscheck_result = build_hunting_tables(
        bucketed_copy, run.source["lookups"], *output_tables, options.as_of
    )
    crosscheck_table.replace(crosscheck_result.frame)
    return crosscheck_result.measures


def vehicle(run: JobContext) -> dict:
    """Append fact rows for new vehicle applications, or rebuild the whole fact table."""
    options = run.options
    if options.create and not options.dry_run:
        run.destination.create(vehicle_facts.FACT_SCHEMA)
    flags = (options.force_full, options.dry_run, options.limit)
    return vehicle_facts.sync_vehicle_facts(
        run.source, run.destination, options.as_of, *flags
    ).as_dict()


def vehicle_backfill(run: JobContext) -> dict:
    """Append new vehicle applications, and reload those whose stored facts are stale."""
    return backfill_vehicle_facts(
        run.source, run.destination, run.options.as_of, run.options.dry_run
    ).as_dict()


def vehicle_changes(run: JobContext) -> dict:
    """Apply CDC feeds for vouchers, posts, owners, notes and applications to the vehicle facts."""
    return sync_vehicle_changes(
        run.source, _read_change_feeds(run), run.destination, run.options.as_of
    ).as_dict()


def _read_change_feeds(run: JobContext) -> dict[str, Changes]:
    feeds = ParquetTables(run.spark, run.options.changes) if run.options.changes else {}
    return {name: Changes.from_feed(feed_df) for name, feed_df in feeds.items()}


def citizens(run: JobContext) -> dict:
    """Build one golden record per citizen from all five registers."""
    return {
        "records_without_citizen": publish_citizens(run.source, run.destination),
        "rows": run.destination.count(),
    }


def enriched_facts(run: JobContext) -> dict:
    """Rebuild the vehicle facts, enriched with each owner's citizen id and profession."""
    citizens_df = ParquetTable(run.spark, run.options.citizens).read()
    return publish_enriched_facts(
        run.source, citizens_df, run.destination, run.options.as_of
    )


def summary(run: JobContext) -> dict:
    """Aggregate the source's licence table by district, type and status, stage the result as CSV and upsert it."""
    options = run.options
    return asdict(
        export_licensing_summary(
            run.source, run.destination, options.staging, options.as_of, options.table
        )
    )


def typed_load(run: JobContext) -> dict:
    """Load the driving extracts into a typed table, quarantining rows that fail validation."""
    source_df = run.source[driving_replica.SOURCE_TABLE]
    return validate_and_load(
        source_df,
        driving_validation_rules(),
        run.destination,
        quarantine(run.destination),
    ).as_dict()


def extracts(run: JobContext) -> dict:
    """Load extracts with schema drift and write a report to drift/. Extracts that would lose data are rejected."""
    return asdict(load_extracts(run.options.extracts, run.destination))


def adopt(run: JobContext) -> dict:
    """Initialise a destination from existing Parquet files, without copying them."""
    return {"rows": run.destination.adopt(run.options.files).read().count()}


def compact(run: JobContext) -> dict:
    """Rewrite a destination sorted by key, and list the directories that it no longer references."""
    run.destination.compact(run.options.key)
    return {"unused_folders": run.destination.unused_folders()}


def analyze(run: JobContext) -> dict:
    """Register a destination in the Spark catalog, refresh its statistics and print them."""
    run.destination.refresh_statistics(catalog_name=run.options.name)
    column_stats = [row.asDict() for row in run.destination.statistics().collect()]
    return {"name": run.destination.catalog_name(), "columns": column_stats}
