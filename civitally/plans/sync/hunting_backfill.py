"""Backfill of late payments and backdated history rows missed by the hunting history's date and id high-water marks."""

from contextlib import nullcontext
from datetime import date

from pyspark.sql import functions as F

from civitally.operators.checksums import find_mismatched_keys
from civitally.operators.shaping import to_struct_type
from civitally.plans.sync.hunting_history import ID, HISTORY_SCHEMA, build_paid_history
from civitally.plans.sync.reloading import ReloadReport, filter_sources_by_application
from civitally.plans.sync.runs import Mode, RunReport, finish_run
from civitally.plans.systems import HUNTING
from civitally.sources.catalog import Tables
from civitally.sources.destination import Destination, SwapCounts
from civitally.workspace import materialize


def backfill_hunting_history(
    tables: Tables, destination: Destination, as_of: date, dry_run: bool = False
) -> ReloadReport:
    """Reload mismatched applications in a single commit so that the destination matches a fresh full load.

    Unlike a forced full run, this also deletes an application's obsolete keys, and rewrites no other applications.
    """
    destination.require_columns(to_struct_type(HISTORY_SCHEMA).fieldNames())
    with nullcontext() if dry_run else destination.exclusive():
        rows_before, swap_counts = destination.count(), SwapCounts(0, 0)
        mismatches = materialize(
            find_mismatched_keys(
                build_paid_history(tables, as_of), destination.read(), ID
            ),
            wanted=F.zeroifnull(F.sum("source_rows")),
        )
        reload_ids_df = mismatches.frame.select(ID)
        expected_count = mismatches.measures["wanted"]
        if mismatches.rows and not dry_run:
            swap_counts = destination.swap(
                reload_ids_df,
                build_paid_history(
                    filter_sources_by_application(tables, HUNTING, mismatches), as_of
                ),
            )
        mode = Mode.DRY_RUN if dry_run else Mode.BACKFILL
        report = finish_run(
            destination,
            RunReport(
                mode,
                rows_before,
                destination.count(),
                expected_count,
                swap_counts.added,
            ),
        )
        return ReloadReport(
            report, mismatches.rows, expected_count, swap_counts, reload_ids_df
        )
