"""Backfill the vehicle facts with late-arriving payments, history and owners that the id high-water mark missed."""

from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import functions as F

from civitally.operators.checksums import find_mismatched_keys
from civitally.operators.shaping import to_struct_type
from civitally.plans.sync.reloading import ReloadReport, filter_sources_by_application
from civitally.plans.sync.runs import Mode, RunReport, finish_run
from civitally.plans.sync.vehicle_facts import KEY, FACT_SCHEMA, vehicle_facts
from civitally.plans.systems import VEHICLE
from civitally.sources.catalog import Tables
from civitally.sources.destination import Destination, SwapCounts
from civitally.workspace import materialize


@dataclass(frozen=True)
class BackfillReport(ReloadReport):
    """Result of a backfill. ``new_rows`` are above the high-water mark and are not counted as reloaded."""

    new_rows: int


def backfill_vehicle_facts(
    tables: Tables, destination: Destination, as_of: date, dry_run: bool = False
) -> BackfillReport:
    """Make the destination match a full rebuild, in one commit, by writing only the applications that differ.

    Applications above the high-water mark are new. The rest are *reloaded*: their stored rows, if any, are replaced
    by their current facts, if any. Ages are computed at ``as_of``, so a birthday since the last run also triggers a
    reload.
    """
    destination.require_columns(to_struct_type(FACT_SCHEMA).fieldNames())
    with nullcontext() if dry_run else destination.exclusive():
        high_water_marks = destination.marks(KEY)
        is_reload = F.coalesce(F.col(KEY) <= high_water_marks.max_id, F.lit(False))
        mismatched_keys = materialize(
            find_mismatched_keys(vehicle_facts(tables, as_of), destination.read(), KEY),
            new_rows=F.zeroifnull(F.sum(F.when(~is_reload, F.col("source_rows")))),
            rows_to_reload=F.zeroifnull(F.sum(F.when(is_reload, F.col("source_rows")))),
            applications_reloaded=F.count_if(is_reload),
        )
        swap_counts, counts = SwapCounts(0, 0), mismatched_keys.measures
        if mismatched_keys.rows and not dry_run:
            facts = vehicle_facts(
                filter_sources_by_application(tables, VEHICLE, mismatched_keys), as_of
            )
            swap_counts = destination.swap(mismatched_keys.frame.select(KEY), facts)
        run_report = RunReport(
            mode=Mode.DRY_RUN if dry_run else Mode.BACKFILL,
            rows_before=high_water_marks.row_count,
            rows_after=destination.count(),
            extracted=counts["new_rows"] + counts["rows_to_reload"],
            loaded=swap_counts.added,
            mark_id=high_water_marks.max_id,
        )
        reloaded_ids = mismatched_keys.frame.filter(is_reload).select(KEY)
        return BackfillReport(
            finish_run(destination, run_report),
            **counts,
            swapped=swap_counts,
            reloaded=reloaded_ids
        )
