"""Keeping the vehicle facts current from changes to their source tables.

A fact joins one row of each input, and all of them belong to one application. So the facts change only for the
applications at which some input changed, as seen through that input's own filter and columns: editing an unpaid bill or
a former owner touches nothing. An owner reaches the applications of the vehicle that was or is theirs.

Those applications' stored facts are retracted and their present ones asserted. That also settles the outer joins, whose
row of nulls goes with an application's first post or owner and comes back with the loss of its last.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.bloom import BloomFilter
from civitally.operators.changes import Changes
from civitally.operators.incremental import HighWaterMarks
from civitally.operators.shaping import to_struct_type, union_all
from civitally.plans.sync.reloading import ReloadReport, filter_sources_by_application
from civitally.plans.sync.runs import Mode, RunReport, finish_run
from civitally.plans.sync.vehicle_facts import (
    INPUT_VIEWS,
    KEY,
    FACT_SCHEMA,
    vehicle_facts,
)
from civitally.plans.systems import VEHICLE
from civitally.sources.catalog import Tables
from civitally.sources.destination import Destination, SwapCounts
from civitally.workspace import materialize


@dataclass(frozen=True)
class ChangeReport(ReloadReport):
    """Result of applying changes. Of the ``applications_touched``, only those whose facts differ are reloaded."""

    applications_touched: int


def get_affected_applications(
    tables: Tables, changes: Mapping[str, Changes]
) -> DataFrame:
    """The ``application_id`` of each application whose facts the changes to these source tables may have altered."""
    if unsupported_tables := sorted(changes.keys() - INPUT_VIEWS.keys()):
        raise ValueError(
            f"changes to {unsupported_tables} can't be traced to applications; run a backfill instead"
        )
    applications = INPUT_VIEWS["vehicle_applications"](
        tables["vehicle_applications"]
    ).select(KEY, "vehicle_id")
    affected_dfs = [applications.select(KEY).limit(0)]
    for name, table_changes in changes.items():
        view_changes = table_changes.through(INPUT_VIEWS[name])
        if name == "owners":
            vehicle_ids = materialize(view_changes.keys("vehicle_id"))
            affected_dfs.append(
                BloomFilter(vehicle_ids.frame, vehicle_ids.rows)
                .matches(applications, "vehicle_id")
                .select(KEY)
            )
        else:
            affected_dfs.append(view_changes.keys(KEY))
    return union_all(affected_dfs).distinct()


def sync_vehicle_changes(
    tables: Tables,
    changes: Mapping[str, Changes],
    destination: Destination,
    as_of: date,
) -> ChangeReport:
    """Apply, in one commit, the ``changes`` between the source state the destination reflects and ``tables``.

    The operation is idempotent. Ages are recomputed at ``as_of`` for reloaded applications only.
    """
    destination.require_columns(to_struct_type(FACT_SCHEMA).fieldNames())
    with destination.exclusive():
        rows_before = destination.count()
        affected_ids = materialize(
            get_affected_applications(tables, changes),
            min_id=F.min(KEY),
            max_id=F.max(KEY),
        )
        reloaded_ids, swap_counts = affected_ids, SwapCounts(0, 0)
        if affected_ids.rows:
            current_facts = vehicle_facts(
                filter_sources_by_application(tables, VEHICLE, affected_ids), as_of
            )
            id_range = HighWaterMarks(
                affected_ids.rows, **affected_ids.measures, max_day=None
            )
            reloaded_ids, swap_counts = destination.swap_differing(
                affected_ids.frame, id_range, current_facts
            )
        run_report = RunReport(
            Mode.CHANGES,
            rows_before,
            destination.count(),
            extracted=swap_counts.added,
            loaded=swap_counts.added,
        )
        finish_run(destination, run_report)
        return ChangeReport(
            run_report,
            reloaded_ids.rows,
            swap_counts.added,
            swap_counts,
            reloaded_ids.frame.select(KEY),
            affected_ids.rows,
        )
