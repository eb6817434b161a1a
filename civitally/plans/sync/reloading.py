"""Helpers for reloading a subset of applications in a denormalised table."""

from collections import ChainMap
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from civitally.operators.bloom import BloomFilter
from civitally.plans.sync.runs import RunReport
from civitally.plans.systems import HUNTING, VEHICLE
from civitally.sources.catalog import Tables
from civitally.sources.destination import SwapCounts
from civitally.workspace import Materialized, materialize

KEY = "application_id"

_CHILD_TABLES = {
    VEHICLE: ("vouchers", "application_histories", "application_history_latest"),
    HUNTING: ("vouchers", "application_histories"),
}


@dataclass(frozen=True)
class ReloadReport:
    """Result of a partial reload. ``reloaded`` holds the ``application_id`` of each reloaded application.

    ``applications_reloaded`` and ``rows_to_reload`` are counted before anything is written.
    """

    run: RunReport
    applications_reloaded: int
    rows_to_reload: int
    swapped: SwapCounts
    reloaded: DataFrame

    def as_dict(self) -> dict:
        counts = {
            name: value for name, value in vars(self).items() if isinstance(value, int)
        }
        return self.run.as_dict() | counts | asdict(self.swapped)


def filter_sources_by_application(
    tables: Tables, system: str, application_ids: Materialized
) -> Tables:
    """Filter a system's source tables to ``application_ids``, which may be arbitrarily large.

    The applications table is filtered exactly, so no other application is ever joined. Child tables are only
    prefiltered with a Bloom filter at scan time, which drops nearly all unrelated rows before any shuffle.
    """
    id_filter = BloomFilter(application_ids.frame.select(KEY), application_ids.rows)
    parent_table = f"{system}_applications"
    applications = materialize(id_filter.matches(tables[parent_table], "id")).frame
    filtered_tables = {parent_table: applications} | {
        name: id_filter.candidates(tables[name], KEY) for name in _CHILD_TABLES[system]
    }
    if system == VEHICLE:
        vehicle_filter = BloomFilter(
            applications.select("vehicle_id"), application_ids.rows
        )
        filtered_tables["owners"] = vehicle_filter.candidates(
            tables["owners"], "vehicle_id"
        )
    return ChainMap(filtered_tables, tables)
