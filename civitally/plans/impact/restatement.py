"""Restate individual months of the cube, replacing office-reported figures with measured ones."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.plans.impact.cube import build_cube, cube_totals
from civitally.plans.impact.cube_store import MONTH_KEY, RestatedMonth, StoredCube
from civitally.plans.impact.facts import build_facts
from civitally.plans.systems import ARMS, SYSTEMS, coalesce_unknown
from civitally.sources.catalog import ParquetTables, Tables

log = logging.getLogger(__name__)

# Cutover date from which the dashboard uses figures measured from the arms system's own data.
MEASURED_FROM = date(2026, 1, 1)


def aggregate_to_cells(records: DataFrame) -> DataFrame:
    """Aggregate records to cube cells, replacing null districts with 'Unknown'."""
    district = coalesce_unknown("district").alias("district")
    return records.groupBy(
        *MONTH_KEY, district, "gender", "service", "payment", "status"
    ).agg(*cube_totals())


def build_measured_cells(
    tables: Tables, first_month: date, systems: Sequence[str] = SYSTEMS
) -> DataFrame:
    """Build cube cells from the given systems' applications, starting on the first day of ``first_month``."""
    return build_cube(
        build_facts(tables, systems).filter(
            F.col("applied_on") >= first_month.replace(day=1)
        )
    )


def restate_months(cube: StoredCube, batch: DataFrame) -> list[RestatedMonth]:
    """Overwrite each (system, month) present in the batch. An empty or replayed batch leaves the cube unchanged."""
    months = cube.restate(aggregate_to_cells(batch))
    log.info(
        "%s: restated %s",
        cube.name,
        [f"{month.system_name} {month.ym}" for month in months] or "nothing",
    )
    return months


def cube_month_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``office_tallies`` cube with the arms system's months restated from ``MEASURED_FROM`` onwards."""
    tables = ParquetTables(spark, data_dir)
    cube = StoredCube.in_workspace(spark)
    cube.replace(aggregate_to_cells(tables["office_tallies"]))
    restate_months(cube, build_measured_cells(tables, MEASURED_FROM, [ARMS]))
    return cube.read()
