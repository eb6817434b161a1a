"""Build a cube for systems that report only totals, allocating them top-down to districts, months and services.

Every step computes in doubles and truncates, with a minimum of one application per cell, so the cube doesn't sum to
the reported totals. See ``apportionment`` for allocations that do.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns, row_count
from civitally.functions.dates import month_key
from civitally.operators.joins import cross_join_catalogue
from civitally.operators.skew import task_count
from civitally.plans.impact.cube import PAID, PENDING_LABELS
from civitally.plans.systems import ARMS, FIRST_DAY, LAST_DAY, count_arms_by_district
from civitally.sources.catalog import read_table
from civitally.sources.json_records import read_json_lines, write_json_lines
from civitally.workspace import counted, create_scratch_folder

log = logging.getLogger(__name__)

# Each year's assumed share of a system's applications, and the assumed share that is paid.
YEAR_WEIGHTS = {2023: 0.05, 2024: 0.35, 2025: 0.42, 2026: 0.18}
PAID_SHARE = 0.75
ARMS_PAID_SHARE = 0.6


def allocate_systems(
    targets: DataFrame,
    arms: DataFrame,
    systems: Sequence[str] | None = None,
    year_weights: Mapping[int, float] = YEAR_WEIGHTS,
    paid_share: float = PAID_SHARE,
) -> DataFrame:
    """Build the cube for the given systems (all by default), weighting districts by their arms applications."""
    district_share = F.col("district_apps") / arms.agg(row_count()).scalar()
    district_volumes = _district_services(targets, arms, systems).withColumn(
        "volume", F.floor(F.col("system_apps") * district_share)
    )
    return split_by_payment(
        allocate_to_months(district_volumes, year_weights), paid_share
    )


def allocate_arms(
    targets: DataFrame, arms: DataFrame, paid_share: float = ARMS_PAID_SHARE
) -> DataFrame:
    """Build the arms cube, using observed rather than assumed district volumes and year weights."""
    years = range(FIRST_DAY.year, LAST_DAY.year + 1)
    year_shares = [
        F.zeroifnull(
            F.try_divide(F.count_if(F.year("application_created_at") == y), row_count())
        )
        for y in years
    ]
    observed_weights = dict(zip(years, arms.agg(*year_shares).first(), strict=True))
    district_volumes = _district_services(targets, arms, [ARMS]).withColumn(
        "volume", F.col("district_apps")
    )
    return split_by_payment(
        allocate_to_months(district_volumes, observed_weights), paid_share
    )


def _district_services(
    targets: DataFrame, arms: DataFrame, systems: Sequence[str] | None
) -> DataFrame:
    """Return one row per arms district and service, for systems with a positive reported total."""
    if systems is not None:
        targets = targets.filter(F.col("system_name").isin(list(systems)))
    services = targets.withColumn(
        "system_apps", F.sum("target_apps").over(Window.partitionBy("system_name"))
    )
    districts = count_arms_by_district(arms).withColumnRenamed("apps", "district_apps")
    # Repartition before the cross join, because a few district rows fan out into a very large number of cells.
    districts = districts.repartition(task_count(arms.sparkSession), "district")
    return cross_join_catalogue(districts, services.filter(F.col("system_apps") > 0))


def allocate_to_months(
    district_volumes: DataFrame,
    year_weights: Mapping[int, float],
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Allocate each district's ``volume`` to ``cell_apps`` per service and month of the period."""
    year_structs = [
        F.struct(
            F.lit(float(weight)).alias("weight"),
            _month_keys_in_year(year, first_day, last_day).alias("months"),
        )
        for year, weight in year_weights.items()
    ]
    yearly_apps = _floor_at_least_one(F.col("volume") * F.col("weight"))
    monthly_apps = _floor_at_least_one(yearly_apps / F.size("months"))
    cell_apps = _floor_at_least_one(
        monthly_apps * (F.col("target_apps") / F.col("system_apps"))
    )
    return district_volumes.select("*", F.inline(F.array(*year_structs))).select(
        *district_volumes.columns,
        cell_apps.alias("cell_apps"),
        F.explode("months").alias("ym"),
    )


def _month_keys_in_year(year: int, first_day: date, last_day: date) -> Column:
    months = [date(year, month, 1) for month in range(1, 13)]
    months_in_period = [
        month for month in months if first_day.replace(day=1) <= month <= last_day
    ]
    if not months_in_period:
        raise ValueError(
            f"{year} has a weight, but lies outside the period from {first_day} to {last_day}"
        )
    return F.array(*(month_key(F.lit(month)) for month in months_in_period))


def _floor_at_least_one(applications: Column) -> Column:
    return F.greatest(F.lit(1), F.floor(applications))


def split_by_payment(cells: DataFrame, paid_share: float) -> DataFrame:
    """Split each cell into a paid row, at the service's mean fee, and a pending row, dropping zero-count rows."""
    paid_apps = F.floor(F.col("cell_apps") * float(paid_share))
    mean_fee = F.zeroifnull(F.try_divide("target_revenue", "target_apps"))

    def build_payment_struct(
        labels: Mapping[str, str], apps: Column, rev: Column
    ) -> Column:
        return F.struct(
            *alias_columns(
                {
                    **{name: F.lit(label) for name, label in labels.items()},
                    "apps": apps,
                    "rev": rev,
                }
            )
        )

    splits = F.array(
        build_payment_struct(PAID, paid_apps, paid_apps * mean_fee),
        build_payment_struct(
            PENDING_LABELS, F.col("cell_apps") - paid_apps, F.lit(0.0)
        ),
    )
    return cells.select(
        "system_name", "ym", "district", "service", F.inline(splits)
    ).filter(F.col("apps") > 0)


def export_cube(cube: DataFrame, path: str) -> int:
    """Write the cube to a new directory as JSON Lines and return the record count."""
    records, observation = counted(cube)
    write_json_lines(records, path)
    log.info("wrote %d cube records to %s", observation.get["rows"], path)
    return observation.get["rows"]


def _export_and_read_back(cube: DataFrame) -> DataFrame:
    path = create_scratch_folder(cube.sparkSession, "allocated_cube").path
    export_cube(cube, path)
    return read_json_lines(cube.sparkSession, path, cube.schema)


def allocated_cube_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the allocated cube for all systems and read it back."""
    targets = read_table(spark, data_dir, "service_targets")
    arms = read_table(spark, data_dir, "arms_applications")
    return _export_and_read_back(allocate_systems(targets, arms))


def arms_allocated_cube_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the allocated cube for the arms system only and read it back."""
    targets = read_table(spark, data_dir, "service_targets")
    arms = read_table(spark, data_dir, "arms_applications")
    return _export_and_read_back(
        allocate_arms(targets, arms).drop("system_name", "status")
    )
