"""The dashboard's six filters and its system tabs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import all_of
from civitally.operators.shaping import create_literal_df
from civitally.plans.systems import VEHICLE, coalesce_unknown
from civitally.sources.catalog import read_table

ALL = "ALL"


@dataclass(frozen=True)
class CubeFilters:
    """Cube filter values. ``ALL`` disables a filter. ``period`` is a ``YYYY-MM`` prefix; the others match exactly."""

    system: str = ALL
    period: str = ALL
    gender: str = ALL
    service: str = ALL
    payment: str = ALL
    district: str = ALL

    def condition(self) -> Column:
        equality_filters = {
            "system_name": self.system,
            "gender": self.gender,
            "service": self.service,
            "payment": self.payment,
            "district": self.district,
        }
        predicates = [
            F.col(column) == value
            for column, value in equality_filters.items()
            if value != ALL
        ]
        if self.period != ALL:
            predicates.append(F.col("ym").startswith(self.period))
        return all_of(predicates)


NO_FILTERS = CubeFilters()


def slice_cube(cube: DataFrame, filters: CubeFilters) -> DataFrame:
    return cube.filter(filters.condition())


def slice_cube_with_unknown(cube: DataFrame, filters: CubeFilters) -> DataFrame:
    """Replace null districts with 'Unknown' before filtering, so a filter on 'Unknown' also matches those rows."""
    return slice_cube(
        cube.withColumn("district", coalesce_unknown("district")), filters
    )


def explode_tabs(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its system as ``tab``, and once with a null ``tab``, meaning all systems."""
    return df.withColumn("tab", F.explode(F.array("system_name", F.lit(None))))


def create_tabs_df(spark: SparkSession, *systems: str) -> DataFrame:
    return create_literal_df(
        spark,
        [(None if system == ALL else system,) for system in systems],
        "tab string",
    )


def tally_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``office_tallies`` rows for paid vehicle applications by women in 2025."""
    filters = CubeFilters(
        system=VEHICLE, period="2025", gender="Female", payment="Paid"
    )
    return slice_cube(read_table(spark, data_dir, "office_tallies"), filters)
