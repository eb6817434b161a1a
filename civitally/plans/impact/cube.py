"""The dashboard's cube: applications and revenue at the finest grain of seven dimensions, without subtotals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.dates import month_key, year_of_month_key
from civitally.functions.money import money_sum
from civitally.operators.shaping import conform_to_schema, union_all
from civitally.plans import systems
from civitally.plans.impact.cube_store import StoredCube
from civitally.plans.impact.facts import build_facts
from civitally.session import run_together
from civitally.sources.catalog import ParquetTables, Tables, read_table
from civitally.sources.destination import Destination
from civitally.sources.json_records import read_json_records
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.schemas import CUBE_RECORDS
from civitally.workspace import materialize

# Dimension labels for paid and unpaid applications.
PAID = {"payment": "Paid", "status": "Completed"}
PENDING_LABELS = {"payment": "Pending", "status": "In Progress"}

FILTER_COLUMNS = ["system_name", "year", "gender", "service", "payment", "district"]
ARMS_CELL_KEY = ["ym", "district", "service", "payment"]


class TotalsMismatchError(RuntimeError):
    """Raised when a cube's totals don't reconcile with its source data. The cube is not published."""


def cube_totals() -> list[Column]:
    """Return aggregate expressions for the cube's two measures, which are additive at any grain."""
    return [F.zeroifnull(F.sum("apps")).alias("apps"), money_sum("rev").alias("rev")]


def male_apps() -> Column:
    """Return an aggregate expression that sums applications whose gender is exactly 'Male'."""
    return F.zeroifnull(F.sum(F.when(F.col("gender") == "Male", F.col("apps")))).alias(
        "male_apps"
    )


def payment_label(is_paid: Column, dimension: str) -> Column:
    return (
        F.when(is_paid, PAID[dimension])
        .otherwise(PENDING_LABELS[dimension])
        .alias(dimension)
    )


def load_cube_records(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Load cube records in the ``CUBE_RECORDS`` schema from a DataFrame or a path to JSON files."""
    if isinstance(source, str):
        return read_json_records(spark, source, CUBE_RECORDS)
    return conform_to_schema(source, CUBE_RECORDS)


def build_cube(facts: DataFrame) -> DataFrame:
    is_paid = F.col("is_paid")
    return facts.groupBy(
        "system_name",
        month_key("applied_on").alias("ym"),
        systems.coalesce_unknown("district").alias("district"),
        "gender",
        "service",
        payment_label(is_paid, "payment"),
        payment_label(is_paid, "status"),
    ).agg(row_count().alias("apps"), money_sum("amount").alias("rev"))


def publish_cube(cube: DataFrame, expected: DataFrame, destination: StoredCube) -> None:
    """Overwrite the stored cube only if the new totals match the single row of ``expected`` (apps, rev or both)."""

    def check_totals(staged_df: DataFrame) -> None:
        totals = staged_df.agg(*cube_totals()).select(expected.columns)
        actual_totals, expected_totals = (
            row.asDict()
            for row in run_together(cube.sparkSession, totals.first, expected.first)
        )
        if actual_totals != expected_totals:
            raise TotalsMismatchError(
                f"the cube for {destination.name} has {actual_totals}, but its input has {expected_totals}"
            )

    destination.replace(cube, approve=check_totals)


def count_applications(tables: Tables) -> DataFrame:
    """Return one row with the total ``apps`` of all four systems, counted directly from the source tables."""
    ids = [
        tables[f"{system}_applications"].select("id")
        for system in (systems.ARMS, systems.VEHICLE, systems.HUNTING)
    ]
    return union_all([*ids, tables["driving_licenses"].select("id").distinct()]).agg(
        row_count().alias("apps")
    )


def arms_cube(arms: DataFrame) -> DataFrame:
    return arms.groupBy(
        month_key("application_created_at").alias("ym"),
        systems.arms_district(),
        F.col("application_type_title").alias("service"),
        payment_label(systems.arms_is_paid(), "payment"),
    ).agg(row_count().alias("apps"), money_sum(systems.arms_revenue()).alias("rev"))


def refresh_cube(
    destination: Destination, new_cube: DataFrame, cell_key: Sequence[str]
) -> DataFrame:
    """Update the stored cube to match ``new_cube``. Returns every cell in either, with its new values and deltas.

    The sources have no change log, so detecting changed rows would require joining two full snapshots. Re-aggregating
    a few columns is cheaper, shuffles only aggregated cells, and is idempotent. Cells that become empty are deleted.
    """
    additions = new_cube.select(
        *cell_key,
        "apps",
        "rev",
        F.col("apps").alias("apps_change"),
        F.col("rev").alias("rev_change"),
    )
    retractions = destination.read().select(
        *cell_key,
        (-F.col("apps")).alias("apps_change"),
        (-F.col("rev")).alias("rev_change"),
    )
    cells = (
        additions.unionByName(retractions, allowMissingColumns=True)
        .groupBy(*cell_key)
        .agg(
            *cube_totals(),
            F.sum("apps_change").alias("apps_change"),
            money_sum("rev_change").alias("rev_change"),
        )
    )
    diff = materialize(
        cells,
        changed=F.count_if((F.col("apps_change") != 0) | (F.col("rev_change") != 0)),
    )
    if diff.measures["changed"]:
        destination.replace(
            diff.frame.filter(F.col("apps") > 0).select(new_cube.columns)
        )
    return diff.frame


def filter_totals(cube: DataFrame) -> DataFrame:
    """Compute totals for all 64 grouping sets of the six filters. ``filters`` has a 1 for each active filter."""
    # Pre-aggregate to the finest grain so that the 64-way expansion applies to cells rather than raw records.
    cells = (
        cube.withColumn("year", year_of_month_key("ym"))
        .groupBy(*FILTER_COLUMNS)
        .agg(*cube_totals(), male_apps())
    )
    filter_bitmask = F.lpad(
        F.bin(2 ** len(FILTER_COLUMNS) - 1 - F.grouping_id()), len(FILTER_COLUMNS), "0"
    )
    return (
        cells.cube(*FILTER_COLUMNS)
        .agg(
            filter_bitmask.alias("filters"),
            *cube_totals(),
            F.sum("male_apps").alias("male_apps"),
        )
        .select("filters", *FILTER_COLUMNS, "apps", "rev", "male_apps")
    )


def measured_cube_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cube from the four systems' actual applications, reconcile its count, publish it and read it back."""
    tables = ParquetTables(spark, data_dir)
    destination = StoredCube.in_workspace(spark)
    publish_cube(
        build_cube(build_facts(tables)), count_applications(tables), destination
    )
    return destination.read().drop("restated")


def incremental_cube_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the arms mirror's cube from the source table and return each cell with its deltas."""
    stored_cube = ParquetTable.in_workspace(
        spark, "arms_cube", arms_cube(read_table(spark, data_dir, "arms_mirror"))
    )
    return refresh_cube(
        stored_cube,
        arms_cube(read_table(spark, data_dir, "arms_applications")),
        ARMS_CELL_KEY,
    )


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and store the offices' totals for every filter combination, so any slice is a single-row lookup."""
    totals = filter_totals(read_table(spark, data_dir, "office_tallies"))
    return ParquetTable.in_workspace(spark, "filter_totals", totals).read()
