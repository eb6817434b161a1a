"""End-to-end refresh job: replicate the sources, then rebuild the facts, cube and district impact."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.money import money_sum
from civitally.plans.impact.cube import build_cube, male_apps, publish_cube
from civitally.plans.impact.cube_store import StoredCube
from civitally.plans.impact.facts import SOURCE_TABLES, build_facts
from civitally.plans.impact.measures import (
    DEFAULT_RATES,
    ImpactRates,
    with_impact_measures,
)
from civitally.session import run_together
from civitally.sources.catalog import ParquetTables, Tables
from civitally.sources.files import Folder
from civitally.sources.parquet_table import ParquetTable
from civitally.workspace import create_scratch_folder

HEADLINE_MEASURES = ["out_of_pocket", "hours_saved", "co2_saved"]


def district_impact(cube: DataFrame, rates: ImpactRates = DEFAULT_RATES) -> DataFrame:
    totals = cube.groupBy("system_name", "district").agg(
        F.sum("apps").alias("apps"), male_apps(), money_sum("rev").alias("revenue")
    )
    return with_impact_measures(totals, rates).select(
        *totals.columns, *HEADLINE_MEASURES
    )


def refresh_impact(
    spark: SparkSession,
    sources: Tables,
    warehouse_dir: str,
    rates: ImpactRates = DEFAULT_RATES,
) -> DataFrame:
    """Rebuild ``copies/<table>``, ``facts``, ``cube`` and ``district_impact`` in the warehouse; return the last.

    Each table is rebuilt from the previous stage and replaced atomically, so an interrupted job is safe to rerun.
    The existing cube and impact table are kept unless the new cube reconciles with the fact totals.
    """

    def get_table(name: str) -> ParquetTable:
        return ParquetTable(spark, Folder(spark, warehouse_dir).path_of(name))

    def replicate(name: str) -> DataFrame:
        replica = get_table(f"copies/{name}")
        replica.replace(sources[name])
        return replica.read()

    replicas = run_together(
        spark, *(partial(replicate, name) for name in SOURCE_TABLES)
    )
    facts = get_table("facts")
    impact = get_table("district_impact")
    cube = StoredCube(spark, Folder(spark, warehouse_dir).path_of("cube"))
    facts.replace(build_facts(dict(zip(SOURCE_TABLES, replicas, strict=True))))
    fact_totals = facts.read().agg(
        row_count().alias("apps"), money_sum("amount").alias("rev")
    )
    publish_cube(build_cube(facts.read()), fact_totals, cube)
    impact.replace(district_impact(cube.read(), rates))
    return impact.read()


def sources_to_impact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh into a new warehouse folder and return the impact per system and district."""
    return refresh_impact(
        spark,
        ParquetTables(spark, data_dir),
        create_scratch_folder(spark, "warehouse").path,
    )
