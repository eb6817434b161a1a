"""Dashboard KPIs: totals with their impact measures, and the formatted display labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns
from civitally.functions.labels import (
    format_thousands,
    format_money,
    format_quantity,
    format_with_unit,
)
from civitally.operators.merge import null_safe_semi_join
from civitally.plans.impact.cube import cube_totals, male_apps
from civitally.plans.impact.filters import ALL, explode_tabs, create_tabs_df
from civitally.plans.impact.measures import (
    DEFAULT_RATES,
    ImpactRates,
    rounded_measure,
    with_impact_measures,
)
from civitally.plans.systems import SYSTEMS, coalesce_unknown
from civitally.sources.catalog import read_table

CURRENCY = "PKR"
PERIODS = (ALL, "2023", "2024", "2025", "2026", "2027")


def compute_kpi_totals(
    cube: DataFrame,
    tabs: DataFrame,
    periods: Sequence[str] = PERIODS,
    rates: ImpactRates = DEFAULT_RATES,
) -> DataFrame:
    """Compute totals and the nine impact measures per tab and period, zero-filling combinations with no data."""
    period_array = F.lit(list(periods))
    monthly_totals = cube.groupBy("system_name", "ym").agg(*cube_totals(), male_apps())
    matching_periods = F.filter(
        period_array, lambda period: (period == ALL) | F.col("ym").startswith(period)
    )
    exploded = explode_tabs(monthly_totals).withColumn(
        "period", F.explode(matching_periods)
    )
    requested_keys = tabs.select(
        "tab", F.explode(period_array).alias("period"), F.lit(True).alias("is_wanted")
    )
    totals = (
        exploded.unionByName(requested_keys, allowMissingColumns=True)
        .groupBy("tab", "period")
        .agg(
            *cube_totals(),
            F.zeroifnull(F.sum("male_apps")).alias("male_apps"),
            F.max("is_wanted").alias("is_wanted")
        )
        .filter("is_wanted")
        .drop("is_wanted")
        .withColumn("non_male_apps", F.col("apps") - F.col("male_apps"))
    )
    return with_impact_measures(totals, rates)


def format_kpi_labels(
    cube: DataFrame,
    tabs: DataFrame,
    rates: ImpactRates = DEFAULT_RATES,
    currency: str = CURRENCY,
) -> DataFrame:
    """Format the KPIs for display per tab and district. The row with a null district holds the tab's total."""
    districts = cube.groupBy(
        "system_name", coalesce_unknown("district").alias("district")
    ).agg(*cube_totals(), male_apps())
    tab_districts = null_safe_semi_join(explode_tabs(districts), tabs, ["tab"])
    totals = (
        tab_districts.withColumn(
            "district", F.explode(F.array("district", F.lit(None)))
        )
        .unionByName(tabs, allowMissingColumns=True)
        .groupBy("tab", "district")
        .agg(*cube_totals(), F.zeroifnull(F.sum("male_apps")).alias("male_apps"))
    )
    labels = {
        "apps_label": format_thousands(F.col("apps")),
        "revenue_label": format_money(F.col("rev"), currency),
        "savings_label": format_money(F.col("out_of_pocket"), currency),
        "visits_label": format_with_unit(format_thousands(F.col("visits")), "visits"),
        "hours_label": format_quantity(F.col("hours_saved"), "hrs"),
        "km_label": format_quantity(F.col("km_saved"), "KM"),
        "water_label": format_quantity(F.col("water_saved"), "L"),
        "co2_label": format_with_unit(rounded_measure("co2_saved", 2, rates), "MT"),
        "trees_label": format_with_unit(
            format_thousands(rounded_measure("trees_saved", 0, rates)), "trees"
        ),
    }
    return with_impact_measures(totals, rates).select(
        "tab", "district", *alias_columns(labels)
    )


def impact_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPI totals from ``office_tallies``, overall and per system, for each of ``PERIODS``."""
    totals = compute_kpi_totals(
        read_table(spark, data_dir, "office_tallies"),
        create_tabs_df(spark, ALL, *SYSTEMS),
    )
    return totals.fillna({"tab": ALL})


def impact_kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted volume, revenue and environmental KPIs per district, across all systems."""
    labels = format_kpi_labels(
        read_table(spark, data_dir, "office_tallies"), create_tabs_df(spark, ALL)
    )
    return labels.drop("tab", "savings_label", "visits_label")
