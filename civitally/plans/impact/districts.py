"""District rankings: the arms profile, the explorer that extends it to other systems, and district search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.identity import FEMALE, MALE
from civitally.functions.money import money_sum
from civitally.operators.joins import cross_join_catalogue
from civitally.operators.merge import null_safe_join
from civitally.operators.ordered import rank_rows
from civitally.operators.shaping import search_rows
from civitally.plans.impact.filters import (
    ALL,
    CubeFilters,
    explode_tabs,
    slice_cube_with_unknown,
    create_tabs_df,
)
from civitally.plans.impact.measures import (
    DEFAULT_RATES,
    ImpactRates,
    rounded_measure,
    with_impact_measures,
)
from civitally.plans.systems import (
    HUNTING,
    arms_district,
    arms_revenue,
    coalesce_unknown,
)
from civitally.sources.catalog import read_table
from civitally.sources.files import Folder
from civitally.sources.json_records import read_json_lines, write_json_lines
from civitally.workspace import create_scratch_folder

TOP_DISTRICTS = 15

# Fallback fee per application, used by the explorer for districts with no arms revenue.
DEFAULT_FEE = 930

# Decimal places for the fractional measures in the published profile.
PUBLISHED_DECIMAL_PLACES = {"co2_saved": 2, "trees_saved": 2, "kwh_saved": 1}
EXPLORER_MEASURES = [
    "out_of_pocket",
    "visits",
    "hours_saved",
    "water_saved",
    "co2_saved",
    "km_saved",
]

SEARCH_TEXTS = ("AR", "(n", "%", "r t", "")


def descending_district_order(measure: str = "apps") -> list[Column]:
    return [-F.col(measure), F.col("district")]


def arms_district_totals(arms: DataFrame) -> DataFrame:
    gender = F.col("applicant_gender_id")
    return arms.groupBy(arms_district()).agg(
        row_count().alias("apps"),
        money_sum(arms_revenue()).alias("revenue"),
        F.count_if(gender == MALE).alias("male_apps"),
        F.count_if(gender == FEMALE).alias("female_apps"),
    )


def district_profile(
    arms: DataFrame, rates: ImpactRates = DEFAULT_RATES, rank_by: str = "apps"
) -> DataFrame:
    """Return arms totals and the nine impact measures per district, ranked by the ``rank_by`` column."""
    ranked = rank_rows(
        with_impact_measures(arms_district_totals(arms), rates),
        descending_district_order(rank_by),
    )
    return ranked.withColumns(
        {
            name: rounded_measure(name, places, rates)
            for name, places in PUBLISHED_DECIMAL_PLACES.items()
        }
    )


def publish_district_profile(
    arms: DataFrame,
    output_dir: str,
    rates: ImpactRates = DEFAULT_RATES,
    rank_by: str = "apps",
) -> DataFrame:
    """Write ``districts`` and ``top_districts`` as JSON Lines sorted by position, and read ``districts`` back."""
    output = Folder(arms.sparkSession, output_dir)
    profile = district_profile(arms, rates, rank_by)
    write_json_lines(profile.orderBy("position"), output.path_of("districts"))
    write_json_lines(
        profile.orderBy("position").limit(TOP_DISTRICTS),
        output.path_of("top_districts"),
    )
    return read_json_lines(output.spark, output.path_of("districts"), profile.schema)


def explore_districts(
    cube: DataFrame,
    arms: DataFrame,
    targets: DataFrame,
    filters: CubeFilters,
    tabs: DataFrame | None = None,
    rates: ImpactRates = DEFAULT_RATES,
) -> DataFrame:
    """Return one row per tab and arms district, limited to the selected district if that filter is set.

    ``tabs`` defaults to the selected system's tab. ``apps`` comes from the filtered cube. For a district with no
    matching records, it is imputed as the system's target total times the district's share of arms applications,
    and the row is flagged ``is_estimated``. Revenue always uses the district's average arms revenue per application,
    and expenses use the male rate for every applicant, so both are only rough estimates.
    """
    tabs = create_tabs_df(cube.sparkSession, filters.system) if tabs is None else tabs
    target_totals = (
        explode_tabs(targets)
        .groupBy("tab")
        .agg(F.sum("target_apps").alias("stated_apps"))
    )
    filtered_cube = explode_tabs(slice_cube_with_unknown(cube, filters))
    recorded_totals = filtered_cube.groupBy("tab", "district").agg(
        F.sum("apps").alias("recorded_apps")
    )
    profile = arms_district_totals(arms)
    if filters.district != ALL:
        profile = profile.filter(F.col("district") == filters.district)
    ranked = (
        rank_rows(profile, descending_district_order())
        .withColumnsRenamed({"apps": "arms_apps", "revenue": "arms_revenue"})
        .withColumn("all_arms_apps", arms.agg(row_count()).scalar())
    )
    district_tabs = cross_join_catalogue(
        ranked, null_safe_join(tabs, target_totals, ["tab"], "left")
    )
    district_totals = (
        null_safe_join(district_tabs, recorded_totals, ["tab", "district"], "left")
        .withColumn("apps", F.coalesce("recorded_apps", _estimate_apps_from_arms()))
        .withColumns(
            {
                "is_estimated": F.col("recorded_apps").isNull(),
                "revenue": _estimate_revenue_from_arms(),
            }
        )
    )
    return with_impact_measures(district_totals, rates, male_apps="apps").select(
        "tab",
        "position",
        "district",
        "apps",
        "is_estimated",
        "revenue",
        *EXPLORER_MEASURES
    )


def _estimate_apps_from_arms() -> Column:
    return F.floor(
        F.col("arms_apps") * (F.zeroifnull("stated_apps") / F.col("all_arms_apps"))
        + 0.5
    )


def _estimate_revenue_from_arms() -> Column:
    revenue = F.col("arms_revenue").cast("double") * (
        F.col("apps") / F.col("arms_apps")
    )
    return F.coalesce(F.nullifzero(revenue), F.col("apps") * float(DEFAULT_FEE))


def search_districts(cube: DataFrame, search_texts: Sequence[str]) -> DataFrame:
    """Find districts matching each text, ranked overall (``position``) and among the matches (``match_position``)."""
    totals = cube.groupBy(coalesce_unknown("district").alias("district")).agg(
        F.sum("apps").alias("apps")
    )
    matches = search_rows(
        rank_rows(totals, descending_district_order()), "district", search_texts
    )
    ranked_matches = rank_rows(
        matches, ["position"], by=["search_text"], name="match_position"
    )
    return ranked_matches.select(
        "search_text", "district", "apps", "position", "match_position"
    )


def arms_district_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the district profile of the arms system."""
    arms = read_table(spark, data_dir, "arms_applications")
    return publish_district_profile(
        arms, create_scratch_folder(spark, "district_profile").path
    )


def district_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer table for the hunting system, for which some districts report no data."""
    cube, arms, targets = (
        read_table(spark, data_dir, name)
        for name in ("office_tallies", "arms_applications", "service_targets")
    )
    return explore_districts(cube, arms, targets, CubeFilters(system=HUNTING)).drop(
        "tab"
    )


def district_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the districts in ``office_tallies`` that match each of ``SEARCH_TEXTS``."""
    return search_districts(read_table(spark, data_dir, "office_tallies"), SEARCH_TEXTS)
