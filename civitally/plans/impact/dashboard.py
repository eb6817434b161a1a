"""Build and publish the tables behind the impact dashboard."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import first_matching_label
from civitally.functions.dates import year_of_month_key
from civitally.operators.merge import null_safe_semi_join
from civitally.operators.ordered import top_n_per_group
from civitally.operators.shaping import create_literal_df
from civitally.plans.impact.cube import load_cube_records, cube_totals
from civitally.plans.impact.districts import explore_districts
from civitally.plans.impact.filters import (
    ALL,
    NO_FILTERS,
    CubeFilters,
    explode_tabs,
    slice_cube_with_unknown,
    create_tabs_df,
)
from civitally.plans.impact.kpis import format_kpi_labels, compute_kpi_totals
from civitally.plans.impact.measures import DEFAULT_RATES, ImpactRates
from civitally.plans.systems import coalesce_unknown
from civitally.session import run_together
from civitally.sources.catalog import read_table
from civitally.sources.files import Folder
from civitally.sources.json_records import read_json_lines, write_json_lines
from civitally.workspace import materialize, create_scratch_folder

# Years shown in the trend chart, and the number of bars in each top-N chart.
YEARS = ("2023", "2024", "2025", "2026")
TOP_N_BY_SECTION = {"service": 8, "district": 6}


def rollup_totals(cube: DataFrame, years: Sequence[str] = YEARS) -> DataFrame:
    """Compute the grand total and subtotals by service, year and district in a single scan.

    The grand total and ``years`` are zero-filled if missing. Other years get no row but count towards the other levels.
    """
    levels = ["service", "year", "district"]
    level = F.coalesce(
        first_matching_label({name: F.grouping(name) == 0 for name in levels}),
        F.lit("total"),
    )
    totals = (
        cube.groupBy("service", year_of_month_key("ym").alias("year"), "district")
        .agg(*cube_totals())
        .groupingSets([[], *([name] for name in levels)], *levels)
        .agg(level.alias("level"), *cube_totals())
        .filter((F.col("level") != "year") | F.col("year").isin(*years))
        .select("level", F.coalesce(*levels).alias("label"), "apps", "rev")
    )
    required_rows = [("total", None), *(("year", year) for year in years)]
    required_df = create_literal_df(
        cube.sparkSession, required_rows, "level string, label string"
    )
    return (
        totals.unionByName(required_df, allowMissingColumns=True)
        .groupBy("level", "label")
        .agg(*cube_totals())
    )


def build_chart_sections(
    cube: DataFrame, tabs: DataFrame, years: Sequence[str] = YEARS
) -> DataFrame:
    """Build each tab's total, gender split, yearly trend, top services and top districts, ranked per section."""
    year = year_of_month_key("ym")
    labels = {
        "total": F.lit(ALL),
        "gender": F.when(F.col("gender") == "Male", "Male").otherwise("Non-male"),
        "year": F.when(year.isin(*years), year),
        "service": coalesce_unknown("service"),
        "district": coalesce_unknown("district"),
    }
    required_bars = [
        ("total", ALL),
        ("gender", "Male"),
        ("gender", "Non-male"),
        *(("year", label) for label in years),
    ]
    system_totals = (
        cube.select("system_name", "apps", "rev", _explode_bars(labels.items()))
        .filter(F.col("label").isNotNull())
        .groupBy("system_name", "section", "label")
        .agg(*cube_totals())
    )
    bars = (
        null_safe_semi_join(explode_tabs(system_totals), tabs, ["tab"])
        .unionByName(
            tabs.select("tab", _explode_bars(required_bars)), allowMissingColumns=True
        )
        .groupBy("tab", "section", "label")
        .agg(*cube_totals())
    )
    section = F.col("section")
    max_position = F.coalesce(
        *(F.when(section == name, top_n) for name, top_n in TOP_N_BY_SECTION.items()),
        "position"
    )
    order_by = [F.when(section.isin(*TOP_N_BY_SECTION), -F.col("apps")), "label"]
    ranked = top_n_per_group(
        bars,
        order_by,
        ["tab", "section"],
        limit=max(len(years), *TOP_N_BY_SECTION.values()),
    )
    return ranked.filter(F.col("position") <= max_position).select(
        "tab", "section", "position", "label", "apps", "rev"
    )


def _explode_bars(bars: Iterable[tuple[str, Column | str]]) -> Column:
    structs = [
        F.struct(F.lit(section).alias("section"), F.lit(label).alias("label"))
        for section, label in bars
    ]
    return F.inline(F.array(*structs))


def publish_dashboard(
    records: DataFrame | str,
    arms: DataFrame,
    targets: DataFrame,
    output_dir: str,
    filters: CubeFilters = NO_FILTERS,
    rates: ImpactRates = DEFAULT_RATES,
) -> DataFrame:
    """Write ``sections``, ``measures``, ``labels`` and ``districts`` as JSON Lines, and read ``sections`` back.

    ``records`` is a DataFrame of cube records or a path to JSON files. Filtering by system produces only that
    system's tab; otherwise there is one tab per system in the records, plus a null tab for all systems combined.
    """
    spark = arms.sparkSession
    output = Folder(spark, output_dir)
    cube = load_cube_records(spark, records)
    tabs = create_tabs_df(spark, filters.system)
    if filters.system == ALL:
        tabs = tabs.union(cube.select("system_name")).distinct()
    # Aggregate the records to cube cells once and reuse the result for all four tables.
    sliced = (
        slice_cube_with_unknown(cube, filters)
        .groupBy(*cube.drop("status", "apps", "rev").columns)
        .agg(*cube_totals())
    )
    with materialize(sliced) as cells, materialize(tabs) as tab_keys:
        sections = build_chart_sections(cells.frame, tab_keys.frame)
        run_together(
            spark,
            lambda: write_json_lines(sections, output.path_of("sections")),
            lambda: write_json_lines(
                compute_kpi_totals(cells.frame, tab_keys.frame, rates=rates),
                output.path_of("measures"),
            ),
            lambda: write_json_lines(
                format_kpi_labels(cells.frame, tab_keys.frame, rates),
                output.path_of("labels"),
            ),
            lambda: write_json_lines(
                explore_districts(
                    cells.frame, arms, targets, filters, tab_keys.frame, rates
                ),
                output.path_of("districts"),
            ),
        )
    return read_json_lines(spark, output.path_of("sections"), sections.schema)


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grand total and subtotals of ``office_tallies``."""
    return rollup_totals(read_table(spark, data_dir, "office_tallies"))


def impact_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all tables of the unfiltered dashboard and return its chart sections."""
    records, arms, targets = (
        read_table(spark, data_dir, name)
        for name in ("office_tallies", "arms_applications", "service_targets")
    )
    return publish_dashboard(
        records, arms, targets, create_scratch_folder(spark, "dashboard").path
    )
