"""Adoption trends. Rows are pre-aggregated by month or day, so the date range bounds each window partition's size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns, row_count
from civitally.functions.dates import month_key_to_index, to_date_or_null
from civitally.functions.money import MONEY_TOTAL_TYPE
from civitally.plans.impact.cube import cube_totals
from civitally.plans.systems import coalesce_unknown
from civitally.sources.catalog import read_table

SERIES_KEY = ["system_name", "district"]

# The dashboard's four time ranges, in days.
TRAILING_DAYS = (1, 7, 30, 365)


def build_monthly_series(cube: DataFrame) -> DataFrame:
    """Aggregate totals by system, district and valid ``ym``, adding a sequential month index as ``month``."""
    totals = cube.groupBy(
        "system_name", coalesce_unknown("district").alias("district"), "ym"
    ).agg(*cube_totals())
    return totals.withColumn("month", month_key_to_index("ym")).filter(
        F.col("month").isNotNull()
    )


def compute_monthly_growth(cube: DataFrame) -> DataFrame:
    """Compute running totals and year-over-year growth for each series and month."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    prior_year_apps = F.sum("apps").over(window.rangeBetween(-12, -12))
    trend_columns = {
        "running_apps": F.sum("apps").over(window),
        "running_rev": F.sum("rev").over(window).cast(MONEY_TOTAL_TYPE),
        "apps_year_before": prior_year_apps,
        "growth": F.try_divide("apps", prior_year_apps) - 1,
    }
    return build_monthly_series(cube).select(
        *SERIES_KEY, "ym", "apps", "rev", *alias_columns(trend_columns)
    )


def compute_rolling_counts(
    applications: DataFrame, window_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """For each district and day with applications, count those in each trailing window, including that day."""
    daily_counts = (
        applications.filter(F.col("created_at").isNotNull())
        .groupBy("district_id", to_date_or_null("created_at").alias("day"))
        .agg(row_count().alias("apps"))
    )
    window = Window.partitionBy("district_id").orderBy("day_number")
    counts = {
        f"apps_{days}d": F.sum("apps").over(window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    return daily_counts.withColumn("day_number", F.unix_date("day")).select(
        "district_id", "day", *alias_columns(counts)
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and growth per system and district from ``office_tallies``."""
    return compute_monthly_growth(read_table(spark, data_dir, "office_tallies"))


def recent_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicle applications per district over the trailing day, week, month and year."""
    return compute_rolling_counts(read_table(spark, data_dir, "vehicle_applications"))
