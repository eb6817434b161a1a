"""Daily backlog of open applications per department."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.dates import to_date_or_null
from civitally.operators.dedup import keep_last
from civitally.operators.joins import join_lookup
from civitally.plans.systems import (
    APPLICATION_KEY,
    FINAL_STATUSES,
    FIRST_DAY,
    LAST_DAY,
    STEP_ORDER,
    get_lookup,
    get_dated_steps,
)
from civitally.sources.catalog import read_table

DEPARTMENT_KEY = ["source_db", "to_department_id"]


def compute_daily_backlog(
    histories: DataFrame, lookups: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count each department's ``open_applications`` at the end of each day, omitting days with none.

    Each interval at a department becomes a +1 and a -1 event, and the backlog is their running sum; applications are
    never exploded into daily rows. Every window partition holds at most one row per day of the period.
    """
    period_end_exclusive = F.lit(last_day + timedelta(days=1))
    # Clamp steps dated before the period to its first day.
    steps = get_dated_steps(histories).withColumn(
        "day", F.greatest(to_date_or_null("created_at"), F.lit(first_day))
    )
    end_of_day_steps = keep_last(
        steps.filter(F.col("day") <= last_day).select(
            *APPLICATION_KEY, "day", *STEP_ORDER, "status_id", "to_department_id"
        ),
        [*APPLICATION_KEY, "day"],
        STEP_ORDER,
    )
    intervals = end_of_day_steps.withColumn(
        "until", _next_day(APPLICATION_KEY, period_end_exclusive)
    )
    open_intervals = join_lookup(
        intervals, get_lookup(lookups, "statuses"), "status_id", "title"
    ).filter(F.col("title").isNull() | ~F.col("title").isin(*FINAL_STATUSES))
    interval_events = F.stack(F.lit(2), "day", F.lit(1), "until", F.lit(-1)).alias(
        "day", "change"
    )
    daily_deltas = (
        open_intervals.select(*DEPARTMENT_KEY, interval_events)
        .filter(F.col("day") <= last_day)
        .groupBy(*DEPARTMENT_KEY, "day")
        .agg(F.sum("change").alias("change"))
    )
    running_total = F.sum("change").over(
        Window.partitionBy(*DEPARTMENT_KEY).orderBy("day")
    )
    return (
        daily_deltas.withColumns(
            {
                "open_applications": running_total,
                "until": _next_day(DEPARTMENT_KEY, period_end_exclusive),
            }
        )
        .filter(F.col("open_applications") > 0)
        .select(
            *DEPARTMENT_KEY,
            F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"),
            "open_applications"
        )
    )


def _next_day(partition_columns: list[str], default: Column) -> Column:
    return F.coalesce(
        F.lead("day").over(Window.partitionBy(*partition_columns).orderBy("day")),
        default,
    )


def department_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog for both systems over the full reporting period."""
    histories = read_table(spark, data_dir, "application_histories")
    lookups = read_table(spark, data_dir, "lookups")
    return compute_daily_backlog(histories, lookups, FIRST_DAY, LAST_DAY)
