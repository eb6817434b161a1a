"""Survival curves: the share of applications still waiting after each number of days (Kaplan and Meier, 1958).

Averaging only completed applications underestimates the wait for a service whose slow cases are still open. Open
applications are therefore included as right-censored observations, using the time they have waited so far.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.dates import days_between, to_date_or_null
from civitally.operators.joins import join_lookup
from civitally.operators.shaping import union_with_source
from civitally.plans.systems import (
    APPLICATION_KEY,
    FINAL_STATUSES,
    HUNTING,
    REPORT_DATE,
    VEHICLE,
    get_lookup,
)
from civitally.sources.catalog import ParquetTables, Tables

_SERVICE_COLUMNS = {VEHICLE: "service_id", HUNTING: "application_type_id"}
_GROUP_COLUMNS = ["source_db", "service_id"]


def compute_waiting_times(tables: Tables, as_of: date) -> DataFrame:
    """Return each application created before ``as_of``, with its ``days`` waited and whether it ``has_ended`` by then."""
    created_date = to_date_or_null("created_at")
    applications_by_system = {
        system: tables[f"{system}_applications"]
        .select("id", service_column, created_date)
        .toDF("application_id", "service_id", "made")
        for system, service_column in _SERVICE_COLUMNS.items()
    }
    steps = tables["application_histories"].filter(created_date < as_of)
    steps_with_title = join_lookup(
        steps, get_lookup(tables["lookups"], "statuses"), "status_id", "title"
    )
    end_dates = (
        steps_with_title.filter(F.col("title").isin(*FINAL_STATUSES))
        .groupBy(*APPLICATION_KEY)
        .agg(F.min(created_date).alias("end"))
    )
    wait_days = F.greatest(
        days_between("made", F.coalesce("end", F.lit(as_of))), F.lit(0)
    )
    applications = (
        union_with_source(applications_by_system, "source_db")
        .filter(F.col("made") < as_of)
        .join(end_dates, APPLICATION_KEY, "left")
    )
    return applications.select(
        *_GROUP_COLUMNS,
        "application_id",
        wait_days.alias("days"),
        F.isnotnull("end").alias("has_ended"),
    )


def compute_survival_curves(tables: Tables, as_of: date = REPORT_DATE) -> DataFrame:
    """Compute the Kaplan-Meier estimate (``waiting_share``) per service and observed number of ``days``, with the
    counts of applications at risk (``reached``), completed (``ended``) and censored (``still_open``).

    Each window partition is one service's histogram, so its size is bounded by the number of calendar days.
    """
    histogram = compute_waiting_times(tables, as_of).groupBy(*_GROUP_COLUMNS, "days")
    counts = histogram.agg(
        F.count_if("has_ended").alias("ended"),
        F.count_if(~F.col("has_ended")).alias("still_open"),
    )
    service_window = Window.partitionBy(*_GROUP_COLUMNS)
    at_risk = F.sum(F.col("ended") + F.col("still_open")).over(
        service_window.orderBy(F.desc("days"))
    )
    waiting_share = F.product(1 - F.col("ended") / F.col("reached")).over(
        service_window.orderBy("days")
    )
    risk_table = counts.select(
        *_GROUP_COLUMNS, "days", at_risk.alias("reached"), "ended", "still_open"
    )
    return risk_table.withColumn("waiting_share", waiting_share)


def application_waiting_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waiting-time survival curve for every vehicle and hunting service."""
    return compute_survival_curves(ParquetTables(spark, data_dir))
