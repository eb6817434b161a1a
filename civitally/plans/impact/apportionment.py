"""Allocate reported service totals to districts while preserving the totals, which the allocated cube does not."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.money import integer_divide
from civitally.operators.joins import cross_join_catalogue
from civitally.operators.ordered import rank_rows
from civitally.operators.raking import rake
from civitally.plans.systems import count_arms_by_district, coalesce_unknown
from civitally.sources.catalog import read_table
from civitally.workspace import materialize

SERVICE_KEY = ["system_name", "service"]


def _district_shares(arms: DataFrame) -> DataFrame:
    counts = count_arms_by_district(arms).withColumnRenamed("apps", "district_apps")
    return counts.withColumn("all_apps", arms.agg(row_count()).scalar())


def apportion_largest_remainder(targets: DataFrame, arms: DataFrame) -> DataFrame:
    """Apportion each service's total to districts by their arms share, using the largest remainder method.

    Integer arithmetic makes equal remainders tie exactly; ties are broken by district name, ascending.
    """
    services = targets.select(
        *SERVICE_KEY, F.greatest("target_apps", F.lit(0)).alias("total")
    )
    scaled_quota = F.col("total").cast("decimal(19,0)") * F.col("district_apps").cast(
        "decimal(18,0)"
    )
    quotas = cross_join_catalogue(_district_shares(arms), services).select(
        *SERVICE_KEY,
        "district",
        "total",
        integer_divide(scaled_quota, F.col("all_apps")).alias("whole"),
        (scaled_quota % F.col("all_apps")).cast("long").alias("remainder"),
    )
    ranked = rank_rows(quotas, [-F.col("remainder"), "district"], by=SERVICE_KEY)
    unallocated = ranked.groupBy(*SERVICE_KEY).agg(
        (F.max("total") - F.sum("whole")).alias("left_over")
    )
    apps = F.col("whole") + (F.col("position") <= F.col("left_over")).cast("int")
    return ranked.join(unallocated, SERVICE_KEY).select(
        *SERVICE_KEY, "district", apps.alias("apps")
    )


def balance_to_targets(
    targets: DataFrame, arms: DataFrame, tallies: DataFrame
) -> DataFrame:
    """Fit the offices' district-by-service counts to the service totals and arms shares by raking (IPF).

    Each cell is seeded with its reported count plus one, because a zero seed could never be scaled up.
    """
    services = targets.filter(F.col("target_apps") > 0).select(
        *SERVICE_KEY, "target_apps"
    )
    reported_counts = (
        tallies.filter(F.col("apps") > 0)
        .groupBy(*SERVICE_KEY, coalesce_unknown("district").alias("district"))
        .agg(F.sum("apps").alias("reported"))
    )
    seed_cell = F.struct("service", (F.zeroifnull("reported") + 1.0).alias("seed"))
    district_share = F.max(F.col("district_apps") / F.col("all_apps"))
    districts = (
        cross_join_catalogue(_district_shares(arms), services)
        .join(reported_counts, [*SERVICE_KEY, "district"], "left")
        .groupBy("system_name", "district")
        .agg(
            F.sort_array(F.collect_list(seed_cell)).alias("cells"),
            (district_share * F.sum("target_apps")).alias("row_total"),
        )
        .select(
            "system_name",
            "district",
            "row_total",
            "cells.service",
            F.col("cells.seed").alias("seeds"),
        )
    )
    targets_in_service_order = F.sort_array(
        F.collect_list(F.struct("service", "target_apps"))
    )["target_apps"]
    service_totals = dict(
        services.groupBy("system_name").agg(targets_in_service_order).collect()
    )
    raked = rake(materialize(districts).frame, "system_name", service_totals)
    cells = raked.select(
        "system_name", "district", F.inline(F.arrays_zip("service", "fitted"))
    )
    return cells.select(*SERVICE_KEY, "district", F.col("fitted").alias("apps"))


def conserving_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion every reported service total into integer application counts per district."""
    targets = read_table(spark, data_dir, "service_targets")
    arms = read_table(spark, data_dir, "arms_applications")
    return apportion_largest_remainder(targets, arms)


def balanced_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return district-by-service volumes raked from the offices' reported counts."""
    targets = read_table(spark, data_dir, "service_targets")
    arms = read_table(spark, data_dir, "arms_applications")
    return balance_to_targets(
        targets, arms, read_table(spark, data_dir, "office_tallies")
    )
