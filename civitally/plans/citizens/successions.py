"""Vehicle ownership transfers and driving licence renewal chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.dates import days_between
from civitally.functions.identity import parse_national_id, format_national_id
from civitally.operators.graph import resolve_chains
from civitally.operators.ordered import SlicedWindow, Lag
from civitally.plans.systems import get_latest_licenses
from civitally.sources.catalog import read_table

JOINT_OWNER = 2


def find_owner_changes(owners: DataFrame) -> DataFrame:
    """Return each change of a vehicle's primary owner, with the number of days the seller owned it.

    Joint owners and records without a valid national id are excluded. Consecutive records for the same citizen
    count as one ownership period, starting at the first record.
    """
    owner_records = (
        owners.filter(~F.col("is_current").eqNullSafe(JOINT_OWNER))
        .select(
            "id", "vehicle_id", "created_at", parse_national_id("cnic").alias("citizen")
        )
        .dropna()
    )
    window = SlicedWindow(owner_records, ["vehicle_id"], ["created_at", "id"])
    ownerships = window.scan(owner_records, before=Lag("citizen")).filter(
        ~F.col("before").eqNullSafe(F.col("citizen"))
    )
    transfers = window.scan(
        ownerships, sold=Lag(F.struct("citizen", "created_at"))
    ).filter(F.col("sold").isNotNull())
    return transfers.select(
        F.col("id").alias("owner_row_id"),
        "vehicle_id",
        format_national_id("sold.citizen").alias("seller"),
        format_national_id("citizen").alias("buyer"),
        F.col("created_at").alias("transferred_at"),
        days_between("sold.created_at", "created_at").alias("days_held"),
    )


def resolve_renewal_chains(extracts: DataFrame) -> DataFrame:
    """Resolve each driving application to its root application by following ``previous_id`` to any depth.

    A chain's ``ending`` is 'complete', 'broken' if it references an unknown id, or 'circular' if it has no root.
    """
    ending = (
        F.when(F.col("previous_id").isNull(), "complete")
        .otherwise("broken")
        .alias("ending")
    )
    licenses = get_latest_licenses(extracts, "previous_id", "applied_date")
    edges = licenses.select(
        "id", "previous_id", F.struct("id", "applied_date", ending)
    ).toDF("node", "next", "value")
    return resolve_chains(edges).select(
        F.col("node").alias("id"),
        F.col("value.id").alias("root_id"),
        F.col("hops").cast("int").alias("links"),
        F.col("value.applied_date").alias("first_applied_date"),
        F.coalesce("value.ending", F.lit("circular")).alias("ending"),
    )


def ownership_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ownership transfers in the owners table."""
    return find_owner_changes(read_table(spark, data_dir, "owners"))


def license_renewal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renewal chain of every driving application."""
    return resolve_renewal_chains(read_table(spark, data_dir, "driving_licenses"))
