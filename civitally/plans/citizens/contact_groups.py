"""Groups of citizens linked directly or transitively by shared phones, such as households or agents and clients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.identity import (
    parse_national_id,
    format_national_id,
    parse_phone_number,
)
from civitally.operators.graph import connected_components
from civitally.operators.shaping import union_all
from civitally.operators.skew import join_parents
from civitally.sources.catalog import ParquetTables, Tables
from civitally.workspace import materialize

# Maps each table that records a phone number to its (national id, phone) columns.
CONTACT_COLUMNS = {
    "vehicle_applications": ("cnic", "contact"),
    "owners": ("cnic", "contact"),
    "arms_applications": ("applicant_cnic", "applicant_contact_no"),
    "driving_licenses": ("cnic", "contact"),
}


def build_contact_groups(tables: Tables) -> DataFrame:
    """Return each citizen's group id (its lowest national id) and group size, which is 1 if they share no phone."""
    contacts = union_all(
        tables[table].select(
            parse_national_id(national_id).alias("citizen"),
            parse_phone_number(phone).alias("phone"),
        )
        for table, (national_id, phone) in CONTACT_COLUMNS.items()
    )
    citizen_phones = materialize(
        contacts.filter(F.col("citizen").isNotNull()).distinct()
    )
    with_phone = citizen_phones.frame.filter(F.col("phone").isNotNull())
    # Linking a phone's users to the one with the lowest id connects them all with one edge per user, not per pair.
    shared_phones = (
        with_phone.groupBy("phone")
        .agg(F.min("citizen").alias("lowest"), row_count().alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = (
        join_parents(with_phone, shared_phones, "phone", "inner", citizen_phones.rows)
        .select("citizen", "lowest")
        .toDF("a", "b")
    )

    non_root_members = connected_components(edges).toDF("citizen", "group_id")
    groups = non_root_members.groupBy("group_id").agg(
        (row_count() + 1).alias("group_size")
    )
    # Every citizen defaults to a singleton group; the aggregation overrides it with any larger group they belong to.
    assignments = [
        citizen_phones.frame.selectExpr(
            "citizen", "citizen AS group_id", "1 AS group_size"
        ),
        groups.withColumn("citizen", F.col("group_id")),
        join_parents(
            non_root_members, groups, "group_id", "inner", citizen_phones.rows
        ),
    ]
    return (
        union_all(assignments)
        .groupBy("citizen")
        .agg(
            format_national_id(F.min("group_id")).alias("group_id"),
            F.max("group_size").alias("group_size"),
        )
        .withColumn("citizen", format_national_id("citizen"))
    )


def citizen_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contact groups across all systems that record phone numbers."""
    return build_contact_groups(ParquetTables(spark, data_dir))
