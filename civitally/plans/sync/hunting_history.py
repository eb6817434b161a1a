"""The status history of paid hunting applications: one row per application, status and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.dates import age_years, to_date_or_null
from civitally.functions.identity import decode_gender
from civitally.operators.dedup import keep_last, find_duplicate_keys
from civitally.operators.incremental import (
    HighWaterMarks,
    delta_by_day_or_id,
    delta_by_id,
)
from civitally.operators.joins import join_latest, join_lookup, prefilter_by_parent_keys
from civitally.operators.shaping import normalize_nulls, conform_to_schema
from civitally.plans.sync.key_repair import deduplicate_table
from civitally.plans.sync.runs import Mode, RunReport, finish_run
from civitally.plans.systems import (
    HUNTING,
    REPORT_DATE,
    get_lookup,
    filter_by_system,
    paid_vouchers,
)
from civitally.sources.catalog import ParquetTables, Tables
from civitally.sources.destination import Destination
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.source import get_source
from civitally.workspace import materialize

ID = "application_id"
KEY = [ID, "status_id", "status_update_date"]

# Reporting table schema. The district, citizen, profession and qualification columns are placeholders.
HISTORY_SCHEMA = """
    application_id bigint, user_id bigint, application_type_id bigint, age int, permanent_address string,
    gender string, application_start_date date, application_last_updated date, status_id bigint,
    status_title string, status_created_date date, status_update_date date, district_id bigint,
    district_title string, citizen_id string, profession_id bigint, profession_title string, qualification string,
    total_amount decimal(15,2), payment_date date, voucher_payment_status string
"""


def get_paid_applications(
    applications_df: DataFrame, vouchers_df: DataFrame
) -> DataFrame:
    """Inner join each application to its highest-id paid voucher on ``application_id``."""
    paid_df = paid_vouchers(vouchers_df, HUNTING).select(
        ID, "id", "total_amount", "payment_date", "voucher_payment_status"
    )
    return join_latest(applications_df, paid_df, ID, "id", "inner")


def get_daily_statuses(histories_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Return the latest history row per application, status and day. Unknown statuses are grouped under null."""
    hunting_histories_df = filter_by_system(histories_df, HUNTING).select(
        ID,
        F.col("id").alias("history_id"),
        F.col("status_id").alias("status_code"),
        to_date_or_null("created_at").alias("status_created_date"),
        to_date_or_null("updated_at").alias("status_update_date"),
    )
    enriched_df = join_lookup(
        hunting_histories_df,
        get_lookup(lookups_df, "statuses"),
        "status_code",
        "status_title",
        known_code="status_id",
    )
    return keep_last(enriched_df.drop("status_code"), KEY, ["history_id"])


def build_paid_history(
    tables: Tables,
    as_of: date,
    marks: HighWaterMarks | None = None,
    reread_mark_day: bool = False,
) -> DataFrame:
    """Build all rows, or only those past ``marks``. A paid application without history gets one null-status row.

    Vouchers and history rows are each deduplicated before the join, so their Cartesian product is never built.
    The daily grain also limits skew by bounding how many rows any one application contributes to the join.
    """
    histories_df = filter_by_system(tables["application_histories"], HUNTING)
    histories_df = delta_by_day_or_id(
        histories_df, ID, "updated_at", marks, reread_mark_day
    )
    statuses_df = get_daily_statuses(histories_df, tables["lookups"])
    applications_df, vouchers_df = (
        tables["hunting_applications"].withColumnRenamed("id", ID),
        tables["vouchers"],
    )
    if marks is not None and marks.max_day is not None:
        statuses_df = materialize(statuses_df).frame
        affected_ids_df = statuses_df.select(ID).union(
            delta_by_id(applications_df, ID, marks.max_id).select(ID)
        )
        affected_count = affected_ids_df.count()
        applications_df, vouchers_df = (
            prefilter_by_parent_keys(df, affected_ids_df, ID, affected_count)
            for df in (applications_df, vouchers_df)
        )
    joined_df = get_paid_applications(applications_df, vouchers_df).join(
        statuses_df, ID, "left"
    )
    # Older applications without recent history rows now appear to have no history; reapply the marks to drop them.
    delta_df = delta_by_day_or_id(
        joined_df, ID, "status_update_date", marks, reread_mark_day
    )
    derived_columns = {
        "age": age_years("applicant_dob", F.lit(as_of)),
        "gender": decode_gender("applicant_gender_id"),
        "application_start_date": to_date_or_null("created_at"),
        "application_last_updated": "status_update_date",
    }
    placeholder_columns = (
        "district_id",
        "district_title",
        "citizen_id",
        "profession_id",
        "profession_title",
        "qualification",
    )
    return normalize_nulls(
        conform_to_schema(
            delta_df,
            HISTORY_SCHEMA,
            derived_columns | dict.fromkeys(placeholder_columns, F.lit(None)),
        )
    )


def sync_hunting_history(
    tables: Tables,
    destination: Destination,
    as_of: date,
    force_full: bool = False,
    dry_run: bool = False,
    reread_mark_day: bool = False,
) -> RunReport:
    """Upsert rows past the destination's date or application id high-water mark, or all rows with ``force_full``.

    Ages are computed at ``as_of``. Use ``reread_mark_day`` if the job runs during working hours: without it, history
    rows added later on the day of the last run are missed. A destination with duplicate keys is deduplicated first.
    """
    marks = destination.marks(ID, "status_update_date")
    delta_df = build_paid_history(
        tables, as_of, None if force_full else marks, reread_mark_day
    )
    if dry_run:
        extracted_count = delta_df.count()
        loaded_count = 0
        rows_after = marks.row_count
    else:
        if (
            marks.row_count
            and not find_duplicate_keys(destination.read(), KEY).isEmpty()
        ):
            deduplicate_table(destination, KEY)
        if not marks.row_count:
            destination.expect_ids(
                ID, get_source(tables, "hunting_applications").marks("id")
            )
        extracted_count = loaded_count = destination.upsert(delta_df, KEY).total
        rows_after = destination.count()
    mode = Mode.of_flags(force_full, dry_run)
    report = RunReport(
        mode,
        marks.row_count,
        rows_after,
        extracted_count,
        loaded_count,
        mark_id=marks.max_id,
    )
    return finish_run(destination, report)


def hunting_history_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the paid hunting history into a new table and return its contents."""
    destination = ParquetTable.in_workspace(spark, "hunting_history")
    sync_hunting_history(
        ParquetTables(spark, data_dir), destination, REPORT_DATE, force_full=True
    )
    return destination.read()
