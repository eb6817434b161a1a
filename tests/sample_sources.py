"""Hand-written source tables, in which a test names only the values that matter to it."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from civitally.sources import schemas
from tests.frames import create_sparse_df

_IDENTITY_SCHEMA = """
    applicant_name string, father_name string, cnic string, contact string, gender_id int, current_address string,
    dob date, permanent_address string
"""

SCHEMAS = {
    "vehicle_applications": schemas.VEHICLE_APPLICATIONS,
    "application_histories": schemas.APPLICATION_HISTORIES,
    "vouchers": schemas.VOUCHERS,
    "driving_licenses": schemas.DRIVING_LICENSES,
    "application_history_latest": "application_id bigint, updated_at timestamp_ntz",
    "owners": f"id bigint, vehicle_id bigint, is_current int, {_IDENTITY_SCHEMA}, created_at timestamp_ntz",
    "lookups": "id bigint, list_name string, title string",
    "hunting_applications": """
        id bigint, user_id bigint, application_type_id bigint, applicant_dob date, applicant_gender_id int,
        applicant_cnic string, permanent_address string, permanent_district_id bigint, application_status bigint,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "arms_applications": """
        id bigint, applicant_cnic string, applicant_name string, applicant_father_name string, applicant_dob date,
        applicant_contact_no string, applicant_gender_id smallint, application_type_title string,
        district_id_applied_from_title string, is_payment_done smallint, total_amount float,
        application_created_at timestamp_ntz, profession_id int
    """,
}


def source_table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    return create_sparse_df(spark, SCHEMAS[name], *rows)


def sources(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    """Build all source tables, leaving unspecified tables empty."""
    return {
        name: source_table(spark, name, *rows.get(name, [])) for name in SCHEMAS | rows
    }


def january(day: int, hour: int = 9) -> datetime:
    return datetime(2026, 1, day, hour)


def make_history_row(
    history_id: int,
    application_id: int | None,
    status_id: int | None,
    timestamp: datetime,
    system: str = "hunting",
) -> dict:
    row = {"id": history_id, "source_db": system, "application_id": application_id}
    return row | {
        "status_id": status_id,
        "created_at": timestamp,
        "updated_at": timestamp,
    }


def payment(
    voucher_id: int, application_id: int, amount: int = 100, system: str = "hunting"
) -> dict:
    row = {
        "id": voucher_id,
        "source_db": system,
        "application_id": application_id,
        "total_amount": Decimal(amount),
    }
    return row | {"payment_date": date(2026, 1, 5), "voucher_payment_status": "Paid"}
