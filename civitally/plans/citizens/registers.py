"""Union of the five tables that hold personal data, conformed to a common schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.operators.shaping import conform_to_schema, union_with_source
from civitally.plans.systems import REPORT_DATE, get_latest_licenses
from civitally.sources.catalog import Tables

# Per table, the mapping from each available personal field to its source column.
_VEHICLE_COLUMNS = {
    "national_id": "cnic",
    "name": "applicant_name",
    "father": "father_name",
    "dob": "dob",
    "gender_id": "gender_id",
    "phone": "contact",
    "address": "permanent_address",
}
REGISTER_COLUMNS = {
    "vehicle_applications": _VEHICLE_COLUMNS,
    "owners": _VEHICLE_COLUMNS,
    "arms_applications": {
        "national_id": "applicant_cnic",
        "name": "applicant_name",
        "father": "applicant_father_name",
        "dob": "applicant_dob",
        "gender_id": "applicant_gender_id",
        "phone": "applicant_contact_no",
        "profession_id": "profession_id",
    },
    "driving_licenses": {
        "national_id": "cnic",
        "name": "applicant_name",
        "dob": "dob",
        "gender_id": "gender_id",
        "phone": "contact",
        "address": "address",
    },
    "hunting_applications": {
        "national_id": "applicant_cnic",
        "dob": "applicant_dob",
        "gender_id": "applicant_gender_id",
        "address": "permanent_address",
    },
}

# Placeholder that clerks enter for an unknown birth date.
UNKNOWN_BIRTH_DATE = date(1900, 1, 1)


def union_register_records(tables: Tables, fields: Sequence[str]) -> DataFrame:
    """Return each record's ``source_table``, ``record_id`` and ``fields`` (as strings).

    Driving licences are deduplicated to their latest version.
    """
    schema = ", ".join(["record_id bigint", *(f"{field} string" for field in fields)])

    def select_records(table: str) -> DataFrame:
        column_mapping = {
            field: column
            for field, column in REGISTER_COLUMNS[table].items()
            if field in fields
        }
        df = (
            get_latest_licenses(tables[table], *column_mapping.values())
            if table == "driving_licenses"
            else tables[table]
        )
        return conform_to_schema(
            df.select("id", *column_mapping.values()).toDF(
                "record_id", *column_mapping
            ),
            schema,
        )

    return union_with_source(
        {table: select_records(table) for table in REGISTER_COLUMNS}, "source_table"
    )


def valid_birth_date(birth_date: Column) -> Column:
    """Return the birth date, or null if it is on or before the placeholder date, or after ``REPORT_DATE``."""
    return F.when(
        (birth_date > UNKNOWN_BIRTH_DATE) & (birth_date <= REPORT_DATE), birth_date
    )
