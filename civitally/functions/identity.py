"""Identity expressions: gender codes, national ids, phone numbers and applicant/owner resolution."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions.columns import ColumnOrName, as_column, first_matching_label

# Gender codes shared by all four systems.
MALE, FEMALE, TRANSGENDER = 1, 2, 3
GENDER_LABELS = {MALE: "Male", FEMALE: "Female", TRANSGENDER: "Transgender"}

NATIONAL_ID_DIGITS = 13
PHONE_DIGITS = 11


def decode_gender(
    code: ColumnOrName, labels: Mapping[int, str] = GENDER_LABELS
) -> Column:
    """Map a gender code to its label, or null if the code is unknown."""
    return first_matching_label(
        {label: as_column(code) == known_code for known_code, label in labels.items()}
    )


def parse_national_id(national_id: ColumnOrName) -> Column:
    """Parse a national id as a long, which is cheaper to shuffle than a string; null if the id is invalid."""
    return _parse_fixed_length_number(national_id, NATIONAL_ID_DIGITS)


def format_national_id(numeric_id: ColumnOrName) -> Column:
    """Format a numeric national id as a zero-padded string."""
    return F.lpad(as_column(numeric_id).cast("string"), NATIONAL_ID_DIGITS, "0")


def parse_phone_number(phone: ColumnOrName) -> Column:
    """Parse a phone number as a long; null if the number is invalid."""
    return _parse_fixed_length_number(phone, PHONE_DIGITS)


def _parse_fixed_length_number(text: ColumnOrName, length: int) -> Column:
    """Strip non-digits and cast to long. Return null for the wrong digit count or the all-zero placeholder."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    return F.when(
        (F.length(digits) == length) & (digits != "0" * length), digits.cast("long")
    )


def resolve_party(
    applicant: ColumnOrName, owner: ColumnOrName, id_field: str = "cnic"
) -> Column:
    """Return the applicant's identity struct if its national id matches the owner's, otherwise the owner's struct.

    Agents apply on behalf of other people, so the party defaults to the owner unless the ids match. A null id
    never matches, so the result is null for an application without an owner.
    """
    applicant = as_column(applicant)
    owner = as_column(owner)
    return F.when(applicant[id_field] == owner[id_field], applicant).otherwise(owner)
