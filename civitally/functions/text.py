"""Case-insensitive text comparison, and value formatting that is portable across database bulk loaders."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from civitally.functions.columns import ColumnOrName
from civitally.functions.dates import truncate_to_seconds

# Null marker and escape sequences of the tab-separated bulk-load format. The backslash must be escaped first.
BULK_NULL = r"\N"
BULK_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}

# Types whose representation differs between databases.
TYPES_TO_CANONICALIZE = BooleanType | BinaryType | TimestampNTZType | TimestampType

_MAX_DOUBLE_DIGITS = 17


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase each character independently. Spark's ``lower`` maps İ to two code points, and Σ to one of two letters."""
    return F.lower(
        F.replace(F.replace(text, F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ"))
    )


def contains_ignore_case(value: ColumnOrName, substring: Column) -> Column:
    """Check for a literal substring, ignoring case. An empty substring matches any string."""
    return F.contains(lower_case(value), lower_case(substring))


def canonicalize_value(value: Column, data_type: DataType) -> Column:
    """Convert a value of one of the ``TYPES_TO_CANONICALIZE`` to its canonical form.

    Booleans become 1 or 0. A one-byte binary is treated as a flag, '1' or '0'; other binaries become lowercase hex.
    Timestamps are truncated to whole seconds. All other types are returned unchanged.
    """
    if isinstance(data_type, BooleanType):
        return value.cast("smallint")
    if isinstance(data_type, BinaryType):
        hex_digits = F.lower(F.hex(value))
        return (
            F.when(hex_digits == "00", "0")
            .when(F.length(value) == 1, "1")
            .otherwise(hex_digits)
        )
    if isinstance(data_type, TimestampNTZType | TimestampType):
        return truncate_to_seconds(value)
    return value


def format_bulk_field(value: Column, data_type: DataType) -> Column:
    """Format a value as a bulk-load field: its canonical form as text, escaped exactly once."""
    if isinstance(data_type, StringType):
        text = value
        for character, escape in BULK_ESCAPES.items():
            text = F.replace(text, F.lit(character), F.lit(escape))
    elif isinstance(data_type, DoubleType | FloatType):
        text = format_plain_decimal(value.cast("double"))
    else:
        text = canonicalize_value(value, data_type).cast("string")
    return F.coalesce(text, F.lit(BULK_NULL))


def format_plain_decimal(number: Column) -> Column:
    """Format a double as the shortest round-trip decimal without an exponent, or as nan, inf or -inf."""
    text = number.cast("string")
    # The cast is correct for typical values. For others it uses an exponent, and occasionally adds a redundant digit.
    can_use_cast = ~text.contains("E") & (F.length(text) < _MAX_DOUBLE_DIGITS)
    return (
        F.when(F.isnan(number), "nan")
        .when(number == float("inf"), "inf")
        .when(number == float("-inf"), "-inf")
        .when(number.isNull() | can_use_cast, text)
        .otherwise(
            F.concat(
                F.when(number < 0, "-").otherwise(""),
                _shortest_round_trip_decimal(F.abs(number)),
            )
        )
    )


def _shortest_round_trip_decimal(magnitude: Column) -> Column:
    def keep_first_round_trip(acc: Column, fmt: Column) -> Column:
        scientific = F.printf(fmt, magnitude)
        return F.coalesce(
            acc, F.when(scientific.cast("double") == magnitude, scientific)
        )

    formats = F.lit([f"%.{precision}e" for precision in range(_MAX_DOUBLE_DIGITS)])
    return F.aggregate(
        formats,
        F.lit(None).cast("string"),
        keep_first_round_trip,
        _expand_scientific_notation,
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    integer_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    return (
        F.when(
            integer_digits <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -integer_digits), digits),
        )
        .when(
            integer_digits >= F.length(digits),
            F.concat(F.rpad(digits, integer_digits, "0"), F.lit(".0")),
        )
        .otherwise(F.overlay(digits, F.lit("."), integer_digits + 1, 0))
    )
