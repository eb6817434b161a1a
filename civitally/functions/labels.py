"""Number formatting for the dashboard. Thresholds apply to the unrounded value, and halves round away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLION = 10**6
BILLION = 10**9


def format_thousands(number: Column) -> Column:
    """Round to a whole number and format it with comma thousands separators."""
    return F.format_number(F.round(number), 0)


def format_money(amount: Column, currency: str) -> Column:
    """Format an amount in billions ('PKR 1.20B') if it is at least one billion, otherwise in millions ('PKR 0.4M')."""
    formatted = F.when(
        amount >= BILLION, _format_scaled(amount, BILLION, 2, "B")
    ).otherwise(_format_scaled(amount, MILLION, 1, "M"))
    return F.concat(F.lit(f"{currency} "), formatted)


def format_quantity(quantity: Column, unit: str) -> Column:
    """Format a quantity in millions ('1.50M hrs') if it is at least one million, otherwise in full ('9,990 hrs')."""
    formatted = F.when(
        quantity >= MILLION, _format_scaled(quantity, MILLION, 2, "M")
    ).otherwise(format_thousands(quantity))
    return format_with_unit(formatted, unit)


def format_with_unit(value: Column, unit: str) -> Column:
    return F.concat(value.cast("string"), F.lit(f" {unit}"))


def _format_scaled(number: Column, divisor: int, places: int, suffix: str) -> Column:
    # Multiply by the reciprocal: decimal multiplication is exact, whereas division would round.
    scaled = number.cast("decimal(27,4)") * F.lit(1 / Decimal(divisor))
    return F.concat(F.round(scaled, places).cast("string"), F.lit(suffix))
