"""Exact monetary arithmetic. Amounts are summed and rounded as decimals, so totals don't depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(25,2)"
_WIDE_INTEGER_TYPE = "decimal(38,0)"


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round a floating-point amount half up to cents, returning null for NaN and infinite values."""
    amount = as_column(amount)
    return F.when(F.abs(amount) < float("inf"), amount.cast(MONEY_TOTAL_TYPE))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TOTAL_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide two integers exactly, rounding half away from zero; null unless the denominator is positive.

    Integer arithmetic avoids the double rounding of dividing and then rounding, which can be wrong near a tie.
    """
    numerator = numerator.cast(_WIDE_INTEGER_TYPE)
    denominator = denominator.cast(_WIDE_INTEGER_TYPE)
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    unscaled_value = integer_divide(
        numerator * (2 * 10**places) + rounding_offset,
        F.when(denominator > 0, denominator * 2),
    )
    return unscaled_value * F.lit(Decimal(1).scaleb(-places))


def has_status(status: ColumnOrName, expected: str) -> Column:
    """Match a voucher status case-insensitively, since statuses are entered manually. Whitespace is not trimmed."""
    return F.lower(status) == expected


def is_paid(
    status: ColumnOrName = "voucher_payment_status",
    payment_date: ColumnOrName = "payment_date",
) -> Column:
    """Check that a voucher has both a 'paid' status and a non-null payment date."""
    return as_column(payment_date).isNotNull() & has_status(status, "paid")
