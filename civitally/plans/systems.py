"""How the four systems' source tables are laid out: the few rules that many jobs share."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import ColumnOrName, as_column, row_count
from civitally.functions.money import is_paid, round_to_cents
from civitally.operators.dedup import keep_last

ARMS, VEHICLE, DRIVING, HUNTING = SYSTEMS = ("arms", "vehicle", "driving", "hunting")

# The default reporting period and report date.
FIRST_DAY = date(2023, 10, 1)
LAST_DAY = date(2026, 8, 31)
REPORT_DATE = date(2026, 9, 1)

UNKNOWN = "Unknown"

DELIVERED = "Delivered"
FINAL_STATUSES = (DELIVERED, "Refused", "Withdrawn")

# The history and voucher tables are shared by two systems whose application ids overlap.
APPLICATION_KEY = ["source_db", "application_id"]
# Offices record steps late, so order by event time and break ties by arrival order.
STEP_ORDER = ["created_at", "id"]


def coalesce_unknown(label: ColumnOrName) -> Column:
    return F.coalesce(as_column(label), F.lit(UNKNOWN))


def get_lookup(lookups: DataFrame, list_name: str) -> DataFrame:
    """Return one code list from the combined lookup table as (id, title)."""
    return lookups.filter(F.col("list_name") == list_name).select("id", "title")


def filter_by_system(df: DataFrame, system: str) -> DataFrame:
    return df.filter(F.col("source_db") == system)


def paid_vouchers(vouchers: DataFrame, system: str | None = None) -> DataFrame:
    return (vouchers if system is None else filter_by_system(vouchers, system)).filter(
        is_paid()
    )


def get_current_owners(owners: DataFrame) -> DataFrame:
    """Return the current sole (1) and joint (2) owners. A vehicle may have none or several."""
    return owners.filter(F.col("is_current").isin(1, 2))


def get_dated_steps(histories: DataFrame) -> DataFrame:
    """Return the history rows that have both an application id and a creation timestamp."""
    return histories.filter(
        F.col("application_id").isNotNull() & F.col("created_at").isNotNull()
    )


def get_latest_licenses(extracts: DataFrame, *columns: str) -> DataFrame:
    """Return the id and ``columns`` of each driving application's latest version, pruning others before the shuffle."""
    return keep_last(
        extracts.select("id", "updated_at", *columns), ["id"], ["updated_at"]
    ).drop("updated_at")


def arms_district() -> Column:
    """Return an arms application's reporting district, which is the district it was submitted from."""
    return coalesce_unknown("district_id_applied_from_title").alias("district")


def arms_is_paid() -> Column:
    return F.col("is_payment_done").eqNullSafe(1)


def arms_revenue() -> Column:
    """Return the billed fee rounded to cents if it is paid, otherwise null."""
    return F.when(arms_is_paid(), round_to_cents("total_amount"))


def count_arms_by_district(arms: DataFrame) -> DataFrame:
    return arms.groupBy(arms_district()).agg(row_count().alias("apps"))
