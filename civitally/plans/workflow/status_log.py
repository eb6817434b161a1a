"""Timeline analysis of the status log. The data can be heavily skewed toward a single application."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.dates import hours_between, to_date_or_null
from civitally.operators.joins import join_as_of, join_lookup
from civitally.operators.markov import solve_absorbing_chain
from civitally.operators.ordered import SlicedWindow, Lead, Lag, RowNumber, RunningTotal
from civitally.plans.systems import (
    APPLICATION_KEY,
    DELIVERED,
    STEP_ORDER,
    get_lookup,
    get_dated_steps,
    paid_vouchers,
)
from civitally.sources.catalog import read_table


def _build_timelines(histories: DataFrame) -> tuple[DataFrame, SlicedWindow]:
    steps = get_dated_steps(histories).select(
        *APPLICATION_KEY, *STEP_ORDER, "status_id"
    )
    return steps, SlicedWindow(steps, APPLICATION_KEY, STEP_ORDER)


def get_steps_with_successor(histories: DataFrame) -> DataFrame:
    """Return each dated step with ``has_next``, ``next_status_id`` and the ``wait_hours`` until the next step."""
    steps, window = _build_timelines(histories)
    return window.scan(steps, next=Lead(F.struct("status_id", "created_at"))).select(
        *APPLICATION_KEY,
        *STEP_ORDER,
        "status_id",
        F.col("next").isNotNull().alias("has_next"),
        F.col("next.status_id").alias("next_status_id"),
        hours_between("created_at", "next.created_at").alias("wait_hours"),
    )


def build_validity_periods(histories: DataFrame) -> DataFrame:
    """Collapse consecutive steps with the same status into one period, valid until the next period starts."""
    steps, window = _build_timelines(histories)
    step_no = F.col("step_no")
    is_period_start = F.col("starts")
    next_boundary = F.col("following")
    # Only the first step of each period and the last step of each application are needed to derive the periods.
    boundaries = (
        window.scan(
            steps,
            step_no=RowNumber(),
            before=Lag("status_id"),
            has_next=Lead(F.lit(True)),
        )
        .withColumn(
            "starts", (step_no == 1) | ~F.col("before").eqNullSafe(F.col("status_id"))
        )
        .filter(is_period_start | F.col("has_next").isNull())
    )
    periods = window.scan(
        boundaries,
        period_no=RunningTotal(is_period_start.cast("int")),
        following=Lead(F.struct("starts", "step_no", "created_at")),
    )
    last_step_no = F.coalesce(
        next_boundary["step_no"] - next_boundary["starts"].cast("int"), step_no
    )
    return periods.filter(is_period_start).select(
        *APPLICATION_KEY,
        "period_no",
        "status_id",
        F.col("created_at").alias("valid_from"),
        F.when(next_boundary["starts"], next_boundary["created_at"]).alias("valid_to"),
        (last_step_no - step_no + 1).alias("history_rows"),
    )


def compute_transition_waits(histories: DataFrame) -> DataFrame:
    """Compute the count, distinct applications, and mean and maximum wait in hours for each status transition."""
    transitions = get_steps_with_successor(histories).filter("has_next")
    return transitions.groupBy(
        "source_db",
        F.col("status_id").alias("from_status_id"),
        F.col("next_status_id").alias("to_status_id"),
    ).agg(
        row_count().alias("moves"),
        F.count_distinct("application_id").alias("applications"),
        F.avg("wait_hours").alias("mean_hours"),
        F.max("wait_hours").alias("max_hours"),
    )


def get_statuses_at_payment(vouchers: DataFrame, histories: DataFrame) -> DataFrame:
    """Join each paid voucher to its application's latest step as of the end of the payment date."""
    payments = paid_vouchers(vouchers).select(
        F.col("id").alias("voucher_id"), *APPLICATION_KEY, "payment_date"
    )
    step_columns = ["history_id", "status_id", "to_department_id"]
    steps = histories.withColumnRenamed("id", "history_id").select(
        *APPLICATION_KEY, "created_at", *step_columns
    )
    tiebreakers = ["created_at", "history_id"]
    matched = join_as_of(
        payments,
        steps,
        APPLICATION_KEY,
        "payment_date",
        to_date_or_null("created_at"),
        tiebreakers,
    )
    return matched.select(*payments.columns, *step_columns)


def compute_outcome_probabilities(
    histories: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Compute the delivery probability and expected remaining steps per system and status, including cycles.

    The workflow is modeled as a Markov chain with the transition frequencies observed in the log. An open
    application is treated as ending in its current status.
    """
    counts = (
        get_steps_with_successor(histories)
        .groupBy("source_db", "status_id", "has_next", "next_status_id")
        .count()
    )
    transitions = join_lookup(
        counts, get_lookup(lookups, "statuses"), "status_id", "title"
    ).select(
        F.struct("source_db", "status_id").alias("state"),
        F.when(
            F.col("has_next"),
            F.struct("source_db", F.col("next_status_id").alias("status_id")),
        ).alias("next"),
        F.col("title").eqNullSafe(DELIVERED).alias("is_success"),
        "count",
    )
    outcomes = solve_absorbing_chain(transitions).select(
        "state.*", "visits", "success_chance", "steps_left"
    )
    return outcomes.withColumnsRenamed(
        {"visits": "history_rows", "success_chance": "delivered_chance"}
    )


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status log as validity periods, for point-in-time lookups of an application's status."""
    return build_validity_periods(read_table(spark, data_dir, "application_histories"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status transitions in both systems, with their wait times."""
    return compute_transition_waits(
        read_table(spark, data_dir, "application_histories")
    )


def status_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's status as of the date a fee was paid."""
    histories = read_table(spark, data_dir, "application_histories")
    return get_statuses_at_payment(read_table(spark, data_dir, "vouchers"), histories)


def workflow_outcome_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery probability and expected remaining steps for each status."""
    return compute_outcome_probabilities(
        read_table(spark, data_dir, "application_histories"),
        read_table(spark, data_dir, "lookups"),
    )
