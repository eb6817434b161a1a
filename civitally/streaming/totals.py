"""Streaming aggregates. The few groups fit in Spark's state store, and each batch upserts those that changed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.dates import to_date_or_null
from civitally.operators.skew import task_count
from civitally.plans.impact.cube import cube_totals, male_apps
from civitally.plans.impact.measures import (
    DEFAULT_RATES,
    ImpactRates,
    with_impact_measures,
)
from civitally.plans.impact.refresh import HEADLINE_MEASURES
from civitally.plans.systems import coalesce_unknown
from civitally.sources.destination import Destination
from civitally.sources.schemas import APPLICATION_HISTORIES, CUBE_RECORDS
from civitally.streaming.inbox import Inbox, catch_up

# Partial aggregation runs map-side at full parallelism, so only a few groups reach the state stores. Each store
# writes files in every batch, so use far fewer state partitions than tasks.
TASKS_PER_STATE_STORE = 64
MIN_STATE_STORES = 4


def stream_status_counts(
    inbox: Inbox, destination: Destination, checkpoint: str
) -> None:
    """Count status changes per system, status and event date. Late records update the count for their event date."""
    group_cols = ["source_db", "day", "status_id"]
    counts = (
        inbox.stream(APPLICATION_HISTORIES)
        .filter(F.col("created_at").isNotNull())
        .withColumn("day", to_date_or_null("created_at"))
        .groupBy(*group_cols)
        .agg(
            row_count().alias("changes"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    _upsert_running_totals(counts, group_cols, destination, checkpoint)


def stream_district_totals(
    inbox: Inbox,
    destination: Destination,
    checkpoint: str,
    rates: ImpactRates = DEFAULT_RATES,
) -> None:
    """Aggregate incoming office records by system and district, and add the headline savings measures."""
    group_cols = ["system_name", "district"]
    records = inbox.stream(CUBE_RECORDS).withColumn(
        "district", coalesce_unknown("district")
    )
    totals = with_impact_measures(
        records.groupBy(*group_cols).agg(*cube_totals(), male_apps()), rates
    )
    output_df = totals.select(*group_cols, "apps", "rev", *HEADLINE_MEASURES)
    _upsert_running_totals(output_df, group_cols, destination, checkpoint)


def _upsert_running_totals(
    totals: DataFrame, keys: Sequence[str], destination: Destination, checkpoint: str
) -> None:
    state_partitions = max(
        MIN_STATE_STORES, task_count(totals.sparkSession) // TASKS_PER_STATE_STORE
    )
    destination.create(totals.schema.toNullable())
    catch_up(
        totals,
        checkpoint,
        lambda updates_df, _: destination.upsert(updates_df, keys),
        state_partitions,
    )
