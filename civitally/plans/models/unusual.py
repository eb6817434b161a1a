"""Anomaly scores for auditing the fees, status paths and timings of vehicle applications.

Baselines are estimated from the applications themselves using medians and quartiles, so they are robust to the
outliers being detected. Every score is in standard deviations, or the equivalent for a rare event.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import (
    ColumnOrName,
    as_column,
    first_matching_label,
    alias_columns,
    row_count,
)
from civitally.functions.money import is_paid
from civitally.operators.joins import join_dimension
from civitally.operators.shaping import union_all
from civitally.operators.skew import join_parents
from civitally.plans.systems import STEP_ORDER, VEHICLE, filter_by_system
from civitally.plans.workflow.status_log import get_steps_with_successor
from civitally.sources.catalog import ParquetTables, Tables
from civitally.workspace import materialize

ASPECTS = ("fee", "path", "timing")

# Minimum score for an aspect to be reported as the application's reason.
ANOMALY_SCORE_THRESHOLD = 4.0

# Fixed tariffs have zero spread. Values are on a log scale, so with this floor a 10% difference is about one deviation.
MIN_SPREAD = 0.1

# The relative rank error of an approximate quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000

_IQR_IN_STDDEVS = 1.349
_KEY = "application_id"
_TRANSITION_KEY = ["status_id", "next_status_id"]


def score_applications(tables: Tables) -> DataFrame:
    """Return each vehicle application's score per aspect, combined ``score`` and main ``reason``, if any.

    Fee: each bill and the total paid per fee type, compared within the same service, service type and fee type.
    Path: the initial status, the rarest transition and the step count. Timing: wait times, compared per transition.
    """
    applications_df = tables["vehicle_applications"].select(
        F.col("id").alias(_KEY), "service_id", "service_type_id"
    )
    transitions_df = materialize(
        _aggregate_transitions(
            filter_by_system(tables["application_histories"], VEHICLE)
        )
    ).frame
    measurements_df = union_all(
        [
            *_fee_measurements(applications_df, tables["vouchers"]),
            *_transition_measurements(transitions_df),
        ]
    )
    deviations_df = _score_deviations(materialize(measurements_df).frame).unionByName(
        _score_rare_transitions(transitions_df)
    )

    aspect_scores = {
        f"{aspect}_score": F.max(F.when(F.col("aspect") == aspect, F.col("score")))
        for aspect in ASPECTS
    }
    scored_df = (
        applications_df.select(_KEY)
        .join(
            deviations_df.groupBy(_KEY).agg(*alias_columns(aspect_scores)), _KEY, "left"
        )
        .fillna(0.0)
    )
    reason_score = F.greatest(*aspect_scores, F.lit(ANOMALY_SCORE_THRESHOLD))
    return scored_df.withColumns(
        {
            "score": F.sqrt(sum(F.col(name) ** 2 for name in aspect_scores)),
            "reason": first_matching_label(
                {aspect: F.col(f"{aspect}_score") == reason_score for aspect in ASPECTS}
            ),
        }
    )


def _to_measurements(
    df: DataFrame,
    aspect: str,
    metric: str,
    peer_columns: list[str],
    value: ColumnOrName,
) -> DataFrame:
    # asinh is a log-like transform defined at zero. Spark's is infinite for large negative inputs, so the sign is applied separately.
    numeric_value = as_column(value).cast("double")
    return df.select(
        _KEY,
        F.lit(aspect).alias("aspect"),
        F.xxhash64(
            F.lit(metric),
            *(part for name in peer_columns for part in (name, F.isnull(name))),
        ).alias("peers"),
        (F.signum(numeric_value) * F.asinh(F.abs(numeric_value))).alias("value"),
    ).filter(F.col("value").isNotNull())


def _fee_measurements(
    applications_df: DataFrame, vouchers_df: DataFrame
) -> list[DataFrame]:
    tariff_key = ["service_id", "service_type_id", "payment_nature"]
    bills_df = filter_by_system(vouchers_df, VEHICLE).select(
        _KEY, "payment_nature", "total_amount", is_paid().alias("is_paid")
    )
    bills_df = join_parents(bills_df, applications_df, _KEY, "inner")
    paid_df = (
        bills_df.filter("is_paid")
        .groupBy(_KEY, *tariff_key)
        .agg(F.sum("total_amount").alias("paid"))
    )
    return [
        _to_measurements(bills_df, "fee", "billed", tariff_key, "total_amount"),
        _to_measurements(paid_df, "fee", "paid", tariff_key, "paid"),
    ]


def _aggregate_transitions(histories_df: DataFrame) -> DataFrame:
    """Aggregate to one row per application and transition, so a very long history can't dominate the baseline."""
    by_transition = get_steps_with_successor(histories_df).groupBy(
        _KEY, *_TRANSITION_KEY, "has_next"
    )
    aggregations = {
        "steps": row_count(),
        "shortest": F.min("wait_hours"),
        "longest": F.max("wait_hours"),
    }
    return by_transition.agg(
        *alias_columns(aggregations), F.min(F.struct(*STEP_ORDER)).alias("first_made")
    )


def _transition_measurements(transitions_df: DataFrame) -> list[DataFrame]:
    """Return wait time and path length measurements.

    Only an application's shortest and longest wait per transition are used, as no other can be the most anomalous.
    """
    waits_df = transitions_df.filter("has_next").withColumn(
        "hours", F.explode(F.array_distinct(F.array("shortest", "longest")))
    )
    path_lengths_df = transitions_df.groupBy(_KEY).agg(F.sum("steps").alias("steps"))
    return [
        _to_measurements(waits_df, "timing", "wait", _TRANSITION_KEY, "hours"),
        _to_measurements(path_lengths_df, "path", "length", [], "steps"),
    ]


def _score_deviations(measurements_df: DataFrame) -> DataFrame:
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    baselines = materialize(
        measurements_df.groupBy("peers").agg(quartiles.alias("quartiles"))
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    spread = F.greatest((q3 - q1) / _IQR_IN_STDDEVS, F.lit(MIN_SPREAD))
    z_score = (F.col("value") - median) / spread
    # Short paths are not anomalous: they only mean that the application is still at an early stage.
    score = F.when(
        F.col("aspect") == "path", F.greatest(z_score, F.lit(0.0))
    ).otherwise(F.abs(z_score))
    joined_df = join_dimension(
        measurements_df, baselines.frame, "peers", baselines.rows
    )
    return joined_df.select(_KEY, "aspect", score.alias("score"))


def _score_rare_transitions(transitions_df: DataFrame) -> DataFrame:
    """Score transitions by rarity, treating the initial status as a transition from a synthetic start state."""

    def build_transition(
        is_start: bool, from_status: Column, to_status: Column
    ) -> Column:
        origin = F.struct(
            F.lit(is_start).alias("is_start"),
            from_status.cast("long").alias("status_id"),
        )
        return F.struct(origin.alias("origin"), to_status.alias("to")).alias("move")

    initial_df = transitions_df.groupBy(_KEY).agg(
        build_transition(True, F.lit(None), F.min_by("status_id", "first_made"))
    )
    observed_df = (
        transitions_df.filter("has_next")
        .select(_KEY, build_transition(False, *map(F.col, _TRANSITION_KEY)))
        .unionByName(initial_df)
    )
    counts_df = (
        observed_df.groupBy("move").count().withColumn("origin", F.col("move.origin"))
    )
    origin_totals_df = counts_df.groupBy("origin").agg(
        F.sum("count").alias("departures")
    )
    share = F.col("count") / F.col("departures")
    rarity_scores = materialize(
        counts_df.join(origin_totals_df, "origin").select(
            "move", _share_to_z_score(share)
        )
    )
    return join_dimension(
        observed_df, rarity_scores.frame, "move", rarity_scores.rows
    ).select(_KEY, F.lit("path").alias("aspect"), "score")


def _share_to_z_score(share: Column) -> Column:
    """Return the z-score at which the normal density falls to ``share`` of its peak."""
    return F.sqrt(F.abs(2 * F.log(share))).alias("score")


def unusual_application_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly scores of all vehicle applications."""
    return score_applications(ParquetTables(spark, data_dir))
