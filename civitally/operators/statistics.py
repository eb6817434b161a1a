"""Exact quantiles for durations measured in whole days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns, row_count


def exact_day_quantiles(
    df: DataFrame, by: Sequence[str], days_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return ``rows``, ``timed`` (non-null durations), ``mean_days`` and one column per percentile for each group.

    Uses the nearest-rank method: the smallest value with at least that percentage of non-null values at or below it.
    Quantiles are read from a per-group histogram, whose size is bounded by the date range, not by the row count.
    """
    histogram = df.groupBy(*by, days_col).agg(
        row_count().alias("rows"), F.count(days_col).alias("timed")
    )
    group_window = Window.partitionBy(*by)
    histogram = histogram.withColumns(
        {
            "reached": F.sum("timed").over(group_window.orderBy(days_col)),
            "all_timed": F.sum("timed").over(group_window),
        }
    )
    quantiles = {
        name: F.min(
            F.when(
                F.col("reached") * 100 >= F.col("all_timed") * percentile,
                F.col(days_col),
            )
        )
        for name, percentile in percentiles.items()
    }
    return histogram.groupBy(*by).agg(
        F.sum("rows").alias("rows"),
        F.sum("timed").alias("timed"),
        F.try_divide(F.sum(F.col(days_col) * F.col("timed")), F.sum("timed")).alias(
            "mean_days"
        ),
        *alias_columns(quantiles),
    )
