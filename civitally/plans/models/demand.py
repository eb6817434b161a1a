"""Forecast monthly demand per system and district, for staffing and revenue planning.

Most districts have too little data to estimate their own trend or seasonality. A single pooled curve (a smooth
trend times a seasonal factor per calendar month) is therefore fitted, and only the level is estimated per series.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.plans.impact.trends import SERIES_KEY, build_monthly_series
from civitally.plans.systems import FIRST_DAY
from civitally.sources.catalog import read_table
from civitally.workspace import materialize

FORECAST_FROM = date(2026, 3, 1)
HORIZON_MONTHS = 6

# Half-life of the exponential weights used to estimate each series' level, so that levels track slow drift.
LEVEL_HALF_LIFE_MONTHS = 24

# Search grid for the trend: its power, from 1 (linear) to nearly 0 (exponential), and its log growth over the
# whole history, with the finest steps around zero.
_POWERS = (1.0, 0.75, 0.5, 0.25, 0.001)
_LOG_GROWTHS = np.sinh(np.linspace(-3.5, 3.5, 1401))

# Regularization: a prior worth this fraction of an average month shrinks each seasonal factor towards 1, and growth
# has a small penalty. Both resolve ambiguity in a short history and have little effect on a long one.
_SEASON_PRIOR, _GROWTH_COST = 0.05, 1e-4


def fit_seasonal_trend(totals: np.ndarray, horizon: int) -> np.ndarray:
    """Fit trend times seasonality to consecutive monthly totals by Poisson likelihood; extend it ``horizon`` months.

    Each candidate trend interpolates between two positive levels, so it is never zero within the history.
    """
    months = np.arange(len(totals) + horizon)
    n_history = len(totals)
    if not (totals > 0).any():
        return np.zeros(len(months))
    normalized = np.maximum(totals, 0) / np.maximum(totals, 0).mean()
    power, log_growth = (
        grid.reshape(-1, 1) for grid in np.meshgrid(_POWERS, _LOG_GROWTHS)
    )
    trends = np.maximum(
        1 + np.expm1(power * log_growth) * (months + 0.5) / n_history, 0
    ) ** (1 / power)
    trends /= trends[:, :n_history].mean(axis=1, keepdims=True)

    month_one_hot = np.eye(12)[months[:n_history] % 12]
    seasonal = (normalized @ month_one_hot + _SEASON_PRIOR) / (
        trends[:, :n_history] @ month_one_hot + _SEASON_PRIOR
    )
    curves = trends * seasonal[:, months % 12]
    log_likelihood = (
        normalized * np.log(curves[:, :n_history]) - curves[:, :n_history]
    ).sum(axis=1)
    log_prior = (
        _SEASON_PRIOR * (np.log(seasonal) - seasonal).sum(axis=1)
        - _GROWTH_COST * (log_growth**2 - power).ravel()
    )
    return curves[np.argmax(log_likelihood + log_prior)] * np.maximum(totals, 0).mean()


def forecast_demand(
    cube: DataFrame,
    train_from: date = FIRST_DAY,
    forecast_from: date = FORECAST_FROM,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return ``horizon`` months of ``forecast_apps`` for each series with history, alongside ``actual_apps`` to date.

    The model is trained only on the months from ``train_from`` (inclusive) to ``forecast_from`` (exclusive).
    """
    start_month = train_from.year * 12 + train_from.month - 1
    n_history = forecast_from.year * 12 + forecast_from.month - 1 - start_month
    offset = F.col("month") - start_month
    series = materialize(
        build_monthly_series(cube).filter(offset.between(0, n_history + horizon - 1))
    ).frame

    totals = np.zeros(n_history)
    for month, apps in (
        series.filter(offset < n_history).groupBy(offset).sum("apps").collect()
    ):
        totals[month] = apps
    curve = fit_seasonal_trend(totals, horizon)
    decay_weights = 0.5 ** (np.arange(n_history)[::-1] / LEVEL_HALF_LIFE_MONTHS)
    weighted_apps = F.sum(F.col("apps") * F.get(F.lit(decay_weights.tolist()), offset))
    level = F.try_divide(weighted_apps, F.lit(decay_weights @ curve[:n_history]))

    forecast_structs = [
        F.struct(
            F.lit(
                f"{(start_month + step) // 12:04d}-{(start_month + step) % 12 + 1:02d}"
            ).alias("ym"),
            F.sum(F.when(offset == step, F.col("apps")).otherwise(0)).alias(
                "actual_apps"
            ),
            F.greatest(level * float(curve[step]), F.lit(0.0)).alias("forecast_apps"),
        )
        for step in range(n_history, n_history + horizon)
    ]
    return (
        series.groupBy(*SERIES_KEY)
        .agg(
            F.array(*forecast_structs).alias("months"), F.min(offset).alias("earliest")
        )
        .filter(F.col("earliest") < n_history)
        .select(*SERIES_KEY, F.inline("months"))
    )


def service_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of demand from ``office_tallies``."""
    return forecast_demand(read_table(spark, data_dir, "office_tallies"))
