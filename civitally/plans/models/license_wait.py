"""Predict a driving-licence applicant's wait in days, using only features known at application time.

Licence type and office have multiplicative effects on the wait, so the model is log-linear. The log transform
also means it predicts the typical wait, which is not inflated by rare multi-year outliers.
"""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns
from civitally.functions.dates import days_between
from civitally.plans.models.training import (
    HOLDOUT_FROM,
    MAX_ITERATIONS,
    Predictions,
    fit_and_save_model,
)
from civitally.plans.systems import get_latest_licenses
from civitally.sources.catalog import read_table
from civitally.workspace import materialize, create_scratch_folder

log = logging.getLogger(__name__)


def wait_features() -> dict[str, Column]:
    return {
        "license_type": F.lower(F.trim("license_type")),
        "district": F.lower(F.trim("district_name")),
        # The licence type determines the fee, so the fee is a proxy when the type is missing.
        "fee_if_untyped": F.when(
            F.col("license_type").isNull(), F.col("licensing_fee").cast("string")
        ),
    }


def actual_wait_days() -> Column:
    """Return the days from application to issue, or null if either date is missing or the wait is negative."""
    days = days_between("applied_date", "issued_date")
    return F.when(days >= 0, days)


def train_wait_model(licenses: DataFrame, model_path: str) -> None:
    estimator = LinearRegression(
        weightCol="weight",
        regParam=0.001,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
        solver="l-bfgs",
    )
    train_df = licenses.filter(actual_wait_days().isNotNull())
    fit_and_save_model(
        train_df,
        wait_features(),
        F.log1p(actual_wait_days()),
        estimator,
        (0.0, 1.0),
        model_path,
    )


def score_waits(licenses: DataFrame, model_path: str) -> DataFrame:
    features = licenses.select(
        "id", actual_wait_days().alias("actual_days"), *alias_columns(wait_features())
    )
    days = F.greatest(F.expm1("prediction"), F.lit(0.0))
    return (
        PipelineModel.load(model_path)
        .transform(features)
        .select("id", "actual_days", days.alias("predicted_days"))
    )


def predict_waits(
    extracts: DataFrame, model_path: str, holdout_from: date = HOLDOUT_FROM
) -> Predictions:
    """Train and save a model on licences issued before ``holdout_from``, then score applications from that date on."""
    required_columns = (
        "license_type",
        "district_name",
        "licensing_fee",
        "applied_date",
        "issued_date",
    )
    with materialize(get_latest_licenses(extracts, *required_columns)) as licenses:
        train_wait_model(
            licenses.frame.filter(F.col("issued_date") < holdout_from), model_path
        )
        scored = materialize(
            score_waits(
                licenses.frame.filter(F.col("applied_date") >= holdout_from), model_path
            ),
            issued=F.count("actual_days"),
            mean_absolute_error=F.avg(
                F.abs(F.col("actual_days") - F.col("predicted_days"))
            ),
        )
    log.info("wait model %s on held-out applications: %s", model_path, scored.measures)
    return Predictions(scored.frame, scored.measures)


def license_wait_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted wait for each driving-licence application in the holdout set."""
    return predict_waits(
        read_table(spark, data_dir, "driving_licenses"),
        create_scratch_folder(spark, "wait_model").path,
    ).rows
