"""Predict the probability that an arms application is rejected, for planning the review workload.

The probability reflects past decisions, including any bias in them. It must not be used to decide an application.
"""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns
from civitally.functions.dates import age_years, to_date_or_null
from civitally.plans.models.training import (
    HOLDOUT_FROM,
    MAX_ITERATIONS,
    Predictions,
    fit_and_save_model,
)
from civitally.sources.catalog import read_table
from civitally.workspace import materialize, create_scratch_folder

log = logging.getLogger(__name__)

# Categorical features that are known at application time.
FORM_CODE_COLUMNS = """
    application_type_id applicant_type_id applicability_type_id weapon_restriction_id weapon_type_id bore_type_id
    application_reason_id profession_id district_id_applied_from
""".split()

_SCORE_HISTOGRAM_BINS = 10_000


def rejection_features() -> dict[str, Column]:
    age = age_years("applicant_dob", "application_created_at")
    return {
        **{name: F.col(name) for name in FORM_CODE_COLUMNS},
        "applies_at_home": F.col("district_id_applied_from")
        == F.col("permanent_district_id"),
        "age_band": F.when(age.between(0, 99), F.floor(age / 5)),
    }


def rejection_label() -> Column:
    """Return true for rejected applications, false for accepted ones and null for undecided ones."""
    return F.when(F.col("is_rejected") == 1, True).when(
        F.col("is_eligible_by_dc") == 1, False
    )


def train_rejection_model(arms: DataFrame, model_path: str) -> None:
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.001,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    train_df = arms.filter(rejection_label().isNotNull())
    fit_and_save_model(
        train_df,
        rejection_features(),
        rejection_label(),
        estimator,
        (0.0, 1.0),
        model_path,
    )


def score_rejections(arms: DataFrame, model_path: str) -> DataFrame:
    features = arms.select(
        "id", rejection_label().alias("rejected"), *alias_columns(rejection_features())
    )
    probability = vector_to_array(F.col("probability"))[1]
    return (
        PipelineModel.load(model_path)
        .transform(features)
        .select("id", "rejected", probability.alias("chance"))
    )


def evaluate_rejection_scores(scored: DataFrame) -> dict[str, float | None]:
    """Compute the count, rejection rate, mean probability and ROC AUC of decided rows from a score histogram."""
    rejected = F.col("rejected")
    histogram = (
        scored.filter(rejected.isNotNull())
        .groupBy(F.floor(F.col("chance") * _SCORE_HISTOGRAM_BINS))
        .agg(F.count_if(rejected), F.count_if(~rejected), F.sum("chance"))
    )
    rejections = acceptances = probability_sum = concordant_pairs = 0
    for _, bin_rejections, bin_acceptances, bin_probability_sum in sorted(
        histogram.collect()
    ):
        concordant_pairs += bin_rejections * (acceptances + bin_acceptances / 2)
        rejections += bin_rejections
        acceptances += bin_acceptances
        probability_sum += bin_probability_sum
    decided_count = rejections + acceptances
    return {
        "decided": decided_count,
        "rejection_rate": rejections / decided_count if decided_count else None,
        "mean_chance": probability_sum / decided_count if decided_count else None,
        "area_under_roc": (
            concordant_pairs / (rejections * acceptances)
            if rejections and acceptances
            else None
        ),
    }


def predict_rejections(
    arms: DataFrame, model_path: str, holdout_from: date = HOLDOUT_FROM
) -> Predictions:
    """Train and save a model on applications before ``holdout_from``, then score the rest, including undated ones."""
    is_train = F.coalesce(
        to_date_or_null("application_created_at") < holdout_from, F.lit(False)
    )
    train_rejection_model(arms.filter(is_train), model_path)
    scored = materialize(score_rejections(arms.filter(~is_train), model_path)).frame
    metrics = evaluate_rejection_scores(scored)
    log.info("rejection model %s on held-out applications: %s", model_path, metrics)
    return Predictions(scored, metrics)


def arms_rejection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection probability for each arms application in the holdout set."""
    arms = read_table(spark, data_dir, "arms_applications")
    return predict_rejections(
        arms, create_scratch_folder(spark, "rejection_model").path
    ).rows
