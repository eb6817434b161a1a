"""Shared model training: categorical features are hashed to a fixed-size vector and aggregated before fitting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame

from civitally.functions.columns import alias_columns, row_count
from civitally.operators.shaping import create_literal_df
from civitally.workspace import materialize

# Models are trained on data known before this date and evaluated on data from this date onward.
HOLDOUT_FROM = date(2026, 1, 1)

# Feature hashing needs no vocabulary, so the model size is fixed and unseen values need no special handling.
NUM_HASHED_FEATURES = 2**13

PRIOR_WEIGHT = 0.01

# Training normally stops at convergence. This limit only guards against a fit that never converges.
MAX_ITERATIONS = 10_000


class NotConvergedError(RuntimeError):
    """Raised when training reaches the iteration limit. The model is not saved."""


@dataclass(frozen=True)
class Predictions:
    """Scored rows, with evaluation metrics computed on the rows that have a known label."""

    rows: DataFrame
    quality: dict[str, float | None]


def fit_and_save_model(
    examples_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    estimator: Estimator,
    prior_labels: Sequence[float],
    model_path: str,
) -> None:
    """Fit ``estimator``, which must use a ``weight`` column, and save the model to a new path.

    Identical examples are aggregated into one weighted row. Each of ``prior_labels`` adds a low-weight example with
    null features, so a model can be fitted even when the training set is empty or has only one distinct label.
    """
    weighted_df = examples_df.groupBy(
        *alias_columns(features), label.cast("double").alias("label")
    ).agg(row_count().alias("weight"))
    prior_rows = [(value, PRIOR_WEIGHT) for value in prior_labels]
    prior_df = create_literal_df(
        examples_df.sparkSession, prior_rows, "label double, weight double"
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    with materialize(
        weighted_df.unionByName(prior_df, allowMissingColumns=True)
    ) as training_set:
        model = Pipeline(stages=[hasher, estimator]).fit(training_set.frame)
    if model.stages[-1].summary.totalIterations >= estimator.getMaxIter():
        raise NotConvergedError(
            f"the fit for {model_path} hadn't converged after {estimator.getMaxIter()} iterations"
        )
    model.save(model_path)
