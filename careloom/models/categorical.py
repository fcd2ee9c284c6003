"""Linear models on categorical features.

Rows with identical features are interchangeable, so they are aggregated to one weighted row per
combination: the large table is scanned once, and the optimiser's passes don't grow with it.
Features are hashed into `width` buckets, which needs no vocabulary and handles unseen values.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

from careloom.functions.labels import fill_null_label
from careloom.models.training import (
    repartition_deterministically,
    total_weight,
    with_prior,
)

NUM_HASHED_FEATURES = 2**14


def to_categorical_columns(features: Mapping[str, Column]) -> list[Column]:
    """Cast each feature to a named string column, treating null as its own category."""
    return [
        fill_null_label(feature.cast("string")).alias(name)
        for name, feature in features.items()
    ]


def fit_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 2.0,
    width: int = NUM_HASHED_FEATURES,
) -> PipelineModel:
    """Fit a logistic regression on a boolean label. The L2 `penalty` regularises rare values."""
    weighted_rows = df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).agg(count("*").cast("double").alias("weight"))
    return _fit_pipeline(
        LogisticRegression(family="binomial"),
        with_prior(weighted_rows),
        feature_cols,
        penalty,
        width,
    )


def fit_multiclass_classifier(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 1.0,
    width: int = 2**11,
) -> PipelineModel:
    """Fit a logistic regression on zero-based class labels, with `width` coefficients per class."""
    weighted_rows = df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).agg(count("*").cast("double").alias("weight"))
    return _fit_pipeline(
        LogisticRegression(family="multinomial"),
        weighted_rows,
        feature_cols,
        penalty,
        width,
    )


def fit_regressor(
    df: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    prior: float,
    penalty: float = 2.0,
    width: int = NUM_HASHED_FEATURES,
) -> PipelineModel:
    """Fit a least-squares regression of `target`. If `df` is empty, the model predicts `prior`."""
    # Average as decimals for determinism: a sum of doubles depends on row order.
    mean = avg(target.cast("decimal(12, 6)")).cast("double")
    weighted_rows = df.groupBy(*feature_cols).agg(
        mean.alias("label"), count("*").cast("double").alias("weight")
    )
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs"),
        with_prior(weighted_rows, prior),
        feature_cols,
        penalty,
        width,
    )


def _fit_pipeline(
    estimator: LogisticRegression | LinearRegression,
    weighted_rows: DataFrame,
    feature_cols: Sequence[str],
    penalty: float,
    width: int,
) -> PipelineModel:
    weighted_rows = repartition_deterministically(weighted_rows, *feature_cols, "label")
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=width
    )
    estimator.setWeightCol("weight").setStandardization(False).setMaxIter(60)
    estimator.setRegParam(penalty / total_weight(weighted_rows))
    return Pipeline(stages=[hasher, estimator]).fit(weighted_rows)
