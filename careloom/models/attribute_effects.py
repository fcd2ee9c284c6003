"""Estimate the effect of each selected attribute on the odds of a positive response."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_or,
    col,
    collect_list,
    explode_outer,
    lit,
    size,
    sort_array,
)

from careloom.functions.scores import is_positive
from careloom.functions.text import parse_selected_attributes
from careloom.models.training import repartition_deterministically, sparse_vector
from careloom.operators.baskets import deduplicate_baskets
from careloom.operators.joins import skew_safe_join
from careloom.operators.ranking import with_row_index
from careloom.sources import RESPONSES
from careloom.sources.views import scored_responses
from careloom.storage import materialise


def csat_attribute_drivers(
    spark: SparkSession, source_dir: str, penalty: float = 1.0
) -> DataFrame:
    """Return each attribute's odds ratio for a positive response, controlling for the others.

    The logistic regression minimises the summed log loss plus `penalty` times half the squared
    coefficients. It is fitted on one weighted row per distinct attribute set and outcome.
    Attributes are indexed in a DataFrame, so the estimator holds only one coefficient for each.
    """
    responses = scored_responses(RESPONSES.read(spark, source_dir))
    outcomes = responses.groupBy("response_id").agg(
        bool_or(is_positive()).alias("positive")
    )
    # explode_outer emits a null attribute for a response with none, so that it is still counted.
    selections = responses.select(
        "response_id", explode_outer(parse_selected_attributes()).alias("attribute")
    )
    basket_items = skew_safe_join(
        selections.distinct(), outcomes, "response_id", "inner"
    )
    baskets = materialise(
        deduplicate_baskets(basket_items, "response_id", "attribute", ["positive"])
    )
    attributes = with_row_index(
        baskets.dropna().groupBy("attribute").agg(F.sum("weight").alias("responses")),
        "attribute",
    )
    examples = (
        skew_safe_join(baskets, attributes, "attribute")
        .groupBy("response_id", col("positive").cast("double").alias("label"), "weight")
        .agg(sort_array(collect_list("number")).alias("axes"))
    )
    examples = repartition_deterministically(examples, "response_id")
    coefficients = _fit_coefficients(examples, attributes.count(), penalty)
    effects = pa.table(
        {"number": np.arange(len(coefficients)), "odds_ratio": np.exp(coefficients)}
    )
    return attributes.join(spark.createDataFrame(effects), "number").drop("number")


def _fit_coefficients(
    examples: DataFrame, n_features: int, penalty: float
) -> np.ndarray:
    n_observations, min_label, max_label = examples.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if not n_features or min_label == max_label:
        return np.zeros(n_features)
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        standardization=False,
        regParam=penalty / n_observations,
        tol=1e-14,
        maxIter=1000,
    )
    indicators = sparse_vector(
        n_features, col("axes"), array_repeat(lit(1.0), size("axes"))
    )
    return estimator.fit(
        examples.withColumn("features", indicators)
    ).coefficients.toArray()
