"""Predict agent handling time per contact."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expm1, greatest, lit, log1p

from careloom.functions.dates import valid_duration
from careloom.models import DEFAULT_CUTOFF
from careloom.models.categorical import to_categorical_columns, fit_regressor
from careloom.operators.copies import deduplicate_by_key
from careloom.sources import CONTACTS
from careloom.sources.views import care_contacts

# Default prediction when there is no training data. This prior has the weight of one contact.
PRIOR_HANDLING_SECS = 300


def handling_time_estimate(
    spark: SparkSession, source_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on contacts before `cutoff`, and predict handling time for those on or after it.

    The target is log-transformed, so feature effects are multiplicative, outliers have little
    influence, and the prediction is a typical (median) time rather than a mean.
    """
    features = {
        "topic": col("contact_reason_l2"),
        "reason": concat_ws("/", "contact_reason_l2", "contact_reason_l3"),
        "channel": col("case_origin"),
        "entry_point": col("stakeholder_entry_point"),
        "queue": col("contact_resolution_skill"),
    }

    def build_examples(contacts: DataFrame) -> DataFrame:
        actual_secs = valid_duration("handling_time_secs").alias("actual_secs")
        return deduplicate_by_key(
            contacts, "contact_id", actual_secs, *to_categorical_columns(features)
        )

    contacts = care_contacts(CONTACTS.read(spark, source_dir))
    is_before_cutoff = col("created_date") < cutoff
    train_examples = build_examples(
        contacts.filter(is_before_cutoff & (col("handling_time_secs") >= 0))
    )
    model = fit_regressor(
        train_examples,
        list(features),
        log1p("actual_secs"),
        math.log1p(PRIOR_HANDLING_SECS),
    )
    predicted_secs = greatest(expm1("prediction"), lit(0.0))
    return model.transform(build_examples(contacts.filter(~is_before_cutoff))).select(
        "contact_id", "actual_secs", predicted_secs.alias("predicted_secs")
    )
