"""Predict the contact reason for contacts that agents left unlabelled."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, floor, forall, lit, log2

from careloom.functions.ids import has_order_id
from careloom.functions.labels import REASON_LEVELS, fill_null_label
from careloom.models import DEFAULT_CUTOFF
from careloom.models.categorical import (
    to_categorical_columns,
    fit_multiclass_classifier,
)
from careloom.models.store import get_current_version_path, new_version
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.joins import skew_safe_join
from careloom.operators.ranking import latest_per_key, with_row_index
from careloom.sources import CONTACTS, SESSIONS, read_sources
from careloom.sources.views import care_contacts
from careloom.storage import materialise, resolve_output_dir
from careloom.vocabulary import NO_REASON_SET

MODEL_NAME = "contact_reason_model"


def contact_reason_suggestion(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Train on fully `labelled` contacts before `cutoff`, and suggest a reason for all others.

    `confidence` is the probability that all three levels are correct. Suggestions are null if there
    is no training data. If `train` is false, score with the model already saved in `output_dir`.
    """
    contacts, sessions = read_sources(spark, source_dir, (CONTACTS, SESSIONS))
    examples = materialise(build_contact_features(contacts, sessions))
    model_dir = f"{resolve_output_dir(spark, output_dir)}/{MODEL_NAME}"
    is_train_example = col("labelled") & (col("created_date") < cutoff)
    if train:
        train_reason_model(examples.filter(is_train_example), model_dir)
    return suggest_reasons(examples.filter(~is_train_example), model_dir)


def build_contact_features(contacts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build features per care contact, with the reason `chosen` in its latest linked session."""
    reason_cols = [
        col(f"contact_reason_l{n}").alias(name)
        for n, name in enumerate(REASON_LEVELS, 1)
    ]
    is_labelled = forall(
        array(*reason_cols), lambda reason: reason != NO_REASON_SET
    ).eqNullSafe(True)
    contact_features = deduplicate_by_key(
        care_contacts(contacts),
        "contact_id",
        "created_date",
        is_labelled.alias("labelled"),
        *reason_cols,
        *to_categorical_columns(_feature_columns()),
    )
    contact_sessions = sessions.select(
        col("first_contact_id").alias("contact_id"), "created_at", "last_leaf_ccr"
    )
    latest_sessions = latest_per_key(
        contact_sessions, "contact_id", "created_at", ["last_leaf_ccr"]
    )
    return contact_features.join(latest_sessions, "contact_id", "left").withColumn(
        "chosen", fill_null_label("last_leaf_ccr")
    )


def train_reason_model(examples: DataFrame, model_dir: str) -> None:
    """Fit on labelled rows from `build_contact_features`, and save the model and reason index."""
    reason_index = with_row_index(
        examples.select(*REASON_LEVELS).distinct(), *REASON_LEVELS
    )
    with new_version(examples.sparkSession, model_dir) as version_dir:
        reason_index.write.parquet(f"{version_dir}/reasons")
        if not reason_index.isEmpty():
            indexed_examples = skew_safe_join(
                examples, reason_index, REASON_LEVELS, "inner"
            )
            fit_multiclass_classifier(
                indexed_examples, ["chosen", *_feature_columns()], "number"
            ).save(f"{version_dir}/classifier")


def suggest_reasons(examples: DataFrame, model_dir: str) -> DataFrame:
    """Predict a reason for each row from `build_contact_features` using the saved model."""
    version_dir = get_current_version_path(examples.sparkSession, model_dir)
    reason_index = examples.sparkSession.read.parquet(f"{version_dir}/reasons")
    predicted_class = lit(None)
    confidence = lit(None)
    if not reason_index.isEmpty():
        examples = PipelineModel.load(f"{version_dir}/classifier").transform(examples)
        predicted_class = col("prediction")
        confidence = array_max(vector_to_array("probability"))
    scored = examples.select(
        "contact_id",
        "labelled",
        predicted_class.cast("long").alias("number"),
        confidence.cast("double").alias("confidence"),
    )
    suggestions = skew_safe_join(scored, reason_index, "number")
    return suggestions.select("contact_id", "labelled", *REASON_LEVELS, "confidence")


def _feature_columns() -> dict[str, Column]:
    return {
        "queue": col("contact_resolution_skill"),
        "channel": col("case_origin"),
        "entry_point": col("stakeholder_entry_point"),
        "about_an_order": has_order_id(),
        "preorder": col("is_preorder"),
        "effort": floor(log2("handling_time_secs")),
    }
