"""Predict which help-centre sessions will escalate to an agent."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, log

from careloom.functions.dates import day
from careloom.functions.ids import entity_country
from careloom.models import DEFAULT_CUTOFF
from careloom.models.categorical import to_categorical_columns, fit_classifier
from careloom.models.store import get_current_version_path, new_version
from careloom.models.training import positive_class_probability
from careloom.operators.copies import deduplicate_by_key
from careloom.sources import SESSIONS
from careloom.sources.views import filter_customer_rows
from careloom.storage import resolve_output_dir

MODEL_NAME = "session_escalation_model"


def session_escalation_risk(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Train on customer sessions before `cutoff`, save the model, and score those on or after it.

    If `train` is false, score with the model already saved in `output_dir`.
    """
    sessions = filter_customer_rows(SESSIONS.read(spark, source_dir))
    model_dir = f"{resolve_output_dir(spark, output_dir)}/{MODEL_NAME}"
    is_before_cutoff = day("created_at") < cutoff
    if train:
        train_escalation_model(sessions.filter(is_before_cutoff), model_dir)
    return score_sessions(sessions.filter(~is_before_cutoff), model_dir)


def train_escalation_model(sessions: DataFrame, model_dir: str) -> None:
    """Fit the model on completed sessions, and save it."""
    model = fit_classifier(
        _build_examples(sessions), list(_feature_columns()), "escalated"
    )
    with new_version(sessions.sparkSession, model_dir) as version_dir:
        model.save(version_dir)


def score_sessions(sessions: DataFrame, model_dir: str) -> DataFrame:
    """Return each session's `risk` from the saved model, with its actual `escalated` outcome."""
    model = PipelineModel.load(
        get_current_version_path(sessions.sparkSession, model_dir)
    )
    scored = model.transform(_build_examples(sessions))
    return scored.select(
        "session_id", "escalated", positive_class_probability().alias("risk")
    )


def _feature_columns() -> dict[str, Column]:
    """Return the selected reason and session-start features, omitting outcomes to avoid leakage."""
    return {
        "reason": col("last_leaf_ccr"),
        "country": entity_country(),
        "device": col("device_type"),
        "order_stage": col("first_order_status"),
        "order_age": floor(log(4.0, "time_between_order_and_session_sec")),
        "kind": col("session_type"),
        "segment": col("session_segmentation_l1"),
        "subsegment": col("session_segmentation_l2"),
    }


def _build_examples(sessions: DataFrame) -> DataFrame:
    is_escalated = col("first_contact_id").isNotNull().alias("escalated")
    return deduplicate_by_key(
        sessions,
        "session_id",
        is_escalated,
        *to_categorical_columns(_feature_columns()),
    )
