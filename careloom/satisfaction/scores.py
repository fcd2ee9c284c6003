"""CSAT rates. Unlike the dashboards, these count only responses that have a score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, try_divide, when

from careloom.contacts.population import read_care_contacts
from careloom.functions.dates import month, valid_duration
from careloom.functions.ids import entity_country
from careloom.functions.scores import is_positive, wilson_interval
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.counting import count_distinct_by_condition
from careloom.operators.joins import skew_safe_join
from careloom.operators.raking import rake
from careloom.sources import REASONS, RESPONSES, SESSION_FACTS, SESSIONS, VERDICTS
from careloom.sources.views import (
    filter_customer_rows,
    scored_responses,
    with_reason_labels,
)
from careloom.vocabulary import AFTER_CONTACT, SELF_SERVICE

# First reply time buckets, keyed by inclusive upper bound in seconds.
WAIT_BANDS = {30: "up_to_30s", 120: "up_to_2m", 600: "up_to_10m"}


def csat_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute CSAT by month, survey type and reason, with a 95% Wilson confidence interval."""
    responses = scored_responses(RESPONSES.read(spark, source_dir)).withColumns(
        {"month": month("created_date"), "reason_code": col("global_ccr_code")}
    )
    labelled = with_reason_labels(responses, REASONS.read(spark, source_dir))
    low, high = wilson_interval(col("positive"), col("responses"))
    rates = _aggregate_csat(labelled, ["month", "survey_type", "ccr1", "ccr2"])
    return rates.withColumns({"low": low, "high": high})


def csat_by_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute after-contact CSAT by first reply time bucket and first-contact resolution."""
    wait_secs = valid_duration("first_reply_time_secs")
    wait_band = when(wait_secs.isNull(), "unknown")
    for upper_bound, label in WAIT_BANDS.items():
        wait_band = wait_band.when(wait_secs <= upper_bound, label)
    verdicts = (
        VERDICTS.read(spark, source_dir)
        .groupBy(col("ticket_id").alias("contact_id"))
        .agg(bool_or(col("is_fcr").eqNullSafe(1)).alias("solved"))
    )
    contacts = read_care_contacts(
        spark, source_dir, wait_band.otherwise("over_10m").alias("wait")
    )
    session_contacts = deduplicate_by_key(
        SESSIONS.read(spark, source_dir).filter(col("first_contact_id").isNotNull()),
        "session_id",
        col("first_contact_id").alias("contact_id"),
    )
    responses = RESPONSES.read(spark, source_dir).filter(
        col("survey_type") == AFTER_CONTACT
    )
    df = (
        scored_responses(responses)
        .select("response_id", "session_id", "csat")
        .distinct()
    )
    df = skew_safe_join(df, session_contacts, "session_id", "inner")
    df = skew_safe_join(
        df, contacts.join(verdicts, "contact_id", "left"), "contact_id", "inner"
    )
    return _aggregate_csat(df, ["wait", "solved"])


def survey_response_by_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count sessions with a triggered, answered and positive survey, by month and page layout."""
    triggered = SESSION_FACTS.read(spark, source_dir).filter(col("csat_trigger") > 0)
    sessions = deduplicate_by_key(
        filter_customer_rows(SESSIONS.read(spark, source_dir)),
        "session_id",
        month("created_at").alias("month"),
    )
    responses = RESPONSES.read(spark, source_dir).filter(
        col("survey_type") == SELF_SERVICE
    )
    return (
        sessions.join(
            triggered.select("session_id", "template").distinct(), "session_id"
        )
        .join(_responses_per_session(responses), "session_id", "left")
        .groupBy("month", "template")
        .agg(
            count("*").alias("triggered"),
            count("is_positive").alias("answered"),
            count_if("is_positive").alias("positive"),
        )
        .withColumn("response_rate", col("answered") / col("triggered"))
        .withColumn("positive_rate", try_divide("positive", "answered"))
    )


def csat_response_weighting(
    spark: SparkSession, source_dir: str, sweeps: int = 20
) -> DataFrame:
    """Compute raking weights so respondents match all sessions by country, device and segment.

    `sum(weighted_positive) / sum(weight * respondents)` gives the CSAT rate adjusted for
    non-response bias.
    """
    dimensions = ["country_name", "device_type", "segment"]
    sessions = deduplicate_by_key(
        filter_customer_rows(SESSIONS.read(spark, source_dir)),
        "session_id",
        entity_country().alias("country_name"),
        "device_type",
        col("session_segmentation_l1").alias("segment"),
    )
    cells = (
        sessions.join(
            _responses_per_session(RESPONSES.read(spark, source_dir)),
            "session_id",
            "left",
        )
        .groupBy(dimensions)
        .agg(
            count("*").alias("population"),
            count("is_positive").alias("respondents"),
            count_if("is_positive").alias("positive"),
        )
    )
    return rake(cells, dimensions, sweeps).select(
        *dimensions,
        "respondents",
        "positive",
        "weight",
        (col("weight") * col("positive")).alias("weighted_positive"),
    )


def _responses_per_session(responses: DataFrame) -> DataFrame:
    """Aggregate scored responses by session, setting `is_positive` if any of them is positive."""
    per_session = scored_responses(responses).groupBy("session_id")
    return per_session.agg(bool_or(is_positive()).alias("is_positive"))


def _aggregate_csat(responses: DataFrame, group_by: list[str]) -> DataFrame:
    conditions = {"responses": lit(True), "positive": is_positive()}
    counts = count_distinct_by_condition(responses, group_by, "response_id", conditions)
    return counts.withColumn("csat_rate", col("positive") / col("responses"))
