"""Self-service and contact deflection metrics for the help centre."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from careloom.functions.dates import month
from careloom.functions.ids import has_order_id
from careloom.functions.scores import wilson_interval
from careloom.help_centre.visits import get_customer_page_views
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.counting import group_total, sum_columns
from careloom.operators.timelines import with_followed_flag
from careloom.sources import CONTACTS, REASONS, SESSION_FACTS, SESSIONS, STEPS
from careloom.sources.views import (
    care_contacts,
    filter_customer_rows,
    with_reason_labels,
)
from careloom.vocabulary import ARTICLE_PREFIX


def self_service_rate(
    spark: SparkSession, source_dir: str, within_hours: int = 24
) -> DataFrame:
    """Compute the share of sessions resolved without an agent, per month and reason.

    A session is unresolved if it led to a contact (`escalated`), or if the customer contacted
    support about the same order through another channel within `within_hours` (`came_back`).
    """
    sessions = deduplicate_by_key(
        filter_customer_rows(SESSIONS.read(spark, source_dir)),
        "session_id",
        "order_id",
        "created_at",
        col("last_leaf_ccr").alias("reason_code"),
        col("first_contact_id").isNotNull().alias("escalated"),
    )
    contacts = (
        care_contacts(CONTACTS.read(spark, source_dir))
        .filter(has_order_id())
        .select("order_id", col("creation_timestamp").alias("created_at"))
    )
    counts_by_reason = (
        with_followed_flag(
            sessions, contacts, "order_id", "created_at", timedelta(hours=within_hours)
        )
        .groupBy(month("created_at").alias("month"), "reason_code")
        .agg(
            count("*").alias("sessions"),
            count_if("escalated").alias("escalated"),
            count_if(col("followed") & ~col("escalated")).alias("came_back"),
        )
    )
    resolved_count = col("sessions") - col("escalated") - col("came_back")
    return (
        with_reason_labels(counts_by_reason, REASONS.read(spark, source_dir))
        .groupBy("month", "ccr1", "ccr2")
        .agg(*sum_columns("sessions", "escalated", "came_back"))
        .withColumn("self_service_rate", resolved_count / col("sessions"))
    )


def article_deflection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the share of each article's readers who open no contact in the rest of the session.

    `low` and `high` give a 95% confidence interval, so low-traffic articles aren't misjudged.
    """
    views = get_customer_page_views(STEPS.read(spark, source_dir))
    first_article_views = (
        views.filter(col("page_id").startswith(ARTICLE_PREFIX))
        .groupBy("session_id", "page_id")
        .agg(F.min("created_at").alias("read_at"))
    )
    last_contacts = (
        views.filter("opens_contact")
        .groupBy("session_id")
        .agg(F.max("created_at").alias("at"))
    )
    readers = col("readers")
    deflected = readers - col("escalated")
    low, high = wilson_interval(deflected, readers)
    return (
        first_article_views.join(last_contacts, "session_id", "left")
        .groupBy("page_id")
        .agg(
            count("*").alias("readers"),
            count_if(col("at") >= col("read_at")).alias("escalated"),
        )
        .withColumns({"deflection_rate": deflected / readers, "low": low, "high": high})
    )


def layout_escalation_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each page layout's observed escalations with those `expected` from its reason mix.

    Layouts serve different reasons, so their raw rates aren't comparable. A `ratio` below 1 means
    fewer escalations than the baseline for the same reasons across all layouts.
    """
    sessions = deduplicate_by_key(
        filter_customer_rows(SESSIONS.read(spark, source_dir)),
        "session_id",
        "last_leaf_ccr",
        col("first_contact_id").isNotNull().alias("escalated"),
    )
    layouts = (
        SESSION_FACTS.read(spark, source_dir)
        .select("session_id", "template")
        .distinct()
    )
    base_rate = group_total("escalated", "last_leaf_ccr") / group_total(
        "sessions", "last_leaf_ccr"
    )
    return (
        sessions.join(layouts, "session_id")
        .groupBy("template", "last_leaf_ccr")
        .agg(count("*").alias("sessions"), count_if("escalated").alias("escalated"))
        .withColumn("expected", col("sessions") * base_rate)
        .groupBy("template")
        .agg(*sum_columns("sessions", "escalated", "expected"))
        .withColumn("ratio", try_divide("escalated", "expected"))
    )
