"""Filters and projections of the source tables that are shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from careloom.functions.dates import to_epoch_seconds
from careloom.functions.ids import parse_integer
from careloom.functions.labels import fill_null_label
from careloom.functions.rejections import is_cancelled_by_agent
from careloom.functions.scores import is_answered
from careloom.operators.joins import skew_safe_join
from careloom.operators.ranking import latest_per_key
from careloom.vocabulary import BUSINESS_QUEUE, CUSTOMER


def filter_customer_rows(df: DataFrame) -> DataFrame:
    """Filter sessions, steps, contacts or responses to customers, excluding riders and partners."""
    return df.filter(col("stakeholder") == CUSTOMER)


def care_contacts(contacts: DataFrame) -> DataFrame:
    """Return customer contacts handled by customer care: any non-null, non-business queue."""
    return filter_customer_rows(contacts).filter(
        col("contact_resolution_skill") != BUSINESS_QUEUE
    )


def care_legs(legs: DataFrame) -> DataFrame:
    """Return agent legs in the customer service line with a non-null `contact_id`."""
    return legs.filter((col("service") == CUSTOMER) & col("contact_id").isNotNull())


def scored_responses(responses: DataFrame) -> DataFrame:
    """Return customer responses that have an ID and a score."""
    return filter_customer_rows(responses).filter(
        col("response_id").isNotNull() & is_answered()
    )


def customer_reasons(reasons: DataFrame) -> DataFrame:
    """Return the customer contact reasons as `reason_code` and labels `ccr1` to `ccr3`.

    Codes are not necessarily unique, and labels may be null.
    """
    return reasons.filter(col("contact_category") == CUSTOMER).select(
        col("global_cr_code").alias("reason_code"),
        *(col(f"contact_reason_l{level}").alias(f"ccr{level}") for level in (1, 2, 3)),
    )


def with_reason_labels(df: DataFrame, reasons: DataFrame) -> DataFrame:
    """Join `ccr1` and `ccr2` on `reason_code`, with a row per distinct pair and 'NULL' if unknown."""
    labels = {level: fill_null_label(level) for level in ("ccr1", "ccr2")}
    label_lookup = customer_reasons(reasons).drop("ccr3").withColumns(labels).distinct()
    return skew_safe_join(df, label_lookup, "reason_code").withColumns(labels)


def order_notices(notices: DataFrame) -> DataFrame:
    """Return rider notices with a valid integer `order_id`, keeping the raw ID as `spelling`."""
    return notices.select(
        parse_integer("content.order_id").alias("order_id"),
        col("content.order_id").alias("spelling"),
        "event_timestamp",
        col("content.customer_notification_type").alias("customer_issue"),
    ).filter(col("order_id").isNotNull())


def latest_rejections(rejections: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each order's latest rejection, after parsing `order_id` as an integer."""
    parsed_df = rejections.withColumn("order_id", parse_integer("order_id"))
    return latest_per_key(parsed_df, "order_id", "rejected_at", columns)


def agent_cancellation_times(rejections: DataFrame) -> DataFrame:
    """Return agent cancellations as `order_id`, `rejected_at` and `at` (whole epoch seconds)."""
    return (
        rejections.filter(is_cancelled_by_agent())
        .select("order_id", "rejected_at", to_epoch_seconds("rejected_at").alias("at"))
        .dropna()
    )


def dark_stores(partners: DataFrame) -> DataFrame:
    """Return one (`restaurant_id`, `is_darkstore`) row per partner with any dark store record."""
    return (
        partners.filter("is_darkstore")
        .select(col("partner_id").alias("restaurant_id"), "is_darkstore")
        .distinct()
    )
