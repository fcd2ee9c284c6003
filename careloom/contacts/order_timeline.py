"""Contact timing relative to order placement, notices, cancellations and other contacts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from careloom.contacts.population import read_care_contacts
from careloom.contacts.service import TIME_LIMITS
from careloom.functions.dates import (
    month,
    seconds_between,
    valid_duration,
    to_epoch_seconds,
)
from careloom.functions.ids import parse_integer, parse_canonical_integer, has_order_id
from careloom.functions.labels import vertical
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.counting import count_integer_ids
from careloom.operators.intervals import aggregate_covering_intervals
from careloom.operators.joins import null_safe_join, skew_safe_join
from careloom.operators.quantiles import duration_summary
from careloom.operators.timelines import (
    aggregate_as_of,
    aggregate_spans_per_slot,
    with_run_number,
)
from careloom.sources import CONTACTS, NOTICES, ORDERS, REJECTIONS
from careloom.sources.views import (
    agent_cancellation_times,
    care_contacts,
    order_notices,
)


def agent_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each cancellation by customer service to the contact in which it happened.

    If several of the order's contacts were open in that second, the most recently created one is
    used. Cancellations with no matching contact are kept, with a null `contact_id`.
    """
    cancellations = agent_cancellation_times(REJECTIONS.read(spark, source_dir))
    timestamp_cols = ("creation_timestamp", "resolution_timestamp")
    contacts = read_care_contacts(spark, source_dir, "order_id", *timestamp_cols)
    cancelled_orders = cancellations.select("order_id").distinct()
    contact_intervals = skew_safe_join(
        contacts, cancelled_orders, "order_id", "semi"
    ).select(
        "order_id",
        to_epoch_seconds("creation_timestamp").alias("first"),
        to_epoch_seconds("resolution_timestamp").alias("last"),
        lit(1).alias("open_contacts"),
        struct("creation_timestamp", "contact_id").alias("newest"),
    )
    aggregations = {"open_contacts": F.sum, "newest": F.max}
    return aggregate_covering_intervals(
        cancellations.distinct(), contact_intervals, "order_id", aggregations
    ).select(
        "order_id",
        "rejected_at",
        coalesce("open_contacts", lit(0)).alias("open_contacts"),
        "newest.contact_id",
        seconds_between("newest.creation_timestamp", "rejected_at").alias(
            "seconds_into_contact"
        ),
    )


def notice_before_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order-related contact to the latest rider notice as of the contact's creation."""
    contacts = read_care_contacts(
        spark,
        source_dir,
        parse_integer("order_id").alias("order_id"),
        col("creation_timestamp").alias("at"),
    ).filter(col("order_id").isNotNull())
    notices = (
        order_notices(NOTICES.read(spark, source_dir))
        .groupBy("order_id", col("event_timestamp").alias("at"))
        .agg(F.max("customer_issue").alias("customer_issue"))
        .withColumns(
            {"latest": struct("at", "customer_issue"), "earlier_notices": lit(1)}
        )
    )
    aggregations = {"latest": F.max, "earlier_notices": F.sum}
    return aggregate_as_of(contacts, notices, "order_id", "at", aggregations).select(
        "contact_id",
        col("order_id").alias("order_number"),
        col("latest.at").alias("notified_at"),
        "latest.customer_issue",
        seconds_between("latest.at", "at").alias("seconds_since"),
        coalesce("earlier_notices", lit(0)).alias("earlier_notices"),
    )


def repeat_contact_episodes(
    spark: SparkSession, source_dir: str, max_gap_hours: int = 24
) -> DataFrame:
    """Find episodes of two or more contacts about one order, with their total handling time.

    Contacts are sessionised per order, using `max_gap_hours` as the inactivity gap.
    """
    max_gap = timedelta(hours=max_gap_hours)
    contacts = deduplicate_by_key(
        care_contacts(CONTACTS.read(spark, source_dir)).filter(has_order_id()),
        "contact_id",
        "order_id",
        "creation_timestamp",
        "contact_reason_l3",
        valid_duration("handling_time_secs").alias("secs"),
    )
    sort_key = struct(col("creation_timestamp").alias("at"), "contact_id")
    spans = aggregate_spans_per_slot(
        contacts,
        ["order_id", "contact_reason_l3"],
        "creation_timestamp",
        max_gap,
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        count("*").alias("contacts"),
        F.sum("secs").alias("secs"),
    )
    episodes = (
        with_run_number(spans, "order_id", "first.at", "last.at", max_gap)
        .groupBy("order_id", "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("contacts").alias("contacts"),
            count_distinct("contact_reason_l3").alias("reasons"),
            coalesce(F.sum("secs"), lit(0)).alias("handling_secs"),
        )
    )
    return episodes.filter(col("contacts") > 1).select(
        col("first.contact_id").alias("first_contact_id"),
        "order_id",
        col("last.contact_id").alias("last_contact_id"),
        col("first.at").alias("started_at"),
        col("last.at").alias("last_contact_at"),
        "contacts",
        "reasons",
        "handling_secs",
    )


def time_to_first_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute order contact rates and time to first contact per month and vertical."""
    group_cols = ["month", "vertical"]
    orders = ORDERS.read(spark, source_dir).withColumns(
        {"month": month("registered_at_utc"), "vertical": vertical()}
    )
    contacts = care_contacts(CONTACTS.read(spark, source_dir)).select(
        parse_canonical_integer("order_id").alias("order_id"), "creation_timestamp"
    )
    contacted_orders = deduplicate_by_key(
        orders, "order_id", "registered_at_utc", *group_cols
    ).join(contacts.select("order_id").distinct(), "order_id", "semi")
    first_contact_delays = (
        skew_safe_join(contacts.distinct(), contacted_orders, "order_id", "inner")
        .filter(col("creation_timestamp") >= col("registered_at_utc"))
        .groupBy("order_id", *group_cols)
        .agg(
            F.min(seconds_between("registered_at_utc", "creation_timestamp")).alias(
                "wait"
            )
        )
    )
    delay_stats = duration_summary(
        first_contact_delays, group_cols, "wait", {"median_wait_secs": 0.5}, TIME_LIMITS
    )
    order_counts = count_integer_ids(orders, "order_id", *group_cols).withColumnRenamed(
        "count", "orders"
    )
    return (
        null_safe_join(order_counts, delay_stats, group_cols, "left")
        .fillna(0, ["n", *TIME_LIMITS])
        .select(
            *order_counts.columns,
            col("n").alias("contacted"),
            *((col(name) / col("orders")).alias(name) for name in TIME_LIMITS),
            "median_wait_secs",
        )
    )
