"""Order cancellation timing, types, related rider notices and support cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, struct

from careloom.contacts.population import read_care_contacts
from careloom.failures.outcomes import COUNTS, fail_rate, order_outcomes, outcome_counts
from careloom.functions import rejections as R
from careloom.functions.dates import month, valid_duration
from careloom.functions.ids import parse_integer, parse_canonical_integer
from careloom.functions.labels import is_rejected
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.counting import share_of_group
from careloom.operators.ranking import latest_per_key
from careloom.sources import NOTICES, ORDERS, REJECTIONS
from careloom.sources.views import latest_rejections, order_notices


def rejection_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per month by time-to-rejection bucket and rider stage at rejection.

    An order with conflicting rejection records is counted in each matching group.
    """
    orders = deduplicate_by_key(
        ORDERS.read(spark, source_dir),
        "order_id",
        month("registered_at").alias("month"),
        "order_status",
    )
    timings = REJECTIONS.read(spark, source_dir).select(
        parse_integer("order_id").alias("order_id"),
        R.rider_stage().alias("rider_status_at_reject"),
        R.rejection_band().alias("band"),
    )
    return (
        orders.join(timings.distinct(), "order_id")
        .withColumn("created_to_reject_bk", R.mask_band_if_not_rejected("band"))
        .groupBy("month", "rider_status_at_reject", "created_to_reject_bk")
        .agg(count_distinct("order_id").alias("orders"))
    )


def cancellation_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rejected orders by month and customer cancellation type, using their latest record."""
    rejections = REJECTIONS.read(spark, source_dir).filter(col("order_id").isNotNull())
    return (
        latest_per_key(rejections, "order_id", "rejected_at")
        .groupBy(
            month("registered_date").alias("month"),
            R.cancellation_type().alias("customer_cancellation_type"),
        )
        .agg(count("*").alias("orders"))
        .withColumn("share", share_of_group("orders", "month"))
    )


def customer_issue_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the order fail rate for each combination of first and last rider notice."""
    notices = order_notices(NOTICES.read(spark, source_dir)).drop("spelling").distinct()
    notices_per_order = notices.groupBy("order_id").agg(
        *first_and_last_notice(), count("*").alias("n")
    )
    return (
        order_outcomes(ORDERS.read(spark, source_dir))
        .join(notices_per_order, "order_id")
        .groupBy(
            col("first.customer_issue").alias("first_issue"),
            col("last.customer_issue").alias("last_issue"),
        )
        .agg(*outcome_counts(), F.sum("n").alias("notices"))
        .select("first_issue", "last_issue", *COUNTS, fail_rate(), "notices")
    )


def failure_support_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate contacts and agent time for rejected orders per month, owner and reason.

    Owner and reason come from the order's latest rejection record, and are null if it has none.
    """
    rejected_orders = ORDERS.read(spark, source_dir).filter(is_rejected())
    rejections = latest_rejections(
        REJECTIONS.read(spark, source_dir), "fr_owner", "reject_reason"
    )
    contacts = read_care_contacts(
        spark,
        source_dir,
        parse_canonical_integer("order_id").alias("order_id"),
        valid_duration("handling_time_secs").cast("double").alias("secs"),
    )
    contact_totals = contacts.groupBy("order_id").agg(
        count("*").alias("contacts"), F.sum("secs").alias("secs")
    )
    return (
        deduplicate_by_key(
            rejected_orders, "order_id", month("registered_at").alias("month")
        )
        .join(rejections, "order_id", "left")
        .join(contact_totals, "order_id", "left")
        .fillna(0, ["contacts", "secs"])
        .groupBy("month", "fr_owner", "reject_reason")
        .agg(
            count("*").alias("failed_orders"),
            count_if(col("contacts") > 0).alias("contacted_orders"),
            F.sum("contacts").alias("contacts"),
            (F.sum("secs") / 3600).alias("agent_hours"),
            (avg("secs") / 60).alias("minutes_per_failure"),
        )
    )


def first_and_last_notice() -> list[Column]:
    """Return `first` and `last` aggregates: the earliest and latest notice's time and issue."""
    notice = struct("event_timestamp", "customer_issue")
    return [F.min(notice).alias("first"), F.max(notice).alias("last")]
