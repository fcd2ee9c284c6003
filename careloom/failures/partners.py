"""Failures and support load by partner."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit

from careloom.failures.outcomes import (
    COUNTS,
    count_outcomes,
    fail_rate,
    order_outcomes,
    outcome_counts,
)
from careloom.functions.dates import month
from careloom.functions.labels import dark_store_label, is_rejected
from careloom.functions.rejections import is_cancelled_by_partner
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.joins import null_safe_join, skew_safe_join
from careloom.operators.ranking import top_per_group
from careloom.operators.timelines import aggregate_as_of
from careloom.reports.order_journey import with_help_requests
from careloom.sources import CONTACTS, ORDERS, PARTNERS, REJECTIONS, SESSIONS
from careloom.sources.views import dark_stores, latest_rejections


def worst_partners(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """Return the partners with the most rejected orders in each month and country.

    On ties, the partner with fewer orders ranks first. `failed_share` is relative to the failures
    of all partners in that month and country.
    """
    orders = ORDERS.read(spark, source_dir).filter(col("restaurant_id").isNotNull())
    group_cols = ["month", "country_code"]
    group_exprs = [month("registered_at").alias("month"), "country.country_code"]
    failing_partners = count_outcomes(orders, *group_exprs, "restaurant_id").filter(
        "failed_orders > 0"
    )
    order_by = [desc("failed_orders"), "orders", "restaurant_id"]
    ranked_partners = top_per_group(failing_partners, group_cols, order_by, top)
    failure_totals = count_outcomes(orders.filter(is_rejected()), *group_exprs).select(
        *group_cols, col("failed_orders").alias("all_failed")
    )
    return (
        null_safe_join(ranked_partners, failure_totals, group_cols)
        .join(dark_stores(PARTNERS.read(spark, source_dir)), "restaurant_id", "left")
        .select(
            *group_cols,
            "position",
            "restaurant_id",
            *COUNTS,
            fail_rate(),
            (col("failed_orders") / col("all_failed")).alias("failed_share"),
            coalesce("is_darkstore", lit(False)).alias("is_darkstore"),
        )
    )


def partner_failure_streaks(
    spark: SparkSession, source_dir: str, min_length: int = 3
) -> DataFrame:
    """Find streaks of consecutive rejections by a partner, such as a closed store still listed.

    A rejected order counts if its latest record shows that the partner cancelled it; cancellations
    by anyone else neither extend nor end a streak. Orders are grouped into streaks by the
    partner's latest non-rejected order placed at or before their own timestamp (UTC).
    """
    orders = (
        ORDERS.read(spark, source_dir)
        .filter(col("restaurant_id").isNotNull())
        .withColumnRenamed("registered_at_utc", "at")
    )
    rejections = latest_rejections(
        REJECTIONS.read(spark, source_dir), "accionador_level1"
    )
    failure_counts = (
        deduplicate_by_key(
            orders.filter(is_rejected()), "order_id", "restaurant_id", "at"
        )
        .join(rejections.filter(is_cancelled_by_partner()), "order_id", "semi")
        .groupBy("restaurant_id", "at")
        .count()
    )
    non_rejected_orders = (
        orders.filter(~is_rejected()).select("restaurant_id", "at").distinct()
    )
    failures_with_streak_key = aggregate_as_of(
        failure_counts,
        non_rejected_orders.withColumn("last_stood", col("at")),
        "restaurant_id",
        "at",
        {"last_stood": F.max},
        slot_width=timedelta(days=1),
    )
    return (
        failures_with_streak_key.groupBy("restaurant_id", "last_stood")
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("last_at"),
            F.sum("count").alias("failed_orders"),
        )
        .filter(col("failed_orders") >= min_length)
        .drop("last_stood")
    )


def darkstore_support_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare monthly failures, help sessions and contacts of dark stores and other partners."""
    orders = order_outcomes(
        ORDERS.read(spark, source_dir),
        month("registered_at_utc").alias("month"),
        "restaurant_id",
        "delivery_type",
    )
    enriched_orders = with_help_requests(
        orders, SESSIONS.read(spark, source_dir), CONTACTS.read(spark, source_dir)
    )
    stores = dark_stores(PARTNERS.read(spark, source_dir))
    return (
        skew_safe_join(enriched_orders, stores, "restaurant_id", spread_by="order_id")
        .groupBy("month", dark_store_label().alias("isdmart"), "delivery_type")
        .agg(
            *outcome_counts(),
            count_if(col("sessions") > 0).alias("orders_with_session"),
            count_if(col("contacts") > 0).alias("orders_with_contact"),
            F.sum("sessions").alias("sessions"),
            F.sum("contacts").alias("contacts"),
        )
        .withColumn("contact_rate", col("contacts") / col("orders"))
    )
