"""Contact performance report: customer contacts with service metrics, FCR and order attributes."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from careloom.functions.dates import to_epoch_seconds
from careloom.functions.ids import entity_country
from careloom.functions.labels import agent_reason
from careloom.functions.rejections import is_cancelled_by_agent
from careloom.operators.copies import COPIES_COLUMN, count_copies, multiply_copy_counts
from careloom.operators.joins import skew_safe_join
from careloom.operators.ranking import latest_per_key
from careloom.operators.repeats import count_sparse_duplicates
from careloom.reports.order_traits import build_order_traits, traits_by_row
from careloom.sinks import Layout, Table
from careloom.sources import (
    CONTACTS,
    LEGS,
    ORDERS,
    PARTNERS,
    REJECTIONS,
    VERDICTS,
    DateWindow,
    read_sources,
)
from careloom.sources.views import care_contacts, care_legs

WINDOW = DateWindow(date(2024, 7, 1), date(2025, 1, 27))
LAYOUT = Layout("contact_performance", "created_date")
INPUTS = (CONTACTS, LEGS, VERDICTS, REJECTIONS, ORDERS, PARTNERS)


def contact_performance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date = WINDOW.first_day,
    last_day: date = WINDOW.last_day,
) -> DataFrame:
    """Overwrite the contact table with customer contacts in the date window and return it."""
    window = DateWindow(first_day, last_day)
    report_df = build_contact_performance(
        *read_sources(spark, source_dir, INPUTS), window
    )
    return Table(spark, output_dir, LAYOUT).replace(report_df, window.marks()).read()


def filter_report_contacts(contacts: DataFrame, window: DateWindow) -> DataFrame:
    return care_contacts(contacts).filter(window.holds("created_date"))


def build_contact_performance(
    contacts: DataFrame,
    legs: DataFrame,
    verdicts: DataFrame,
    rejections: DataFrame,
    orders: DataFrame,
    partners: DataFrame,
    window: DateWindow,
    traits: DataFrame | None = None,
) -> DataFrame:
    """Build the contact performance report, with duplicate rows counted in `copies`.

    Service metrics come from the contact's latest leg. First contact resolution (FCR) verdicts
    are not deduplicated: a contact fans out to every matching verdict, order and partner row.
    Order attributes are computed with `build_order_traits` unless `traits` is provided.
    """
    if traits is None:
        traits = build_order_traits(
            orders, partners, window, filter_report_contacts(contacts, window)
        )
    return build_contact_rows(contacts, legs, verdicts, rejections, traits, window)


def build_contact_rows(
    contacts: DataFrame,
    legs: DataFrame,
    verdicts: DataFrame,
    rejections: DataFrame,
    traits: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Build the same rows as `build_contact_performance` from precomputed order attributes.

    `traits` must be a `build_order_traits` result covering at least these contacts.
    """
    padded_window = window.padded()
    report_contacts = count_sparse_duplicates(
        filter_report_contacts(contacts, window), "contact_id", reused=True
    )
    latest_legs = latest_per_key(
        care_legs(legs).filter(padded_window.holds("created_date_mvd")),
        "contact_id",
        "created_at_mvd",
    )
    fcr_df = verdicts.filter(padded_window.holds("partition_date")).select(
        col("ticket_id").alias("contact_id"),
        "is_fcr",
        _indicator(col("ranking_recontact") > 0).alias("recontact"),
    )
    cancellations = _get_agent_cancellations(rejections, window)
    order_attrs = traits_by_row(report_contacts, traits, "contact_id")
    order_attrs = skew_safe_join(
        order_attrs, cancellations, "order_id", spread_by="contact_id"
    ).drop("order_id")

    joined_df = report_contacts.join(latest_legs, "contact_id", "left")
    joined_df = joined_df.join(
        count_copies(fcr_df, "verdict_copies"), "contact_id", "left"
    )
    joined_df = joined_df.join(order_attrs, "contact_id", "left")
    rejected_during_contact = to_epoch_seconds("rejected_at").between(
        to_epoch_seconds("creation_timestamp"), to_epoch_seconds("resolution_timestamp")
    )
    return multiply_copy_counts(joined_df, "verdict_copies", "order_copies").select(
        "contact_id",
        "created_date",
        entity_country().alias("country_name"),
        col("creation_timestamp").alias("created_at_utc"),
        col("resolution_timestamp").alias("resolution_at_utc"),
        "case_origin",
        *(agent_reason(level).alias(f"ccr{level}") for level in (1, 2, 3)),
        col("local_contact_reason").alias("ccr4"),
        col("handling_time_secs").alias("aht"),
        col("first_reply_time_secs").alias("frt"),
        "queue_time",
        "is_sla30_fa_ind",
        "avg_r_time",
        _indicator(col("recontact").isNotNull()).alias("frc_base"),
        "is_fcr",
        "recontact",
        "is_transf_chat_ind",
        "ga_ind",
        "sat_comment",
        # The dashboards read the payment method from `lob`. See `sla_by_line` for the actual
        # line of business.
        col("payment_method").alias("lob"),
        "delivery_type",
        "is_preorder",
        "vertical",
        "order_id",
        "stakeholder_entry_point",
        "isdmart",
        coalesce(rejected_during_contact, lit(False)).alias("rejected_in_this_chat"),
        COPIES_COLUMN,
    )


def _get_agent_cancellations(rejections: DataFrame, window: DateWindow) -> DataFrame:
    """Return cancellation times for orders cancelled by customer service.

    Only each order's latest rejection record by `registered_date` is considered.
    """
    latest_rejections = latest_per_key(
        rejections.filter(window.holds("registered_date")),
        "order_id",
        by="registered_date",
        keep=["rejected_at", "accionador_level2"],
    )
    return latest_rejections.filter(is_cancelled_by_agent()).select(
        "order_id", "rejected_at"
    )


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0).cast("bigint")
