"""The session table: customer help centre sessions, enriched with contact reason and order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careloom.functions.dates import day
from careloom.functions.ids import entity_country
from careloom.functions.labels import REASON_LEVELS, fill_null_label
from careloom.operators.copies import COPIES_COLUMN, count_copies, multiply_copy_counts
from careloom.operators.joins import skew_safe_join
from careloom.operators.repeats import count_sparse_duplicates
from careloom.reports.order_traits import build_order_traits, traits_by_row
from careloom.sinks import Layout, Table
from careloom.sources import (
    ORDERS,
    PARTNERS,
    REASONS,
    SESSION_FACTS,
    SESSIONS,
    DateWindow,
    read_sources,
)
from careloom.sources.views import customer_reasons, filter_customer_rows

WINDOW = DateWindow(date(2024, 7, 1), date(2025, 1, 27))
LAYOUT = Layout("session_level", "created_date")
INPUTS = (SESSIONS, REASONS, SESSION_FACTS, ORDERS, PARTNERS)

_PASSTHROUGH_COLUMNS = (
    "device_type",
    "first_order_status",
    "last_order_status",
    "time_between_order_and_session_sec",
    "session_type",
    "session_segmentation_l1",
    "session_segmentation_l2",
    "session_experience_l1",
    "session_experience_l2",
    "order_id",
    "first_contact_id",
)


def session_level(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date = WINDOW.first_day,
    last_day: date = WINDOW.last_day,
) -> DataFrame:
    """Overwrite the session table with the customer sessions started in the window and return it."""
    window = DateWindow(first_day, last_day)
    df = build_session_level(*read_sources(spark, source_dir, INPUTS), window)
    return Table(spark, output_dir, LAYOUT).replace(df, window.marks()).read()


def filter_report_sessions(sessions: DataFrame, window: DateWindow) -> DataFrame:
    """Keep customer sessions started in the window (UTC) with a `created_date` within a day of it."""
    return filter_customer_rows(sessions).filter(
        window.padded().holds("created_date") & window.holds("created_at")
    )


def build_session_level(
    sessions: DataFrame,
    reasons: DataFrame,
    session_facts: DataFrame,
    orders: DataFrame,
    partners: DataFrame,
    window: DateWindow,
    traits: DataFrame | None = None,
) -> DataFrame:
    """Build the session table, with duplicates counted in `copies`.

    A session has a row for every combination of matching reason, fact, order and partner rows.
    Dashboard totals include this join fan-out; `join_fanout_audit` measures it.
    Order traits for the sessions are computed unless `traits` is provided.
    """
    if traits is None:
        traits = build_order_traits(
            orders, partners, window, filter_report_sessions(sessions, window)
        )
    return build_session_rows(sessions, reasons, session_facts, traits, window)


def build_session_rows(
    sessions: DataFrame,
    reasons: DataFrame,
    session_facts: DataFrame,
    traits: DataFrame,
    window: DateWindow,
) -> DataFrame:
    """Build the session table from precomputed `traits`, which must cover the sessions' orders."""
    report_sessions = filter_report_sessions(sessions, window).select(
        "session_id",
        day("created_at").alias("created_date"),
        entity_country().alias("country_name"),
        col("last_leaf_ccr").alias("reason_code"),
        *_PASSTHROUGH_COLUMNS,
    )
    facts = session_facts.filter(window.holds("created_date")).drop("created_date")

    df = count_sparse_duplicates(report_sessions, "session_id", reused=True)
    traits_by_session = traits_by_row(df, traits, "session_id").drop("order_id")
    df = df.join(count_copies(facts, "fact_copies"), "session_id", "left")
    df = df.join(traits_by_session, "session_id", "left")
    df = skew_safe_join(
        df, count_copies(customer_reasons(reasons), "reason_copies"), "reason_code"
    )
    return multiply_copy_counts(
        df, "fact_copies", "reason_copies", "order_copies"
    ).select(
        "session_id",
        "created_date",
        "country_name",
        *(fill_null_label(level).alias(level) for level in REASON_LEVELS),
        *_PASSTHROUGH_COLUMNS,
        "csat_trigger",
        "template",
        "oorder",
        "vertical",
        "delivery_type",
        "order_status",
        "isdmart",
        COPIES_COLUMN,
    )
