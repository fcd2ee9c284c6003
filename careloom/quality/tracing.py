"""Reconcile report counts against source row counts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from careloom.functions.dates import month
from careloom.operators.joins import union_by_name
from careloom.reports import (
    contact_performance,
    csat_attributes,
    fail_rate,
    session_level,
)
from careloom.session import run_concurrently
from careloom.sources import (
    CONTACTS,
    ORDERS,
    RESPONSES,
    SESSIONS,
    DateWindow,
    read_sources,
)
from careloom.storage import resolve_output_dir
from careloom.vocabulary import BUSINESS_QUEUE, CUSTOMER

# In priority order: each source row is counted under the first matching outcome.
FILTER_OUTCOMES = (
    "outside_window",
    "not_customer",
    "excluded_skill",
    "filed_outside",
    "kept",
)


def report_reconciliation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return source row counts by filter outcome and the `reported` count, per report and month.

    Builds and reads back the session, contact, CSAT attribute and v3 fail-rate tables. `gap` is
    `reported` minus `kept`: join fan-out increases it and deduplication decreases it.
    """
    sessions, contacts, responses, orders = read_sources(
        spark, source_dir, (SESSIONS, CONTACTS, RESPONSES, ORDERS)
    )
    customer_filter = {"not_customer": col("stakeholder") == CUSTOMER}
    skill_filter = {"excluded_skill": col("contact_resolution_skill") != BUSINESS_QUEUE}
    session_date_filter = {
        "filed_outside": session_level.WINDOW.padded().holds("created_date")
    }
    order_date_filter = {"filed_outside": fail_rate.V3_WINDOW.holds("registered_date")}
    outcomes_by_job = {
        session_level.session_level: _count_filter_outcomes(
            sessions,
            "created_at",
            session_level.WINDOW,
            customer_filter | session_date_filter,
        ),
        contact_performance.contact_performance: _count_filter_outcomes(
            contacts,
            "created_date",
            contact_performance.WINDOW,
            customer_filter | skill_filter,
        ),
        csat_attributes.csat_attributes: _count_filter_outcomes(
            responses, "created_date", csat_attributes.WINDOW, customer_filter
        ),
        fail_rate.fail_rate_v3: _count_filter_outcomes(
            orders, "registered_at", fail_rate.V3_WINDOW, order_date_filter
        ),
    }
    output_path = resolve_output_dir(spark, output_dir)
    outputs = run_concurrently(
        spark,
        *(partial(job, spark, source_dir, output_path) for job in outcomes_by_job)
    )
    reconciled_df = union_by_name(
        counts.join(_monthly_report_counts(output), "month", "left").select(
            lit(job.__name__).alias("report"), "*"
        )
        for (job, counts), output in zip(outcomes_by_job.items(), outputs)
    )
    return reconciled_df.fillna(0, "reported").withColumn(
        "gap", col("reported") - col("kept")
    )


def _count_filter_outcomes(
    df: DataFrame, date_col: str, window: DateWindow, filters: Mapping[str, Column]
) -> DataFrame:
    """Count rows per month and filter outcome.

    `filters` maps each exclusion reason to the condition a row must satisfy to be kept.
    """
    filters = {"outside_window": window.holds(date_col), **filters, "kept": lit(False)}
    outcomes = [
        when(~filters[name].eqNullSafe(True), name)
        for name in FILTER_OUTCOMES
        if name in filters
    ]
    counts = [
        count_if(coalesce(*outcomes) == name).alias(name) for name in FILTER_OUTCOMES
    ]
    return df.groupBy(month(date_col).alias("month")).agg(
        count("*").alias("source_rows"), *counts
    )


def _monthly_report_counts(report_df: DataFrame) -> DataFrame:
    """Return monthly order totals for a fail-rate table, or monthly row counts for other reports."""
    date_col = "created_date"
    count_expr = count("*")
    if "total_orders" in report_df.columns:
        date_col = "order_date"
        count_expr = F.sum("total_orders")
    return report_df.groupBy(month(date_col).alias("month")).agg(
        count_expr.alias("reported")
    )
