"""Streaming jobs for help-centre sessions."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from careloom.functions.dates import day, week
from careloom.functions.ids import (
    parse_canonical_integer,
    entity_country,
    id_range,
    has_order_id,
)
from careloom.functions.labels import dark_store_label, fill_null_label
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.joins import skew_safe_join
from careloom.operators.timelines import aggregate_spans_per_slot, with_run_number
from careloom.sinks import Layout, Marks, Table, merge
from careloom.sinks.append import append, append_new_rows, filter_new_rows
from careloom.sinks.table import get_partition_values
from careloom.sources import (
    ORDERS,
    PARTNERS,
    REASONS,
    SESSIONS,
    check_sources,
    read_sources,
)
from careloom.sources.views import customer_reasons, dark_stores, filter_customer_rows
from careloom.storage import Scratch
from careloom.streaming.runner import arrivals, run_stream, get_dedup_table

SESSIONS_LAYOUT = Layout("live_sessions", "created_date")
ORDER_INDEX_LAYOUT = Layout("orders_by_id", "id_range", ("order_id",))
BURSTS_LAYOUT = Layout("live_help_bursts", "week", ("order_id",))
BURST_GAP = timedelta(minutes=30)


def stream_session_enrichment(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append deduplicated customer sessions, enriched with reason, order and dark-store label.

    Lookup tables are read as of processing time. Orders of any age come from a narrow index table
    that is partitioned by id bucket and ingests new order files before each micro-batch. A batch
    reads only the id buckets that it references.
    """
    check_sources(spark, source_dir, (ORDERS, PARTNERS, REASONS))
    sessions = filter_customer_rows(arrivals(spark, source_dir, SESSIONS)).select(
        "session_id",
        day("created_at").alias("created_date"),
        entity_country().alias("country_name"),
        col("last_leaf_ccr").alias("reason_code"),
        parse_canonical_integer("order_id").alias("order_id"),
        _escalated(),
    )
    table = Table(spark, output_dir, SESSIONS_LAYOUT)
    order_index = Table(spark, f"{table.folder}/_indexes", ORDER_INDEX_LAYOUT)

    def write_batch(batch: DataFrame, metadata: Marks) -> None:
        reasons, partners = read_sources(spark, source_dir, (REASONS, PARTNERS))
        _ingest_orders(order_index, source_dir)
        with Scratch(spark) as scratch:
            new_sessions = scratch.keep(filter_new_rows(table, batch, ["session_id"]))
            order_sessions = new_sessions.dropna(subset="order_id").withColumn(
                "id_range", id_range("order_id")
            )
            orders = order_index.read(get_partition_values(order_sessions, "id_range"))
            append(
                table,
                _enrich_sessions(new_sessions, reasons, orders, partners),
                metadata,
            )

    return run_stream(sessions, table, write_batch, every_seconds).read()


def stream_help_bursts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Group each order's customer sessions into bursts with gaps of at most 30 minutes.

    A late-arriving session can extend a stored burst or merge two, so each micro-batch regroups its
    sessions with the stored bursts of their orders. Single-session bursts are stored for that
    purpose but not returned.
    """
    sessions = (
        filter_customer_rows(arrivals(spark, source_dir, SESSIONS))
        .filter(has_order_id())
        .withColumn("week", week("created_at"))
        .select("week", "session_id", "order_id", "created_at", _escalated())
    )
    table = Table(spark, output_dir, BURSTS_LAYOUT)
    dedup_table = get_dedup_table(table)

    def write_batch(batch: DataFrame, metadata: Marks) -> None:
        new_bursts = append_new_rows(dedup_table, batch, metadata).select(
            "*",
            col("created_at").alias("started_at"),
            col("created_at").alias("last_at"),
            lit(1).alias("sessions"),
        )
        # Bursts are partitioned by end week, so those in earlier weeks can't merge with a new session.
        min_week = new_bursts.select(week(F.min("created_at") - BURST_GAP)).first()[0]
        merge(
            table, new_bursts, ["order_id"], metadata, join_bursts, min_week or date.max
        )

    bursts = run_stream(
        sessions, table, write_batch, every_seconds, [dedup_table]
    ).read()
    return bursts.filter(col("sessions") > 1).drop("week")


def join_bursts(bursts: DataFrame) -> DataFrame:
    """Merge bursts of the same order that overlap or are at most `BURST_GAP` apart."""
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("last_at").alias("last_at"),
        F.sum("sessions").alias("sessions"),
        bool_or("escalated").alias("escalated"),
        F.max("week").alias("week"),
    ]
    spans = aggregate_spans_per_slot(
        bursts, ["order_id"], "started_at", BURST_GAP, *agg_exprs
    )
    runs = with_run_number(spans, "order_id", "started_at", "last_at", BURST_GAP)
    return runs.groupBy("order_id", "run").agg(*agg_exprs).drop("run")


def _escalated() -> Column:
    return col("first_contact_id").isNotNull().alias("escalated")


def _ingest_orders(order_index: Table, source_dir: str) -> None:
    orders = arrivals(order_index.spark, source_dir, ORDERS).select(
        id_range("order_id").alias("id_range"),
        "order_id",
        "restaurant_id",
        col("business_type.business_type_name").alias("vertical"),
    )
    run_stream(
        orders,
        order_index,
        lambda batch, metadata: append(order_index, batch, metadata),
        every_seconds=None,
    )


def _enrich_sessions(
    sessions: DataFrame, reasons: DataFrame, orders: DataFrame, partners: DataFrame
) -> DataFrame:
    reason_labels = (
        customer_reasons(reasons)
        .groupBy("reason_code")
        .agg(F.min("ccr1").alias("ccr1"))
    )
    matched_orders = deduplicate_by_key(
        orders, "order_id", "restaurant_id", "vertical"
    ).join(sessions.select("order_id").distinct(), "order_id", "semi")
    order_attrs = skew_safe_join(
        matched_orders, dark_stores(partners), "restaurant_id", spread_by="order_id"
    ).select(
        "order_id",
        col("order_id").alias("oorder"),
        "vertical",
        dark_store_label().alias("isdmart"),
    )
    with_reason = skew_safe_join(sessions, reason_labels, "reason_code")
    return skew_safe_join(
        with_reason, order_attrs, "order_id", spread_by="session_id"
    ).select(
        "session_id",
        "created_date",
        "country_name",
        fill_null_label("ccr1").alias("ccr1"),
        "oorder",
        "vertical",
        "isdmart",
        "escalated",
    )
