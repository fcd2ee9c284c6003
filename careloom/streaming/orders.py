"""Order-level streaming jobs: rider-reported issues, and cancellations during a contact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct

from careloom.functions.dates import week, to_epoch_seconds
from careloom.functions.ids import entity_country, id_range
from careloom.operators.intervals import points_in_intervals
from careloom.operators.joins import union_by_name
from careloom.sinks import Layout, Marks, Table, merge
from careloom.sinks.append import append, read_before_last_append, append_new_rows
from careloom.sources import CONTACTS, NOTICES, REJECTIONS
from careloom.sources.views import (
    agent_cancellation_times,
    care_contacts,
    order_notices,
)
from careloom.streaming.runner import arrivals, run_stream, get_dedup_table

ISSUES_LAYOUT = Layout("live_order_issues", "id_range", ("order_id",))
CANCELLATIONS_LAYOUT = Layout("live_rejected_in_chat", "week")


def stream_order_issue_state(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Upsert each order's first and latest rider notice, handling out-of-order notices.

    An order's stored row is its entire state: new notices are merged with the two it holds, so
    duplicates have no effect. A micro-batch reads and rewrites only the id buckets of its orders.
    """
    table = Table(spark, output_dir, ISSUES_LAYOUT)
    state_updates = order_notices(arrivals(spark, source_dir, NOTICES)).select(
        id_range("order_id").alias("id_range"),
        "order_id",
        col("event_timestamp").alias("first_at"),
        col("customer_issue").alias("first_issue"),
        col("event_timestamp").alias("last_at"),
        "customer_issue",
    )

    def write_batch(batch: DataFrame, metadata: Marks) -> None:
        merge(table, batch, ["id_range", "order_id"], metadata, _first_and_last_notices)

    return (
        run_stream(state_updates, table, write_batch, every_seconds)
        .read()
        .drop("id_range")
    )


def stream_rejected_in_chat(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Append each cancellation that customer service makes while a contact on its order is open.

    Each match is emitted exactly once, by the micro-batch in which the later side of the join arrives.
    """
    contacts = (
        care_contacts(arrivals(spark, source_dir, CONTACTS))
        .select(
            week("resolution_timestamp").alias("week"),
            week("creation_timestamp").alias("first_week"),
            "order_id",
            "contact_id",
            entity_country().alias("country_name"),
            to_epoch_seconds("creation_timestamp").alias("first"),
            to_epoch_seconds("resolution_timestamp").alias("last"),
        )
        .filter(col("order_id").isNotNull() & (col("first") <= col("last")))
    )
    cancellations = agent_cancellation_times(
        arrivals(spark, source_dir, REJECTIONS)
    ).withColumn("week", week("rejected_at"))
    table = Table(spark, output_dir, CANCELLATIONS_LAYOUT)
    dedup_table = get_dedup_table(table)
    is_contact = col("contact_id").isNotNull()

    def write_batch(batch: DataFrame, metadata: Marks) -> None:
        new_rows = append_new_rows(dedup_table, batch, metadata)
        # Contacts are partitioned by resolution week, so weeks before the new rows start can't match.
        min_week = new_rows.select(F.min(least("first_week", "week"))).first()[0]
        weeks = [
            partition
            for partition in dedup_table.dates()
            if min_week and partition >= min_week
        ]
        current_rows = dedup_table.read(weeks)
        previous_rows = read_before_last_append(dedup_table, weeks)
        matches = union_by_name(
            points_in_intervals(
                points.filter(~is_contact).select(cancellations.columns),
                intervals.filter(is_contact).select(contacts.columns).drop("week"),
                "order_id",
            )
            for points, intervals in (
                (current_rows, new_rows),
                (new_rows, previous_rows),
            )
        )
        seconds_into_contact = (col("at") - col("first")).alias("seconds_into_contact")
        columns = [
            "contact_id",
            "rejected_at",
            "order_id",
            "country_name",
            seconds_into_contact,
            "week",
        ]
        append(table, matches.select(columns), metadata)

    events = union_by_name([contacts, cancellations])
    return (
        run_stream(events, table, write_batch, every_seconds, [dedup_table])
        .read()
        .drop("week")
    )


def _first_and_last_notices(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("id_range", "order_id")
        .agg(
            F.min(struct("first_at", "first_issue")).alias("first"),
            F.max(struct("last_at", "customer_issue")).alias("last"),
        )
        .select("id_range", "order_id", "first.*", "last.*")
        .withColumn("has_customer_issue", col("customer_issue").isNotNull())
    )
