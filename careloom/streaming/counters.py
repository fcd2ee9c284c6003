"""Streaming aggregates of contacts, responses and failed orders.

Each micro-batch aggregates only previously unseen rows and adds the counts to the stored totals.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
    window,
)

from careloom.failures.outcomes import COUNTS, fail_rate, outcome_counts
from careloom.functions.dates import truncate_to_hour, month, valid_duration, week
from careloom.functions.ids import entity_country
from careloom.functions.labels import is_rejected, live_contact_label
from careloom.functions.scores import is_answered, is_positive
from careloom.operators.counting import sum_columns
from careloom.sinks import Layout, Marks, Table, merge
from careloom.sinks.append import append_new_rows
from careloom.sources import CONTACTS, ORDERS, RESPONSES
from careloom.sources.views import care_contacts, filter_customer_rows
from careloom.streaming.runner import arrivals, run_stream, get_dedup_table

CONTACTS_LAYOUT = Layout("live_contacts_hourly", "month", ("hour_start",))
SCORES_LAYOUT = Layout("live_csat_daily", "month", ("created_date",))
ALERTS_LAYOUT = Layout("live_fail_rate_alerts", "month", ("window_start",))


def stream_contacts_hourly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally aggregate hourly contact volume and first-reply time per country."""
    group_cols = ["hour_start", "country_name", "live_contact"]
    contacts = care_contacts(arrivals(spark, source_dir, CONTACTS)).select(
        week("creation_timestamp").alias("week"),
        "contact_id",
        truncate_to_hour("creation_timestamp").alias("hour_start"),
        entity_country().alias("country_name"),
        live_contact_label("contact_reason_l1").alias("live_contact"),
        valid_duration("first_reply_time_secs").alias("frt"),
    )

    def aggregate_batch(new_rows: DataFrame) -> DataFrame:
        return new_rows.groupBy(group_cols).agg(
            count("*").alias("contacts"),
            count("frt").alias("replied"),
            F.sum(col("frt").cast("double")).alias("total_frt"),
            F.max("frt").alias("max_frt"),
        )

    hourly_totals = _maintain_running_totals(
        contacts,
        Table(spark, output_dir, CONTACTS_LAYOUT),
        group_cols,
        aggregate_batch,
        totals=[
            *sum_columns("contacts", "replied", "total_frt"),
            F.max("max_frt").alias("max_frt"),
        ],
        derived={"mean_frt": try_divide("total_frt", "replied")},
        every_seconds=every_seconds,
    )
    return hourly_totals.select(*group_cols, "contacts", "mean_frt", "max_frt")


def stream_csat_daily(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Incrementally aggregate daily counts of answered and positive responses.

    A response resent with a different score counts once in each measure it has ever qualified for.
    """
    group_cols = ["created_date", "country_name", "survey_type"]
    measures = {"responses": is_answered(), "positive": is_positive()}
    # The id is null when a measure's condition isn't met, so the group is kept with a zero count.
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            when(condition, col("response_id")).alias("counted"),
        )
        for name, condition in measures.items()
    ]
    response_measures = (
        filter_customer_rows(arrivals(spark, source_dir, RESPONSES))
        .withColumn("country_name", entity_country())
        .select(
            week("created_date").alias("week"),
            *group_cols,
            inline(array(*measure_structs))
        )
    )

    def aggregate_batch(new_rows: DataFrame) -> DataFrame:
        ids = {name: when(col("measure") == name, col("counted")) for name in measures}
        return new_rows.groupBy(group_cols).agg(
            *(count(ids[name]).alias(name) for name in measures)
        )

    return _maintain_running_totals(
        response_measures,
        Table(spark, output_dir, SCORES_LAYOUT),
        group_cols,
        aggregate_batch,
        totals=sum_columns(*measures),
        derived={"csat_rate": try_divide("positive", "responses")},
        every_seconds=every_seconds,
    )


def stream_fail_rate_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    every_seconds: int | None = None,
    min_rate: float = 0.2,
    min_failures: int = 3,
) -> DataFrame:
    """Track each country's fail rate in three-hour windows that slide hourly, and flag high rates."""
    orders = arrivals(spark, source_dir, ORDERS).select(
        week("registered_at_utc").alias("week"),
        "order_id",
        truncate_to_hour("registered_at_utc").alias("hour_start"),
        "country.country_code",
        is_rejected().alias("failed"),
    )

    def aggregate_batch(new_rows: DataFrame) -> DataFrame:
        return (
            new_rows.groupBy("hour_start", "country_code")
            .agg(*outcome_counts())
            .withColumn(
                "window_start", window("hour_start", "3 hours", "1 hour")["start"]
            )
        )

    is_alert = (col("failed_orders") >= min_failures) & (fail_rate() >= min_rate)
    return _maintain_running_totals(
        orders,
        Table(spark, output_dir, ALERTS_LAYOUT),
        ["window_start", "country_code"],
        aggregate_batch,
        totals=sum_columns(*COUNTS),
        derived={"fail_rate": fail_rate(), "is_alert": is_alert},
        every_seconds=every_seconds,
    )


def _maintain_running_totals(
    stream: DataFrame,
    table: Table,
    group_cols: list[str],
    aggregate_batch: Callable[[DataFrame], DataFrame],
    totals: list[Column],
    derived: Mapping[str, Column],
    every_seconds: int | None,
) -> DataFrame:
    """Aggregate each micro-batch's new rows and merge them into the stored `totals` per group.

    The table is partitioned by the month of the first column in `group_cols`.
    """
    merge_keys = ["month", *group_cols]
    dedup_table = get_dedup_table(table)

    def combine_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(merge_keys).agg(*totals).withColumns(dict(derived))

    def write_batch(batch: DataFrame, metadata: Marks) -> None:
        counts = aggregate_batch(append_new_rows(dedup_table, batch, metadata))
        merge(
            table,
            counts.withColumn("month", month(group_cols[0])),
            merge_keys,
            metadata,
            combine_totals,
        )

    return (
        run_stream(stream, table, write_batch, every_seconds, [dedup_table])
        .read()
        .drop("month")
    )
