"""Contact service metrics: handling and resolution times, SLAs, transfers and backlog."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from careloom.contacts.population import read_care_contacts
from careloom.functions.dates import truncate_to_hour, month, seconds_between, week
from careloom.functions.ids import entity_country
from careloom.functions.labels import agent_reason
from careloom.operators.counting import share_of_group, sum_columns
from careloom.operators.quantiles import duration_summary
from careloom.operators.ranking import latest_per_key
from careloom.operators.timelines import with_time_slot, with_next_event
from careloom.sources import LEGS
from careloom.sources.views import care_legs

TAIL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TIME_LIMITS = {"within_15m": 900, "within_1h": 3_600, "within_24h": 86_400}


def handling_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact handling and first-reply time percentiles per month, country and channel."""
    group_cols = ["month", "country_name", "case_origin"]
    contacts = read_care_contacts(
        spark,
        source_dir,
        month("created_date").alias("month"),
        entity_country().alias("country_name"),
        "case_origin",
        col("handling_time_secs").alias("aht"),
        col("first_reply_time_secs").alias("frt"),
    )
    durations = contacts.unpivot(group_cols, ["aht", "frt"], "metric", "secs").filter(
        col("secs") >= 0
    )
    return duration_summary(
        durations, [*group_cols, "metric"], "secs", TAIL_QUANTILES
    ).select(
        *group_cols,
        "metric",
        "n",
        col("mean").alias("mean_secs"),
        *TAIL_QUANTILES,
        col("max").alias("max_secs"),
    )


def resolution_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise contact resolution times per month, channel and reason.

    Shares include open contacts in the denominator; quantiles use only resolved contacts.
    Contacts resolved before their creation time are excluded.
    """
    group_cols = ["month", "case_origin", "ccr1"]
    created_at = col("creation_timestamp")
    resolved_at = col("resolution_timestamp")
    contacts = read_care_contacts(
        spark,
        source_dir,
        month("created_date").alias("month"),
        "case_origin",
        agent_reason(1).alias("ccr1"),
        seconds_between(created_at, resolved_at).alias("secs"),
        (resolved_at.isNull() | (resolved_at >= created_at)).alias("is_plausible"),
    ).filter("is_plausible")
    quantiles = {"median_secs": 0.5, "p90_secs": 0.9}
    return duration_summary(
        contacts, group_cols, "secs", quantiles, TIME_LIMITS
    ).select(
        *group_cols,
        col("row_count").alias("contacts"),
        (col("row_count") - col("n")).alias("still_open"),
        *((col(limit) / col("row_count")).alias(limit) for limit in TIME_LIMITS),
        *quantiles,
    )


def sla_by_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute weekly SLA rate, transfer rate and wait times per line of business.

    Only the latest customer-care agent leg of each contact is used.
    """

    def flag_rate(flag_col: str) -> Column:
        return avg((col(flag_col) == 1).cast("int"))

    return (
        latest_per_key(
            care_legs(LEGS.read(spark, source_dir)), "contact_id", "created_at_mvd"
        )
        .groupBy(week("created_date_mvd").alias("week"), "lob")
        .agg(
            count("*").alias("contacts"),
            flag_rate("is_sla30_fa_ind").alias("sla_rate"),
            flag_rate("is_transf_chat_ind").alias("transfer_rate"),
            avg("queue_time").alias("mean_queue_secs"),
            avg("avg_r_time").alias("mean_reply_secs"),
        )
    )


def contact_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count contact transfers between lines of business, with the mean time to transfer.

    All legs of a contact are included if any of them was in the customer service line.
    """
    legs = LEGS.read(spark, source_dir).dropna(subset=["contact_id", "created_at_mvd"])
    timeline = legs.select("contact_id", "created_at_mvd", "lob").distinct()
    transfers_per_contact = (
        with_next_event(timeline, "contact_id", "created_at_mvd", "lob")
        .filter(col("next").isNotNull())
        .groupBy(
            "contact_id", col("lob").alias("from_lob"), col("next.lob").alias("to_lob")
        )
        .agg(
            count("*").alias("transfers"),
            F.sum(seconds_between("created_at_mvd", "next.created_at_mvd")).alias(
                "secs"
            ),
        )
    )
    return (
        transfers_per_contact.join(
            care_legs(legs).select("contact_id").distinct(), "contact_id", "semi"
        )
        .groupBy("from_lob", "to_lob")
        .agg(
            F.sum("transfers").alias("transfers"),
            count("*").alias("contacts"),
            (F.sum("secs") / F.sum("transfers")).alias("mean_secs"),
        )
        .withColumn("share", share_of_group("transfers", "from_lob"))
    )


def contact_backlog_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute hourly arrivals, resolutions and peak open contacts per country, for staffing.

    A contact is open from creation (inclusive) to resolution (exclusive). Running counts are
    computed in parallel within time slots; only slot totals are accumulated across slots.
    """
    created_at = col("creation_timestamp")
    resolved_at = col("resolution_timestamp")
    contacts = read_care_contacts(
        spark,
        source_dir,
        entity_country().alias("country_name"),
        created_at,
        resolved_at,
    ).filter(resolved_at.isNull() | (resolved_at > created_at))
    boundary_events = array(
        struct(created_at.alias("at"), lit(1).alias("change")),
        struct(resolved_at.alias("at"), lit(-1).alias("change")),
    )
    backlog_deltas = (
        contacts.select("country_name", inline(boundary_events))
        .filter(col("at").isNotNull())
        .groupBy("country_name", "at")
        .agg(
            count_if(col("change") == 1).alias("opened"),
            F.sum("change").alias("change"),
        )
    )
    slot_window = Window.partitionBy("country_name", "slot").orderBy("at")
    country_window = Window.partitionBy("country_name").orderBy("slot")
    slot_stats = (
        with_time_slot(backlog_deltas, "country_name", "at", width=timedelta(hours=1))
        .withColumn("rise", F.sum("change").over(slot_window))
        .groupBy("country_name", "slot")
        .agg(
            *sum_columns("opened", "change"),
            F.min("at").alias("at"),
            F.max("rise").alias("rise"),
        )
        .withColumn("open_at_end", F.sum("change").over(country_window))
        .withColumn("hour_start", truncate_to_hour("at"))
    )
    starting_backlog = col("open_at_end") - col("change")
    # The starting backlog is a candidate for the peak unless an event falls exactly on the hour.
    initial_delta = when(col("at") > col("hour_start"), 0)
    return slot_stats.groupBy("country_name", "hour_start").agg(
        F.sum("opened").alias("opened"),
        F.sum(col("opened") - col("change")).alias("resolved"),
        max_by("open_at_end", "slot").alias("open_at_end"),
        F.max(starting_backlog + greatest("rise", initial_delta)).alias("peak_open"),
    )
