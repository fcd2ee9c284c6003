"""Contact volume, trends and resolution rates by contact reason."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from careloom.contacts.population import read_care_contacts
from careloom.functions.dates import month, valid_duration, week
from careloom.functions.ids import entity_country, has_order_id
from careloom.functions.labels import REASON_LEVELS, agent_reason, fill_null_label
from careloom.operators.counting import group_total
from careloom.operators.ranking import latest_per_key, top_per_group
from careloom.sources import CONTACTS, VERDICTS
from careloom.sources.views import care_contacts


def contact_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up contacts, distinct orders and mean handling time by month, country and reason.

    `depth` is the number of dimensions a row is grouped by (0 to 4), which distinguishes subtotal
    rows from null dimension values.
    """
    dimensions = ("month", "country_name", "ccr1", "ccr2")
    contacts = read_care_contacts(
        spark,
        source_dir,
        month("created_date").alias("month"),
        entity_country().alias("country_name"),
        agent_reason(1).alias("ccr1"),
        agent_reason(2).alias("ccr2"),
        when(has_order_id(), col("order_id")).alias("order_id"),
        valid_duration("handling_time_secs").alias("aht"),
    )
    subtotals = contacts.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("contacts"),
        count_distinct("order_id").alias("orders"),
        avg("aht").alias("mean_aht"),
    )
    return subtotals.select("depth", *dimensions, "contacts", "orders", "mean_aht")


def contact_reason_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank reasons per month and country, flagging those in the top 80 percent of volume."""
    partition_cols = ("month", "country_name")
    counts = (
        read_care_contacts(
            spark,
            source_dir,
            month("created_date").alias("month"),
            entity_country().alias("country_name"),
            *(
                fill_null_label(agent_reason(level)).alias(f"ccr{level}")
                for level in (1, 2, 3)
            ),
        )
        .groupBy(*partition_cols, *REASON_LEVELS)
        .agg(count("*").alias("contacts"))
    )
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("contacts"), *REASON_LEVELS
    )
    total = group_total("contacts", *partition_cols)
    running_total = F.sum("contacts").over(rank_window)
    return counts.withColumns(
        {
            "position": row_number().over(rank_window),
            "share": col("contacts") / total,
            "cumulative_share": running_total / total,
            # Use integer arithmetic to avoid floating-point error at exactly 80 percent.
            "in_top80": 5 * (running_total - col("contacts")) < 4 * total,
        }
    )


def contact_reason_movers(
    spark: SparkSession, source_dir: str, top: int = 5
) -> DataFrame:
    """Return the reasons with the largest week-over-week increase per week and country.

    The first week of data is excluded because it has no baseline, so every reason would look new.
    """
    counts = (
        read_care_contacts(
            spark,
            source_dir,
            week("created_date").alias("week"),
            entity_country().alias("country_name"),
            fill_null_label(agent_reason(3)).alias("ccr3"),
        )
        .groupBy("week", "country_name", "ccr3")
        .agg(count("*").alias("contacts"))
    )
    prev_week_window = (
        Window.partitionBy("country_name", "ccr3")
        .orderBy(unix_date("week"))
        .rangeBetween(-7, -7)
    )
    first_day = care_contacts(CONTACTS.read(spark, source_dir)).select(
        F.min("created_date")
    )
    prev_contacts = coalesce(F.sum("contacts").over(prev_week_window), lit(0))
    growing_reasons = (
        counts.withColumn("prev_contacts", prev_contacts)
        .withColumn("increase", col("contacts") - col("prev_contacts"))
        .filter((col("increase") > 0) & (col("week") > first_day.scalar()))
    )
    return top_per_group(
        growing_reasons, ["week", "country_name"], [desc("increase"), "ccr3"], top
    ).select(
        "week",
        "country_name",
        "position",
        "ccr3",
        "contacts",
        "prev_contacts",
        "increase",
        try_divide("increase", "prev_contacts").alias("growth"),
    )


def fcr_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute first-contact resolution and recontact rates per month and reason.

    Only the latest verdict per contact is used, so duplicates can't push a rate above 1.
    """
    contacts = read_care_contacts(
        spark,
        source_dir,
        month("created_date").alias("month"),
        agent_reason(1).alias("ccr1"),
        agent_reason(2).alias("ccr2"),
    )
    verdicts = VERDICTS.read(spark, source_dir).withColumnRenamed(
        "ticket_id", "contact_id"
    )
    latest_verdicts = latest_per_key(verdicts, "contact_id", "partition_date")
    return (
        contacts.join(latest_verdicts, "contact_id", "left")
        .groupBy("month", "ccr1", "ccr2")
        .agg(
            count("*").alias("contacts"),
            count("partition_date").alias("measured"),
            count_if(col("is_fcr") == 1).alias("solved"),
            count_if(col("ranking_recontact") > 0).alias("recontacts"),
        )
        .withColumn("fcr_rate", try_divide("solved", "measured"))
        .withColumn("recontact_rate", try_divide("recontacts", "measured"))
    )
