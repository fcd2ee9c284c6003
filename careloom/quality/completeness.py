"""Completeness checks for late-arriving and missing source data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    last,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    weekday,
)

from careloom.failures.outcomes import order_outcomes
from careloom.functions.dates import day, month
from careloom.functions.ids import parse_integer
from careloom.operators.counting import group_total, share_of_group
from careloom.operators.joins import union_by_name
from careloom.sources import (
    ALL_SOURCES,
    CONTACTS,
    LEGS,
    ORDERS,
    REJECTIONS,
    SESSIONS,
    STEPS,
)
from careloom.storage import materialise

# Event-time column for each source that has a separate partition date.
EVENT_TIME_COLUMNS = {
    ORDERS: "registered_at",
    SESSIONS: "created_at",
    STEPS: "created_at",
    CONTACTS: "creation_timestamp",
    LEGS: "created_at_mvd",
}


def filing_lag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each source's lag in days from event to partition date, to help size window padding.

    The reports pad their window by one day. `missed_share` is the fraction of a source's rows whose
    absolute lag exceeds this row's, and which that much padding would therefore miss.
    """
    lags = union_by_name(
        source.read(spark, source_dir).select(
            lit(source.name).alias("source"),
            datediff(source.dated_by, day(event_time)).alias("lag_days"),
        )
        for source, event_time in EVENT_TIME_COLUMNS.items()
    )
    lag_window = Window.partitionBy("source").orderBy(F.abs("lag_days"))
    total = group_total("row_count", "source")
    return (
        lags.dropna()
        .groupBy("source", "lag_days")
        .agg(count("*").alias("row_count"))
        .withColumn("share", share_of_group("row_count", "source"))
        .withColumn(
            "missed_share", (total - F.sum("row_count").over(lag_window)) / total
        )
    )


def source_volume_gaps(
    spark: SparkSession, source_dir: str, weeks: int = 4
) -> DataFrame:
    """Compare each source's daily row count to a baseline and flag likely incomplete loads.

    Covers every date from the source's first to the latest in any source. The baseline (`usual`) is
    the mean of up to `weeks` most recent prior non-empty days on the same weekday. A source that
    stops loading therefore stays flagged, and the first week has no baseline. A gap is a count that
    is below half the baseline and too low to be explained by random variation.
    """
    daily = union_by_name(
        source.read(spark, source_dir)
        .groupBy(
            lit(source.name).alias("source"), day(source.dated_by).alias("filed_date")
        )
        .count()
        for source in ALL_SOURCES
        if source.dated_by
    ).transform(materialise)
    weekday_window = Window.partitionBy("source", weekday("filed_date")).orderBy(
        "filed_date"
    )
    daily = daily.withColumn(
        "lately", avg("count").over(weekday_window.rowsBetween(1 - weeks, 0))
    )
    date_spine = (
        daily.groupBy("source")
        .agg(F.min("filed_date").alias("first"))
        .withColumn("last", daily.select(F.max("filed_date")).scalar())
        .select("source", explode(sequence("first", "last")).alias("filed_date"))
    )
    prior_weeks = weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    baseline = col("usual")
    is_low_volume = col("rows_filed") < least(
        baseline / 2, baseline - 4 * sqrt(baseline)
    )
    return (
        date_spine.join(daily, ["source", "filed_date"], "left")
        .select(
            "source",
            "filed_date",
            coalesce("count", lit(0)).alias("rows_filed"),
            last("lately", ignorenulls=True).over(prior_weeks).alias("usual"),
        )
        .withColumn("is_gap", is_low_volume.eqNullSafe(True))
    )


def rejection_record_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile rejection records with order statuses by month and country.

    A failed order is `unrecorded` if it has no record, and `disputed` if it has multiple distinct
    (reason, owner) pairs. `recorded_but_stood` counts orders that have a record but did not fail.
    """
    orders = order_outcomes(
        ORDERS.read(spark, source_dir),
        month("registered_at").alias("month"),
        "country.country_code",
    )
    reason_counts = (
        REJECTIONS.read(spark, source_dir)
        .select(
            parse_integer("order_id").alias("order_id"), "reject_reason", "fr_owner"
        )
        .distinct()
        .groupBy("order_id")
        .count()
    )
    is_failed = col("failed")
    has_record = col("count").isNotNull()
    return (
        orders.join(reason_counts, "order_id", "left")
        .filter(is_failed | has_record)
        .groupBy("month", "country_code")
        .agg(
            count_if(is_failed).alias("failed_orders"),
            count_if(~has_record).alias("unrecorded"),
            count_if(is_failed & (col("count") > 1)).alias("disputed"),
            count_if(~is_failed).alias("recorded_but_stood"),
            try_divide(count_if(is_failed & has_record), count_if(is_failed)).alias(
                "coverage"
            ),
        )
    )
