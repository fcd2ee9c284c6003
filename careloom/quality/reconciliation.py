"""Reconciliation checks that explain order count discrepancies between reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    datediff,
    explode,
    when,
)

from careloom.functions.dates import day
from careloom.functions.labels import fulfilment_type, is_rejected
from careloom.operators.counting import (
    count_integer_ids,
    share_of_group,
    sum_where,
    sum_columns,
)
from careloom.operators.joins import union_by_name
from careloom.reports import fail_rate
from careloom.sources import ORDERS, DateWindow


def local_utc_day_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count daily orders per country by local date, UTC date and partition date.

    `beyond_padding` counts the orders on a UTC date that a single-day run would miss because
    their partition date (`registered_date`) differs from it by more than one day.
    """
    date_cols = ("local", "utc", "filed")
    order_counts = count_integer_ids(
        ORDERS.read(spark, source_dir),
        "order_id",
        "country.country_code",
        day("registered_at").alias("local"),
        day("registered_at_utc").alias("utc"),
        col("registered_date").alias("filed"),
    )
    date_matches = {name: col(name) == col("report_date") for name in date_cols}
    exceeds_padding = F.abs(datediff("filed", "utc")) > 1
    return (
        order_counts.withColumn(
            "report_date", explode(array_distinct(array(*date_cols)))
        )
        .groupBy("country_code", "report_date")
        .agg(
            *(
                sum_where("count", date_matches[name]).alias(f"{name}_orders")
                for name in date_cols
            ),
            sum_where("count", date_matches["utc"] & exceeds_padding).alias(
                "beyond_padding"
            ),
        )
    )


def delivery_type_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders per country by both definitions of `delivery_type`, to map between reports.

    The follow-up table uses the source value (`recorded_type`); the fail-rate tables compute
    `derived_type` from the order's flags. `share` is the row's fraction of orders with the same
    country and recorded type.
    """
    return (
        count_integer_ids(
            ORDERS.read(spark, source_dir),
            "order_id",
            "country.country_code",
            col("delivery_type").alias("recorded_type"),
            fulfilment_type().alias("derived_type"),
        )
        .withColumnRenamed("count", "orders")
        .withColumn("share", share_of_group("orders", "country_code", "recorded_type"))
    )


def country_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order date range for each country code and name, treating null as a name.

    `shared_days` counts the days on which the code also had another name. The v2 fail-rate table
    computes totals by name, so it may duplicate the country's rows on those days.
    """
    daily_counts = count_integer_ids(
        ORDERS.read(spark, source_dir).filter(col("country.country_code").isNotNull()),
        "order_id",
        "country.country_code",
        col("country.country_name_en").alias("full_name"),
        day("registered_at").alias("order_date"),
    )
    name_count = count("*").over(Window.partitionBy("country_code", "order_date"))
    return (
        daily_counts.withColumn("is_shared", name_count > 1)
        .groupBy("country_code", "full_name")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.sum("count").alias("orders"),
            count_if("is_shared").alias("shared_days"),
        )
    )


def fail_rate_version_diff(
    spark: SparkSession,
    source_dir: str,
    first_day: date = fail_rate.V2_WINDOW.first_day,
    last_day: date = fail_rate.V2_WINDOW.last_day,
) -> DataFrame:
    """Compare order and failure counts per day and country between fail-rate v2 and v3."""
    window = DateWindow(first_day, last_day)
    inputs = [source.read(spark, source_dir) for source in fail_rate.INPUTS]
    return compare_fail_rates(
        fail_rate.build_fail_rate_v2(*inputs, window),
        fail_rate.build_fail_rate_v3(*inputs, window),
    )


def compare_fail_rates(v2_df: DataFrame, v3_df: DataFrame) -> DataFrame:
    """Compare the totals of both tables, including duplicate rows as a dashboard would."""
    group_cols = ("order_date", "country_name")
    order_count = col("total_orders")
    version_dfs = [
        v2_df.select(
            *group_cols,
            order_count.alias("v2_orders"),
            col("fail_order").alias("v2_failed"),
        ),
        v3_df.select(
            *group_cols,
            order_count.alias("v3_orders"),
            when(is_rejected(), order_count).alias("v3_failed"),
        ),
    ]
    gap_cols = {
        f"{metric}_gap": col(f"v2_{metric}") - col(f"v3_{metric}")
        for metric in ("orders", "failed")
    }
    return (
        union_by_name(version_dfs)
        .groupBy(*group_cols)
        .agg(*sum_columns("v2_orders", "v2_failed", "v3_orders", "v3_failed"))
        .fillna(0)
        .withColumns(gap_cols)
        .withColumn("agrees", (col("orders_gap") == 0) & (col("failed_gap") == 0))
    )
