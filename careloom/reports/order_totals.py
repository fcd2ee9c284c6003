"""Daily, weekly and monthly order totals, used as fail-rate denominators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careloom.functions.dates import day, month, week
from careloom.operators.counting import group_total
from careloom.operators.repeats import count_distinct_ids
from careloom.sources import ORDERS, DateWindow

WINDOW = DateWindow(date(2024, 7, 1), date(2024, 10, 27))
PERIODS = ("day", "week", "month", "day_c", "week_c", "month_c")
# Number of distinct orders in a pre-aggregated row; 0 for rows that retain their order ID.
PREAGGREGATED_COUNT = "_uneventful"


def order_totals_by_period(
    spark: SparkSession,
    source_dir: str,
    first_day: date = WINDOW.first_day,
    last_day: date = WINDOW.last_day,
) -> DataFrame:
    """Count distinct orders for each local date and its week and month, overall and per country."""
    return build_order_totals(
        ORDERS.read(spark, source_dir), DateWindow(first_day, last_day)
    )


def build_order_totals(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Compute totals per local date and country code from partitions in the padded window.

    The `_c` totals are grouped by country name, so a code with two names on one date can have two
    rows. Weeks and months at the window boundaries are partial. Each order has a single date and
    country, so it is counted once and the daily counts are then rolled up.
    """
    daily_counts = _daily_counts(
        orders.filter(window.padded().holds("registered_date"))
    )
    daily_counts = daily_counts.withColumns(
        {"month": month("order_date"), "week": week("order_date")}
    )
    # Include month in the daily partition keys so daily and monthly totals share a shuffle.
    partition_keys = {
        "month": ["month"],
        "day": ["month", "order_date"],
        "week": ["week"],
    }
    totals = {}
    for period, keys in partition_keys.items():
        totals[f"o_{period}"] = group_total("count", *keys)
        totals[f"o_{period}_c"] = group_total("count", *keys, "full_name")
    return (
        daily_counts.withColumns(totals)
        .select("order_date", "country_name", *(f"o_{period}" for period in PERIODS))
        .distinct()
    )


def is_preaggregated(orders: DataFrame) -> bool:
    """Return whether `orders` comes from `fail_rate.preaggregate_orders` rather than the source."""
    return PREAGGREGATED_COUNT in orders.columns


def _daily_counts(orders: DataFrame) -> DataFrame:
    group_cols = (
        day("registered_at").alias("order_date"),
        col("country.country_code").alias("country_name"),
        col("country.country_name_en").alias("full_name"),
    )
    if not is_preaggregated(orders):
        return count_distinct_ids(orders, "order_id", *group_cols)
    preagg_count = col(PREAGGREGATED_COUNT)
    counts = count_distinct_ids(
        orders,
        "order_id",
        *group_cols,
        may_repeat=preagg_count == 0,
        others=preagg_count,
    )
    return counts.withColumn("count", col("count") + col("others"))
