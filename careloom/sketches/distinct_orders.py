"""Approximate distinct order counts using mergeable sketches, which avoid shuffling order IDs."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    first,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    nullif,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from careloom.functions.dates import explode_calendar_periods, day
from careloom.functions.ids import parse_integer
from careloom.operators.joins import union_by_name
from careloom.sinks import Layout, Table
from careloom.sources import CONTACTS, NOTICES, ORDERS, REJECTIONS, RESPONSES, SESSIONS

LAYOUT = Layout("daily_order_sketches")

# Log2 of the sketch sizes. Both give a standard error of about 0.4%.
HLL_SIZE = 16
THETA_SIZE = 16

CHANNELS = {
    "contact": (CONTACTS, "order_id"),
    "notice": (NOTICES, "content.order_id"),
    "rejection": (REJECTIONS, "order_id"),
    "session": (SESSIONS, "order_id"),
    "survey": (RESPONSES, "order_id"),
}


def approx_order_totals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per day and country, and estimate period totals from them."""
    daily_sketches = (
        ORDERS.read(spark, source_dir)
        .groupBy(day("registered_at").alias("order_date"), "country.country_code")
        .agg(hll_sketch_agg("order_id", HLL_SIZE).alias("sketch"))
    )
    return estimate_order_totals(
        Table(spark, output_dir, LAYOUT).replace(daily_sketches).read()
    )


def estimate_order_totals(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per day, week and month, by country and overall."""
    period_columns = ["grain", "period_start"]
    return (
        daily_sketches.select(
            explode_calendar_periods("order_date"), "country_code", "sketch"
        )
        .groupingSets(
            [[*period_columns, "country_code"], period_columns],
            *period_columns,
            "country_code"
        )
        .agg(
            when(grouping("country_code") == 1, "all")
            .otherwise("country")
            .alias("scope"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orders"),
        )
        .select(*period_columns, "scope", "country_code", "approx_orders")
    )


def approx_channel_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the order counts in the intersection and union of each pair of support channels.

    Each table is scanned once to build a theta sketch, so no joins are needed.
    """

    def build_sketch(channel: str) -> DataFrame:
        source, column = CHANNELS[channel]
        order_id = nullif(col("order_id"), lit(0))
        order_ids = source.read(spark, source_dir).select(
            parse_integer(column).alias("order_id")
        )
        return order_ids.select(theta_sketch_agg(order_id, THETA_SIZE).alias(channel))

    def estimate_overlap(channel_a: str, channel_b: str) -> Column:
        union_size = theta_sketch_estimate(
            theta_union(channel_a, channel_b, THETA_SIZE)
        )
        intersection_size = theta_sketch_estimate(
            theta_intersection(channel_a, channel_b)
        )
        return struct(
            lit(channel_a).alias("channel_a"),
            lit(channel_b).alias("channel_b"),
            least(intersection_size, union_size).alias("approx_both"),
            union_size.alias("approx_either"),
        )

    sketches = union_by_name(map(build_sketch, CHANNELS)).select(
        *(first(channel, ignorenulls=True).alias(channel) for channel in CHANNELS)
    )
    overlaps = [estimate_overlap(a, b) for a, b in combinations(sorted(CHANNELS), 2)]
    return sketches.select(inline(array(*overlaps)))
