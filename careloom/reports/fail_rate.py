"""Fail-rate reports: order counts per local date, broken down by rejection method and reason.

Both versions have the same dimensions but select source records differently:

|                   | current (v3)                | legacy (v2)                          |
|-------------------|-----------------------------|--------------------------------------|
| partition dates   | date window                 | padded date window                   |
| rejection records | latest per raw order ID     | all records are counted              |
| rider notices     | latest per order            | earliest per raw order ID            |
| null country      | kept                        | dropped                              |
| metrics           | orders                      | orders, failures by actor, ratios    |
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_divide, when

from careloom.functions import rejections as R
from careloom.functions.dates import day
from careloom.functions.ids import parse_integer
from careloom.functions.labels import fulfilment_type, is_rejected, vertical
from careloom.operators.bloom import KeyFilter
from careloom.operators.copies import COPIES_COLUMN, count_copies, multiply_copy_counts
from careloom.operators.counting import sum_where, sum_columns
from careloom.operators.joins import skew_safe_join, union_by_name
from careloom.operators.ranking import earliest_per_key, latest_per_key
from careloom.operators.repeats import might_repeat
from careloom.reports import order_totals
from careloom.reports.order_totals import PREAGGREGATED_COUNT, is_preaggregated
from careloom.sinks import Layout, Table
from careloom.sources import NOTICES, ORDERS, REJECTIONS, DateWindow, read_sources
from careloom.sources.views import order_notices

V3_WINDOW = DateWindow(date(2024, 7, 1), date(2025, 2, 16))
V2_WINDOW = order_totals.WINDOW
V3_LAYOUT = Layout("fail_rate_v3", "order_date", ("country_name", "order_status"))
V2_LAYOUT = Layout("fail_rate_v2", "order_date", ("country_name", "status"))
INPUTS = (ORDERS, REJECTIONS, NOTICES)
# Flags the rows that retain their order ID after pre-aggregation.
IN_DOUBT = "in_doubt"

_REJECTION_COLUMNS = (
    "reject_reason",
    "fr_owner",
    "accionador_level1",
    "accionador_level2",
    "cancel_tool",
    "autocancellation",
    "vendor_accepted_before_reject",
    "cancel_moment_customer_facing",
    "rejected_pdt_state",
    "minutes_to_cancel",
)
DIMENSIONS = (
    "order_date",
    "country_name",
    "order_status",
    "vertical_type",
    "online_payment",
    "delivery_type",
    *_REJECTION_COLUMNS,
    "rider_status_at_reject",
    "created_to_reject_bk",
    "customer_issue",
    "has_customer_issue",
    "customer_cancellation_type",
)


def fail_rate_v3(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date = V3_WINDOW.first_day,
    last_day: date = V3_WINDOW.last_day,
) -> DataFrame:
    """Overwrite the v3 fail-rate table with order counts for the date window and return it."""
    window = DateWindow(first_day, last_day)
    report_df = build_fail_rate_v3(*read_sources(spark, source_dir, INPUTS), window)
    return Table(spark, output_dir, V3_LAYOUT).replace(report_df, window.marks()).read()


def fail_rate_v2(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date = V2_WINDOW.first_day,
    last_day: date = V2_WINDOW.last_day,
) -> DataFrame:
    """Overwrite and return the v2 fail-rate table, which includes counts by actor and ratios."""
    window = DateWindow(first_day, last_day)
    report_df = build_fail_rate_v2(*read_sources(spark, source_dir, INPUTS), window)
    return Table(spark, output_dir, V2_LAYOUT).replace(report_df, window.marks()).read()


def failed_order_details(
    spark: SparkSession,
    source_dir: str,
    first_day: date = V3_WINDOW.first_day,
    last_day: date = V3_WINDOW.last_day,
) -> DataFrame:
    """Return individual rejected orders for drilling down into the v3 fail-rate table."""
    orders, *other_inputs = read_sources(spark, source_dir, INPUTS)
    window = DateWindow(first_day, last_day)
    enriched_df = _enrich_orders(
        *_prepare_join_inputs(orders.filter(is_rejected()), *other_inputs, window)
    )
    return enriched_df.select("order_id", *DIMENSIONS)


def build_fail_rate_v3(
    orders: DataFrame, rejections: DataFrame, notices: DataFrame, window: DateWindow
) -> DataFrame:
    """Count distinct orders grouped by `DIMENSIONS`."""
    referenced_ids = _referenced_order_ids(
        rejections.filter(window.holds("registered_date")), notices, window
    )
    order_counts = _count_orders(
        *_prepare_join_inputs(orders, rejections, notices, window), referenced_ids
    )
    return order_counts.groupBy(*DIMENSIONS).agg(F.sum("orders").alias("total_orders"))


def build_fail_rate_v2(
    orders: DataFrame, rejections: DataFrame, notices: DataFrame, window: DateWindow
) -> DataFrame:
    """Count orders and failures by `DIMENSIONS` and compute fail rates against period totals.

    Failure counts include duplicate orders, rejection records and notices. Each group appears
    once per totals row matching its date and country.
    """
    partition_filter = window.padded().holds("registered_date")
    order_counts = _count_orders(
        _select_order_dimensions(
            orders.filter(partition_filter & window.holds("registered_at"))
        ),
        _select_rejection_causes(rejections.filter(partition_filter)),
        earliest_per_key(
            _filter_notices(notices, window), "spelling", "event_timestamp"
        ),
        _referenced_order_ids(rejections.filter(partition_filter), notices, window),
    )

    def count_failures(condition: Column) -> Column:
        return sum_where(COPIES_COLUMN, is_rejected() & condition)

    metrics_df = order_counts.groupBy(*DIMENSIONS).agg(
        F.sum("orders").alias("total_orders"),
        count_failures(lit(True)).alias("fail_order"),
        count_failures(R.is_cancelled_by_customer()).alias("cus_fail_rate"),
        count_failures(R.is_self_managed()).alias("cus_self_fail_rate"),
        count_failures(R.is_cancelled_in_help_centre()).alias("hc_autocancel"),
        count_failures(R.is_cancelled_by_agent()).alias("agent_fail_rate"),
        count_failures(R.is_cancelled_on_order_page()).alias("otp_fail_rate"),
    )
    totals = order_totals.build_order_totals(orders, window)
    ratios = [
        try_divide("fail_order", f"o_{period}").alias(f"fr_{period}")
        for period in order_totals.PERIODS
    ]
    return (
        skew_safe_join(metrics_df, totals, ["order_date", "country_name"], "inner")
        .select(*metrics_df.columns, "o_day", "o_week", "o_month", *ratios)
        .withColumnRenamed("order_status", "status")
    )


def preaggregate_orders(
    orders: DataFrame, rejections: DataFrame, notices: DataFrame, window: DateWindow
) -> DataFrame:
    """Pre-aggregate `orders` into a smaller input for either version and any subrange of `window`.

    An order retains its ID only if it may have a duplicate, rejection record or notice. The rest
    are aggregated by partition date, local date and dimensions. Persist the result because both
    versions read it, and partition it by `IN_DOUBT` because the two subsets are read separately.
    """
    partition_filter = window.padded().holds("registered_date")
    order_dims = _select_order_dimensions(
        orders.filter(partition_filter), "registered_date", "country.country_name_en"
    )
    referenced_ids = _referenced_order_ids(
        rejections.filter(partition_filter), notices, window
    )
    flagged_df = order_dims.withColumn(
        IN_DOUBT, _needs_order_id(order_dims, referenced_ids)
    )
    needs_id = col(IN_DOUBT)
    aggregated_df = count_copies(
        flagged_df.withColumn("order_id", when(needs_id, col("order_id")))
    )
    return aggregated_df.withColumns(
        {
            PREAGGREGATED_COUNT: when(needs_id, 0).otherwise(col(COPIES_COLUMN)),
            # Restore the source columns that date filters and period totals depend on.
            "registered_at": col("order_date"),
            "country": struct(
                col("country_name").alias("country_code"), "country_name_en"
            ),
        }
    ).drop("country_name_en")


def _filter_notices(notices: DataFrame, window: DateWindow) -> DataFrame:
    return order_notices(notices).filter(window.holds("event_timestamp"))


def _referenced_order_ids(
    rejections: DataFrame, notices: DataFrame, window: DateWindow
) -> DataFrame:
    rejected_ids = rejections.select(parse_integer("order_id").alias("order_id"))
    return rejected_ids.union(_filter_notices(notices, window).select("order_id"))


def _prepare_join_inputs(
    orders: DataFrame, rejections: DataFrame, notices: DataFrame, window: DateWindow
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the orders, latest rejection causes and latest notices in the date window."""
    partition_filter = window.holds("registered_date")
    latest_rejections = latest_per_key(
        rejections.filter(partition_filter), "order_id", "rejected_at"
    )
    filtered_notices = _filter_notices(notices, window).drop("spelling")
    return (
        _select_order_dimensions(
            orders.filter(partition_filter & window.holds("registered_at"))
        ),
        # Only one record per raw ID remains, so duplicate counting and the join can share a shuffle.
        _select_rejection_causes(latest_rejections).repartition("order_id"),
        latest_per_key(filtered_notices, "order_id", "event_timestamp"),
    )


def _select_order_dimensions(orders: DataFrame, *extra_cols: str) -> DataFrame:
    if is_preaggregated(orders):
        return orders.drop("registered_date", "registered_at", "country")
    return orders.select(
        "order_id",
        day("registered_at").alias("order_date"),
        col("country.country_code").alias("country_name"),
        "order_status",
        vertical().alias("vertical_type"),
        col("is_online_payment").alias("online_payment"),
        fulfilment_type().alias("delivery_type"),
        *extra_cols,
    )


def _select_rejection_causes(rejections: DataFrame) -> DataFrame:
    return rejections.select(
        parse_integer("order_id").alias("order_id"),
        *_REJECTION_COLUMNS,
        R.rider_stage().alias("rider_status_at_reject"),
        R.rejection_band().alias("band"),
        R.cancellation_type().alias("customer_cancellation_type"),
    )


def _count_orders(
    orders: DataFrame, causes: DataFrame, notices: DataFrame, referenced_ids: DataFrame
) -> DataFrame:
    """Enrich orders like `_enrich_orders`, with a distinct order count in the `orders` column.

    Most orders have no duplicates and are absent from `referenced_ids`. These skip the joins and
    are aggregated during the scan, unless the input is already pre-aggregated.
    """
    if is_preaggregated(orders):
        needs_id = col(IN_DOUBT)
        aggregated_df = orders.filter(~needs_id)
    else:
        needs_id = _needs_order_id(orders, referenced_ids)
        aggregated_df = count_copies(orders.filter(~needs_id).drop("order_id"))
    unmatched_df = aggregated_df.withColumns(
        {"orders": col(COPIES_COLUMN), "has_customer_issue": lit(False)}
    )
    enriched_df = _enrich_orders(orders.filter(needs_id), causes, notices)
    return union_by_name([enriched_df.withColumn("orders", lit(1)), unmatched_df])


def _needs_order_id(orders: DataFrame, referenced_ids: DataFrame) -> Column:
    return KeyFilter(referenced_ids, "order_id").might_hold("order_id") | might_repeat(
        orders, "order_id"
    )


def _copies_per_order(orders: DataFrame) -> DataFrame:
    if not is_preaggregated(orders):
        return count_copies(orders, key="order_id")
    dim_cols = orders.drop(
        "order_id", COPIES_COLUMN, PREAGGREGATED_COUNT, IN_DOUBT
    ).columns
    dim_aggs = [F.max(name).alias(name) for name in dim_cols]
    # Pre-aggregation already collapsed exact duplicates, so a pre-shuffle sort has no benefit.
    return (
        orders.repartition("order_id")
        .groupBy("order_id")
        .agg(*dim_aggs, *sum_columns(COPIES_COLUMN))
    )


def _enrich_orders(
    orders: DataFrame, causes: DataFrame, notices: DataFrame
) -> DataFrame:
    """Join orders to causes and notices, returning one row per order and dimension combination.

    `copies` holds the number of joined rows that each row represents. All three inputs have their
    dimensions derived and are deduplicated before the join. An order therefore appears at most
    once per group, which avoids a distinct count over all the dimensions.
    """
    issues = notices.select("order_id", "customer_issue")
    joined_df = (
        _copies_per_order(orders)
        .join(count_copies(causes, "record_copies"), "order_id", "left")
        .join(count_copies(issues, "notice_copies"), "order_id", "left")
    )
    return multiply_copy_counts(
        joined_df, "record_copies", "notice_copies"
    ).withColumns(
        {
            "created_to_reject_bk": R.mask_band_if_not_rejected("band"),
            "has_customer_issue": col("customer_issue").isNotNull(),
        }
    )
