"""Order attributes used to enrich sessions, contacts and responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from careloom.functions.dates import day
from careloom.functions.ids import parse_canonical_integer
from careloom.functions.labels import dark_store_label
from careloom.operators.bloom import KeyFilter
from careloom.operators.copies import COPIES_COLUMN, count_copies, multiply_copy_counts
from careloom.operators.counting import sum_columns
from careloom.operators.joins import skew_safe_join, union_by_name
from careloom.sources import DateWindow
from careloom.storage import materialise

# Column that holds the `partner_join_key` of condensed orders.
PARTNER_JOIN_KEY = "_telling_partner"


class ReferencedOrders:
    """The order `ids` referenced by the given DataFrames.

    `is_likely` is a Bloom filter predicate that matches all of them, plus a few false positives.
    `flags` adds one column per DataFrame, which is true for the orders that DataFrame references.
    """

    def __init__(self, *referencing_dfs: DataFrame, flags: Sequence[str] = ()):
        id_dfs = [
            df.select(parse_canonical_integer("order_id").alias("order_id"))
            for df in referencing_dfs
        ]
        self.flags = flags
        self.ids = (
            materialise(_flag_ids(id_dfs, flags)) if flags else union_by_name(id_dfs)
        )
        self.is_likely = KeyFilter(self.ids, "order_id").might_hold("order_id")


def with_dark_store_label(
    orders: DataFrame, partners: DataFrame, row_id: str
) -> DataFrame:
    """Add the `isdmart` label. Duplicate partner rows multiply their orders' `copies`."""
    partner_counts = count_copies(
        partners.select(col("partner_id").alias("restaurant_id"), "is_darkstore"),
        "listings",
    )
    joined = skew_safe_join(orders, partner_counts, "restaurant_id", spread_by=row_id)
    return multiply_copy_counts(joined, "listings").withColumn(
        "isdmart", dark_store_label()
    )


def partner_join_key(partners: DataFrame) -> Column:
    """Return `restaurant_id`, nulled for most partners that don't affect `with_dark_store_label`.

    A partner that has a single row and is not a dark store gives the same result as an unmatched
    one, so its orders can be aggregated before the join.
    """
    needs_join = bool_or("is_darkstore") | (count("*") > 1)
    relevant_partners = (
        partners.groupBy("partner_id")
        .agg(needs_join.alias("matters"))
        .filter("matters")
    )
    may_need_join = KeyFilter(relevant_partners, "partner_id").might_hold(
        "restaurant_id"
    )
    return when(may_need_join, col("restaurant_id")).alias("restaurant_id")


def condense_orders(
    orders: DataFrame, partners: DataFrame, window: DateWindow, named: ReferencedOrders
) -> DataFrame:
    """Pre-aggregate `orders` into a smaller input for `build_order_traits` and the follow-up table.

    An order keeps its id, partner and status only if it passes the Bloom filter of `named`. The
    rest are counted in `copies` by UTC day and labels. Persist the result, as it is read twice.
    """
    traits = _select_traits(
        orders.filter(window.padded().holds("registered_date")),
        col("country.country_code").alias("country_name"),
        partner_join_key(partners).alias(PARTNER_JOIN_KEY),
        named.is_likely.alias("is_likely"),
    )
    masked_columns = {
        name: when(col("is_likely"), col(name))
        for name in ("order_id", "restaurant_id", "order_status")
    }
    return count_copies(traits.withColumns(masked_columns).drop("is_likely"))


def is_condensed(orders: DataFrame) -> bool:
    """Return whether `orders` comes from `condense_orders` rather than the source table."""
    return PARTNER_JOIN_KEY in orders.columns


def build_order_traits(
    orders: DataFrame,
    partners: DataFrame,
    window: DateWindow,
    *referencing_dfs: DataFrame,
    named: ReferencedOrders | None = None,
) -> DataFrame:
    """Return the vertical, delivery type, status and dark-store label of the referenced orders.

    Only orders with a `registered_date` in the padded window are included. Support data references
    few of them, so a Bloom filter drops most others during the scan and a join removes the rest.

    Pass `named` instead of `referencing_dfs` to reuse precomputed order ids.
    """
    named = named or ReferencedOrders(*referencing_dfs)
    candidates = _get_candidate_orders(orders, window, named)
    if named.flags:
        matched = candidates.join(named.ids, "order_id")
    else:
        matched = candidates.join(named.ids.distinct(), "order_id", "semi")
    return with_dark_store_label(matched, partners, row_id="order_id").select(
        col("order_id").alias("oorder"),
        "placed_on",
        "vertical",
        "delivery_type",
        "order_status",
        "isdmart",
        col(COPIES_COLUMN).alias("order_copies"),
        *named.flags,
    )


def with_order_traits(df: DataFrame, traits: DataFrame, row_id: str) -> DataFrame:
    """Join order traits onto `df`. Only an `order_id` in canonical decimal form can match."""
    keyed = df.withColumn("_order", parse_canonical_integer("order_id"))
    joined = skew_safe_join(
        keyed, traits.withColumn("_order", col("oorder")), "_order", spread_by=row_id
    )
    return multiply_copy_counts(joined, "order_copies").drop("_order")


def traits_by_row(df: DataFrame, traits: DataFrame, row_id: str) -> DataFrame:
    """Return the unique `row_id`, `order_id` and order traits of each row that has an `order_id`.

    Wide rows already partitioned by `row_id` can join this lookup without a shuffle on order id.
    """
    order_refs = df.filter(col("order_id").isNotNull()).select(row_id, "order_id")
    return with_order_traits(order_refs, traits, row_id).withColumnRenamed(
        COPIES_COLUMN, "order_copies"
    )


def _select_traits(orders: DataFrame, *extra_columns: Column) -> DataFrame:
    return orders.select(
        "order_id",
        day("registered_at_utc").alias("placed_on"),
        "restaurant_id",
        col("business_type.business_type_name").alias("vertical"),
        "delivery_type",
        "order_status",
        *extra_columns,
    )


def _get_candidate_orders(
    orders: DataFrame, window: DateWindow, named: ReferencedOrders
) -> DataFrame:
    """Return one row per order that passes the Bloom filter, with duplicates counted in `copies`."""
    if not is_condensed(orders):
        candidates = orders.filter(
            window.padded().holds("registered_date") & named.is_likely
        )
        return count_copies(_select_traits(candidates), key="order_id")
    trait_columns = orders.drop(
        "order_id", "country_name", PARTNER_JOIN_KEY, COPIES_COLUMN
    ).columns
    trait_aggs = [F.max(name).alias(name) for name in trait_columns]
    # Exact duplicates are already collapsed, so sorting before the shuffle would gain nothing.
    candidates = orders.filter(col("order_id").isNotNull()).repartition("order_id")
    return candidates.groupBy("order_id").agg(*trait_aggs, *sum_columns(COPIES_COLUMN))


def _flag_ids(id_dfs: Sequence[DataFrame], flags: Sequence[str]) -> DataFrame:
    """Return one row per `order_id`, with a flag set for each DataFrame that contains it."""
    flagged = [
        df.withColumn(flag, lit(True)) for df, flag in zip(id_dfs, flags, strict=True)
    ]
    return (
        union_by_name(flagged)
        .groupBy("order_id")
        .agg(*(bool_or(flag).alias(flag) for flag in flags))
    )
