"""Skew-safe time series operators that avoid sorting all rows of a key in a single task.

A window partitioned only by key sends every row of a hot session or order to one task. These
operators process a key's time slots in parallel, then combine the slots using one or two rows from
each. The cost of that final step scales with the time range rather than the row count.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from careloom.functions.dates import time_slot
from careloom.operators.joins import null_safe_join, skew_safe_join, union_by_name

DEFAULT_SLOT_WIDTH = timedelta(hours=1)
ROWS_PER_CUT = 4096
MAX_SPLIT_POINTS = 2047


def with_time_slot(
    df: DataFrame,
    key: str,
    time_col: str,
    *tiebreakers: str,
    width: timedelta = DEFAULT_SLOT_WIDTH
) -> DataFrame:
    """Add `slot`, a non-decreasing number that splits each key's timeline into small buckets.

    Timelines are split every `width` and at up to `MAX_SPLIT_POINTS` rows sampled by hash. Even a
    short burst gets a proportional share of the split points, and task retries pick the same ones.
    """
    period_keys = [key, "_period"]
    positioned = df.withColumns(
        {
            "_period": time_slot(time_col, width),
            "_place": struct(time_col, *tiebreakers),
        }
    )
    row_hash = xxhash64(key, time_col, *tiebreakers)
    split_points = (
        positioned.filter(row_hash % ROWS_PER_CUT == 0)
        .orderBy(row_hash, key, "_place")
        .limit(MAX_SPLIT_POINTS)
        .groupBy(period_keys)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
    )
    split_index = when(col("_cuts").isNull(), 0).otherwise(
        _count_split_points_up_to("_cuts", "_place")
    )
    return (
        null_safe_join(positioned, broadcast(split_points), period_keys, "left")
        .withColumn("slot", col("_period") * (MAX_SPLIT_POINTS + 1) + split_index)
        .drop("_period", "_place", "_cuts")
    )


def with_next_event(
    df: DataFrame, key: str, time_col: str, tiebreaker: str
) -> DataFrame:
    """Add `next`, the (`time_col`, `tiebreaker`) struct of the key's next row, or null if none.

    Rows must be unique on (`key`, `time_col`, `tiebreaker`). A null `tiebreaker` sorts first.
    """
    event = struct(time_col, tiebreaker)
    slot_window = Window.partitionBy(key, "slot").orderBy(time_col, tiebreaker)
    with_next = with_time_slot(df, key, time_col, tiebreaker).withColumns(
        {
            "next": lead(event).over(slot_window),
            "_opens_slot": row_number().over(slot_window) == 1,
        }
    )
    is_last_in_slot = col("next").isNull()
    key_window = Window.partitionBy(key).orderBy(time_col, tiebreaker)
    boundary_rows = (
        with_next.filter(col("_opens_slot") | is_last_in_slot)
        .withColumn("_beyond", lead(event).over(key_window))
        .filter(is_last_in_slot)
        .select(*df.columns, col("_beyond").alias("next"))
    )
    return (
        with_next.filter(~is_last_in_slot)
        .select(boundary_rows.columns)
        .union(boundary_rows)
    )


def with_preceding_sums(
    df: DataFrame, key: str, time_col: str, tiebreaker: str, **measures: Column
) -> DataFrame:
    """Add each measure's running sum per key, excluding the current row. Rows must be distinct."""
    slotted = with_time_slot(df.withColumns(measures), key, time_col, tiebreaker)
    key_window = Window.partitionBy(key).orderBy("slot")
    offsets = [F.sum(F.sum(name)).over(key_window) - F.sum(name) for name in measures]
    slot_offsets = slotted.groupBy(key, "slot").agg(array(*offsets).alias("_carried"))
    slot_window = Window.partitionBy(key, "slot").orderBy(time_col, tiebreaker)
    sums = [
        (col("_carried")[i] + F.sum(name).over(slot_window) - col(name)).alias(name)
        for i, name in enumerate(measures)
    ]
    return slotted.join(slot_offsets, [key, "slot"]).select(*df.columns, *sums)


def aggregate_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
    slot_width: timedelta = DEFAULT_SLOT_WIDTH,
) -> DataFrame:
    """For each probe row, aggregate all events with the same key at or before its timestamp.

    Both DataFrames must have non-null `key` and `time_col` columns. `aggregations` maps columns of
    `events` to `F.sum`, `F.min` or `F.max`; to get the latest event, take the max of a struct whose
    first field is the timestamp. Aggregates are null for probes with no prior events. Probes are
    never joined to individual events.
    """
    # On equal timestamps events sort first; the hash lets tied probes be split across slots.
    tiebreaker = F.hash(*probes.columns).alias("_turn")
    combined = union_by_name(
        [events.select(key, time_col, *aggregations), probes.select("*", tiebreaker)]
    )
    timeline = with_time_slot(combined, key, time_col, "_turn", width=slot_width)
    prior_slots = (
        Window.partitionBy(key)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates = (
        timeline.groupBy(key, "slot")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        .withColumns(
            {
                name: agg_fn(name).over(prior_slots)
                for name, agg_fn in aggregations.items()
            }
        )
        .dropna(how="all", subset=list(aggregations))
    )
    # Aggregates from prior slots have a null timestamp, so they sort before the slot's own rows.
    running_window = (
        Window.partitionBy(key, "slot")
        .orderBy(time_col, "_turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([timeline, prior_aggregates])
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregations.items()
            }
        )
        .filter(col("_turn").isNotNull())
        .select(*probes.columns, *aggregations)
    )


def with_followed_flag(
    probes: DataFrame, events: DataFrame, key: str, time_col: str, within: timedelta
) -> DataFrame:
    """Add `followed`: whether a same-key event occurs at the probe's time or up to `within` later.

    With slots of width `within`, only two events matter: the last in the probe's slot and the
    first in the next slot. Events are pre-aggregated to those two before the join.
    """
    slot = time_slot(time_col, within)
    is_same_slot = col("_slot") == slot
    boundary_events = (
        events.select(key, time_col, explode(array(slot, slot - 1)).alias("_slot"))
        .groupBy(key, "_slot")
        .agg(
            F.max(when(is_same_slot, col(time_col))).alias("_last_here"),
            F.min(when(~is_same_slot, col(time_col))).alias("_first_after"),
        )
    )
    is_followed = (col("_last_here") >= col(time_col)) | (
        col("_first_after") <= col(time_col) + lit(within)
    )
    return skew_safe_join(
        probes.withColumn("_slot", slot), boundary_events, [key, "_slot"]
    ).select(*probes.columns, coalesce(is_followed, lit(False)).alias("followed"))


def with_run_number(
    spans: DataFrame, key: str, start: str, end: str, gap: timedelta
) -> DataFrame:
    """Sessionise spans by key, adding a `run` number that increments after gaps longer than `gap`.

    Pass spans from `aggregate_spans_per_slot` or existing runs, not raw events. Spans may overlap.
    """
    key_window = Window.partitionBy(key).orderBy(start, end)
    max_prior_end = F.max(end).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("_after_pause", col(start) > max_prior_end + lit(gap))
        .withColumn("run", count_if("_after_pause").over(key_window))
        .drop("_after_pause")
    )


def aggregate_spans_per_slot(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events by key and slot of width `gap`. Events in a group always share a run."""
    slot = time_slot(time_col, gap).alias("_slot")
    return events.groupBy(*keys, slot).agg(*aggregates).drop("_slot")


def _count_split_points_up_to(split_points_col: str, position_col: str) -> Column:
    """Count the sorted split points at or before a position using binary search."""

    def advance(acc: Column, stride: Column) -> Column:
        can_advance = get(split_points_col, acc + stride - 1) <= col(position_col)
        return when(can_advance, acc + stride).otherwise(acc)

    strides = [2**power for power in reversed(range(MAX_SPLIT_POINTS.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
