"""Test physical plans and data skew handling, which checks on small results cannot cover."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, nullif, spark_partition_id, when
from careloom.help_centre import navigation
from careloom.operators.baskets import deduplicate_baskets, generate_item_pairs
from careloom.operators.copies import COPIES_COLUMN, COPIES_PER_BATCH
from careloom.operators.intervals import points_in_intervals
from careloom.operators.joins import skew_safe_join
from careloom.operators.timelines import (
    aggregate_as_of,
    with_next_event,
    with_preceding_sums,
)
from careloom.plans.refresh import REPORTS
from careloom.reports import fail_rate
from careloom.reports.overall_follow import overall_follow
from careloom.sinks import Layout, Table
from careloom.sketches.review_sample import contact_review_sample
from careloom.sources import STEPS
from careloom.storage import Scratch
from tests.rows import step
from tests.support import assert_rows_equal, data_files, settings, write_tables

NUM_ROWS = 300_000

# Lower the thresholds so that Spark handles the test data as it would terabytes on a cluster.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "9999"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def events(spark) -> DataFrame:
    """Return events ten seconds apart, with half of them on the hot key 0."""
    row_id = col("id")
    return spark.range(NUM_ROWS, numPartitions=16).select(
        row_id,
        when(row_id % 2 == 0, 0).otherwise(row_id).alias("key"),
        (
            lit("2024-07-01").cast("timestamp_ntz") + row_id * timedelta(seconds=10)
        ).alias("at"),
    )


def assert_no_skew(df: DataFrame) -> None:
    """Assert that no partition holds more than a fifth of the rows."""
    assignments = df.select(spark_partition_id().alias("task"), F.hash("*")).toArrow()
    row_counts = (
        assignments.group_by("task")
        .aggregate([([], "count_all")])["count_all"]
        .to_pylist()
    )
    assert max(row_counts) <= sum(row_counts) / 5


@pytest.mark.parametrize(
    "report",
    [report for report in REPORTS if not report.builds_on],
    ids=lambda r: r.layout.name,
)
def test_reports_push_down_date_filters_to_every_scan(
    spark, small_dir, plan_of, report
):
    input_dfs = [source.read(spark, small_dir) for source in report.inputs]
    plan = plan_of(report.build(*input_dfs, report.window))
    assert not re.search(
        "Python|Cartesian|NestedLoop|Broadcast|SinglePartition|Expand", plan
    )
    for source in report.inputs:
        scans = re.findall(rf"/{source.name}\.parquet.*PushedFilters: (.*)", plan)
        assert scans
        if source.dated_by:
            assert all(
                f"GreaterThanOrEqual({source.dated_by}," in scan for scan in scans
            )


def test_fail_rate_joins_reuse_deduplication_shuffle(spark, small_dir, plan_of):
    input_dfs = [source.read(spark, small_dir) for source in fail_rate.INPUTS]
    plan = plan_of(fail_rate.build_fail_rate_v3(*input_dfs, fail_rate.V3_WINDOW))
    orders_subplan = plan[plan.index("SortMergeJoin") : plan.index("FileScan")]
    assert orders_subplan.count("Exchange") == 1


def test_overall_follow_scans_orders_twice(spark, awkward_dir, plan_of, monkeypatch):
    materialised_dfs = []

    def spy_on(cls: type, method_name: str) -> None:
        original = getattr(cls, method_name)
        monkeypatch.setattr(
            cls,
            method_name,
            lambda *args: materialised_dfs.append(args[1]) or original(*args),
        )

    spy_on(Scratch, "keep")
    spy_on(Layout, "write")
    overall_follow(spark, awkward_dir)
    assert (
        sum(plan_of(df).count("/fact_orders.parquet") for df in materialised_dfs) == 2
    )


@pytest.mark.parametrize("report", REPORTS[:4], ids=lambda report: report.layout.name)
def test_incremental_refresh_needs_small_fraction_of_dated_inputs(
    spark, medium_dir, report
):
    input_dfs = [source.read(spark, medium_dir) for source in report.inputs]
    filtered_dfs = report.narrow(*input_dfs, date(2025, 2, 20))
    for source, full_df, filtered_df in zip(report.inputs, input_dfs, filtered_dfs):
        if source.dated_by and source.name != "fact_orders":
            assert filtered_df.count() < full_df.count() / 10


def test_review_sample_applies_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(contact_review_sample(spark, small_dir))
    )


def test_skew_safe_join_distributes_hot_key_across_partitions(events):
    assert_no_skew(skew_safe_join(events, events.groupBy("key").count(), "key"))


def test_skew_safe_join_distributes_null_keys_without_aqe(spark, events):
    null_key_df = events.withColumn("key", nullif("key", lit(0)))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_no_skew(
            skew_safe_join(
                null_key_df, events.groupBy("key").count(), "key", spread_by="id"
            )
        )


@pytest.mark.parametrize("in_one_instant", [False, True])
def test_timeline_operators_distribute_hot_key_across_partitions(
    events, in_one_instant
):
    if in_one_instant:
        events = events.withColumn("at", lit("2024-07-01").cast("timestamp_ntz"))
    probes_df = events.withColumnRenamed("id", "probe")
    assert_no_skew(with_next_event(events, "key", "at", "id"))
    assert_no_skew(with_preceding_sums(events, "key", "at", "id", earlier=lit(1)))
    assert_no_skew(aggregate_as_of(probes_df, events, "key", "at", {"id": F.max}))


def test_range_join_avoids_cross_product_on_hot_key(events):
    points_df = events.select("key", col("id").alias("at"))
    intervals_df = events.select(
        "key", col("id").alias("first"), (col("id") + 2).alias("last")
    )
    assert_no_skew(points_in_intervals(points_df, intervals_df, "key"))


def test_large_basket_pairs_are_distributed_across_partitions(spark):
    items_df = spark.range(1500).selectExpr("'robot' AS owner", "md5(hex(id)) AS item")
    pairs_df = generate_item_pairs(
        deduplicate_baskets(items_df, "owner", "item", []), ["owner"], "item"
    )
    assert (
        pairs_df.filter("a < b").distinct().count()
        == pairs_df.count()
        == 1500 * 1499 // 2
    )
    assert_no_skew(pairs_df)


def test_top_paths_avoids_building_full_paths_for_long_sessions(
    spark, tmp_path, monkeypatch
):
    steps = [step(session_id, 0, "home", "c") for session_id in "ab"] + [
        step("c", 0, "article", "c")
    ]
    for bot_id in range(12):
        steps += [
            step(f"robot {bot_id}", n, f"page {bot_id}-{n % 2}") for n in range(2000)
        ]
        steps.append(step(f"robot {bot_id}", 2000, "chat_form", "c"))
    original_top_overall = navigation.top_overall
    max_path_lengths = []

    def top_overall_spy(paths_df, *args):
        max_path_lengths.append(paths_df.select(F.max(length("path"))).first()[0])
        return original_top_overall(paths_df, *args)

    monkeypatch.setattr(navigation, "top_overall", top_overall_spy)
    paths_df = navigation.top_paths_to_contact(
        spark, write_tables(tmp_path, {STEPS: steps}), top=2
    )
    assert_rows_equal(paths_df, [(1, "home", 2, 2 / 15), (2, "article", 1, 1 / 15)])
    assert max_path_lengths == [1024]


def rows_per_file(spark, output_dir, df: DataFrame) -> list[int]:
    table = Table(spark, output_dir, Layout("hot", "day"))
    table.replace(df.withColumn("day", lit(date(2024, 7, 1))))
    return [pq.read_metadata(path).num_rows for path in data_files(table.path)]


def test_large_date_partition_is_written_by_multiple_tasks(spark, tmp_path, events):
    row_counts = rows_per_file(spark, tmp_path, events)
    assert sum(row_counts) == NUM_ROWS and max(row_counts) <= NUM_ROWS / 5


def test_replicated_row_is_written_by_multiple_tasks(spark, tmp_path):
    num_copies = 40 * COPIES_PER_BATCH + 1
    row_counts = rows_per_file(
        spark, tmp_path, spark.range(1).withColumn(COPIES_COLUMN, lit(num_copies))
    )
    assert sum(row_counts) == num_copies and max(row_counts) <= num_copies / 5
