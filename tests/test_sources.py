"""Tests for source reads and schema validation, storage locations, and session helpers."""

import inspect
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from careloom.jobs import JOBS
from careloom.plans.refresh import refresh_all_reports
from careloom.quality.validation import source_validation
from careloom.reports import csat_attributes
from careloom.session import run_concurrently, unless_set
from careloom.sinks import Table
from careloom.sources import (
    ALL_SOURCES,
    NOTICES,
    ORDERS,
    PARTNERS,
    RESPONSES,
    DateWindow,
    SchemaError,
    check_sources,
)
from careloom.storage import Location, Scratch, get_shared_dir
from careloom.streaming.counters import stream_csat_daily
from tests.rows import MONDAY, response
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    settings,
    collect_tuples,
    write_tables,
)


@pytest.mark.parametrize("job", [source_validation, refresh_all_reports])
def test_reports_all_invalid_columns_and_writes_no_output(spark, tmp_path, job):
    input_dir = write_tables(tmp_path / "in", {})
    pq.write_table(
        pa.table({"partner_id": ["7"], "extra": [1]}), PARTNERS.path(input_dir)
    )
    pq.write_table(pa.table({"content": [{"order_id": 7}]}), NOTICES.path(input_dir))
    with pytest.raises(SchemaError) as exc_info:
        job(spark, input_dir, str(tmp_path / "out"))
    assert sorted(str(exc_info.value).split("; ")) == [
        "column delivery_notification_command.content.customer_notification_type is missing",
        "column delivery_notification_command.content.order_id is bigint, not string",
        "column delivery_notification_command.event_timestamp is missing",
        "column dim_partner.is_darkstore is missing",
        "column dim_partner.partner_id is string, not bigint",
    ]
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if "output_dir" in inspect.signature(job).parameters
    ],
)
def test_job_writes_no_output_when_column_is_missing(spark, tmp_path, name):
    input_dir = write_tables(tmp_path / "in", {})
    for path in (source.path(input_dir) for source in ALL_SOURCES):
        pq.write_table(pq.read_table(path).remove_column(0), path)
    with pytest.raises(SchemaError, match=r"column \w+\.\w+ is missing"):
        JOBS[name](spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_missing_column_leaves_existing_report_unchanged(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", {RESPONSES: [response("a", 5)]})
    before = collect_tuples(
        csat_attributes.csat_attributes(spark, input_dir, tmp_path, MONDAY, MONDAY)
    )
    path = RESPONSES.path(input_dir)
    pq.write_table(pq.read_table(path).drop_columns("stakeholder"), path)
    with pytest.raises(SchemaError) as exc_info:
        csat_attributes.csat_attributes(spark, input_dir, tmp_path, MONDAY, MONDAY)
    assert exc_info.value.missing == ["csat_responses.stakeholder"]
    assert (
        before
        and collect_tuples(Table(spark, tmp_path, csat_attributes.LAYOUT).read())
        == before
    )


def test_reports_missing_tables(spark, tmp_path):
    Path(PARTNERS.path(tmp_path)).mkdir()
    with pytest.raises(
        SchemaError, match="fact_orders is missing; table dim_partner is missing"
    ):
        check_sources(spark, str(tmp_path), [ORDERS, PARTNERS])


def test_reads_date_partitioned_source(spark, awkward_dir, tmp_path):
    responses_df = RESPONSES.read(spark, awkward_dir)
    input_dir = str(tmp_path)
    responses_df.write.partitionBy("created_date").parquet(RESPONSES.path(input_dir))
    check_sources(spark, input_dir, [RESPONSES])
    assert_rows_equal(RESPONSES.read(spark, input_dir), collect_tuples(responses_df))
    assert_matches_definition(
        stream_csat_daily(spark, input_dir), "stream_csat_daily", awkward_dir
    )


@pytest.mark.parametrize("partition_by", [[], ["created_date"]], ids=["flat", "by day"])
def test_reports_column_missing_only_from_latest_append(spark, tmp_path, partition_by):
    responses_df = RESPONSES.read(
        spark, write_tables(tmp_path / "in", {RESPONSES: [response("a", 5)]})
    )
    input_dir = str(tmp_path)

    def append_responses(df, created_date):
        dated_df = df.withColumn("created_date", lit(created_date).cast("date"))
        dated_df.write.parquet(RESPONSES.path(input_dir), "append", partition_by)

    append_responses(responses_df, None)
    append_responses(responses_df, date(2024, 7, 1))
    check_sources(spark, input_dir, [RESPONSES])
    append_responses(responses_df.drop("stakeholder"), date(2024, 7, 2))
    with pytest.raises(SchemaError) as exc_info:
        RESPONSES.read(spark, input_dir)
    assert exc_info.value.missing == ["csat_responses.stakeholder"]


def test_date_window_rejects_end_before_start():
    with pytest.raises(ValueError):
        DateWindow(date(2024, 7, 2), date(2024, 7, 1))


def test_scratch_uses_configured_checkpoint_dir(spark, tmp_path):
    unrelated_file = tmp_path / "other.txt"
    unrelated_file.touch()
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    get_shared_dir(spark)
    assert get_shared_dir(stub_session) == str(tmp_path)
    with Scratch(spark, get_shared_dir(stub_session)) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
    assert list(tmp_path.iterdir()) == [unrelated_file]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_read_json_ignores_partial_write(spark, tmp_path):
    location = Location(spark, str(tmp_path / "record.json"))
    # Deliberately truncated to simulate an interrupted write.
    (tmp_path / "record.json.draft").write_text('{"version": ')
    assert location.read_json() is None
    for version in (1, 2):
        location.write_json({"version": version})
        assert location.read_json() == {"version": version}


def test_temporary_defaults_respect_session_config_and_are_reverted(spark):
    preset_key = "careloom.test.chosen"
    unset_key = "careloom.test.open"
    with settings(spark, {preset_key: "mine"}):
        with unless_set(spark, {preset_key: "default", unset_key: "default"}):
            with unless_set(spark, {unset_key: "default"}):
                assert spark.conf.get(preset_key) == "mine"
            assert spark.conf.get(unset_key) == "default"
        assert (spark.conf.get(preset_key), spark.conf.get(unset_key, None)) == (
            "mine",
            None,
        )


def test_concurrent_steps_finish_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
