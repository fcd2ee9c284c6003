"""Test table storage layout and consistency after failed or interrupted writes."""

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from careloom.sinks import Layout, Table, UnfinishedTableError, append, extract, merge
from careloom.sinks.append import append_new_rows
from careloom.sinks.catalog import register_view
from careloom.sinks.extract import (
    MONTH_COLUMN,
    CsvLayout,
    LossyExtractError,
    export_monthly,
)
from tests.support import (
    assert_rows_equal,
    data_files,
    active_data_files,
    create_df,
    stopped_at,
)

MON = date(2024, 7, 1)
TUE = date(2024, 7, 2)
WED = date(2024, 7, 3)
LAYOUT = Layout("amounts", "day", ("key",))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path, LAYOUT)


@pytest.fixture
def rows(spark):
    return lambda *records: create_df(
        spark, "key string, day date, amount long", records
    )


def add_up(amounts):
    return amounts.groupBy("key").agg(
        F.max("day").alias("day"), F.sum("amount").alias("amount")
    )


def batch_metadata(batch_id: int) -> dict[str, str]:
    return {"batch": str(batch_id)}


def test_replace_drops_old_partitions_without_affecting_open_readers(table, rows):
    snapshot_df = table.replace(rows(("a", MON, 1), ("b", TUE, 2))).read()
    table.replace(rows(("c", TUE, 3)))
    assert_rows_equal(table.read(), [("c", TUE, 3)])
    assert table.dates() == [TUE]
    assert_rows_equal(snapshot_df, [("a", MON, 1), ("b", TUE, 2)])


def test_each_partition_is_one_file_sorted_by_cluster_columns(table, rows):
    table.replace(
        rows(*((key, day, 0) for key in "dbeac" for day in (MON, TUE))).repartition(4)
    )
    files = data_files(table.path)
    assert sorted(path.parent.name for path in files) == [f"day={MON}", f"day={TUE}"]
    for path in files:
        assert pq.ParquetFile(path).read()["key"].to_pylist() == list("abcde")


def test_empty_table_preserves_schema(table, rows):
    assert table.replace(rows()).read().dtypes == rows().dtypes
    assert table.read([MON]).dtypes == rows().dtypes


def test_read_raises_when_first_version_is_unpublished(table, rows):
    with stopped_at(Table, "publish"):
        table.replace(rows(("b", MON, 2)))
    with pytest.raises(UnfinishedTableError):
        table.read()


def test_failed_write_keeps_previous_version_visible_to_all_readers(
    spark, tmp_path, table, rows
):
    class FailingLayout(Layout):
        def write(self, df, path):
            amount = when(col("key") == "c", raise_error("key")).otherwise(
                col("amount")
            )
            df.repartition(1).withColumn("amount", amount).write.parquet(
                path, partitionBy="day"
            )

    register_view(table.replace(rows(("a", MON, 1))), "steady")
    with pytest.raises(PySparkException):
        Table(spark, tmp_path, FailingLayout("amounts", "day")).replace(
            rows(("b", MON, 2), ("c", TUE, 3))
        )
    with stopped_at(Table, "publish"):
        table.replace(rows(("d", MON, 4)))
    register_view(table, "steady")
    for result_df in (table.read(), spark.table("steady.amounts")):
        assert_rows_equal(result_df, [("a", MON, 1)])


def test_cleanup_only_removes_versions_from_current_run(spark, tmp_path, table, rows):
    Table(spark, tmp_path, LAYOUT).replace(rows(("a", MON, 1)))
    table.replace(rows(("b", MON, 2)))
    previous_run_dirs = table.unused_folders()
    table.replace(rows(("c", MON, 3))).discard_own_unused()
    assert table.unused_folders() == previous_run_dirs and len(previous_run_dirs) == 1
    assert_rows_equal(table.read(), [("c", MON, 3)])


def test_replace_rejects_directory_with_unmanaged_files(table, rows):
    unmanaged_file = Path(table.path, "notes.txt")
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        table.replace(rows(("a", MON, 1)))
    assert unmanaged_file.read_text() == "keep"


def test_merge_moves_keys_and_only_rewrites_affected_partitions(table, rows):
    merge(
        table,
        rows(("a", MON, 1), (None, TUE, 2), ("b", TUE, 3), ("c", WED, 4)),
        ["key"],
    )
    unaffected_files = active_data_files(table, [WED])
    assert merge(table, rows(("a", TUE, 5), (None, TUE, 6)), ["key"]) == [MON, TUE]
    assert_rows_equal(
        table.read(), [("a", TUE, 5), (None, TUE, 6), ("b", TUE, 3), ("c", WED, 4)]
    )
    assert active_data_files(table, [WED]) == unaffected_files
    assert table.dates() == [TUE, WED]


@pytest.mark.parametrize("stop", [(Layout, "write"), (Table, "publish")])
def test_interrupted_merge_is_applied_exactly_once_on_retry(table, rows, stop):
    merge(table, rows(("a", MON, 1), ("b", MON, 1)), ["key"], batch_metadata(1), add_up)
    updates_df = rows(("a", TUE, 10), ("a", TUE, 100))
    with stopped_at(*stop):
        merge(table, updates_df, ["key"], batch_metadata(2), add_up)
    assert_rows_equal(table.read(), [("a", MON, 1), ("b", MON, 1)])
    for _ in range(2):
        merge(table, updates_df, ["key"], batch_metadata(2), add_up)
        assert_rows_equal(table.read(), [("a", TUE, 111), ("b", MON, 1)])


def test_interrupted_first_merge_can_be_retried(table, rows):
    with stopped_at(Table, "publish"):
        merge(table, rows(("a", MON, 1)), ["key"], batch_metadata(1), add_up)
    merge(table, rows(("a", MON, 1)), ["key"], batch_metadata(1), add_up)
    assert_rows_equal(table.read(), [("a", MON, 1)])


def test_commit_metadata_persists_across_many_writes(table, rows, monkeypatch):
    df = rows(("a", MON, 1))
    table.replace(df, {"base": "x"})
    status_history = [table.status()]
    monkeypatch.setattr(table, "stage", lambda _: ("v", {}))
    monkeypatch.setattr(table, "publish", status_history.append)
    monkeypatch.setattr(table, "status", lambda: status_history[-1])
    for batch_id in range(5000):
        table.replace_partitions(df, [], batch_metadata(batch_id))
    assert table.marks() == {"base": "x", "batch": "4999"}


def test_append_new_rows_returns_same_rows_on_batch_replay(table, rows):
    old_row, new_row = ("a", MON, None), ("b", MON, 2)
    assert_rows_equal(
        append_new_rows(table, rows(old_row, old_row), batch_metadata(1)), [old_row]
    )
    for _ in range(2):
        assert_rows_equal(
            append_new_rows(table, rows(old_row, new_row), batch_metadata(2)), [new_row]
        )
    assert_rows_equal(
        append_new_rows(table, rows(old_row, new_row), batch_metadata(3)), []
    )
    assert_rows_equal(table.read(), [old_row, new_row])


def test_appended_versions_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(append, "VERSIONS_PER_TIER", 2)
    records = []
    for batch_id in range(5):
        records.append(("a", MON, batch_id))
        assert_rows_equal(
            append_new_rows(table, rows(*records), batch_metadata(batch_id)),
            records[-1:],
        )
    table.discard_own_unused()
    assert len(data_files(table.path)) == 2
    assert_rows_equal(table.read(), records)


def test_register_view_reflects_partition_changes(spark, table, rows):
    register_view(table.replace(rows(("a", MON, 1), ("c", WED, 3))), "followed")
    table.replace_partitions(rows(("b", TUE, 2)), [MON])
    register_view(table, "followed")
    assert_rows_equal(spark.table("followed.amounts"), [("b", TUE, 2), ("c", WED, 3)])


def test_register_view_rejects_name_used_by_another_table(spark, tmp_path, rows):
    table_a, table_b = (
        Table(spark, tmp_path / name, LAYOUT).replace(rows()) for name in "ab"
    )
    register_view(table_a, "contested")
    with pytest.raises(FileExistsError):
        register_view(table_b, "contested")


def test_export_round_trips_losslessly_as_standard_csv(spark, tmp_path):
    # Synthetic strings that cover CSV edge cases.
    texts = ["", " ", "NULL", "\\N", '"', '""', ' a, "b" \\" ', "a\r\nb\n", "\r", "#x"]
    texts += ["é😀\\", "x" * 99_999, "\ufeffa", "a\0b", "\n", "\t"]
    timestamp = datetime(2024, 9, 8, 0, 30, 0, 123456)
    records = [(text, MON, timestamp, 0.1 + 0.2, [text, "", None]) for text in texts]
    records += [
        (None, date(2024, 8, 31), None, None, None),
        (None, MON, None, 1e-300, []),
    ] * 2
    schema = "text string, day date, at timestamp_ntz, ratio double, list array<string>"
    assert_rows_equal(
        export_monthly(create_df(spark, schema, records), tmp_path, "t", "day"), records
    )
    [july_path] = tmp_path.glob(f"t/*/{MONTH_COLUMN}=2024-07-01/*.csv")
    with july_path.open(encoding="utf-8", newline="") as csv_file:
        assert {row["text"] for row in csv.DictReader(csv_file)} == set(texts)


def test_export_overwrites_all_months_unless_lossy(spark, tmp_path, rows, monkeypatch):
    export_monthly(rows(("a", date(2024, 6, 30), 1)), tmp_path, "t", "day")
    export_monthly(rows(("b", MON, 2)), tmp_path, "t", "day")
    monkeypatch.setitem(extract.CSV_OPTIONS, "ignoreLeadingWhiteSpace", "true")
    with pytest.raises(LossyExtractError):
        export_monthly(rows((" c", MON, 3)), tmp_path, "t", "day")
    assert_rows_equal(
        Table(spark, tmp_path, CsvLayout("t", MONTH_COLUMN)).read(),
        [("b", MON, 2, MON)],
    )
