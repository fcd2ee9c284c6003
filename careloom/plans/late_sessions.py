"""Upsert new and late-arriving sessions into the session table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from careloom.reports.session_level import INPUTS, LAYOUT, WINDOW, build_session_level
from careloom.sinks import Table, merge
from careloom.sources import DateWindow, read_sources

FIRST_BATCH_END_DATE = date(2025, 1, 20)


def session_level_late_rows(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    filed_by: date = FIRST_BATCH_END_DATE,
    first_day: date = WINDOW.first_day,
    last_day: date = WINDOW.last_day,
) -> DataFrame:
    """Build the session table from partitions up to `filed_by`, then merge in the later ones.

    A rerun with the same `output_dir` skips the initial load and only merges. Returns the row and
    session counts for each date partition, and whether the late batch rewrote it.
    """
    window = DateWindow(first_day, last_day)
    sessions, *lookups = read_sources(spark, source_dir, INPUTS)
    in_first_batch = col("created_date") <= filed_by
    table = Table(spark, output_dir, LAYOUT)
    base_marks = {**window.marks(), "filed_by": str(filed_by)}
    if not table.holds(base_marks):
        table.replace(
            build_session_level(sessions.filter(in_first_batch), *lookups, window),
            base_marks,
        )

    late_rows = build_session_level(sessions.filter(~in_first_batch), *lookups, window)
    rewritten_dates = merge_session_rows(table, late_rows)

    return (
        table.read()
        .groupBy("created_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("session_id").alias("sessions"),
        )
        .withColumn("rewritten", col("created_date").isin(rewritten_dates))
    )


def merge_session_rows(table: Table, updates: DataFrame) -> list[date]:
    """Upsert one batch of `build_session_level` output and return the affected partition dates.

    Only those partitions are rewritten, and their other sessions are preserved. A redelivered
    session replaces its existing rows, so all duplicates of a session must arrive in one batch.
    """
    return merge(table, updates, ["created_date", "session_id"])
