"""Export the report tables as CSV for dashboard tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    to_json,
    when,
)

from careloom.operators.counting import sum_where
from careloom.operators.joins import union_by_name
from careloom.plans.refresh import refresh_tables, load_report_sources
from careloom.session import run_concurrently
from careloom.sinks import Table
from careloom.sinks.extract import export_monthly
from careloom.storage import resolve_output_dir


def dashboard_extracts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the six reports, export them as monthly CSV files, and return control totals.

    Extracts are written to `<output_dir>/extracts`. The totals are computed from the exported
    files, per report and column, and can be used to reconcile a downstream import.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    tables = refresh_tables(
        spark, load_report_sources(spark, source_dir), base_dir, origin=source_dir
    )

    def export_table(table: Table) -> DataFrame:
        name = table.layout.name
        date_col = table.layout.partition_by
        totals = export_monthly(
            table.read(), f"{base_dir}/extracts", name, date_col, control_totals
        )
        return totals.select(lit(name).alias("report"), "*")

    return union_by_name(
        run_concurrently(spark, *(partial(export_table, table) for table in tables))
    )


def control_totals(rows: DataFrame) -> DataFrame:
    """Count rows, nulls, distinct values and string characters per column, even for empty input."""
    string_exprs = [
        (
            to_json(name) if dtype.startswith("array") else col(name).cast("string")
        ).alias(name)
        for name, dtype in rows.dtypes
    ]
    unpivoted = rows.select(string_exprs).unpivot(
        [], rows.columns, "column_name", "value"
    )
    names = rows.sparkSession.range(1).select(
        explode(lit(rows.columns)).alias("column_name")
    )
    is_string = col("column_name").isin(
        [name for name, dtype in rows.dtypes if dtype == "string"]
    )
    char_count = coalesce(F.sum(col("count") * length("value")), lit(0))
    return (
        union_by_name(
            [
                unpivoted.groupBy("column_name", "value").count(),
                names.withColumn("count", lit(0)),
            ]
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where("count", col("value").isNull()).alias("null_values"),
            count("value").alias("distinct_values"),
            when(is_string, char_count).alias("characters"),
        )
    )
