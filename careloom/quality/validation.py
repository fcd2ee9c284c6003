"""Schema validation and profiling for all source tables. Run before any report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from careloom.functions.dates import day
from careloom.operators.copies import COPIES_COLUMN, count_copies
from careloom.operators.counting import sum_where
from careloom.operators.joins import union_by_name
from careloom.sinks import Layout, Table
from careloom.sources import ALL_SOURCES, Source, check_sources

LAYOUT = Layout("source_validation")


def source_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate source schemas, then write row, duplicate and null key counts and date ranges.

    A missing table or column, or a type mismatch, raises `SchemaError`. Other issues are only
    reported.
    """
    check_sources(spark, source_dir, ALL_SOURCES)
    profiles = union_by_name(
        profile_source(source, source.read(spark, source_dir)) for source in ALL_SOURCES
    )
    return Table(spark, output_dir, LAYOUT).replace(profiles).read()


def profile_source(source: Source, df: DataFrame) -> DataFrame:
    """Compute one row of exact statistics in a single scan, aggregating by row, key, then table."""
    row_date = day(source.dated_by or lit(None))
    key_stats = (
        count_copies(df)
        .groupBy(col(source.key).alias("key"))
        .agg(
            F.sum(COPIES_COLUMN).alias("rows"),
            F.sum(col(COPIES_COLUMN) - 1).alias("repeats"),
            F.min(row_date).alias("first_date"),
            F.max(row_date).alias("last_date"),
        )
    )
    has_key = col("key").isNotNull()
    return key_stats.select(
        lit(source.name).alias("table_name"),
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        coalesce(F.sum("repeats"), lit(0)).alias("repeated_rows"),
        sum_where("rows", ~has_key).alias("null_keys"),
        count_if(has_key & (col("rows") > 1)).alias("repeated_keys"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
