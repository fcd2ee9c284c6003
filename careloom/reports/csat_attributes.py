"""CSAT attributes report: customer responses with their reason, comment and selected attributes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, split

from careloom.functions.ids import entity_country
from careloom.functions.labels import REASON_LEVELS
from careloom.functions.scores import measures_by_type
from careloom.operators.joins import skew_safe_join
from careloom.sinks import Layout, Table
from careloom.sources import REASONS, RESPONSES, DateWindow, read_sources
from careloom.sources.views import customer_reasons, filter_customer_rows

WINDOW = DateWindow(date(2024, 11, 10), date(2024, 11, 27))
LAYOUT = Layout("csat_attributes", "created_date", REASON_LEVELS)
INPUTS = (RESPONSES, REASONS)


def csat_attributes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: date = WINDOW.first_day,
    last_day: date = WINDOW.last_day,
) -> DataFrame:
    """Overwrite the attribute table with customer responses in the date window and return it."""
    window = DateWindow(first_day, last_day)
    report_df = build_csat_attributes(*read_sources(spark, source_dir, INPUTS), window)
    return Table(spark, output_dir, LAYOUT).replace(report_df, window.marks()).read()


def build_csat_attributes(
    responses: DataFrame, reasons: DataFrame, window: DateWindow
) -> DataFrame:
    """Build the deduplicated CSAT attributes report.

    `atributo_individual` is the attribute list split on commas, with no further cleaning. The
    four measures are row-level 0/1 indicators, so they need no aggregation.
    """
    customer_responses = filter_customer_rows(responses).filter(
        window.holds("created_date")
    )
    joined_df = skew_safe_join(
        customer_responses.withColumnRenamed("global_ccr_code", "reason_code"),
        customer_reasons(reasons).distinct(),
        "reason_code",
    )
    deduplicated_df = joined_df.select(
        "created_date",
        "session_id",
        "response_id",
        entity_country().alias("country"),
        "survey_type",
        "csat",
        *REASON_LEVELS,
        col("qneutral").alias("atributo"),
        col("qcomment").alias("comment"),
    ).distinct()
    has_id = col("response_id").isNotNull()
    measures = [
        (has_id & condition).eqNullSafe(True).cast("bigint").alias(name)
        for name, condition in measures_by_type().items()
    ]
    return deduplicated_df.select(
        "*", split("atributo", ",").alias("atributo_individual"), *measures
    )
