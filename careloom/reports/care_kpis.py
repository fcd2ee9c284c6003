"""Weekly KPIs for the follow-up dashboard."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from careloom.functions.dates import week
from careloom.operators.copies import COPIES_COLUMN
from careloom.reports import contact_performance, overall_follow, session_level
from careloom.sources import DateWindow
from careloom.storage import materialise

RATIOS = {
    "session_rate": ("sessions", "orders"),
    "contact_rate": ("contacts", "orders"),
    "csat_all": ("csat_positive_response_all", "csat_response_all"),
    "csat_ac": ("csat_positive_response_ac", "csat_response_ac"),
    "csat_ssf": ("csat_positive_response_ssf", "csat_response_ssf"),
    "survey_response_rate": ("csat_response_ssf", "csat_triggered_ssf"),
    "fcr_rate": ("fcr", "fcr_contacts"),
    "recontact_rate": ("recontact", "fcr_contacts"),
}


def care_kpis_weekly(
    spark: SparkSession,
    source_dir: str,
    first_day: date = overall_follow.WINDOW.first_day,
    last_day: date = overall_follow.WINDOW.last_day,
) -> DataFrame:
    """Compute weekly support volume, CSAT and resolution rates per country from the sources."""
    window = DateWindow(first_day, last_day)

    def read_inputs(report) -> list[DataFrame]:
        return [source.read(spark, source_dir) for source in report.INPUTS]

    session_level_df = session_level.build_session_level(
        *read_inputs(session_level), window
    )
    follow_up_df = overall_follow.build_overall_follow(
        # Materialise the sessions because two of the four metric blocks read them.
        materialise(
            session_level_df.select(*overall_follow.SESSION_COLUMNS, COPIES_COLUMN)
        ),
        contact_performance.build_contact_performance(
            *read_inputs(contact_performance), window
        ),
        *read_inputs(overall_follow),
        window,
    )
    return build_care_kpis(follow_up_df)


def build_care_kpis(follow_up_df: DataFrame) -> DataFrame:
    """Aggregate follow-up rows into weekly KPIs.

    Ratios are computed from weekly sums and are null when the denominator is zero.
    """

    def sum_or_zero(metric: str) -> Column:
        return coalesce(F.sum(metric), lit(0))

    return follow_up_df.groupBy(week("created_date").alias("week"), "country_name").agg(
        *(
            sum_or_zero(volume).alias(volume)
            for volume in ("orders", "sessions", "contacts")
        ),
        *(
            try_divide(sum_or_zero(num), sum_or_zero(denom)).alias(name)
            for name, (num, denom) in RATIOS.items()
        ),
    )
