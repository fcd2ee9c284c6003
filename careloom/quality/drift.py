"""Monitor drift in the categorical values hard-coded in report filters and rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, explode, lit, unix_date

from careloom.functions.dates import week
from careloom.operators.counting import sum_where
from careloom.operators.joins import skew_safe_join, union_by_name
from careloom.sources import (
    CONTACTS,
    LEGS,
    ORDERS,
    REJECTIONS,
    RESPONSES,
    SESSIONS,
    Source,
    read_sources,
)
from careloom.storage import materialise

MONITORED_COLUMNS = {
    ORDERS: ("order_status",),
    REJECTIONS: (
        "accionador_level1",
        "accionador_level2",
        "cancel_tool",
        "cancel_moment_customer_facing",
        "rejected_pdt_state",
        "rider_status",
    ),
    SESSIONS: ("stakeholder",),
    CONTACTS: ("stakeholder", "contact_resolution_skill", "contact_reason_l1"),
    LEGS: ("service",),
    RESPONSES: ("stakeholder", "survey_type"),
}

_COLUMN_KEY = ["table_name", "column_name"]


def source_label_drift(
    spark: SparkSession, source_dir: str, weeks: int = 4
) -> DataFrame:
    """Report new labels, missing labels and distribution shift per monitored column and week.

    A renamed label silently stops matching any filter that references it. `new_values` counts
    labels not seen in any earlier week. The baseline covers the preceding `weeks` weeks, and
    `lost_values` counts baseline labels absent this week. `shift` is the total variation distance
    from the baseline, treating null as a category. Rows are not deduplicated.
    """
    dfs = read_sources(spark, source_dir, list(MONITORED_COLUMNS))
    counts = materialise(union_by_name(map(_weekly_counts, MONITORED_COLUMNS, dfs)))
    prior_weeks = (
        Window.partitionBy(_COLUMN_KEY)
        .orderBy(unix_date("week"))
        .rangeBetween(-7 * weeks, -1)
    )
    totals = (
        counts.groupBy(*_COLUMN_KEY, "week")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("baseline_rows", F.sum("row_count").over(prior_weeks))
    )
    is_current = col("ahead") == 0
    value_counts = (
        counts.withColumn(
            "debut", F.min("week").over(Window.partitionBy(*_COLUMN_KEY, "value"))
        )
        .withColumn("ahead", explode(lit(list(range(weeks + 1)))))
        .groupBy(
            *_COLUMN_KEY,
            "value",
            "debut",
            date_add("week", 7 * col("ahead")).alias("week")
        )
        .agg(
            sum_where("count", is_current).alias("now"),
            sum_where("count", ~is_current).alias("earlier"),
        )
    )
    has_label = col("value").isNotNull()
    is_new = has_label & (col("debut") == col("week"))
    share_diff = F.abs(
        col("now") / col("row_count") - col("earlier") / col("baseline_rows")
    )
    return (
        skew_safe_join(value_counts, totals, [*_COLUMN_KEY, "week"], "inner")
        .groupBy(*_COLUMN_KEY, "week", "row_count")
        .agg(
            sum_where("now", ~has_label).alias("null_rows"),
            count_if(is_new).alias("new_values"),
            sum_where("now", is_new).alias("new_rows"),
            count_if(has_label & (col("now") == 0)).alias("lost_values"),
            (F.sum(share_diff) / 2).alias("shift"),
        )
    )


def _weekly_counts(source: Source, rows: DataFrame) -> DataFrame:
    label_cols = list(MONITORED_COLUMNS[source])
    return (
        rows.select(week(source.dated_by).alias("week"), *label_cols)
        .unpivot("week", label_cols, "column_name", "value")
        .groupBy(lit(source.name).alias("table_name"), "column_name", "week", "value")
        .count()
    )
