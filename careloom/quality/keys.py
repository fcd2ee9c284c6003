"""Audits of the join keys used by the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    trim,
    when,
    xxhash64,
)

from careloom.functions import ColumnOrName, as_column
from careloom.functions.ids import parse_integer
from careloom.operators.counting import share_of_group, sum_where
from careloom.operators.joins import union_by_name
from careloom.sources import (
    CONTACTS,
    NOTICES,
    ORDERS,
    PARTNERS,
    REASONS,
    REJECTIONS,
    RESPONSES,
    SESSION_FACTS,
    SESSIONS,
    STEPS,
    VERDICTS,
    Source,
)
from careloom.sources.views import customer_reasons, filter_customer_rows

ORDER_ID_COLUMNS = {
    SESSIONS: "order_id",
    CONTACTS: "order_id",
    RESPONSES: "order_id",
    REJECTIONS: "order_id",
    NOTICES: "content.order_id",
}
REASON_CODE_COLUMNS = {
    SESSIONS: "last_leaf_ccr",
    RESPONSES: "global_ccr_code",
    STEPS: "contact_reason_level_3",
}


def order_id_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each source's order ids that match an order as strings, only as integers, or not at all.

    The session and contact tables join on string ids while the fail-rate tables join on integers,
    so they disagree on the 'integer_only' rows.
    """
    order_refs = union_by_name(
        source.read(spark, source_dir).select(
            lit(source.name).alias("source"), col(column).alias("text")
        )
        for source, column in ORDER_ID_COLUMNS.items()
    )
    id_counts = (
        order_refs.groupBy("source", "text")
        .count()
        .withColumn("number", parse_integer("text"))
    )
    orders = ORDERS.read(spark, source_dir).select("order_id").distinct()
    # Hash unparseable ids to avoid skew from null join keys.
    join_condition = coalesce("number", xxhash64("text")) == col("order_id")
    outcome = (
        when(col("text").isNull(), "null")
        .when(col("number").isNull(), "unreadable")
        .when(col("order_id").isNull(), "unknown")
        .when(col("order_id").cast("string") == col("text"), "exact")
        .otherwise("integer_only")
    )
    return (
        id_counts.join(orders, join_condition, "left")
        .groupBy("source", outcome.alias("outcome"))
        .agg(F.sum("count").alias("row_count"), count("text").alias("distinct_ids"))
        .withColumn("share", share_of_group("row_count", "source"))
    )


def join_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure fan-out in the report joins that are not deduplicated and can inflate sums.

    The joins are never executed: fan-out is derived from the row counts per join key on each
    side.
    """

    def read_keys(source: Source, key: ColumnOrName) -> DataFrame:
        return source.read(spark, source_dir).select(as_column(key).alias("key"))

    reasons = customer_reasons(REASONS.read(spark, source_dir))
    joins = {
        "order_partner": (
            read_keys(ORDERS, "restaurant_id"),
            read_keys(PARTNERS, "partner_id"),
        ),
        "session_reason": (
            read_keys(SESSIONS, "last_leaf_ccr"),
            reasons.select("reason_code"),
        ),
        "session_fact": (
            read_keys(SESSIONS, "session_id"),
            read_keys(SESSION_FACTS, "session_id"),
        ),
        "contact_fcr": (
            read_keys(CONTACTS, "contact_id"),
            read_keys(VERDICTS, "ticket_id"),
        ),
        "order_rejection": (
            read_keys(ORDERS, "order_id"),
            read_keys(REJECTIONS, parse_integer("order_id")),
        ),
    }
    return union_by_name(
        profile_join_fanout(left, right).select(lit(name).alias("join_name"), "*")
        for name, (left, right) in joins.items()
    )


def profile_join_fanout(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return one row of fan-out statistics for a left join of two single-column DataFrames."""
    tagged_keys = left_keys.withColumn("is_left", lit(True)).union(
        right_keys.dropna().withColumn("is_left", lit(False))
    )
    key_counts = (
        tagged_keys.groupBy(*left_keys.columns)
        .agg(
            count_if("is_left").alias("rows"),
            count_if(~col("is_left")).alias("matches"),
        )
        .filter(col("rows") > 0)
    )
    matches = col("matches")
    return key_counts.agg(
        F.sum("rows").alias("left_rows"),
        sum_where("rows", matches == 0).alias("unmatched_rows"),
        sum_where("rows", matches > 1).alias("multiplied_rows"),
        F.max(matches).alias("max_matches"),
        F.sum(col("rows") * greatest(matches, lit(1))).alias("joined_rows"),
    ).fillna(0)


def unmapped_reason_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List codes in customer rows missing from the customer reason tree, with the likely cause.

    Reports group these rows under 'NULL'. The cause is 'spelling' if only case or surrounding
    spaces differ, 'other_category' if the code belongs to another branch, and 'unknown' otherwise.
    """
    code_refs = union_by_name(
        filter_customer_rows(source.read(spark, source_dir)).select(
            lit(source.name).alias("source"), col(column).alias("code"), "created_date"
        )
        for source, column in REASON_CODE_COLUMNS.items()
    )
    code_stats = (
        code_refs.filter(col("code").isNotNull())
        .groupBy("source", "code")
        .agg(
            count("*").alias("row_count"),
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
        )
    )
    reasons = REASONS.read(spark, source_dir)
    mapped_codes = customer_reasons(reasons).select(col("reason_code").alias("code"))
    normalised_code = lower(trim("code")).alias("tidy")
    spelling_lookup = mapped_codes.select(
        normalised_code, lit("spelling").alias("near")
    )
    all_codes = reasons.select("global_cr_code", lit("other_category")).toDF(
        "code", "listed"
    )
    return (
        code_stats.join(mapped_codes.distinct(), "code", "anti")
        .select("*", normalised_code)
        .join(spelling_lookup.distinct(), "tidy", "left")
        .join(all_codes.distinct(), "code", "left")
        .select(
            *code_stats.columns,
            coalesce("near", "listed", lit("unknown")).alias("cause")
        )
    )
