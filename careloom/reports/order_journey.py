"""Order journey report: a summary of all support interactions for each order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit, when

from careloom.functions.dates import day
from careloom.functions.ids import parse_canonical_integer
from careloom.functions.labels import is_rejected
from careloom.functions.scores import is_answered
from careloom.operators.copies import deduplicate_by_key
from careloom.sinks import Layout, Table
from careloom.sources import CONTACTS, ORDERS, RESPONSES, SESSIONS
from careloom.sources.views import care_contacts, filter_customer_rows

LAYOUT = Layout("order_care_journey", "order_date", ("order_id",))
INPUTS = (ORDERS, SESSIONS, CONTACTS, RESPONSES)


def order_care_journey(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the journey table with sessions, contacts, responses and escalation per order."""
    report_df = build_order_journeys(
        *(source.read(spark, source_dir) for source in INPUTS)
    )
    return Table(spark, output_dir, LAYOUT).replace(report_df).read()


def build_order_journeys(
    orders: DataFrame, sessions: DataFrame, contacts: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build one row per order, including orders with no support interactions."""
    unique_orders = deduplicate_by_key(
        orders,
        "order_id",
        day("registered_at").alias("order_date"),
        is_rejected().alias("failed"),
    )
    feedback = (
        filter_customer_rows(responses)
        .groupBy(parse_canonical_integer("order_id").alias("order_id"))
        .agg(
            count_distinct("response_id").alias("responses"),
            F.min(when(is_answered(), col("csat"))).alias("lowest_csat"),
        )
    )
    journey_type = (
        when(col("contacts") > 1, "repeat_contact")
        .when(col("contacts") == 1, "contact")
        .when(col("sessions") > 0, "self_service")
        .otherwise("none")
    )
    return (
        with_help_requests(unique_orders, sessions, contacts)
        .join(feedback, "order_id", "left")
        .select(
            *unique_orders.columns,
            "sessions",
            "contacts",
            coalesce("responses", lit(0)).alias("responses"),
            "first_help_at",
            "lowest_csat",
            journey_type.alias("journey"),
        )
    )


def with_help_requests(
    orders: DataFrame, sessions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Add customer `sessions` and `contacts` counts and `first_help_at` to deduplicated orders."""

    def select_requests(
        df: DataFrame, id_col: str, timestamp_col: str, is_contact: bool
    ) -> DataFrame:
        return df.select(
            parse_canonical_integer("order_id").alias("order_id"),
            col(id_col).alias("request_id"),
            col(timestamp_col).alias("asked_at"),
            lit(is_contact).alias("is_contact"),
        )

    request_stats = (
        select_requests(
            filter_customer_rows(sessions), "session_id", "created_at", False
        )
        .union(
            select_requests(
                care_contacts(contacts), "contact_id", "creation_timestamp", True
            )
        )
        .distinct()
        .groupBy("order_id")
        .agg(
            count_if(~col("is_contact")).alias("sessions"),
            count_if("is_contact").alias("contacts"),
            F.min("asked_at").alias("first_help_at"),
        )
    )
    return orders.join(request_stats, "order_id", "left").fillna(
        0, ["sessions", "contacts"]
    )
