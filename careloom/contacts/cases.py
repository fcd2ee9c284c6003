"""Group contacts into cases based on shared sessions and orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    when,
)

from careloom.functions.ids import has_order_id
from careloom.operators.components import connected_components
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.counting import sum_columns
from careloom.operators.joins import skew_safe_join, union_by_name
from careloom.sources import CONTACTS, SESSIONS, STEPS
from careloom.sources.views import filter_customer_rows
from careloom.storage import materialise

# Node prefixes prevent collisions between order, session and contact IDs in the graph.
_ORDER, _SESSION, _CONTACT = "o:", "s:", "c:"


def care_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer contacts that are transitively linked by sessions and orders into cases."""
    tables = (CONTACTS, SESSIONS, STEPS)
    return group_into_cases(
        *(filter_customer_rows(table.read(spark, source_dir)) for table in tables)
    )


def group_into_cases(
    contacts: DataFrame, sessions: DataFrame, steps: DataFrame
) -> DataFrame:
    """Return each contact with its case ID and the case's contact, session and order counts.

    The case ID is the minimum contact ID in the case. A contact or session references at most one
    order, so it is first collapsed into that order's node (its `anchor`). This removes nearly all
    edges, and connected components only has to process those between different anchors.
    """
    contact_anchors = deduplicate_by_key(
        contacts, "contact_id", _anchor_key(_CONTACT, "contact_id")
    )
    session_anchors = deduplicate_by_key(
        sessions.filter(has_order_id()),
        "session_id",
        _anchor_key(_SESSION, "session_id"),
    )
    handover_edges = materialise(
        _build_handover_links(sessions, steps, session_anchors, contact_anchors)
    )
    components = connected_components(handover_edges).withColumnRenamed(
        "node", "anchor"
    )

    def with_component(df: DataFrame) -> DataFrame:
        joined = skew_safe_join(df, components, "anchor")
        return joined.withColumn("component", coalesce("component", "anchor"))

    sessions_without_order = handover_edges.filter(
        col("a").startswith(_SESSION)
    ).select(col("a").alias("anchor"))
    members = union_by_name(
        [
            contact_anchors,
            session_anchors.select("anchor"),
            sessions_without_order.distinct(),
        ]
    )
    anchor_stats = members.groupBy("anchor").agg(
        F.min("contact_id").alias("case_id"),
        count("contact_id").alias("case_contacts"),
        count_if(col("contact_id").isNull()).alias("case_sessions"),
    )
    cases = (
        with_component(anchor_stats)
        .groupBy("component")
        .agg(
            F.min("case_id").alias("case_id"),
            *sum_columns("case_contacts", "case_sessions"),
            count_if(col("anchor").startswith(_ORDER)).alias("case_orders"),
        )
        .filter(col("case_contacts") > 0)
    )
    contact_cases = skew_safe_join(
        with_component(contact_anchors), cases, "component", "inner"
    )
    return contact_cases.drop("component", "anchor")


def _anchor_key(prefix: str, id_col: str) -> Column:
    order_key = concat(lit(_ORDER), "order_id")
    return (
        when(has_order_id(), order_key)
        .otherwise(concat(lit(prefix), id_col))
        .alias("anchor")
    )


def _build_handover_links(
    sessions: DataFrame,
    steps: DataFrame,
    session_anchors: DataFrame,
    contact_anchors: DataFrame,
) -> DataFrame:
    """Build edges from session anchors (`a`) to the anchors of known contacts they opened (`b`)."""
    session_contacts = (
        sessions.select("session_id", col("first_contact_id").alias("contact_id"))
        .union(steps.select("session_id", explode("contacts_created.contact_id")))
        .distinct()
    )
    matched_contacts = skew_safe_join(
        session_contacts,
        contact_anchors.withColumnRenamed("anchor", "b"),
        "contact_id",
        "inner",
    )
    return (
        skew_safe_join(matched_contacts, session_anchors, "session_id")
        .select(coalesce("anchor", concat(lit(_SESSION), "session_id")).alias("a"), "b")
        .filter(col("a") != col("b"))
        .distinct()
    )
