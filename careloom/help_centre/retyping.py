"""Agent reclassification (retyping) of customer-selected reasons, a sign of a misleading menu."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from careloom.contacts.population import read_care_contacts
from careloom.functions.labels import (
    agent_reason,
    fill_null_label,
    normalise_unset_reason,
)
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.counting import share_of_group
from careloom.operators.joins import skew_safe_join
from careloom.operators.ranking import earliest_per_key
from careloom.reports.contact_performance import WINDOW
from careloom.sources import CONTACTS, REASONS, SESSIONS, STEPS, DateWindow
from careloom.sources.views import care_contacts, customer_reasons, filter_customer_rows


def contact_retyping(
    spark: SparkSession,
    source_dir: str,
    first_day: date = WINDOW.first_day,
    last_day: date = WINDOW.last_day,
) -> DataFrame:
    """Return each contact's originating page and whether the agent changed that page's reason.

    If several steps reference a contact, only the earliest is used, to avoid join fan-out.
    """
    window = DateWindow(first_day, last_day)
    contacts = deduplicate_by_key(
        care_contacts(CONTACTS.read(spark, source_dir)).filter(
            window.holds("created_date")
        ),
        "contact_id",
        col("contact_reason_l3").alias("ccr3_agent"),
    )
    contact_steps = (
        filter_customer_rows(STEPS.read(spark, source_dir))
        .filter(window.padded().holds("created_date"))
        .withColumn("contact_id", explode("contacts_created.contact_id"))
        .withColumnRenamed("contact_reason_level_3", "reason_code")
    )
    labels = (
        customer_reasons(REASONS.read(spark, source_dir))
        .groupBy("reason_code")
        .agg(F.min("ccr3").alias("ccr3_hc"))
    )
    # Columns are in tie-break order. The two flags sort null pages and labels last.
    candidates = skew_safe_join(
        contact_steps, labels, "reason_code", spread_by="contact_id"
    ).select(
        "contact_id",
        "created_at",
        "session_id",
        col("page_id").isNull().alias("no_page"),
        "page_id",
        col("ccr3_hc").isNull().alias("no_label"),
        "ccr3_hc",
    )
    origin_cols = ["session_id", "page_id", "ccr3_hc"]
    origins = earliest_per_key(candidates, "contact_id", "created_at", origin_cols)
    is_retyped = coalesce(col("ccr3_hc") != col("ccr3_agent"), lit(False))
    return contacts.join(origins, "contact_id", "left").select(
        "contact_id",
        *origin_cols,
        "ccr3_agent",
        is_retyped.cast("bigint").alias("retyp")
    )


def reason_retyping_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count contacts by customer-selected reason and agent-assigned reason."""
    escalations = filter_customer_rows(SESSIONS.read(spark, source_dir)).select(
        col("first_contact_id").alias("contact_id"),
        col("last_leaf_ccr").alias("reason_code"),
    )
    labels = customer_reasons(REASONS.read(spark, source_dir)).select(
        "reason_code",
        fill_null_label(normalise_unset_reason("ccr2")).alias("chosen_l2"),
    )
    chosen_reasons = skew_safe_join(
        escalations, labels.distinct(), "reason_code", "inner"
    ).drop("reason_code")
    contacts = read_care_contacts(
        spark, source_dir, fill_null_label(agent_reason(2)).alias("agent_l2")
    )
    return (
        contacts.join(chosen_reasons.distinct(), "contact_id")
        .groupBy("chosen_l2", "agent_l2")
        .agg(count("*").alias("contacts"))
        .withColumn("share", share_of_group("contacts", "chosen_l2"))
        .withColumn("retyped", col("chosen_l2") != col("agent_l2"))
    )
