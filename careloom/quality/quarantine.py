"""Validate raw contacts and split them into clean and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    least,
    lit,
    size,
    when,
)

from careloom.functions.ids import parse_integer, entity_country
from careloom.operators.copies import deduplicate_by_key
from careloom.operators.joins import skew_safe_join
from careloom.sinks import Layout, Table
from careloom.sources import CONTACTS, ORDERS
from careloom.storage import resolve_output_dir

CLEAN_LAYOUT = Layout("clean_contacts", "created_date")
QUARANTINE_LAYOUT = Layout("contact_quarantine")


def contact_quarantine(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each contact to the clean or quarantine table and return one row per rule violation.

    The quarantine table keeps the raw columns alongside `broken_rules`, so contacts can be fixed
    and reloaded.
    """
    output_path = resolve_output_dir(spark, output_dir)
    contacts = deduplicate_by_key(
        CONTACTS.read(spark, source_dir), *CONTACTS.schema.names
    )
    validated_df = with_broken_rules(contacts, ORDERS.read(spark, source_dir))
    invalid_df = validated_df.filter(size("broken_rules") > 0)
    quarantine_df = (
        Table(spark, output_path, QUARANTINE_LAYOUT).replace(invalid_df).read()
    )
    Table(spark, output_path, CLEAN_LAYOUT).replace(
        contacts.join(quarantine_df, "contact_id", "anti")
    )
    return quarantine_df.select(
        "contact_id", explode("broken_rules").alias("rule"), "created_date"
    )


def with_broken_rules(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `broken_rules`, an array of failed validation rule names (empty for valid contacts)."""
    parsed_df = contacts.withColumn("number", parse_integer("order_id"))
    known_ids = orders.select(col("order_id").alias("number")).distinct()
    unknown_ids = (
        parsed_df.select("number").distinct().join(known_ids, "number", "anti")
    )
    flagged_df = skew_safe_join(
        parsed_df,
        unknown_ids.withColumn("is_unknown", lit(True)),
        "number",
        spread_by="contact_id",
    )
    rules = {
        "unreadable_order_id": col("order_id").isNotNull() & col("number").isNull(),
        "unknown_order": col("is_unknown"),
        "resolved_before_created": col("resolution_timestamp")
        < col("creation_timestamp"),
        "negative_duration": least("handling_time_secs", "first_reply_time_secs") < 0,
        "no_country": ~entity_country().rlike("[A-Z]{2}").eqNullSafe(True),
    }
    violations = array_compact(
        array(*(when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    return flagged_df.select(*contacts.columns, violations.alias("broken_rules"))
