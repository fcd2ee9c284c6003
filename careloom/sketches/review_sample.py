"""Deterministic stratified sampling of contacts for quality review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from careloom.contacts.population import read_care_contacts
from careloom.functions.dates import month
from careloom.functions.ids import entity_country
from careloom.operators.joins import null_safe_join
from careloom.operators.ranking import top_per_group


def contact_review_sample(
    spark: SparkSession, source_dir: str, per_stratum: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` contacts from each month, country and top-level contact reason.

    Contacts are ranked by a hash of their ID and the seed, so the sample is independent of row
    order and file layout. `weight` is the number of contacts that each sampled contact represents.
    """
    stratum_columns = ["month", "country_name", "ccr1"]
    contacts = read_care_contacts(
        spark,
        source_dir,
        month("created_date").alias("month"),
        entity_country().alias("country_name"),
        col("contact_reason_l1").alias("ccr1"),
    )
    sample_hash = xxhash64(lit(seed), "contact_id")
    sample = top_per_group(
        contacts, stratum_columns, [sample_hash, "contact_id"], per_stratum
    )
    sizes = contacts.groupBy(stratum_columns).agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return (
        null_safe_join(sample, sizes, stratum_columns)
        .drop("position")
        .withColumn("weight", weight)
    )
