"""The base contact population shared by the contact analyses."""

from pyspark.sql import DataFrame, SparkSession

from careloom.functions import ColumnOrName
from careloom.operators.copies import deduplicate_by_key
from careloom.sources import CONTACTS
from careloom.sources.views import care_contacts


def read_care_contacts(
    spark: SparkSession, source_dir: str, *columns: ColumnOrName
) -> DataFrame:
    """Read `contact_id` and the given columns of customer-care contacts, deduplicated by ID."""
    return deduplicate_by_key(
        care_contacts(CONTACTS.read(spark, source_dir)), "contact_id", *columns
    )
