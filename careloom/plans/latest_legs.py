"""Incrementally maintain each contact's latest agent leg without re-ranking the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, trunc

from careloom.functions.ids import id_range
from careloom.operators.counting import content_digest
from careloom.operators.ranking import latest_per_key
from careloom.sinks import Layout, Marks, Table, merge
from careloom.sources import LEGS
from careloom.sources.views import care_legs

LAYOUT = Layout("latest_legs", "id_range", ("contact_id",))


def ops_contacts_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the latest-legs table one calendar quarter at a time and return it.

    A rerun with the same `output_dir` skips quarters that are already merged, unless their
    contents have changed. Use `merge_legs` to upsert any other batch.
    """
    legs = LEGS.read(spark, source_dir)
    table = Table(spark, output_dir, LAYOUT)
    partition_date = col("created_date_mvd")
    digests = (
        legs.groupBy(trunc(partition_date, "quarter"))
        .agg(content_digest(legs))
        .collect()
    )
    for quarter, digest in sorted(digests):
        start = lit(quarter.isoformat()).cast("date")
        batch = legs.filter(
            (partition_date >= start) & (partition_date < add_months(start, 3))
        )
        table.discard_own_unused()
        merge_legs(table, batch, {f"quarter of {quarter}": digest})
    if not digests:
        merge_legs(table, legs)
    return table.read().select(*legs.columns)


def merge_legs(table: Table, legs: DataFrame, marks: Marks | None = None) -> None:
    """Insert new contacts and update existing ones that have a later leg in the batch.

    Only the id buckets containing the batch's contacts are read and rewritten. The upsert is
    idempotent, and batches can be applied in any order.
    """
    updates = care_legs(legs).withColumn("id_range", id_range("contact_id"))
    merge(table, updates, ["id_range", "contact_id"], marks, combine=_latest_legs)


def _latest_legs(legs: DataFrame) -> DataFrame:
    return latest_per_key(legs, "contact_id", "created_at_mvd")
