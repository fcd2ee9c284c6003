"""Order and country id helpers. Order ids are integers, but all other systems send strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit, pmod, right, when

from careloom.vocabulary import PLACEHOLDER_ORDER_IDS

# These determine how stored tables are partitioned, so changing them requires a rebuild.
ID_BUCKET_DIGITS = 6
NUM_ID_BUCKETS = 1024


def parse_integer(column: str) -> Column:
    """Parse a string as a bigint, e.g. ' 007' as 7. Return null if invalid or out of range."""
    return _parse_integer_if_matches(column, r"^ *[+-]?[0-9]+ *\z")


def parse_canonical_integer(column: str) -> Column:
    """Parse a string as a bigint only if it is in canonical decimal form, so '007' gives null.

    Joining on this gives the same matches as casting order ids to strings, with a smaller join key.
    """
    return _parse_integer_if_matches(column, r"^(?:0|-?[1-9][0-9]*)\z")


def has_order_id(column: str = "order_id") -> Column:
    """Return whether the order id is neither null nor a placeholder."""
    return col(column).isNotNull() & ~col(column).isin(*PLACEHOLDER_ORDER_IDS)


def id_range(column: str) -> Column:
    """Return an id's partition bucket, ignoring its last `ID_BUCKET_DIGITS` digits.

    Ids are sequential, so an incoming batch touches few buckets regardless of the table's history.
    Prefixes are hashed into `NUM_ID_BUCKETS` buckets so outliers can't create unbounded partitions.
    """
    id_str = col(column).cast("string")
    return pmod(
        F.hash(left(id_str, length(id_str) - ID_BUCKET_DIGITS)), lit(NUM_ID_BUCKETS)
    )


def entity_country() -> Column:
    """Extract the country code suffix from a `global_entity_id` such as 'MK_XA'."""
    return right("global_entity_id", lit(2))


def _parse_integer_if_matches(column: str, pattern: str) -> Column:
    return when(col(column).rlike(pattern), col(column).try_cast("bigint"))
