"""Tokenisation of comments and parsing of the attributes selected in survey responses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    when,
)

from careloom.functions import ColumnOrName

# Spark has no built-in Unicode normalisation. Since 4.0 it bundles ICU4J for collations; builds
# without that library need it added to the classpath.
_NORMALISER = "com.ibm.icu.text.Normalizer"


def normalise_text(text: ColumnOrName) -> Column:
    """Normalise text to Unicode NFC and lower case. Null becomes an empty string."""
    text = coalesce(text, lit(""))
    nfc_text = java_method(lit(_NORMALISER), lit("compose"), text, lit(False))
    is_ascii = length(text) == octet_length(text)
    return lower(when(is_ascii, text).otherwise(nfc_text))


def extract_words(text: ColumnOrName, shortest: int = 1) -> Column:
    """Extract all sequences of at least `shortest` Unicode letters, in order."""
    return regexp_extract_all(text, lit(rf"\p{{L}}{{{shortest},}}"), 0)


def words(text: ColumnOrName, shortest: int = 1) -> Column:
    """Tokenise text into lower-case, NFC-normalised words. Accents are preserved."""
    return extract_words(normalise_text(text), shortest)


def parse_selected_attributes() -> Column:
    """Parse a response's comma-separated attributes into distinct, trimmed, lower-case values."""
    attributes = regexp_extract_all(lower("qneutral"), lit("[^, ](?:[^,]*[^, ])?"), 0)
    return coalesce(array_distinct(attributes), array().cast("array<string>"))
