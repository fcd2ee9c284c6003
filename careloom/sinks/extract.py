"""Lossless export of tables to monthly CSV files, for tools that can't read Parquet.

Files are UTF-8 with a header, quoted as in RFC 4180. A null is an empty field, an empty string is
`""`, and an array is serialised as JSON.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, Observation
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, StructType

from careloom.functions.dates import month
from careloom.operators.counting import content_digest
from careloom.sinks.table import Layout, TableStatus, Table, get_schema_json
from careloom.storage import materialise

MONTH_COLUMN = "extract_month"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class LossyExtractError(RuntimeError):
    """Raised when the rows read back from an extract differ from the rows written."""


@dataclass(frozen=True)
class CsvLayout(Layout):
    def write(self, df: DataFrame, path: str) -> None:
        rebalanced = df.hint("rebalance", self.partition_by)
        rebalanced.write.partitionBy(self.partition_by).options(**CSV_OPTIONS).csv(path)

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        # Spark reads an empty field as `nullValue`, then converts any string equal to it to null.
        strict_options = {
            "multiLine": "true",
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        return reader.options(**CSV_OPTIONS, **strict_options).csv(paths)


def export_monthly(
    df: DataFrame,
    output_dir: str,
    name: str,
    date_column: str,
    summarise: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite the extract `<output_dir>/<name>` and return its rows as read from the files.

    The files are published only if they pass round-trip validation; otherwise the previous extract
    is kept. If given, `summarise` is applied during the validation pass and its result is returned.
    """
    table = Table(df.sparkSession, output_dir, CsvLayout(name, MONTH_COLUMN))
    write_observation = Observation()
    read_observation = Observation()
    serialised = df.observe(write_observation, _digest(df))
    serialised = serialised.withColumns(
        {column: to_json(column) for column in _array_columns(df.schema)}
    )
    serialised = serialised.withColumn(MONTH_COLUMN, month(date_column))
    version, partitions = table.stage(serialised)
    status = TableStatus(get_schema_json(serialised), partitions, newest=version)
    parsed = {
        column: from_json(column, dtype)
        for column, dtype in _array_columns(df.schema).items()
    }
    read_back = table.scan(status, partitions).withColumns(parsed).drop(MONTH_COLUMN)
    observed = read_back.observe(read_observation, _digest(read_back))
    if summarise:
        result = materialise(summarise(observed))
    else:
        observed.write.format("noop").mode("append").save()
        result = read_back
    # A rerun task is observed twice, so a mismatch must be confirmed in a separate pass.
    if not _observations_match(write_observation, read_observation):
        _validate_round_trip(name, df, read_back)
    table.publish(status)
    return result


def _observations_match(left: Observation, right: Observation) -> bool:
    try:
        return left.get == right.get
    except Py4JJavaError:
        # Spark drops the observation when the DataFrame turns out to be empty.
        return False


def _validate_round_trip(name: str, source: DataFrame, read_back: DataFrame) -> None:
    expected_digest, actual_digest = (
        df.agg(_digest(df)).first() for df in (source, read_back)
    )
    if expected_digest != actual_digest:
        raise LossyExtractError(f"The extract of {name} differs from its rows.")


def _digest(df: DataFrame) -> Column:
    return content_digest(df).alias("digest")


def _array_columns(schema: StructType) -> dict[str, ArrayType]:
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
