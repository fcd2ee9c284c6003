"""Test helpers for writing small source tables, comparing results and simulating job crashes."""

import math
import re
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careloom.definitions import load_sql_definition
from careloom.sinks import Table
from careloom.sources import ALL_SOURCES, Source


@cache
def arrow_schema(source: Source) -> pa.Schema:
    """Convert the source's DDL to an Arrow schema via DuckDB, so no Spark session is needed."""
    ddl = re.sub(r"array<(struct<.*?>)>", r"\1[]", source.columns)
    for spark_token, duckdb_token in {"<": "(", ">": ")", ":": "", "_ntz": ""}.items():
        ddl = ddl.replace(spark_token, duckdb_token)
    connection = duckdb.connect()
    connection.execute(f"CREATE TABLE declared ({ddl})")
    return connection.sql("FROM declared").to_arrow_table().schema


def write_rows(path: Path, source: Source, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema(source)), path)


def write_tables(source_dir: Path, tables: dict[Source, list[dict]]) -> str:
    """Write all twelve source tables. Sources missing from `tables` are written empty."""
    for source in ALL_SOURCES:
        write_rows(Path(source.path(source_dir)), source, tables.get(source, []))
    return str(source_dir)


def query_table(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each existing source table registered as a view."""
    connection = duckdb.connect()
    for source in ALL_SOURCES:
        path = Path(source.path(source_dir))
        if path.exists():
            file_glob = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {source.name} AS FROM read_parquet('{file_glob}')"
            )
    return connection.sql(sql).to_arrow_table()


def query(source_dir: str, sql: str) -> list[tuple]:
    return collect_tuples(query_table(source_dir, sql))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: list[tuple], tolerance=1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_tuples(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(actual_row) == len(expected_row)
        assert all(
            _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected)


def assert_matches_definition(result_df: DataFrame, name: str, source_dir: str) -> None:
    expected = query_table(source_dir, load_sql_definition(name))
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_tuples(expected))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark SQL config values, restoring the originals on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_at(
    owner: object, function: str, when: Callable[..., bool] = lambda *_: True
):
    """Inject and expect a crash before the first `function` call whose arguments satisfy `when`."""
    original = getattr(owner, function)

    def crash_or_call(*args):
        if when(*args):
            raise SimulatedCrash("stopped by the test")
        return original(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function, crash_or_call)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


def source_rows(source_dir: str, source: Source) -> list[dict]:
    return pq.read_table(source.path(source_dir)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def create_source_df(spark: SparkSession, source: Source, *rows: dict) -> DataFrame:
    """Create a DataFrame with the source's schema, filling missing columns with nulls."""
    table = pa.Table.from_pylist(list(rows), arrow_schema(source))
    return spark.createDataFrame(table, source.schema)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def data_files(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def active_data_files(
    table: Table, partitions: Iterable | None = None
) -> dict[Path, int]:
    """Like `data_files`, but for the currently active files of a table or the given partitions."""
    return {
        path: path.stat().st_mtime_ns
        for path in get_input_files(table.read(partitions))
    }


def get_input_files(df: DataFrame) -> list[Path]:
    return [Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()]


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        repr(round(value, 6) + 0.0) if isinstance(value, float) else "" for value in row
    ]


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return type(a) is type(b) and a == b
