"""Batch and streaming readers for source tables, with schema validation."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, StructType

from careloom.session import run_concurrently
from careloom.storage import HIDDEN_PREFIXES, Location

MISSING = "missing"


class SchemaIssue(NamedTuple):
    kind: str
    name: str
    state: str


class SchemaError(ValueError):
    """Raised when a source table or column is missing, or a column has the wrong type."""

    def __init__(self, issues: Sequence[SchemaIssue]):
        super().__init__(
            "; ".join(f"{kind} {name} is {state}" for kind, name, state in issues)
        )
        self.missing = sorted(issue.name for issue in issues if issue.state == MISSING)


@dataclass(frozen=True)
class Source:
    """A table at `<source_dir>/<name>.parquet`: a file or an optionally partitioned directory."""

    name: str
    columns: str
    key: str
    dated_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def path(self, source_dir: str) -> str:
        return f"{source_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the declared columns, raising `SchemaError` if any is missing or has the wrong type.

        Spark would otherwise read a missing column as nulls, silently producing an empty report.
        """
        check_sources(spark, source_dir, [self])
        return self._load(spark.read, self.path(source_dir))

    def stream(self, spark: SparkSession, source_dir: str, **options: str) -> DataFrame:
        """Read the table as a stream, passing `options` to Spark's file source.

        The directory may be empty. If it has files, the schema is validated as in `read`.
        """
        if self._has_files(spark, source_dir):
            check_sources(spark, source_dir, [self])
        path = self.path(source_dir)
        location = Location(spark, path)
        if location.exists() and not location.is_folder():
            # The file source requires a directory or a glob, so wrap the file name in braces.
            path = f"{source_dir}/{{{self.name}.parquet}}"
        return self._load(spark.readStream.options(**options), path)

    def problems(self, spark: SparkSession, source_dir: str) -> list[SchemaIssue]:
        """Return mismatches between the stored and declared schemas. Extra columns are allowed.

        Spark infers the schema from the first file, but a column dropped upstream is missing only
        from later files, so the latest file is checked as well.
        """
        if not self._has_files(spark, source_dir):
            return [SchemaIssue("table", self.name, MISSING)]
        path = self.path(source_dir)
        issues = list(
            _diff_schema(self.name, self.schema, spark.read.parquet(path).schema)
        )
        return issues + [
            issue for issue in self._lost_columns(spark, path) if issue not in issues
        ]

    def _lost_columns(self, spark: SparkSession, path: str) -> list[SchemaIssue]:
        location = Location(spark, path)
        if not location.is_folder() or not (latest_file := location.newest_file()):
            return []
        actual = spark.read.option("basePath", path).parquet(latest_file).schema
        # Skip type checks here, since the scan itself fails on files with incompatible types.
        return [
            issue
            for issue in _diff_schema(self.name, self.schema, actual)
            if issue.state == MISSING
        ]

    def _has_files(self, spark: SparkSession, source_dir: str) -> bool:
        entries = Location(spark, self.path(source_dir)).children()
        return not all(name.startswith(HIDDEN_PREFIXES) for name in entries)

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        # Spark moves partition columns to the end. Restore the declared order for tie-breaking.
        return reader.schema(self.columns).parquet(path).selectExpr(*self.schema.names)


def read_sources(
    spark: SparkSession, source_dir: str, sources: Sequence[Source]
) -> list[DataFrame]:
    """Read several source tables, reporting all schema issues in a single `SchemaError`."""
    check_sources(spark, source_dir, sources)
    return [source._load(spark.read, source.path(source_dir)) for source in sources]


def check_sources(
    spark: SparkSession, source_dir: str, sources: Iterable[Source]
) -> None:
    """Raise a `SchemaError` listing any missing tables, missing columns and type mismatches."""
    checks = [partial(source.problems, spark, source_dir) for source in sources]
    _raise_on_schema_issues(run_concurrently(spark, *checks))


def check_frames(source_dfs: Mapping[Source, DataFrame]) -> None:
    """Validate already loaded DataFrames against their source schemas, as in `check_sources`."""
    _raise_on_schema_issues(
        _diff_schema(s.name, s.schema, df.schema) for s, df in source_dfs.items()
    )


def _raise_on_schema_issues(issues_per_source: Iterable[Iterable[SchemaIssue]]) -> None:
    issues = [issue for source_issues in issues_per_source for issue in source_issues]
    if issues:
        raise SchemaError(issues)


def _diff_schema(
    name: str, expected: DataType, actual: DataType
) -> Iterator[SchemaIssue]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        actual_types = {field.name.lower(): field.dataType for field in actual}
        for field in expected:
            if field.name in actual_types:
                yield from _diff_schema(
                    f"{name}.{field.name}", field.dataType, actual_types[field.name]
                )
            else:
                yield SchemaIssue("column", f"{name}.{field.name}", MISSING)
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _diff_schema(name, expected.elementType, actual.elementType)
    elif expected != actual:
        yield SchemaIssue(
            "column", name, f"{actual.simpleString()}, not {expected.simpleString()}"
        )
