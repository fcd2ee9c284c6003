"""Output tables stored as plain partitioned Parquet with atomic commits.

Each write creates a new `<table>/version=<id>` directory, and data files are immutable. A small
manifest maps each partition to its versions. Replacing the manifest commits the write, so readers
see either the old or the new snapshot, and a failed or interrupted write has no effect.
"""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from careloom.operators.copies import COPIES_COLUMN, explode_copies
from careloom.operators.joins import empty_dataframe
from careloom.session import HASH_JOIN_CONF, unless_set
from careloom.storage import Location, Scratch, resolve_output_dir

VERSION_COLUMN = "version"

# Defaults applied while computing and writing a table. Session settings take precedence.
WRITE_CONF = {
    # Opening a file has a fixed cost, so write small date partitions in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    **HASH_JOIN_CONF,
}

# Metadata committed with a write, such as its date window or streaming batch ID.
Marks = Mapping[str, str]
# Maps each partition value, as a string, to its versions. Unpartitioned tables use the key ''.
PartitionVersions = dict[str, list[str]]


class UnfinishedTableError(RuntimeError):
    """Raised when a table has no committed write."""


@dataclass(frozen=True)
class Layout:
    """A table's name, partition column (date or integer) and sort order within files."""

    name: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str) -> None:
        """Write a few evenly sized files per partition, coalescing small ones and splitting large ones.

        Files are sorted by the clustering columns to enable data skipping on Parquet statistics.
        """
        if self.partition_by is None:
            df.hint("rebalance").write.parquet(path)
            return
        rebalanced_df = explode_copies(df.hint("rebalance", self.partition_by))
        sorted_df = rebalanced_df.sortWithinPartitions(
            self.partition_by, *self.cluster_by
        )
        with unless_set(df.sparkSession, WRITE_CONF):
            sorted_df.write.parquet(path, partitionBy=self.partition_by)

    def load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.parquet(*paths)


@dataclass
class TableStatus:
    """The committed state of a table, as stored in its manifest."""

    schema: dict
    parts: PartitionVersions = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)
    # The most recently committed version.
    newest: str | None = None

    def by_version(self) -> dict[str, list[str]]:
        """Map each active version to the partitions that reference it."""
        partitions: dict[str, list[str]] = {}
        for value, versions in self.parts.items():
            for version in versions:
                partitions.setdefault(version, []).append(value)
        return partitions


class Table:
    """A versioned table at `<output_dir>/<name>`. Concurrent writers are not supported.

    If `output_dir` is None, a new directory is used under the shared directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.folder = resolve_output_dir(spark, output_dir)
        self.path = f"{self.folder}/{layout.name}"
        self._record = Location(spark, f"{self.folder}/_status/{layout.name}.json")
        self._own_versions: dict[str, Scratch] = {}

    def replace(self, df: DataFrame, marks: Marks | None = None) -> "Table":
        """Overwrite the table with `df` and replace all commit metadata with `marks`."""
        version, staged = self.stage(df)
        self.publish(
            TableStatus(get_schema_json(df), staged, dict(marks or {}), version)
        )
        return self

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Iterable[date | int],
        marks: Marks | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`, which may be derived from this table.

        Partitions that are neither listed nor present in `df` are left untouched.
        """
        status = self._published()
        overwritten = set(map(str, partitions))
        version, staged = self.stage(df)
        retained = {
            value: versions
            for value, versions in status.parts.items()
            if value not in overwritten
        }
        self.publish(
            TableStatus(
                status.schema,
                retained | staged,
                status.marks | dict(marks or {}),
                version,
            )
        )

    def read(self, partitions: Iterable[date | int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        status = self._published()
        values = (
            status.parts.keys() if partitions is None else set(map(str, partitions))
        )
        return self.scan(
            status, {value: status.parts.get(value, []) for value in values}
        )

    def dates(self) -> list[date]:
        """Return the sorted dates of the non-empty partitions of a date-partitioned table."""
        status = self.status()
        return sorted(map(date.fromisoformat, status.parts)) if status else []

    def marks(self) -> Marks:
        status = self.status()
        return status.marks if status else {}

    def holds(self, marks: Marks | None) -> bool:
        """Return whether `marks` is a non-empty subset of the table's current commit metadata."""
        return bool(marks) and marks.items() <= self.marks().items()

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted version directories, deletable once they have no readers."""
        in_use = {
            f"{VERSION_COLUMN}={version}" for version in self._published().by_version()
        }
        names = Location(self.spark, self.path).children()
        unused = (
            name
            for name in names
            if name.startswith(f"{VERSION_COLUMN}=") and name not in in_use
        )
        return sorted(f"{self.path}/{name}" for name in unused)

    def discard_own_unused(self) -> None:
        """Delete unreferenced versions written by this instance, which accumulate in long runs."""
        status = self.status()
        for version in self._own_versions.keys() - (
            status.by_version() if status else {}
        ):
            self._own_versions.pop(version).discard()

    def status(self) -> TableStatus | None:
        manifest = self._record.read_json()
        return TableStatus(**manifest) if manifest else None

    def stage(
        self, df: DataFrame, version_prefix: str = "v"
    ) -> tuple[str, PartitionVersions]:
        """Write an uncommitted version whose ID starts with `version_prefix`."""
        self._check_ownership()
        version_dir = Scratch(
            self.spark, self.path, f"{VERSION_COLUMN}={version_prefix}-"
        )
        version = version_dir.name.removeprefix(f"{VERSION_COLUMN}=")
        self._own_versions[version] = version_dir
        self.layout.write(df, version_dir.path)
        if self.layout.partition_by is None:
            return version, {"": [version]}
        split_names = (
            name.partition("=")
            for name in Location(self.spark, version_dir.path).children()
        )
        return version, {
            value: [version] for _, is_partition, value in split_names if is_partition
        }

    def publish(self, status: TableStatus) -> None:
        self._record.write_json(asdict(status))

    def scan(
        self, status: TableStatus, partition_versions: PartitionVersions
    ) -> DataFrame:
        """Read the given partition versions, listing only their directories."""
        schema = StructType.fromJson(status.schema)
        paths = [
            self._folder(v, value)
            for value, versions in partition_versions.items()
            for v in versions
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        # Cap file listing parallelism; by default Spark starts one task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        listing_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with unless_set(self.spark, listing_conf):
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            df = self.layout.load(reader, paths)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _folder(self, version: str, partition_value: str) -> str:
        partition = (
            f"/{self.layout.partition_by}={partition_value}" if partition_value else ""
        )
        return f"{self.path}/{VERSION_COLUMN}={version}{partition}"

    def _published(self) -> TableStatus:
        status = self.status()
        if status is None:
            raise UnfinishedTableError(f"{self.path} is not a finished table.")
        return status

    def _check_ownership(self) -> None:
        """Refuse to create the table among unrelated files, e.g. under a mistyped output path."""
        names = [] if self.status() else Location(self.spark, self.path).children()
        if not all(name.startswith(f"{VERSION_COLUMN}=") for name in names):
            raise FileExistsError(
                f"{self.path} holds files that were not written as this table."
            )


def get_schema_json(df: DataFrame) -> dict:
    return df.drop(COPIES_COLUMN).schema.jsonValue()


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct non-null partition values. Dates and ID ranges have bounded cardinality."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())
