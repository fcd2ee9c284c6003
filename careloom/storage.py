"""Utilities for small files and scratch directories on any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from careloom.session import unless_set

# File name prefixes that Spark's readers ignore, and the partition value it writes for nulls.
HIDDEN_PREFIXES = ("_", ".")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Location:
    """A path on any Hadoop file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(self._conf)

    def address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the path doesn't exist."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def newest_file(self) -> str | None:
        """Return the most recently modified data file in the last non-empty partition, or None."""
        return self._newest_below(self._path)

    def read_json(self) -> dict | None:
        """Return the record stored by `write_json`, or None if there is none."""
        # If an overwrite is a delete followed by a rename, a crash can leave only the temp file.
        path = next(
            (p for p in (self._path, self._draft()) if self._fs.exists(p)), None
        )
        if path is None:
            return None
        stream = self._files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            if path is self._path:
                raise
            return None
        finally:
            stream.close()

    def write_json(self, record: dict) -> None:
        self.write_bytes(json.dumps(record).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write to a temp file and rename it into place, so readers never see partial content."""
        stream = self._fs.create(self._draft(), True)
        try:
            stream.write(content)
        finally:
            stream.close()
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._files.rename(self._draft(), self._path, options)

    def _newest_below(self, directory) -> str | None:
        files, partitions = [], []
        for entry in self._fs.listStatus(directory):
            path = entry.getPath()
            name = path.getName()
            if name.startswith(HIDDEN_PREFIXES):
                continue
            if entry.isFile():
                files.append((entry.getModificationTime(), path.toString()))
            elif "=" in name and not name.endswith(NULL_PARTITION):
                partitions.append(name)
        if files:
            return max(files)[1]
        partitions_desc = (
            self._hadoop.Path(directory, name) for name in sorted(partitions)[::-1]
        )
        return next(filter(None, map(self._newest_below, partitions_desc)), None)

    def _draft(self):
        return self._path.suffix(".draft")

    @cached_property
    def _files(self):
        return self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)


class Scratch:
    """A randomly named scratch directory, under the shared directory by default.

    It is deleted on `discard` or on exiting a `with` block. The library deletes nothing else.
    """

    def __init__(
        self, spark: SparkSession, parent: str | None = None, prefix: str = "scratch-"
    ):
        self.name = f"{prefix}{uuid.uuid4().hex[-16:]}"
        self._spark = spark
        self._location = Location(
            spark, f"{parent or get_shared_dir(spark)}/{self.name}"
        )
        self.path = self._location.address()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialise `rows` as Parquet in this directory, giving Spark accurate size statistics."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_apart(self, rows: DataFrame, flag_column: str) -> DataFrame:
        """Materialise `rows` like `keep`, partitioned by a boolean column for partition pruning."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        # With a concurrent writer for each partition value, Spark can skip sorting the rows.
        with unless_set(self._spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}):
            rows.write.parquet(path, partitionBy=flag_column)
        return self._spark.read.schema(rows.schema).parquet(path)

    def discard(self) -> None:
        self._location._fs.delete(self._location._path, True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        is_local_mode = sc.master.partition("[")[0] == "local"
        if not configured_dir and not is_local_mode:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="careloom-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new path under the shared directory."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result survives executor loss.

    In loops, use `Scratch.keep` instead. A checkpoint inherits its plan's size estimate, which
    every join multiplies, so after several iterations Spark spends minutes computing statistics.
    """
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()
