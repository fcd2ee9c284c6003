"""Shared DataFrame helpers for document keys, struct columns, sampling and Arrow UDFs."""

import io
import pickle
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

import careloom
from careloom.llm.blocks import blocks
from careloom.session import HASH_JOIN_CONF, unless_set
from careloom.storage import Location, Scratch, get_shared_dir

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_LONG = 2**63 - 1

# Each step writes its result to shared storage, so its shuffle files can be deleted when it ends.
STEP_SETTINGS = {
    **HASH_JOIN_CONF,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

DOCUMENTS_PER_FILE = 20_000

Model = TypeVar("Model")

_contexts_with_library = WeakSet()


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a key that identifies documents and sorts by `doc_id` (nulls last), then text hash."""
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(MAX_LONG)).alias("id"),
        xxhash64(doc_id, "text").alias("tie"),
    ).alias("key")


def pack_rows(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and nest the original row in a `row` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("row"))


def unpack_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `new_columns`, replacing any fields of the same name."""
    columns = [
        (
            new_columns.pop(name.lower()).alias(name.lower())
            if name.lower() in new_columns
            else col("row")[name].alias(name)
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *columns, *(column.alias(name) for name, column in new_columns.items())
    )


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it once per row regardless of later filters."""
    columns = inline(array(struct_column))
    new_names = docs.select(columns).columns
    retained_names = [
        name.replace("`", "``")
        for name in docs.columns
        if name.lower() not in new_names
    ]
    return docs.select(*(f"`{name}`" for name in retained_names), columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return transform(array(value), lambda x: body(x))[0]


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample the `max_rows` rows with the lowest key hashes, or all rows if there are fewer."""
    key_hash = xxhash64(key)
    fraction = min(1.0, (1.1 * max_rows + 100) / max(df.count(), 1))
    candidates = df.filter(key_hash / MAX_LONG <= 2 * fraction - 1)
    return candidates.orderBy(key_hash).limit(max_rows)


def fit_on_executor(
    sample: DataFrame, fit: Callable[[pa.Table], Model]
) -> Model | None:
    """Fit a model on an executor and collect only the model. Return None for an empty sample.

    The sample must be of bounded size.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if len(batch)]:
            yield pa.record_batch(
                {"model": [pickle.dumps(fit(pa.Table.from_batches(non_empty)))]}
            )

    ship_library(sample.sparkSession)
    model_rows = sample.coalesce(1).mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(model_rows[0].model) if model_rows else None


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory for intermediate tables, so that they survive executor loss."""
    with unless_set(spark, STEP_SETTINGS), Scratch(spark) as scratch:
        yield scratch


def estimate_file_count(docs: DataFrame) -> int:
    """Choose a file count for an intermediate table without text, limiting small-file overhead."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, docs.count() // DOCUMENTS_PER_FILE)


def map_texts(function: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `function` to blocks of whole texts, passed as non-null, valid UTF-8 strings."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, blocks(batch))

    return arrow_function(map_blocks, result_type)(make_valid_utf8(text_or_empty()))


def arrow_function(function: Callable, result_type: str) -> Callable[..., Column]:
    ship_library(SparkSession.active())
    return arrow_udf(function, result_type)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it even if it isn't installed."""
    package_dir = Path(careloom.__file__).parent
    # If the package isn't a directory, it came from an archive that spark-submit has distributed.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    location = Location(
        spark, f"{get_shared_dir(spark)}/careloom-{uuid.uuid4().hex}.zip"
    )
    location.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(location.address())
    _contexts_with_library.add(spark.sparkContext)
