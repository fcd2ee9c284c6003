"""Write a stream to a table, applying each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.joins import empty_dataframe
from careloom.sinks import Layout, Marks, Table
from careloom.sources import Source

# Maximum bytes of input files per micro-batch when processing a backlog.
BATCH_BYTES = 256 * 2**30

# With the default maxFileAge, Spark skips files moved in more than a week after they were written.
MAX_FILE_AGE = "36500d"


def arrivals(spark: SparkSession, source_dir: str, source: Source) -> DataFrame:
    """Read a source table as a streaming DataFrame."""
    return source.stream(
        spark, source_dir, maxBytesPerTrigger=str(BATCH_BYTES), maxFileAge=MAX_FILE_AGE
    )


def get_dedup_table(table: Table) -> Table:
    """Return the deduplication table of rows already ingested for `table`, partitioned by `week`."""
    return Table(
        table.spark, f"{table.folder}/_seen", Layout(table.layout.name, "week")
    )


def run_stream(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, Marks], None],
    every_seconds: int | None,
    state_tables: Sequence[Table] = (),
) -> Table:
    """Call `write_batch` with each micro-batch and its metadata; return `table` when the stream ends.

    Only the latest batch can be replayed after a restart, with the same rows and metadata. The
    metadata includes the checkpoint's query id, so a stream started without its old checkpoint can't
    be mistaken for a replay. Data that a batch of this run supersedes, in `table` or `state_tables`,
    is removed when the next batch starts.
    """
    query_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for target_table in (table, *state_tables):
            target_table.discard_own_unused()
        write_batch(batch, {"batch": f"{query_id.result()}-{batch_id}"})

    checkpoint_dir = f"{table.folder}/_checkpoints/{table.layout.name}"
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    if every_seconds:
        query = writer.trigger(processingTime=f"{every_seconds} seconds").start()
    else:
        query = writer.trigger(availableNow=True).start()
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table.status() is None:
        write_batch(empty_dataframe(table.spark, stream.schema), {"batch": "none yet"})
    return table
