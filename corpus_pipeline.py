"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the full output of the previous one, and all but the last preserve the columns.
`sf_dir` also holds the `labels` and `benchmark` tables. Nulls, ties and duplicate rows are handled
as documented by each operator in `careloom.llm`. Extra columns pass through regardless of their
names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, when

from careloom.llm.decontamination import drop_contaminated
from careloom.llm.frames import WORD_PATTERN, unpack_rows, pack_rows
from careloom.llm.jaccard_join import drop_near_duplicates
from careloom.llm.jobs import read_table
from careloom.llm.line_dedup import remove_repeated_lines
from careloom.llm.mixing import mix_with_cyclic_weights, explode_epochs, word_count
from careloom.llm.quality_classifier import co_train
from careloom.storage import resolve_output_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects, including null and empty texts."""
    packed_docs = pack_rows(docs, "doc_id", "text", "source", "lang", "n_chars")
    model = co_train(packed_docs, read_table(spark, sf_dir, "labels"))
    return unpack_rows(model.score(packed_docs).filter("kept"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update `n_chars` and drop documents that lose all their words."""
    packed_docs = pack_rows(docs, "doc_id", "text")
    # Clear the packed copy of the text: it is no longer needed and would double the shuffle size.
    packed_docs = packed_docs.withColumn("row", col("row").withField("text", lit("")))
    is_unchanged = size("removed_lines") == 0
    return unpack_rows(
        remove_repeated_lines(packed_docs).filter(
            is_unchanged | col("text").rlike(WORD_PATTERN)
        ),
        text=col("text"),
        n_chars=when(is_unchanged, col("row.n_chars")).otherwise(length("text")),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's total word count, weighting sources 1, 2, 3, 1, ... in name order.

    A document gets one row per `epoch` that includes it, at most three. Any existing `epoch` column
    is overwritten. The last document of a source may be truncated; `n_chars` is recomputed to match.
    """
    packed_docs = pack_rows(docs, "doc_id", "source", "text").withColumn(
        "size", word_count()
    )
    return unpack_rows(
        explode_epochs(mix_with_cyclic_weights(packed_docs)),
        text=col("text"),
        n_chars=length("text").cast("long"),
        epoch=col("epoch"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to `documents` and return the training mix.

    Each stage's result is written to `<output_dir>/<stage>`, which must not exist yet, and read
    back from there. `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
