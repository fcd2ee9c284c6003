"""Jobs that apply each operator to full stored tables. Each job takes `(spark, source_dir)`.

`source_dir` contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `benchmark` (item_id, text) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from careloom.llm.decontamination import find_benchmark_passages
from careloom.llm.frames import text_or_empty
from careloom.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    fit_token_weights,
)
from careloom.llm.jaccard_join import near_duplicate_groups
from careloom.llm.language_id import fit_language_model
from careloom.llm.line_dedup import remove_repeated_lines
from careloom.llm.mixing import mix_with_cyclic_weights, word_count
from careloom.llm.quality_classifier import co_train
from careloom.llm.quality_rules import BASE_RULES, apply_quality_rules
from careloom.llm.token_counts import count_prefix_tokens, longest_prefix, total_tokens
from careloom.llm.toxicity import SMALL_BATCH_SETTINGS, train_toxicity
from careloom.session import unless_set
from careloom.storage import materialise


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_quality(
    spark: SparkSession, source_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score document quality as a probability, using co-trained text and page classifiers."""
    docs = read_table(spark, source_dir, "documents")
    scored = co_train(docs, read_table(spark, source_dir, "labels")).score(
        docs, threshold
    )
    return scored.select("doc_id", "text_score", "page_score", "score", "kept")


def document_tokens(
    spark: SparkSession,
    source_dir: str,
    limit: int = 4096,
    model_path: str | None = None,
) -> DataFrame:
    """Count each document's tokens and the characters that fit in a `limit`-token context."""
    prefix_counts = col("prefix_tokens")
    return count_prefix_tokens(
        read_table(spark, source_dir, "documents"), model_path
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        total_tokens(prefix_counts).alias("n_tokens"),
        (total_tokens(prefix_counts) > limit).alias("over_limit"),
        longest_prefix(prefix_counts, limit).alias("chars_within_limit"),
    )


def deduplicated_lines(
    spark: SparkSession, source_dir: str, max_edits: int = 1
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    cleaned = remove_repeated_lines(_read_texts(spark, source_dir), max_edits)
    n_removed = size("removed_lines").cast("long")
    return cleaned.select("doc_id", "text", n_removed.alias("n_removed_lines"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify each document's primary language, holding out a quarter of them for evaluation."""
    docs = read_table(spark, source_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions = fit_language_model(docs.filter("NOT held_out")).identify(docs)
    n_languages = size("languages").alias("n_languages")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", n_languages)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster documents linked by at least 80% Jaccard similarity on five-word shingles."""
    groups = near_duplicate_groups(_read_texts(spark, source_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def document_toxicity(
    spark: SparkSession, source_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict toxicity probabilities, holding out a third of the labels for evaluation."""
    docs = _read_texts(spark, source_dir)
    held_out = _in_fold(1, of=3)
    model = train_toxicity(
        docs, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
    # Spark reads the setting at execution time, so materialise the result inside the block.
    with unless_set(spark, SMALL_BATCH_SETTINGS):
        return materialise(scored)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that mark up their content."""
    pages = read_table(spark, source_dir, "pages")
    extracted = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each document's 10-gram overlap with the benchmark: matched words and items."""
    benchmark = read_table(spark, source_dir, "benchmark")
    return find_benchmark_passages(_read_texts(spark, source_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    base_rule_names = lit([rule.measure for rule in BASE_RULES])
    return apply_quality_rules(_read_texts(spark, source_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def source_mix(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Count the words sampled from each document for a mix with source weights 1, 2, 3, 1, ..."""
    docs = read_table(spark, source_dir, "documents")
    sizes = materialise(docs.select("doc_id", "source", word_count().alias("size")))
    mixed = mix_with_cyclic_weights(sizes, seed=seed)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the ID, reproducible in any tool. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


JOBS = (
    page_texts,
    document_languages,
    rule_verdicts,
    document_quality,
    document_toxicity,
    deduplicated_lines,
    near_duplicates,
    benchmark_overlap,
    document_tokens,
    source_mix,
)
