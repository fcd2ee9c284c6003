"""A toxicity classifier trained by weak supervision (Ratner et al., "Data programming", 2016).

1. Discriminative words from the labelled toxic documents are added to the voters as new lexicons.
2. The voters (labelling functions) are applied to all documents, and a generative label model
   learns their accuracies and correlations from the vote counts.
3. The label model's posteriors train a linear classifier. It learns a weight per word, including
   words that are in no lexicon but co-occur with lexicon words.

Throughout, a group of exact or near duplicates counts as one observation, regardless of its size.

No stage chains two Python operators. Each would need its own worker process on every core, and
an executor keeps its workers, and their memory, after the stage has ended.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    lit,
    log,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from careloom.llm.blocks import (
    BLOCK_BYTES,
    to_struct_array,
    blocks,
    distinct,
    lengths_to_offsets,
    segment_ids,
)
from careloom.llm.copy_groups import find_duplicate_groups, text_id
from careloom.llm.frames import (
    arrow_function,
    bounded_sample,
    estimate_file_count,
    map_texts,
    text_or_empty,
    with_struct_fields,
    working_folder,
)
from careloom.llm.label_model import LabelModel, fit_label_model
from careloom.llm.linear import LinearModel, Sparse, fit_sparse_logistic, sigmoid
from careloom.llm.toxicity_voters import Voters, tokenize_words
from careloom.operators.bloom import KeyFilter
from careloom.operators.joins import skew_safe_join
from careloom.session import unless_set
from careloom.storage import Scratch

# Vote counts are collected to the driver, with at most one row per vote combination and label.
MAX_VOTERS = 22
LEARNED_LEXICONS = 6

# Minimum precision, and minimum log-likelihood ratio against chance, for a word to count as
# discriminative of toxic texts.
MIN_PRECISION = 0.6
MIN_EVIDENCE = 6.0

# Sentinel token added to every text, so that document totals are computed in the same pass.
ANY_WORD = ""

# Number of per-block word count rows a task buffers before merging them and yielding to Spark.
COUNTS_PER_BATCH = 300_000

# Workers process texts one block at a time, so a much larger Arrow batch would only waste memory.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * BLOCK_BYTES)
}

FEATURE_DTYPE = np.dtype([("column", "<i4"), ("value", "<f2")])


@dataclass(frozen=True)
class ToxicityModel:
    """A `label_model` over the `voters`, and a `classifier` over features from `vocabulary`."""

    voters: Voters
    label_model: LabelModel
    vocabulary: Voters
    classifier: LinearModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the toxicity probability, which depends only on the text.

        Null or empty text scores the same as any text with no matches. Compute the result with
        `SMALL_BATCH_SETTINGS` to minimise worker memory.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return docs.withColumn(
            "score", map_texts(lambda t: broadcast_model.value._scores(t), "double")
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        logits = self.classifier.logits(_extract_features(self.vocabulary, texts))
        # Round off floating-point noise, which varies with a text's position in its block.
        return pa.array(sigmoid(logits).round(9))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(),
    max_examples: int = 25_000,
) -> ToxicityModel:
    """Train a model on all `docs` and on `labels` (`doc_id`, `toxic` 0 or 1), which may be empty.

    Votes and words are counted over all documents, and every discriminative word is retained.
    The classifier is fitted on at most `max_examples` labelled texts and as many unlabelled ones,
    sampled by hash, one per duplicate group and label. Rows with a null label or id are ignored,
    and an id with several labels is toxic if any of them is.
    """
    if len(voters.names) + LEARNED_LEXICONS > MAX_VOTERS:
        raise ValueError(
            f"Merge some voters: the limit is {MAX_VOTERS - LEARNED_LEXICONS}."
        )
    n_docs = docs.count()
    n_files = estimate_file_count(docs)
    with unless_set(docs.sparkSession, SMALL_BATCH_SETTINGS), working_folder(
        docs.sparkSession
    ) as scratch:
        texts = _with_labels_and_groups(docs, labels, scratch, n_files)
        learned_words = _find_discriminative_words(
            texts.filter("label IS NOT NULL"), n_docs, scratch, n_files
        )
        voters = voters.with_lexicons(_build_tiered_lexicons(learned_words))
        votes_col = map_texts(
            lambda t: _serialise_dense_rows(voters.votes(t)), "binary"
        ).alias("row")
        votes = scratch.keep(
            texts.select("text_id", votes_col, "label", "group").repartition(n_files)
        )
        label_model = _fit_label_model_from_votes(votes, voters)
        pseudo_labelled = _impute_labels(texts, votes, voters, label_model, scratch)
        cooccurring_words = _find_discriminative_words(
            pseudo_labelled, n_docs, scratch, n_files
        )
        vocabulary = voters.with_lexicons(
            {"companions": [word for word, _ in cooccurring_words]}
        )
        sample = _sample_examples(texts, max_examples, scratch, n_files)
        classifier = _fit_classifier(sample, vocabulary, voters, label_model)
        return ToxicityModel(voters, label_model, vocabulary, classifier)


def _with_labels_and_groups(
    docs: DataFrame, labels: DataFrame, scratch: Scratch, n_files: int
) -> DataFrame:
    """Return each row's `text` and `text_id` with nullable `label`, `group` and `group_bytes`."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
        .dropna()
    )
    texts = docs.select(
        "doc_id", "text", text_id(), xxhash64("doc_id", text_id()).alias("key")
    )
    doc_groups = skew_safe_join(
        texts.drop("text").distinct(), find_duplicate_groups(docs), "text_id"
    )
    annotations = scratch.keep(
        doc_groups.join(scratch.keep(doc_labels.coalesce(n_files)), "doc_id", "left")
        .select("key", "label", "group", "group_bytes")
        .dropna(how="all", subset=["label", "group"])
        .repartition(n_files)
    )
    # Most documents have no label or group, and the Bloom filter lets them skip the shuffle.
    might_match = KeyFilter(annotations, "key").might_hold("key")
    annotated = scratch.keep(texts.filter(might_match).join(annotations, "key", "left"))
    return annotated.unionByName(texts.filter(~might_match), allowMissingColumns=True)


def _sample_examples(
    texts: DataFrame, max_examples: int, scratch: Scratch, n_files: int
) -> DataFrame:
    representatives = scratch.keep(
        texts.groupBy(coalesce("group", "text_id").alias("group"), "label")
        .agg(F.min("text_id").alias("text_id"))
        .coalesce(n_files)
    )
    labelled, unlabelled = (
        bounded_sample(
            representatives.filter(condition), struct("text_id", "label"), max_examples
        )
        for condition in ("label IS NOT NULL", "label IS NULL")
    )
    sampled_ids = broadcast(scratch.keep(labelled.union(unlabelled)))
    return texts.select("text_id", "text").join(sampled_ids, "text_id").distinct()


def _find_discriminative_words(
    examples: DataFrame, n_docs: int, scratch: Scratch, n_files: int
) -> list[tuple[str, int]]:
    """Return (word, toxic group count) for all words predictive of toxicity, strongest first."""
    is_toxic = col("label") >= 0.5
    is_sentinel = col("word") == ANY_WORD
    toxic_counts = _count_document_frequency(
        _partial_word_counts(examples.filter(is_toxic)), "toxic"
    )
    toxic_counts = scratch.keep(toxic_counts.coalesce(n_files))
    _, total_toxic = toxic_counts.filter(is_sentinel).first() or (ANY_WORD, 0)
    if not total_toxic:
        return []
    # A word's log-likelihood ratio peaks if no clean text contains it. Prune on that upper bound.
    llr_upper_bound = ceil(col("toxic") * log(lit(n_docs / total_toxic)))
    candidates = toxic_counts.filter((llr_upper_bound >= MIN_EVIDENCE) | is_sentinel)
    clean_counts = _partial_word_counts(examples.filter(~is_toxic))
    clean_counts = _count_document_frequency(
        clean_counts.filter(KeyFilter(candidates, "word").might_hold("word")), "clean"
    )
    counts = candidates.join(
        scratch.keep(clean_counts.coalesce(n_files)), "word", "left"
    ).select(
        "word", (col("toxic") + coalesce("clean", lit(0))).alias("holders"), "toxic"
    )
    total = counts.filter(is_sentinel).first().holders
    if total_toxic == total:
        return []
    doc_freq = col("holders")
    toxic_freq = col("toxic")
    llr = _log_likelihood_term(
        toxic_freq, doc_freq * (total_toxic / total)
    ) + _log_likelihood_term(
        doc_freq - toxic_freq, doc_freq * (1 - total_toxic / total)
    )
    discriminative = (
        counts.filter(toxic_freq >= max(MIN_PRECISION, total_toxic / total) * doc_freq)
        .select("word", "toxic", llr.alias("evidence"))
        .filter(col("evidence") >= MIN_EVIDENCE)
    )
    return [
        (row.word, row.toxic)
        for row in discriminative.orderBy(desc("evidence"), "word").collect()
    ]


def _partial_word_counts(examples: DataFrame) -> DataFrame:
    """Compute partial counts per `word` and `group` for `_count_document_frequency`.

    A group that fits in one block is concatenated and counted as a single ungrouped text, so only
    the few large groups produce a row per word and group.
    """
    text = make_valid_utf8(text_or_empty())
    fits_in_block = (col("group_bytes") <= BLOCK_BYTES).eqNullSafe(True)
    concatenated = (
        examples.filter(fits_in_block)
        .groupBy("group")
        .agg(concat_ws("\n", collect_set(text)).alias("text"))
        .select("text", lit(None).cast("long").alias("group"))
    )
    texts = concatenated.union(examples.filter(~fits_in_block).select(text, "group"))
    return texts.mapInArrow(_count_words, "word string, group long, count long")


def _count_document_frequency(partial_counts: DataFrame, name: str) -> DataFrame:
    return (
        _sum_deduplicated_counts(partial_counts, "word")
        .groupBy("word")
        .agg(F.sum("count").alias(name))
    )


def _sum_deduplicated_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Sum `count` by `keys` for rows without a `group`, and count each duplicate group once."""
    count = when(col("group").isNull(), F.sum("count")).otherwise(1)
    return df.groupBy(*keys, "group").agg(count.alias("count"))


def _log_likelihood_term(count: Column, expected: Column) -> Column:
    return when(count > 0, count * log(count / expected)).otherwise(0.0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for counts in _count_words_per_block(batches):
        buffer.append(counts)
        if sum(map(len, buffer)) >= COUNTS_PER_BATCH:
            yield from _merge_counts(buffer)
            buffer = []
    if buffer:
        yield from _merge_counts(buffer)


def _merge_counts(counts: Sequence[pa.Table]) -> list[pa.RecordBatch]:
    grouped = pa.concat_tables(counts).group_by(["word", "group"], use_threads=False)
    return (
        grouped.aggregate([("count", "sum")])
        .rename_columns({"count_sum": "count"})
        .to_batches()
    )


def _count_words_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield document frequencies per `word` and `group` for each block of texts."""
    for batch in batches:
        start = 0
        for texts in blocks(batch["text"]):
            words = tokenize_words(texts)
            encoded_words = pa.concat_arrays(
                [words.strings(), pa.array([ANY_WORD] * len(texts), pa.large_string())]
            ).dictionary_encode()
            text_indices = np.concatenate(
                [segment_ids(words.offsets), np.arange(len(texts))]
            )
            text_word_keys = distinct(
                text_indices << 32 | encoded_words.indices.to_numpy()
            )
            groups = batch["group"].slice(start, len(texts)).dictionary_encode("encode")
            group_indices = groups.indices.to_numpy().astype(np.int64)
            group_word_keys = (
                group_indices[text_word_keys >> 32] << 32 | text_word_keys & 0xFFFFFFFF
            )
            group_word_keys, counts = np.unique(group_word_keys, return_counts=True)
            yield pa.table(
                {
                    "word": encoded_words.dictionary.cast(pa.string()).take(
                        group_word_keys & 0xFFFFFFFF
                    ),
                    "group": groups.dictionary.take(group_word_keys >> 32),
                    "count": counts,
                }
            )
            start += len(texts)


def _build_tiered_lexicons(words: Sequence[tuple[str, int]]) -> dict[str, list[str]]:
    """Split ranked words into lexicons of roughly equal coverage, most discriminative first."""
    total = sum(count for _, count in words)
    cumulative_count = 0
    tiers = {}
    for word, count in words:
        tiers.setdefault(
            f"learned_{LEARNED_LEXICONS * cumulative_count // total + 1}", []
        ).append(word)
        cumulative_count += count
    return tiers


def _fit_label_model_from_votes(votes: DataFrame, voters: Voters) -> LabelModel:
    deduplicated = _sum_deduplicated_counts(
        votes.withColumn("count", lit(1)), "row", "label"
    )
    rows, counts, labels = _tally(deduplicated)
    vote_matrix = _deserialise_dense_rows(rows, len(voters.names))
    return fit_label_model(
        vote_matrix, counts, labels, unlinked=[voters.names.index("barrage")]
    )


def _impute_labels(
    texts: DataFrame,
    votes: DataFrame,
    voters: Voters,
    label_model: LabelModel,
    scratch: Scratch,
) -> DataFrame:
    """Fill null labels in `texts`. An imputed `label` is at least 0.5 when the posterior is."""
    # The stored votes show most texts to be clean, so their votes need not be recomputed.
    might_be_toxic = _build_likely_toxic_filter(votes, voters, label_model).might_hold(
        "text_id"
    )
    needs_posterior = col("label").isNull() & might_be_toxic
    posterior = map_texts(
        lambda t: pa.array(label_model.posterior(voters.votes(t))), "double"
    )
    pseudo_labelled = scratch.keep(
        texts.filter(needs_posterior).withColumn("label", posterior)
    )
    return pseudo_labelled.union(texts.filter(~needs_posterior).fillna({"label": 0.0}))


def _build_likely_toxic_filter(
    votes: DataFrame, voters: Voters, label_model: LabelModel
) -> KeyFilter:
    """Build a Bloom filter of every `text_id` with posterior >= 0.5, allowing for rounding."""
    n_voters = len(voters.names)

    def compute_posterior(rows: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(_deserialise_dense_rows(rows.to_pylist(), n_voters))
        )

    return KeyFilter(
        votes.filter(arrow_function(compute_posterior, "double")("row") > 0.49),
        "text_id",
    )


def _fit_classifier(
    examples: DataFrame, vocabulary: Voters, voters: Voters, label_model: LabelModel
) -> LinearModel:
    """Fit the logistic classifier, using the posterior as a soft label where `label` is null."""

    def featurise(texts: pa.Array) -> pa.Array:
        return to_struct_array(
            row=_serialise_sparse_rows(_extract_features(vocabulary, texts)),
            posterior=label_model.posterior(voters.votes(texts)),
        )

    featurised = with_struct_fields(
        examples, map_texts(featurise, "row binary, posterior double")
    )
    label = coalesce("label", "posterior").alias("label")
    rows, counts, labels = _tally(
        featurised.select("row", label, lit(1).alias("count"))
    )
    entries = np.frombuffer(b"".join(rows), FEATURE_DTYPE)
    offsets = lengths_to_offsets(
        np.array([len(row) // FEATURE_DTYPE.itemsize for row in rows], int)
    )
    shape = len(rows), _extract_features(vocabulary, pa.array([""])).shape[1]
    columns = entries["column"].astype(int)
    values = entries["value"].astype(float)
    return fit_sparse_logistic(
        Sparse(segment_ids(offsets), columns, values, shape), labels, counts
    )


def _extract_features(vocabulary: Voters, texts: pa.Array) -> Sparse:
    """Extract term and pattern indicators, plus log-scaled distinct term count and term density."""
    hits = vocabulary.evidence(texts)
    n_terms = len(vocabulary.terms)
    text_indices, term_indices = np.divmod(
        distinct(hits.text << 32 | hits.term), 1 << 32
    )
    hits_per_thousand = 1000 * hits.n_hits / np.maximum(hits.n_words, 1)
    count_features = np.log1p(
        [np.bincount(text_indices, minlength=len(texts)), hits_per_thousand]
    ).T
    dense_features = np.hstack([hits.matches, count_features], dtype=np.float16)
    rows, columns = np.nonzero(dense_features)
    return Sparse(
        np.concatenate([text_indices, rows]),
        np.concatenate([term_indices, n_terms + columns]),
        np.concatenate([np.ones(len(term_indices)), dense_features[rows, columns]]),
        (len(texts), n_terms + dense_features.shape[1]),
    )


def _serialise_dense_rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _deserialise_dense_rows(rows: Sequence[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.int8).reshape(-1, width)


def _serialise_sparse_rows(matrix: Sparse) -> pa.Array:
    order = np.argsort(matrix.rows, kind="stable")
    entries = np.empty(len(order), FEATURE_DTYPE)
    entries["column"], entries["value"] = matrix.columns[order], matrix.values[order]
    offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=matrix.shape[0]))
    return pa.array(
        [entries[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def _tally(examples: DataFrame) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Sum `count` by serialised row and label, and collect rows, counts and labels (NaN if null)."""
    grouped = examples.groupBy("row", F.round("label", 6).alias("label"))
    totals = grouped.agg(F.sum("count").alias("count")).toArrow()
    totals = totals.sort_by([("row", "ascending"), ("label", "ascending")])
    labels = pc.fill_null(totals["label"], np.nan).to_numpy()
    return totals["row"].to_pylist(), totals["count"].to_numpy(), labels
