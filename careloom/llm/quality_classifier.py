"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One linear model uses text features, the other only page metadata: source, size and layout. In each
round both models score all unlabelled documents, and a sample of each model's confident predictions
becomes pseudo-labels for the other. Both are calibrated on held-out labels. The same labels are used
to fit the blend weights, so an uninformative view has no influence on the final score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    avg,
    col,
    concat,
    greatest,
    inline,
    length,
    lit,
    log1p,
    octet_length,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from careloom.llm.blocks import (
    TokenizedTexts,
    to_list_array,
    distinct,
    segment_ids,
    segment_positions,
    mix64,
)
from careloom.llm.frames import (
    bounded_sample,
    fit_on_executor,
    let,
    map_texts,
    text_or_empty,
    with_struct_fields,
    working_folder,
)
from careloom.llm.linear import LinearModel, fit_logistic, logit_to_probability

# Each character class is counted separately. All remaining bytes share one extra class.
CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, *punctuation)
BYTE_TO_CHARACTER_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
WORD_LENGTH_BUCKETS = 16
WORD_BUCKETS = 64
NUM_REPETITION_FEATURES = 3
NUM_TEXT_FEATURES = (
    1
    + len(CHARACTER_CLASSES)
    + WORD_LENGTH_BUCKETS
    + WORD_BUCKETS
    + NUM_REPETITION_FEATURES
)

OTHER_VIEW = {"text_view": "page_view", "page_view": "text_view"}
BOTH_VIEWS = "both views"


@dataclass(frozen=True)
class PageView:
    """Page metadata features. Categorical values, including null, are hashed into `buckets`."""

    categories: Sequence[str] = ("source", "lang")
    amounts: Sequence[str] = ("n_chars",)
    buckets: int = 32

    def features(self) -> Column:
        text = text_or_empty()
        line_lengths = transform(split(text, "\n"), lambda line: length(line))
        line_stats = let(
            line_lengths, lambda arr: array(F.size(arr), array_min(arr), array_max(arr))
        )
        sizes = concat(
            line_stats, array(octet_length(text), *self.amounts).cast("array<double>")
        )
        category_buckets = [
            pmod(xxhash64(lit(name), name), self.buckets) for name in self.categories
        ]
        buckets = sequence(lit(0), lit(self.buckets - 1))
        multi_hot = let(
            array(*category_buckets).cast("array<int>"),
            lambda active: transform(
                buckets, lambda bucket: array_contains(active, bucket)
            ),
        )
        log_sizes = transform(sizes, lambda size: log1p(greatest(size, lit(0))))
        return concat(log_sizes.cast("array<float>"), multi_hot.cast("array<float>"))


@dataclass(frozen=True)
class QualityModel:
    """Calibrated `views`, the `blend` of their logits, and pseudo-label counts per view (`received`)."""

    page: PageView
    views: dict[str, LinearModel]
    blend: LinearModel
    received: dict[str, int]

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add the per-view `text_score` and `page_score`, the blended `score`, and a `kept` flag.

        Scores are probabilities of good quality. A text that is null or has no words gets a `score` of 0.
        """

        def build_scores(logits: Column) -> Column:
            has_words = text_or_empty().rlike(r"\S")
            blended = when(
                has_words, logit_to_probability(self.blend.logit_of(logits))
            ).otherwise(0.0)
            return struct(
                logit_to_probability(logits[0]).alias("text_score"),
                logit_to_probability(logits[1]).alias("page_score"),
                blended.alias("score"),
                (blended >= threshold).alias("kept"),
            )

        logits = [
            self.views[name].logit_of(view)
            for name, view in _build_feature_views(self.page).items()
        ]
        return with_struct_fields(docs, let(array(*logits), build_scores))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    page: PageView = PageView(),
    rounds: int = 3,
    confidence: float = 0.98,
    max_labelled: int = 30_000,
    pseudo_labels_per_round: int = 4_000,
) -> QualityModel:
    """Co-train a model on `labels` (`doc_id`, `quality` 0 or 1) and the unlabelled documents.

    The models are fitted on at most `max_labelled` labelled documents. Each round adds at most
    `pseudo_labels_per_round` predictions that meet the `confidence` threshold. Both samples are
    hash-based, so reruns are deterministic. Null labels and ids are ignored, and multiple labels
    for the same id are averaged. If there are no labels, every text containing a word scores 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    views = [view.alias(name) for name, view in _build_feature_views(page).items()]
    features_df = docs.select("doc_id", xxhash64("doc_id", "text").alias("key"), *views)
    with working_folder(docs.sparkSession) as scratch:
        features_df = scratch.keep(
            features_df.join(mean_labels, "doc_id", "left").drop("doc_id")
        )
        has_label = col("label").isNotNull()
        examples = scratch.keep(
            bounded_sample(features_df.filter(has_label), col("key"), max_labelled)
        )
        examples = examples.withColumn("pupil", lit(BOTH_VIEWS))
        model = fit_on_executor(examples, partial(_fit_quality_model, page))
        if model is None:
            neutral_model = LinearModel(np.zeros(0), 0.0)
            return QualityModel(
                page, dict.fromkeys(OTHER_VIEW, neutral_model), neutral_model, {}
            )
        for round_index in range(rounds):
            candidates = _select_pseudo_labels(
                features_df.filter(~has_label), model.views, confidence
            )
            sample_key = struct(lit(round_index), "key", "pupil")
            pseudo_labelled = scratch.keep(
                bounded_sample(candidates, sample_key, pseudo_labels_per_round)
            )
            examples = examples.unionByName(pseudo_labelled)
            model = fit_on_executor(examples, partial(_fit_quality_model, page))
        return model


def _build_feature_views(page: PageView) -> dict[str, Column]:
    return {
        "text_view": map_texts(_extract_text_features, "array<float>"),
        "page_view": page.features(),
    }


def _extract_text_features(texts: pa.Array) -> pa.Array:
    """Return square-root frequencies of character classes, word lengths, hashed words and repeats."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    word_text_ids = segment_ids(words.offsets)
    num_words = np.diff(words.offsets)

    def count_by_bin(
        text_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        flat_indices = text_ids * num_bins + bin_ids.astype(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * num_bins).reshape(
            -1, num_bins
        )

    def count_duplicates(values: np.ndarray) -> np.ndarray:
        unique_keys = distinct(word_text_ids << 32 | (values >> 32).view(np.int64))
        return num_words - np.bincount(unique_keys >> 32, minlength=len(texts))

    prev_hashes = np.where(segment_positions(words.offsets) > 0, np.roll(hashes, 1), 0)
    char_classes = np.frombuffer(
        words.data.tobytes().translate(BYTE_TO_CHARACTER_CLASS), np.uint8
    )
    byte_counts = count_by_bin(
        segment_ids(words.byte_offsets), char_classes, 1 + len(CHARACTER_CLASSES)
    )
    word_counts = np.column_stack(
        [
            count_by_bin(
                word_text_ids,
                np.minimum(words.lengths, WORD_LENGTH_BUCKETS) - 1,
                WORD_LENGTH_BUCKETS,
            ),
            count_by_bin(word_text_ids, hashes % WORD_BUCKETS, WORD_BUCKETS),
            count_duplicates(hashes),
            count_duplicates(mix64(prev_hashes) + hashes),
            np.bincount(word_text_ids[hashes == prev_hashes], minlength=len(texts)),
        ]
    )
    frequencies = np.hstack(
        [
            byte_counts / np.diff(words.byte_offsets)[:, None],
            word_counts / np.maximum(num_words, 1)[:, None],
        ]
    )
    return to_list_array(
        NUM_TEXT_FEATURES * np.arange(len(texts) + 1),
        np.sqrt(frequencies, dtype="f4").ravel(),
    )


def _fit_quality_model(page: PageView, examples: pa.Table) -> QualityModel:
    """Fit each view on the true labels and its deduplicated pseudo-labels, then fit the blend."""
    examples = examples.sort_by([("key", "ascending"), ("label", "ascending")])
    training, calibration = _split_train_calibration(
        examples.filter(pc.equal(examples["pupil"], BOTH_VIEWS))
    )
    views, pseudo_label_counts = {}, {}
    for view in OTHER_VIEW:
        pseudo_labelled = examples.filter(pc.equal(examples["pupil"], view))
        pseudo_labelled = pseudo_labelled.take(
            np.unique(pseudo_labelled["key"], return_index=True)[1]
        )
        views[view] = _fit_view(
            view, pa.concat_tables([training, pseudo_labelled]), calibration
        )
        pseudo_label_counts[view] = len(pseudo_labelled)
    logits = np.column_stack(
        [
            views[view].logits(_to_feature_matrix(calibration, view))
            for view in OTHER_VIEW
        ]
    )
    return QualityModel(
        page, views, _calibrate(logits, calibration), pseudo_label_counts
    )


def _to_feature_matrix(examples: pa.Table, view: str) -> np.ndarray:
    return pc.list_flatten(examples[view]).to_numpy().reshape(len(examples), -1)


def _split_train_calibration(labelled: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Hold out every third row per class for calibration. Classes under three rows go in both splits."""
    is_positive = labelled["label"].to_numpy() >= 0.5
    training, calibration = [], []
    for class_indices in (np.flatnonzero(is_positive), np.flatnonzero(~is_positive)):
        training.append(np.delete(class_indices, np.s_[2::3]))
        calibration.append(
            class_indices[2::3] if len(class_indices) > 2 else class_indices
        )
    return labelled.take(np.concatenate(training)), labelled.take(
        np.concatenate(calibration)
    )


def _fit_view(view: str, training: pa.Table, calibration: pa.Table) -> LinearModel:
    features = _to_feature_matrix(training, view)
    # Scaling the penalty by the variance is equivalent to standardising the features.
    base_model = fit_logistic(
        features, training["label"].to_numpy(), penalty=features.var(axis=0) + 0.01
    )
    calibrator = _calibrate(
        base_model.logits(_to_feature_matrix(calibration, view))[:, None], calibration
    )
    [slope] = calibrator.weights.tolist()
    return LinearModel(
        slope * base_model.weights, slope * base_model.bias + calibrator.bias
    )


def _calibrate(logits: np.ndarray, calibration: pa.Table) -> LinearModel:
    """Fit Platt scaling. Targets are smoothed away from 0 and 1, more strongly with fewer labels."""
    labels = calibration["label"].to_numpy()
    low = 1 / ((1 - labels).sum() + 2)
    high = 1 - 1 / (labels.sum() + 2)
    return fit_logistic(logits, low + labels * (high - low))


def _select_pseudo_labels(
    unlabelled: DataFrame, models: dict[str, LinearModel], confidence: float
) -> DataFrame:
    """Return one row per confident prediction, with its `label` and the view to train (`pupil`)."""
    predictions = [
        struct(
            lit(OTHER_VIEW[view]).alias("pupil"),
            logit_to_probability(model.logit_of(col(view))).alias("chance"),
        )
        for view, model in models.items()
    ]
    return (
        unlabelled.select("key", *OTHER_VIEW, inline(array(*predictions)))
        .filter(greatest("chance", 1 - col("chance")) >= confidence)
        .withColumn("label", F.round("chance"))
        .drop("chance")
    )
