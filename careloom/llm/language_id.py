"""Identify the languages in a document and their proportions using a mixture model.

Each language is a distribution over hashed byte n-grams, and a document draws every n-gram from one
of its languages. Expectation-maximisation finds the maximum-likelihood proportions. Languages are
then selected in descending order of proportion if they raise the log-likelihood by more than a
penalty. See Lui, Lau and Baldwin, "Automatic detection and language identification of
multilingual documents" (2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from careloom.llm.blocks import blocks, to_byte_buffer
from careloom.llm.frames import (
    map_texts,
    ship_library,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"
NGRAM_BYTES = (3, 4)

# A language has 2 ** 18 buckets, or fewer if the whole model would exceed 2 ** 24, which is 64 MB.
BUCKET_BITS = 18
MODEL_BITS = 24

# Interpolation weights for smoothing each language with the pooled and uniform distributions.
POOLED_SMOOTHING_WEIGHT = 0.01
UNIFORM_SMOOTHING_WEIGHT = 0.01

MAX_STEPS = 100
TOLERANCE = 1e-3

# Translation table that maps every non-letter ASCII byte to a space.
LETTERS_ONLY = bytes(
    v if v > 127 or bytes([v]).isalpha() else ord(" ") for v in range(256)
)

RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)
SHARES_ARROW_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
RESULT_ARROW_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "languages": SHARES_ARROW_TYPE}
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram `likelihoods[bucket, language]` and the penalties for selecting an extra language."""

    languages: list[str]
    likelihoods: np.ndarray
    penalty_per_log_ngram: float = 3.0
    penalty_per_ngram: float = 0.02

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the detected `languages` with their shares, the top one as `lang_pred`, and `score`.

        The score is the top language's share in the mixture of all languages, so ambiguity lowers
        it. A text that is null or has no letters gets 'und', 0 and no languages, as does every text
        if the model has no languages. Ties between languages are broken in code point order.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_struct_fields(
            docs,
            map_texts(
                lambda texts: broadcast_model.value._identify(texts), RESULT_SCHEMA
            ),
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        buckets, offsets = _hash_ngrams(texts, len(self.likelihoods).bit_length() - 1)
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        undetermined = (UNDETERMINED, 0.0, [])
        results = [
            (
                self._infer(buckets[start:end])
                if has_letter and self.languages
                else undetermined
            )
            for has_letter, (start, end) in zip(letter_mask, pairwise(offsets.tolist()))
        ]
        return pa.array(results, RESULT_ARROW_TYPE)

    def _infer(self, buckets: np.ndarray) -> tuple[str, float, list[tuple[str, float]]]:
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        likelihoods = self.likelihoods.take(unique_buckets, axis=0).T.copy()
        num_ngrams = len(buckets)
        weights = (counts / num_ngrams).astype(np.float32)
        full_shares, upper_bound = _fit_mixture(likelihoods, weights)
        ranked = np.argsort(-full_shares, kind="stable")
        penalty = (
            self.penalty_per_ngram
            + self.penalty_per_log_ngram * math.log(num_ngrams) / num_ngrams
        )
        best_objective, best_shares = -math.inf, None
        for num_languages in range(1, len(ranked) + 1):
            # Stop early: no subset has a higher log-likelihood than the full mixture.
            if upper_bound - num_languages * penalty <= best_objective:
                break
            shares, log_likelihood = _fit_mixture(
                likelihoods[ranked[:num_languages]], weights
            )
            if log_likelihood - num_languages * penalty > best_objective:
                best_objective = log_likelihood - num_languages * penalty
                best_shares = shares
        selected = sorted(
            zip(ranked.tolist(), best_shares.tolist()), key=lambda pair: -pair[1]
        )
        languages = [(self.languages[index], share) for index, share in selected]
        return languages[0][0], float(full_shares[selected[0][0]]), languages


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit an n-gram distribution to the `text` of each `lang`, ignoring rows with a null `lang`."""
    spark = examples.sparkSession
    examples = examples.filter(col("lang").isNotNull())
    languages = sorted(lang for [lang] in examples.select("lang").distinct().collect())
    bits = min(BUCKET_BITS, MODEL_BITS - len(languages).bit_length())
    lang_to_index = {lang: index for index, lang in enumerate(languages)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(lang_to_index), 1 << bits), np.int64)
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in blocks(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    buckets, _ = _hash_ngrams(texts, bits)
                    counts[lang_to_index[lang.as_py()]] += np.bincount(
                        buckets, minlength=1 << bits
                    )
        language, bucket = np.nonzero(counts)
        yield pa.record_batch(
            {"language": language, "bucket": bucket, "n": counts[counts > 0]}
        )

    ship_library(spark)
    totals = (
        examples.select(
            col("lang").alias("lang"), make_valid_utf8(text_or_empty()).alias("text")
        )
        .mapInArrow(count_ngrams, "language long, bucket long, n long")
        .groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((1 << bits, len(languages)))
    counts[totals["bucket"].to_numpy(), totals["language"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    unsmoothed = counts / np.maximum(counts.sum(axis=0), 1)
    pooled = unsmoothed.sum(axis=1, keepdims=True) / max(len(languages), 1)
    smoothed = (
        (1 - POOLED_SMOOTHING_WEIGHT - UNIFORM_SMOOTHING_WEIGHT) * unsmoothed
        + POOLED_SMOOTHING_WEIGHT * pooled
        + UNIFORM_SMOOTHING_WEIGHT / len(unsmoothed)
    )
    return LanguageModel(languages, smoothed.astype(np.float32))


def _hash_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams starting at or just before a letter; return the buckets and per-text offsets."""
    max_length = max(NGRAM_BYTES)
    data, offsets = to_byte_buffer(
        pc.utf8_lower(texts), before=" ", after=" " * max_length
    )
    data = np.frombuffer(data.tobytes().translate(LETTERS_ONLY), np.uint8)
    windows = np.ndarray(len(data) - max_length + 1, "<u4", data, strides=1).copy()
    starts = np.flatnonzero(windows & 0xFFFF != 0x2020)
    windows = windows[starts]
    buckets = np.empty((len(starts), len(NGRAM_BYTES)), np.uint32)
    for column, length in enumerate(NGRAM_BYTES):
        buckets[:, column] = (windows & (1 << 8 * length) - 1) * np.uint32(
            0x9E3779B1
        ) >> 32 - bits
    return buckets.ravel(), len(NGRAM_BYTES) * np.searchsorted(starts, offsets)


def _fit_mixture(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit each language's (row's) share by EM; return the shares and mean n-gram log-likelihood."""
    shares = np.full(len(likelihoods), 1 / len(likelihoods), np.float32)
    for _ in range(MAX_STEPS if len(shares) > 1 else 0):
        previous = shares
        shares = shares * (likelihoods @ (weights / (shares @ likelihoods)))
        if (shares - previous).max() < TOLERANCE:
            break
    return shares / shares.sum(), float(weights @ np.log(shares @ likelihoods))
