"""Grouping of exact and near duplicates, for statistics that should count each group once.

Two texts that share a MinHash LSH bucket are near duplicates if their shingle sets have a Jaccard
similarity of at least 80%. A pair at exactly 80% is missed with probability `(1 - 0.8 ** 3) ** 16`,
about one in 100,000.

Most buckets are small, and their texts are compared pairwise. Texts in larger buckets go through
the Jaccard join, which avoids enumerating pairs within a group but shuffles several times its input.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from careloom.llm.blocks import to_list_array, blocks, mix64
from careloom.llm.frames import (
    arrow_function,
    estimate_file_count,
    map_texts,
    text_or_empty,
    working_folder,
)
from careloom.llm.jaccard_join import near_duplicate_groups, iter_shingle_sets
from careloom.llm.prefix_filter import PrefixFilter
from careloom.llm.stars import as_stars
from careloom.operators.bloom import KeyFilter
from careloom.operators.components import connected_components
from careloom.operators.joins import skew_safe_join
from careloom.storage import Scratch, materialise

SHINGLE_WORDS = 5
SIMILARITY = PrefixFilter(percent=80)
BANDS = 16
HASHES_PER_BAND = 3

# Only selects which comparison strategy a bucket uses; both strategies are exact.
MAX_SMALL_BUCKET_SIZE = 4


def text_id() -> Column:
    return xxhash64(text_or_empty()).alias("text_id")


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return the `group` and `group_bytes` of each `text_id` that has an exact or near duplicate.

    `group` is the smallest `text_id` in the group, and `group_bytes` is the total size of its
    distinct texts. Null text is treated as an empty string.
    """
    texts = docs.select(text_id(), text_or_empty().alias("text"))
    bands = map_texts(_compute_lsh_bands, "array<long>").alias("bands")
    signatures = texts.select("text_id", octet_length("text").alias("bytes"), bands)
    num_files = estimate_file_count(docs)
    with working_folder(docs.sparkSession) as scratch:
        signature_counts = scratch.keep(
            signatures.groupBy(signatures.columns).count().coalesce(num_files)
        )
        postings = signature_counts.select("text_id", explode("bands").alias("band"))
        shared_buckets = (
            postings.groupBy("band")
            .agg(count("*").alias("holders"))
            .filter("holders > 1")
        )
        postings = scratch.keep(
            skew_safe_join(postings, shared_buckets, "band", "inner").repartition(
                num_files
            )
        )
        edges = _find_duplicate_edges(texts, postings, scratch).repartition(num_files)
        components = connected_components(edges, shortcuts=as_stars)
        members = (
            signature_counts.join(
                components.withColumnRenamed("node", "text_id"), "text_id", "left"
            )
            .filter("count > 1 OR component IS NOT NULL")
            .select(
                "text_id", "bytes", coalesce("component", "text_id").alias("component")
            )
        )
        groups = members.groupBy("component").agg(
            F.min("text_id").alias("group"), F.sum("bytes").alias("group_bytes")
        )
        return materialise(
            skew_safe_join(members, groups, "component", "inner").drop(
                "component", "bytes"
            )
        )


def _find_duplicate_edges(
    texts: DataFrame, postings: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return edges (`a`, `b`) that connect any two near duplicates sharing an LSH bucket."""
    is_large_bucket = col("holders") > MAX_SMALL_BUCKET_SIZE
    candidate_ids = postings.groupBy("text_id").agg(F.max("holders").alias("holders"))
    prefiltered = texts.filter(
        KeyFilter(postings, "text_id").might_hold("text_id")
    ).distinct()
    candidates = scratch.keep(prefiltered.join(candidate_ids, "text_id"))
    pairs = _find_similar_pairs(postings.filter(~is_large_bucket), candidates)
    large_bucket_docs = candidates.filter(is_large_bucket).select(
        col("text_id").alias("doc_id"), "text"
    )
    groups = near_duplicate_groups(large_bucket_docs, SHINGLE_WORDS, SIMILARITY)
    return pairs.union(groups.select("doc_id", "component_id"))


def _find_similar_pairs(postings: DataFrame, texts: DataFrame) -> DataFrame:
    left, right = (postings.select("band", col("text_id").alias(side)) for side in "ab")
    pairs = left.join(right, "band").filter("a < b").select("a", "b").distinct()
    utf8_texts = texts.select("text_id", make_valid_utf8("text"))
    for side in "ab":
        pairs = pairs.join(utf8_texts.toDF(side, f"text_{side}"), side)
    return pairs.filter(
        arrow_function(_are_similar, "boolean")("text_a", "text_b")
    ).select("a", "b")


def _are_similar(firsts: pa.Array, seconds: pa.Array) -> pa.Array:
    def shingle_texts(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks(texts):
            yield from iter_shingle_sets(block, SHINGLE_WORDS)

    def is_near_duplicate(a: np.ndarray, b: np.ndarray) -> bool:
        overlap = len(np.intersect1d(a, b, assume_unique=True))
        return overlap > 0 and SIMILARITY.is_similar(overlap, len(a), len(b))

    return pa.array(
        map(is_near_duplicate, shingle_texts(firsts), shingle_texts(seconds)),
        pa.bool_(),
    )


def _compute_lsh_bands(texts: pa.Array) -> pa.Array:
    multipliers = mix64(np.arange(1, BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)) | 1
    minhashes = np.zeros((len(texts), len(multipliers)), np.uint64)
    for row, shingles in zip(minhashes, iter_shingle_sets(texts, SHINGLE_WORDS)):
        if len(shingles):
            row[:] = (multipliers[:, None] * shingles.view(np.uint64)).min(axis=1)
    bands = mix64(minhashes + multipliers).reshape(-1, HASHES_PER_BAND).sum(axis=1)
    return to_list_array(BANDS * np.arange(len(texts) + 1), bands.view(np.int64))
