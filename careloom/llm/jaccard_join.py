"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

1. Collapse documents with identical shingle sets into one node, so duplicates add no further work.
2. Prune nodes whose prefixes (`head`) overlap too little with all other prefixes to match.
3. Count and sort the shingles of the remaining nodes, and generate signatures with `PrefixFilter`.
4. Verify nodes that share a signature and find connected components with `cluster_similar_sets`.

No step introduces false negatives. Shingles are represented as 64-bit hashes throughout.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
)

from careloom.llm.blocks import TokenizedTexts, to_struct_array, distinct, mix64
from careloom.llm.frames import (
    document_key,
    map_texts,
    unpack_rows,
    pack_rows,
    working_folder,
)
from careloom.llm.prefix_filter import PrefixFilter
from careloom.llm.set_linking import cluster_similar_sets
from careloom.operators.bloom import KeyFilter
from careloom.operators.joins import skew_safe_join
from careloom.storage import Scratch, materialise

LONG_LIST_TYPE = pa.list_(pa.int64())


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: PrefixFilter = PrefixFilter(percent=80),
) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` and `is_first` for each row of `docs`.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of `shingle_words` words; a shorter document forms a single shingle. `component_id` is
    the smallest `doc_id` in the connected component, and `is_first` flags that document.

    Text that is null or has no words has no shingles and matches nothing. Duplicate rows get
    identical results, and different texts with the same ID are separate documents. Null IDs sort
    last, so `component_id` is null only if the component has no other ID.
    """
    return _groups(docs, shingle_words, similarity).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: PrefixFilter = PrefixFilter(percent=80),
) -> DataFrame:
    """Keep one copy of the first document per `near_duplicate_groups` group, with all columns."""
    duplicate_keys = materialise(
        _groups(docs, shingle_words, similarity)
        .groupBy("key", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    # Most documents have no duplicates, and the Bloom filter lets them skip the shuffle.
    rows = pack_rows(docs, document_key())
    is_candidate = KeyFilter(duplicate_keys, "key").might_hold("key")
    key_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    deduplicated = (
        rows.filter(is_candidate)
        .withColumn("copy", row_number().over(key_window))
        .filter("copy = 1")
    )
    representatives = deduplicated.drop("copy").join(
        duplicate_keys.filter("NOT is_first"), "key", "left_anti"
    )
    return unpack_rows(rows.filter(~is_candidate).unionByName(representatives))


def _groups(docs: DataFrame, width: int, similarity: PrefixFilter) -> DataFrame:
    texts = docs.select("doc_id", document_key(), "text")
    summary = map_texts(
        partial(_summarise_shingle_sets, width=width, similarity=similarity),
        "digest binary, size long, head array<long>, spare long",
    )
    with working_folder(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as prefix_scratch:
            members = prefix_scratch.keep(
                texts.select("doc_id", "key", inline(array(summary)))
            )
            nodes = prefix_scratch.keep(
                members.filter("size > 0")
                .groupBy("digest")
                .agg(
                    F.min(struct("key", "doc_id", "size", "spare", "head")).alias(
                        "first"
                    )
                )
                .select(
                    "digest", "first.*", monotonically_increasing_id().alias("node")
                )
            )
            members, nodes = scratch.keep(members.drop("head")), scratch.keep(
                _flag_candidates(nodes)
            )
        candidates = nodes.filter("is_suspect").select("key", "node", "size")
        prefiltered_texts = texts.filter(
            KeyFilter(candidates, "key").might_hold("key")
        ).drop("doc_id")
        candidates = scratch.keep(
            prefiltered_texts.join(candidates, "key").dropDuplicates(["node"])
        )
        shingle_sets = scratch.keep(
            _find_shared_shingles(candidates, width, similarity)
        )
        groups = cluster_similar_sets(shingle_sets, similarity, scratch)
        return materialise(_assign_component_ids(members, nodes, groups))


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = _hash_shingles(hashes, width)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            yield distinct(shingles[start : end - width + 1])
        else:
            yield _hash_shingles(hashes[start:end], max(end - start, 1))


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    weighted_sums = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset, weight in enumerate(
        mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        weighted_sums += weight * word_hashes[offset : offset + len(weighted_sums)]
    return mix64(weighted_sums).view(np.int64)


def _summarise_shingle_sets(
    texts: pa.Array, width: int, similarity: PrefixFilter
) -> pa.Array:
    """Return each set's digest, size, hash-ordered prefix and limit on unshared prefix shingles."""
    shingle_sets = list(iter_shingle_sets(texts, width))
    prefix_bounds = [similarity.head(len(shingles)) for shingles in shingle_sets]
    return to_struct_array(
        digest=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
        size=[len(shingles) for shingles in shingle_sets],
        head=pa.array(
            [
                shingles[:length]
                for shingles, (length, _) in zip(shingle_sets, prefix_bounds)
            ],
            LONG_LIST_TYPE,
        ),
        spare=[length - min_overlap for length, min_overlap in prefix_bounds],
    )


def _flag_candidates(nodes: DataFrame) -> DataFrame:
    unshared_counts = (
        nodes.select("node", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    return (
        nodes.join(unshared_counts, "node", "left")
        .withColumn("is_suspect", coalesce("unshared", lit(0)) <= col("spare"))
        .drop("head", "unshared", "spare")
    )


def _find_shared_shingles(
    candidates: DataFrame, width: int, similarity: PrefixFilter
) -> DataFrame:
    """Return each node's shared `shingles`, rarest first, and their node counts (`holders`)."""
    shingles = map_texts(
        lambda texts: pa.array(iter_shingle_sets(texts, width), LONG_LIST_TYPE),
        "array<long>",
    )
    postings = candidates.select("node", explode(shingles).alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        skew_safe_join(postings, shared_shingles, "shingle", "inner")
        .repartition("node")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("holders", "shingle"))).alias("shared"))
        .join(candidates.select("node", "size"), "node")
        .filter(100 * size("shared").cast("long") >= similarity.percent * col("size"))
        .select(
            "node", "size", col("shared.shingle").alias("shingles"), "shared.holders"
        )
    )


def _assign_component_ids(
    members: DataFrame, nodes: DataFrame, groups: DataFrame
) -> DataFrame:
    current_doc = struct("key", "doc_id")
    grouped = nodes.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )
    representatives = grouped.groupBy("group").agg(F.min(current_doc).alias("first"))
    digest_lookup = skew_safe_join(
        grouped.select("digest", "group"), representatives, "group", "inner"
    )
    representative = coalesce("first", current_doc)
    return members.join(digest_lookup, "digest", "left").select(
        "key",
        "doc_id",
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        (representative["key"] == col("key")).alias("is_first"),
    )
