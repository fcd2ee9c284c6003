"""Cluster similar sets into groups without pairwise comparisons inside a group.

Sets that share a signature are candidates and are verified on their full contents. Each set is first
compared with one pivot per signature, which merges a large cluster of near-duplicates in linear time.
Only groups that remain separate are then compared, one block of members at a time. No edge is missed.
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from careloom.llm.frames import arrow_function
from careloom.llm.prefix_filter import PrefixFilter
from careloom.llm.stars import as_stars
from careloom.operators.components import connected_components
from careloom.operators.joins import skew_safe_join
from careloom.storage import Scratch

# Pivot passes stop once the pending comparisons per index entry fall to this limit, or after two
# passes that fail to halve them.
COMPARISONS_PER_ENTRY = 64
MAX_STALLED_PASSES = 2

# Approximate number of shingles per block when a group is split for cross-group comparison.
BLOCK_SHINGLES = 16_384


def cluster_similar_sets(
    sets: DataFrame, similarity: PrefixFilter, scratch: Scratch
) -> DataFrame:
    """Assign each `node` to a `group`, merging groups until no similar pair spans two of them.

    `sets` has one row per `node`, with its set `size`, the `shingles` it shares with other nodes
    (rarest first), and their document frequencies (`holders`). The result is stored in `scratch`.
    """
    groups = sets.select("node", col("node").alias("group"))
    # The smaller set of a similar pair always has `leads` set: its overlap bound (`reach`) meets
    # the threshold against a set of the same size.
    is_leader = similarity.is_similar(col("reach"), col("size"), col("size"))
    entries = scratch.keep(
        _build_signature_index(sets, similarity).withColumn("leads", is_leader)
    )
    comparison_budget = COMPARISONS_PER_ENTRY * entries.count()
    prev_pending, stalled_passes = float("inf"), 0
    for seed in count():
        entries = scratch.keep(_find_unresolved_entries(entries, seed))
        [pending] = entries.agg(F.sum("rivals")).first()
        if not pending:
            return groups
        stalled_passes += 2 * pending > prev_pending
        is_final_pass = (
            seed > 0
            and pending <= comparison_budget
            or stalled_passes == MAX_STALLED_PASSES
        )
        if is_final_pass:
            pairs, blocks = _build_cross_group_candidates(
                entries, sets, similarity, scratch
            )
        else:
            pairs, blocks = _build_pivot_candidates(entries, sets)
        edges = scratch.keep(_verified(pairs, blocks, similarity))
        entries = entries.filter(col("node") != col("other.node")).drop(
            "other", "rivals"
        )
        if not edges.isEmpty():
            merges = connected_components(edges, shortcuts=as_stars)
            groups = scratch.keep(_apply_group_merges(groups, merges))
            entries = _apply_group_merges(entries, merges)
        if is_final_pass:
            return groups
        prev_pending = pending


def _build_signature_index(sets: DataFrame, similarity: PrefixFilter) -> DataFrame:
    """Build one index entry per node and `signature`, with an upper bound on overlap (`reach`)."""

    def compute_signatures(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (
                similarity.signatures(*(cell.as_py() for cell in row))
                for row in zip(*batch)
            )
            while chunk := list(islice(rows, 256)):
                yield pa.array(chunk, pa.map_(pa.int64(), pa.int64()))

    entries = arrow_function(compute_signatures, "map<long, long>")(
        "size", "shingles", "holders"
    )
    return sets.select(
        "node",
        col("node").alias("group"),
        "size",
        explode(entries).alias("signature", "reach"),
    )


def _find_unresolved_entries(entries: DataFrame, seed: int) -> DataFrame:
    """Return the index entries whose signature spans multiple groups.

    Adds `other`, the signature's pivot, and `rivals`, the mean number of leader entries in other
    groups. The latter is the per-entry cost of an exhaustive comparison.
    """
    pivot_hash = when(col("leads"), xxhash64(lit(seed), "node"))
    group_stats = entries.groupBy("signature", "group").agg(
        F.count("*").cast("double").alias("members"),
        count_if("leads").alias("leaders"),
        F.min(pivot_hash).alias("draw"),
        min_by(struct("node", "group", "size", "reach"), pivot_hash).alias("other"),
    )
    same_group_leaders = F.sum(col("members") * col("leaders")) / F.sum("members")
    unresolved_signatures = (
        group_stats.groupBy("signature")
        .agg(
            min_by("other", "draw").alias("other"),
            (F.sum("leaders") - same_group_leaders).alias("rivals"),
        )
        .filter("rivals > 0")
    )
    return skew_safe_join(entries, unresolved_signatures, "signature", "inner")


def _build_pivot_candidates(
    entries: DataFrame, sets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build entry-to-pivot candidate pairs and single-node blocks for `_verified`."""
    pairs = entries.filter(col("group") != col("other.group")).withColumns(
        {
            "block": col("node"),
            "other": col("other").withField("block", col("other.node")),
        }
    )
    singleton = array(struct("size", "shingles")).alias("sets")
    return pairs, sets.select(col("node").alias("block"), singleton)


def _build_cross_group_candidates(
    entries: DataFrame, sets: DataFrame, similarity: PrefixFilter, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Build pairs and blocks for `_verified`, pairing blocks across groups by shared signature.

    Blocks are first joined to group-level aggregates, so same-group pairs are never generated.
    """
    members = entries.select("node", "group", "size").distinct()
    block_counts = members.groupBy("group").agg(
        ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts")
    )
    block_key = struct("parts", "group", pmod(xxhash64("node"), "parts").alias("part"))
    block_assignments = scratch.keep(
        skew_safe_join(members, block_counts, "group", "inner").select(
            "node", block_key.alias("block")
        )
    )
    bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
    block_index = scratch.keep(
        entries.join(block_assignments, "node")
        .groupBy("signature", "group", "block")
        .agg(*bounds, bool_or("leads").alias("leads"))
    )
    leaders = block_index.filter("leads").withColumn("rival", col("group"))
    group_bounds = leaders.groupBy("signature", "rival").agg(
        struct(*bounds).alias("other")
    )
    other = struct("block", "group", "size", "reach").alias("other")
    pairs = (
        skew_safe_join(block_index, group_bounds, "signature", "inner")
        .filter((col("group") != col("rival")) & _can_meet_threshold(similarity))
        .drop("other")
        .join(leaders.select("signature", "rival", other), ["signature", "rival"])
    )
    block_sets = collect_list(struct("size", "shingles")).alias("sets")
    return pairs, sets.join(block_assignments, "node").groupBy("block").agg(block_sets)


def _can_meet_threshold(similarity: PrefixFilter) -> Column:
    max_overlap = least("reach", "other.reach")
    return similarity.is_similar(max_overlap, col("size"), col("other.size"))


def _verified(
    pairs: DataFrame, blocks: DataFrame, similarity: PrefixFilter
) -> DataFrame:
    """Return group edges (`a`, `b`) for the candidate block pairs that contain two similar sets."""

    def verify_pairs(left_blocks: pa.Array, right_blocks: pa.Array) -> pa.Array:
        matches = [
            _any_similar(a.values, b.values, similarity)
            for a, b in zip(left_blocks, right_blocks)
        ]
        return pa.array(matches, pa.bool_())

    # Blocks from small groups sort first, and only the first block's sets are shuffled with the pair.
    endpoints = [struct("block", "group"), struct("other.block", "other.group")]
    pairs = (
        pairs.filter(_can_meet_threshold(similarity))
        .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .distinct()
    )
    for side in "ab":
        side_blocks = blocks.withColumnRenamed("sets", f"sets_{side}")
        pairs = skew_safe_join(
            pairs.withColumn("block", col(side)["block"]), side_blocks, "block", "inner"
        )
    matched_pairs = pairs.filter(
        arrow_function(verify_pairs, "boolean")("sets_a", "sets_b")
    )
    return matched_pairs.select(col("a.group").alias("a"), col("b.group").alias("b"))


def _any_similar(
    left: pa.StructArray, right: pa.StructArray, similarity: PrefixFilter
) -> bool:
    """Check two blocks for a similar pair, computing all overlaps in one incidence matrix product."""
    shingle_lists = [block.field("shingles") for block in (left, right)]
    shingles = [list_array.flatten() for list_array in shingle_lists]
    common_shingles = shingles[1].filter(pc.is_in(shingles[1], shingles[0])).unique()

    def build_incidence_matrix(sets: pa.Array, flat_shingles: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(sets), len(common_shingles) + 1))
        row_indices = np.repeat(np.arange(len(sets)), sets.value_lengths())
        matrix[
            row_indices, pc.index_in(flat_shingles, common_shingles).fill_null(-1)
        ] = 1
        return matrix[:, :-1]

    left_matrix, right_matrix = map(build_incidence_matrix, shingle_lists, shingles)
    left_sizes, right_sizes = (
        block.field("size").to_numpy() for block in (left, right)
    )
    return bool(
        similarity.is_similar(
            left_matrix @ right_matrix.T, left_sizes[:, None], right_sizes
        ).any()
    )


def _apply_group_merges(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.withColumnRenamed("node", "group"), "group", "left")
    return joined.withColumn("group", coalesce("component", "group")).drop("component")
