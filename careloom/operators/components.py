"""Connected components of a large, sparse graph."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from careloom.operators.joins import skew_safe_join
from careloom.storage import Scratch, materialise


def connected_components(
    edges: DataFrame, shortcuts: Callable[[DataFrame, int], DataFrame] | None = None
) -> DataFrame:
    """Return the `component` of each `node` that has an edge (`a`, `b`) to another node.

    A component is identified by one of its nodes. Each iteration maps every node to the node with
    the lowest hash among itself and its neighbours, then drops the resulting self-loops. Rehashing
    in each iteration shrinks the node count by a constant factor on average, so even a long chain
    needs only O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Neighbours are aggregated rather than collected, so high-degree nodes add no
    extra cost.

    `shortcuts` optionally maps an iteration's edges and seed to alternative edges that have the
    same components but contract faster.
    """
    edges = edges.filter(col("a") != col("b"))
    mappings = []
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        for seed in count():
            candidate_edges = shortcuts(edges, seed) if shortcuts else edges
            mappings.append(scratch.keep(_find_min_neighbour(candidate_edges, seed)))
            edges = scratch.keep(_contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break
        # Later mappings are smaller, so composing them in reverse keeps the joins small.
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _compose_mappings(mapping, components)
        return materialise(components.withColumnRenamed("home", "component"))


def node_hash(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _find_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(node_hash(endpoint, seed), col(endpoint).alias("home"))
        for endpoint in "ab"
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("_offer")
        )
        .groupBy("node")
        .agg(F.min("_offer")["home"].alias("home"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = skew_safe_join(
            edges.withColumnRenamed(endpoint, "node"), mapping, "node", "inner"
        )
        edges = joined.drop("node").withColumnRenamed("home", endpoint)
    return (
        edges.filter(col("a") != col("b"))
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    lookup = next_mapping.select(col("node").alias("home"), col("home").alias("_final"))
    return skew_safe_join(mapping, lookup, "home").select(
        "node", coalesce("_final", "home").alias("home")
    )
