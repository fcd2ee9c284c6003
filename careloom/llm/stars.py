"""Partition-local star contraction to reduce the iterations needed for connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careloom.llm.frames import ship_library
from careloom.operators.components import node_hash

LINKS_PER_TASK = 250_000


def as_stars(links: DataFrame, seed: int) -> DataFrame:
    """Rewrite edges (`a`, `b`) as local star graphs, preserving the connected components.

    Each task finds the components of its own edges and connects every node directly to the node
    with the smallest hash in its local component.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= LINKS_PER_TASK:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    ship_library(links.sparkSession)
    hashed_edges = links.select(
        "a", "b", *(node_hash(side, seed).alias(f"hash_{side}") for side in "ab")
    )
    num_partitions = 1 + links.count() // LINKS_PER_TASK
    return hashed_edges.coalesce(num_partitions).mapInArrow(
        contract_partition, "a long, b long"
    )


def _to_star_edges(links: pa.RecordBatch) -> pa.RecordBatch:
    hashes = np.concatenate([links["hash_a"], links["hash_b"]])
    _, first_indices, ranks = np.unique(hashes, return_index=True, return_inverse=True)
    endpoints = ranks.reshape(2, -1)
    roots = np.arange(len(first_indices))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    nodes = np.concatenate([links["a"], links["b"]])[first_indices]
    return pa.record_batch({"a": nodes, "b": nodes[roots]})
