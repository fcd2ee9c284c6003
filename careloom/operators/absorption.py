"""Expected total rewards in absorbing Markov chains.

The totals solve `total - P total = gain`, where `P` is the sparse transition matrix and `gain` is
the reward per visit. GMRES (Saad and Schultz, 1986) needs one join against the transitions per
iteration. Fixed-point iteration would take thousands of iterations on chains with loops; with
GMRES a loop costs one or two, however low its exit probability.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    lit,
    posexplode,
    sqrt,
    transform,
    when,
    zip_with,
)

from careloom.operators.joins import skew_safe_join
from careloom.storage import Scratch, materialise

# A system has converged when no residual exceeds this fraction of the largest total.
TOLERANCE = 1e-13

# Rounding error limits the progress of one cycle, so GMRES restarts from the true residual. The
# iteration limit doubles on each restart to prevent stagnation.
CYCLE_RESIDUAL_REDUCTION = 1e-7
FIRST_CYCLE_PASSES = 32


def compute_expected_totals(
    states: DataFrame, moves: DataFrame, reward_cols: Sequence[str]
) -> DataFrame:
    """Compute the expected total of each reward until absorption, for each starting `state`.

    `states` has one row per state, with its rewards per visit. `moves` has one row per transition
    (`state`, `to`), with its `probability`; the remaining probability mass is absorbed. A state
    with no reachable reward gets exactly zero. Each iteration collects only a few sums.
    """
    systems = range(len(reward_cols))
    with Scratch(states.sparkSession) as scratch:
        moves = scratch.keep(moves)
        rows = states.select(
            "state",
            *(
                col(reward_cols[s]).alias(f"{prefix}{s}")
                for prefix in ("gain", "rest")
                for s in systems
            ),
            *(lit(0.0).alias(f"total{s}") for s in systems),
        )
        rows, max_iter = scratch.keep(rows), FIRST_CYCLE_PASSES
        while residual_norms := _get_unconverged_residual_norms(rows, systems):
            updated = _run_gmres_cycle(rows, moves, residual_norms, max_iter, scratch)
            with_images = _with_images(
                updated, moves, {s: col(f"total{s}") for s in systems}
            )
            residuals = {
                f"rest{s}": col(f"gain{s}") - col(f"image{s}") for s in systems
            }
            rows, max_iter = (
                scratch.keep(with_images.withColumns(residuals).select(rows.columns)),
                2 * max_iter,
            )
        totals = [col(f"total{s}").alias(reward_cols[s]) for s in systems]
        return materialise(rows.select("state", *totals))


def _get_unconverged_residual_norms(
    rows: DataFrame, systems: range
) -> dict[int, float]:
    """Return the L2 norm of the residual for each system that has not converged."""
    norms = [
        when(
            F.max(F.abs(f"rest{s}")) > TOLERANCE * F.max(F.abs(f"total{s}")),
            sqrt(F.sum(col(f"rest{s}") ** 2)),
        )
        for s in systems
    ]
    return {s: norm for s, norm in enumerate(rows.agg(*norms).first()) if norm}


def _run_gmres_cycle(
    rows: DataFrame,
    moves: DataFrame,
    residual_norms: dict[int, float],
    max_iter: int,
    scratch: Scratch,
) -> DataFrame:
    """Build an orthonormal Krylov basis per residual and update the totals by least squares."""
    rows = rows.withColumns(
        {
            f"basis{s}": array(col(f"rest{s}") / norm)
            for s, norm in residual_norms.items()
        }
    )
    hessenbergs = {s: np.zeros((max_iter + 1, max_iter)) for s in residual_norms}
    for size in range(1, max_iter + 1):
        latest_vectors = {s: element_at(f"basis{s}", -1) for s in hessenbergs}
        rows = scratch.keep(_with_images(rows, moves, latest_vectors))
        for s, (*coeffs, squared_norm) in _compute_inner_products(
            rows, list(hessenbergs)
        ).items():
            orthogonal_norm = np.sqrt(max(squared_norm - np.dot(coeffs, coeffs), 0))
            hessenberg = hessenbergs[s][: size + 1, :size]
            target = np.eye(size + 1)[0]
            hessenberg[:, -1] = [*coeffs, orthogonal_norm]
            weights = np.linalg.lstsq(hessenberg, target)[0]
            relative_residual = min(
                np.linalg.norm(target - hessenberg @ weights),
                orthogonal_norm / np.sqrt(squared_norm),
            )
            if size == max_iter or relative_residual <= CYCLE_RESIDUAL_REDUCTION:
                correction = _linear_combination(
                    f"basis{s}", residual_norms[s] * weights
                )
                rows = rows.withColumn(f"total{s}", col(f"total{s}") + correction)
                del hessenbergs[s]
            else:
                next_vector = (
                    col(f"image{s}") - _linear_combination(f"basis{s}", coeffs)
                ) / float(orthogonal_norm)
                rows = rows.withColumn(
                    f"basis{s}", array_append(f"basis{s}", next_vector)
                )
        if not hessenbergs:
            break
    return rows


def _with_images(
    rows: DataFrame, moves: DataFrame, vectors: dict[int, Column]
) -> DataFrame:
    """Add a column with the image `v - P v` of each system's vector `v`."""
    vector_cols = [vector.alias(f"v{s}") for s, vector in vectors.items()]
    targets = rows.select(col("state").alias("to"), *vector_cols)
    weighted_sums = [
        F.sum(col("probability") * col(f"v{s}")).alias(f"onward{s}") for s in vectors
    ]
    products = (
        skew_safe_join(moves, targets, "to", "inner")
        .groupBy("state")
        .agg(*weighted_sums)
    )
    images = {
        f"image{s}": v - coalesce(f"onward{s}", lit(0.0)) for s, v in vectors.items()
    }
    return (
        rows.join(products, "state", "left")
        .withColumns(images)
        .drop(*products.columns[1:])
    )


def _compute_inner_products(
    rows: DataFrame, systems: list[int]
) -> dict[int, list[float]]:
    """Return the inner products of each system's image with its basis vectors, then with itself."""

    def elementwise_products(s: int) -> Column:
        image = col(f"image{s}")
        return transform(array_append(f"basis{s}", image), lambda value: value * image)

    sums = (
        rows.select(
            posexplode(array(*map(elementwise_products, systems))).alias(
                "system", "products"
            )
        )
        .select("system", posexplode("products").alias("place", "product"))
        .groupBy("system", "place")
        .sum("product")
    )
    inner_products = {s: [] for s in systems}
    for system_index, _, value in sorted(sums.collect()):
        inner_products[systems[system_index]].append(value)
    return inner_products


def _linear_combination(basis_col: str, weights: Sequence[float]) -> Column:
    factors = lit([float(weight) for weight in weights])
    terms = zip_with(basis_col, factors, lambda value, factor: value * factor)
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
