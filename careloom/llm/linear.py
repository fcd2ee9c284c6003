"""Logistic regression on a bounded sample, with support for soft (probabilistic) labels."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, exp, lit, zip_with

MAX_NEWTON_STEPS = 50
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format, with `values` at (`rows`, `columns`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "Sparse":
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    bias: float

    def logits(self, features: np.ndarray | Sparse) -> np.ndarray:
        return features @ self.weights + self.bias

    def logit_of(self, features: Column) -> Column:
        if not self.weights.any():
            return lit(self.bias)
        products = zip_with(
            features, lit(self.weights.tolist()), lambda x, weight: x * weight
        )
        return aggregate(products, lit(self.bias), lambda acc, product: acc + product)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def logit_to_probability(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray | float = 1.0,
    penalty: np.ndarray | float = 1.0,
) -> LinearModel:
    """Minimise the log loss weighted by `counts`, plus the L2 term `penalty * weight ** 2 / 2`.

    The bias is weakly regularised, so single-class or empty input still gives a finite model.
    """
    num_features = features.shape[1]
    ridge = np.append(np.broadcast_to(penalty, num_features), 0.01)

    def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss = ridge @ params**2 / 2
        gradient = ridge * params
        hessian = np.diag(ridge)
        for start in range(0, len(labels), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            x = np.column_stack([features[batch], np.ones(len(labels[batch]))])
            logits = x @ params
            sample_weights = np.broadcast_to(counts, len(labels))[batch]
            probs = sigmoid(logits)
            loss += sample_weights @ (np.logaddexp(0, logits) - labels[batch] * logits)
            gradient += x.T @ (sample_weights * (probs - labels[batch]))
            x *= np.sqrt(sample_weights * probs * (1 - probs))[:, None]
            hessian += x.T @ x
        return loss, gradient, hessian

    params = np.zeros(num_features + 1)
    loss, gradient, hessian = evaluate_objective(params)
    for _ in range(MAX_NEWTON_STEPS):
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-6:
            break
        while (trial := evaluate_objective(params - step))[0] > loss:
            step /= 2
        params -= step
        loss, gradient, hessian = trial
    return LinearModel(params[:-1], float(params[-1]))


def fit_sparse_logistic(
    features: Sparse, labels: np.ndarray, counts: np.ndarray
) -> LinearModel:
    """Fit like `fit_logistic`, with memory linear in the non-zeros, not quadratic in features."""
    ridge = np.append(np.ones(features.shape[1]), 0.01)
    transposed = features.transposed()

    def matvec(params: np.ndarray) -> np.ndarray:
        return features @ params[:-1] + params[-1]

    def rmatvec(row_values: np.ndarray) -> np.ndarray:
        return np.append(transposed @ row_values, row_values.sum())

    def compute_loss(params: np.ndarray) -> float:
        logits = matvec(params)
        return ridge @ params**2 / 2 + counts @ (
            np.logaddexp(0, logits) - labels * logits
        )

    params = np.zeros(len(ridge))
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(matvec(params))
        gradient = ridge * params + rmatvec(counts * (probs - labels))
        hessian_weights = counts * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: ridge * v + rmatvec(hessian_weights * matvec(v)), gradient
        )
        if step @ gradient < 1e-6:
            break
        current_loss = compute_loss(params)
        while compute_loss(params - step) > current_loss:
            step /= 2
        params -= step
    return LinearModel(params[:-1], float(params[-1]))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` by conjugate gradients. The operator must be positive definite."""
    x = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (squared_error := residual @ residual) > 1e-16 * (rhs @ rhs):
        product = matvec(direction)
        step_size = squared_error / (direction @ product)
        x = x + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_error * direction
    return x
