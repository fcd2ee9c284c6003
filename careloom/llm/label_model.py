"""A generative label model that infers the true label from the votes of noisy labeling functions.

Given the true label, each labeling function (LF) fires with its own probability, which may also
depend on one other LF. These dependencies form a maximum-likelihood tree (Chow and Liu, 1968), so
correlated LFs aren't double-counted. Expectation-maximisation learns the tree and the probabilities
from the frequency of each vote pattern. Known labels are used when available but are not required.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

from careloom.llm.linear import sigmoid

MAX_STEPS = 200
TOLERANCE = 1e-6
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class LabelModel:
    """A fitted model with joint probabilities in `tables[label, LF, parent's vote, LF's vote]`.

    An LF with no dependency is its own parent.
    """

    parents: np.ndarray
    tables: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of 0/1 votes."""
        lf_indices = np.arange(len(self.parents))
        priors = self.tables[:, 0].sum(axis=(1, 2))
        log_likelihood = np.log(self._chances())[
            :, lf_indices, votes[:, self.parents], votes
        ].sum(axis=2)
        return sigmoid(
            log_likelihood[1] - log_likelihood[0] + np.log(priors[1] / priors[0])
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that the label is 1 when it fires."""
        fire_probs = self.tables[..., 1].sum(axis=2)
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The correlation between each LF's votes and its parent's, indexed by label and LF."""
        variance_product = self.tables.sum(axis=2).prod(axis=2) * self.tables.sum(
            axis=3
        ).prod(axis=2)
        return np.linalg.det(self.tables) / np.sqrt(variance_product)

    def _chances(self) -> np.ndarray:
        """Return the conditional probability of each vote, given the label and the parent's vote.

        Where an LF would be more likely to fire under label 0, both labels share a pooled
        probability. Otherwise label 0 could absorb a whole category of documents by explaining
        their votes as correlated errors.
        """
        tables = self.tables.copy()
        is_root = self.parents == np.arange(len(self.parents))
        tables[:, is_root] = tables[:, is_root].sum(axis=2, keepdims=True)
        fire_probs = tables[..., 1:] / tables.sum(axis=3, keepdims=True)
        tables = np.where(fire_probs[0] > fire_probs[1], tables.sum(axis=0), tables)
        return tables / tables.sum(axis=3, keepdims=True)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    unlinked: Sequence[int] = (),
) -> LabelModel:
    """Fit a label model to rows of 0/1 `votes`, where a 1 is evidence for label 1.

    Each row occurs `counts` times, and `labels` holds its label, or NaN if unknown.

    List in `unlinked` any LF that aggregates the others. In the dependency tree it would explain
    all of their agreement, leaving no signal for the latent label.
    """
    is_unlabeled = np.isnan(labels)
    posterior = np.where(is_unlabeled, 1 - 0.5 ** votes.sum(axis=1), labels)
    for _ in range(MAX_STEPS):
        model = _estimate_parameters(
            votes, np.stack([1 - posterior, posterior]) * counts, unlinked
        )
        previous = posterior
        posterior = np.where(is_unlabeled, model.posterior(votes), labels)
        if counts @ np.abs(posterior - previous) <= TOLERANCE * counts.sum():
            break
    return model


def _estimate_parameters(
    votes: np.ndarray, counts_by_label: np.ndarray, unlinked: Sequence[int]
) -> LabelModel:
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * num_lfs)
        .astype(float)
    )
    joint = np.stack([(one_hot.T * counts) @ one_hot for counts in counts_by_label])
    # Smooth in proportion to each label's total, so an LF that never fires stays uninformative.
    label_totals = counts_by_label.sum(axis=1) + 1
    joint += PSEUDO_COUNT * (label_totals / label_totals.min())[:, None, None]
    joint = joint.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
    joint = joint / joint[:, 0, 0].sum()
    marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
        axis=4, keepdims=True
    )
    ratios = joint * joint.sum(axis=(3, 4), keepdims=True) / marginal_product
    parents = _max_spanning_tree((joint * np.log(ratios)).sum(axis=(0, 3, 4)), unlinked)
    return LabelModel(parents, joint[:, parents, np.arange(num_lfs)])


def _max_spanning_tree(weights: np.ndarray, unlinked: Sequence[int]) -> np.ndarray:
    parents = np.arange(len(weights))
    unvisited = [node for node in range(len(weights)) if node not in unlinked]
    visited = unvisited[:1]
    while unvisited := [node for node in unvisited if node not in visited]:
        parent, child = max(product(visited, unvisited), key=lambda edge: weights[edge])
        parents[child] = parent
        visited.append(child)
    return parents
