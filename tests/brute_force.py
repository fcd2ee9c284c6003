"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import defaultdict
from collections.abc import Hashable, Iterable


def groups_linked_by(edges: Iterable[tuple[Hashable, Hashable]]) -> list[set]:
    """Return the connected components of an undirected graph."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components.append(component)
        unvisited -= component
    return components


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, counting ties as half."""
    counts = defaultdict(lambda: [0, 0])
    for label, score in zip(labels, scores):
        counts[score][label] += 1
    negatives_below = concordant_pairs = 0
    for _, (negatives, positives) in sorted(counts.items()):
        concordant_pairs += positives * (negatives_below + negatives / 2)
        negatives_below += negatives
    return concordant_pairs / negatives_below / sum(labels)
