"""Prefix filtering: choose which tokens to index so that any two similar sets share a signature.

Based on Wang et al., "Local similarity search for unstructured text" (2016). Tokens are sorted in
one global order, rarest first. If at most `m` of a set's tokens may be missing from a match, the
two must share one of its first `m + 1`. Frequent tokens have poor selectivity on their own, so they
are indexed in combinations of `k`: of `c` such tokens a match either shares `k` or misses
`c - k + 1`, and the prefix is extended until these misses add up to more than `m`.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

# The extended prefix adds one token to the standard prefix per this many tokens in the set.
PREFIX_MARGIN = 12


@dataclass(frozen=True)
class PrefixFilter:
    """A prefix filter for a Jaccard similarity of at least `percent`.

    Tokens found in at least `class_bounds[0]` sets are indexed in pairs, from `class_bounds[1]` in
    triples, and so on. The bounds affect only the number of candidates. A lower `percent` produces
    more combinations per frequency class, so use fewer bounds with a low threshold.
    """

    percent: int = 80
    class_bounds: tuple[int, ...] = (16, 4096)

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")

    def is_similar(self, overlap, size, other_size):
        """Check if `overlap` meets the threshold for these sizes. Accepts numbers or columns."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def least_overlap(self, size: int) -> int:
        return -(-self.percent * size // 100)

    def head(self, size: int) -> tuple[int, int]:
        """Return the extended prefix length and the overlap required with a match's own.

        This holds for any global token order: the j-th common token of two similar sets is at most
        `m` positions past position j, where `m` is the number of tokens allowed to be missing.
        """
        min_match_size = self.least_overlap(size)
        prefix_length = min(size, size - min_match_size + 1 + size // PREFIX_MARGIN)
        return prefix_length, 1 + min_match_size // PREFIX_MARGIN

    def signatures(
        self, size: int, tokens: Sequence[int], frequencies: Sequence[int]
    ) -> dict[int, int]:
        """Map each signature of a set to the maximum overlap if it is the first one shared.

        `tokens` are those that also occur in other sets, rarest first, and `frequencies` gives the
        number of sets containing each. Tokens unique to this set sort first and need no signature.
        """
        classes = [
            1 + bisect_right(self.class_bounds, frequency) for frequency in frequencies
        ]
        max_overlaps: dict[int, int] = {}
        # A pair is matched using its smaller set's group count, so cover every possible count.
        num_groups = self._groups(self.least_overlap(size))
        while num_groups <= self._groups(size):
            for signature, max_overlap in self._combinations(
                size, tokens, classes, num_groups
            ):
                max_overlaps[signature] = max(
                    max_overlap, max_overlaps.get(signature, 0)
                )
            num_groups = 2 * num_groups or 1
        return max_overlaps

    def _groups(self, size: int) -> int:
        """Return the number of hash groups per class, or 0 if the set is too small to combine.

        Tokens combine only within a group, so the signature count is linear in the set size. Each
        group uses up to `k - 1` tokens before it tightens the overlap bound, and the set must be
        large enough to cover this overhead for all groups.
        """
        min_overlap = self.least_overlap(size)
        overhead = max(1, sum(range(len(self.class_bounds) + 1)))
        max_groups = min(size - min_overlap + 1, (min_overlap - 1) // overhead)
        return (1 << max_groups.bit_length()) >> 1

    def _combinations(
        self, size: int, tokens: Sequence[int], classes: Sequence[int], num_groups: int
    ) -> Iterator[tuple[int, int]]:
        max_overlap = len(tokens)
        min_overlap = self.least_overlap(size)
        tokens_by_group = defaultdict(list)
        for token, k in zip(tokens, classes):
            if max_overlap < min_overlap:
                return
            if k == 1 or not num_groups:
                yield token, max_overlap
                max_overlap -= 1
                continue
            group_tokens = tokens_by_group[k, token % num_groups]
            for other_tokens in combinations(group_tokens, k - 1):
                yield reduce(xor, other_tokens, token), max_overlap
            group_tokens.append(token)
            max_overlap -= len(group_tokens) >= k
