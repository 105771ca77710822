"""Prefix signatures built from token combinations (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016).

Tokens are sorted by ascending frequency and divided into classes. A class 1 token is a signature by itself. Class k
tokens are hash-partitioned into groups, and every k-combination within a group is a signature. Two sets with no common
signature share at most k - 1 tokens per group, so the group's other tokens are unmatched. The prefix is extended until
too many tokens would be unmatched for the sets to meet the similarity threshold.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_SIGNATURE_SPACE_SIZE = 2**63


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter for a Jaccard similarity of at least ``percent`` percent.

    A token's class is one plus the number of ``class_bounds`` that its frequency exceeds.
    """

    percent: int = 75
    class_bounds: tuple[int, ...] = (16, 1024)

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError(f"percent must lie between 1 and 100, not {self.percent}")

    def least_overlap(self, size):
        """Return the minimum number of tokens a set of this size must share with a similar set."""
        return -(-self.percent * size // 100)

    def signatures(
        self, size: int, tokens: np.ndarray, frequencies: np.ndarray
    ) -> dict[int, int]:
        """Map each signature of a set to the maximum size of a similar set that shares no earlier signature.

        ``tokens`` holds the tokens shared with other sets, rarest first. The set's unique tokens precede them in the
        prefix.
        """
        classes = 1 + np.searchsorted(self.class_bounds, frequencies)
        min_overlap = self.least_overlap(size)
        size_bounds = {}
        for num_groups in self._group_counts(size):
            max_overlap = len(tokens)
            tokens_by_group = defaultdict(list)
            for token, k in zip(
                tokens.tolist(), classes.tolist() if num_groups else [1] * len(tokens)
            ):
                if max_overlap < min_overlap:
                    break
                max_partner_size = (
                    100 + self.percent
                ) * max_overlap // self.percent - size
                group = tokens_by_group[k, token % num_groups] if k > 1 else []
                for other_tokens in combinations(group, k - 1):
                    signature = sum(other_tokens, token) % _SIGNATURE_SPACE_SIZE
                    size_bounds[signature] = max(
                        max_partner_size, size_bounds.get(signature, 0)
                    )
                group.append(token)
                max_overlap -= len(group) >= k
        return size_bounds

    def _group_counts(self, size: int) -> list[int]:
        """Return the group counts for this set and any smaller match, since a pair uses the smaller set's count."""
        min_groups = self._group_count(self.least_overlap(size))
        max_groups = self._group_count(size)
        return [
            count
            for shift in range(max_groups.bit_length() + 1)
            if (count := max_groups >> shift) >= min_groups
        ]

    def _group_count(self, size: int) -> int:
        """Return the largest group count that lets the prefix terminate, rounded down to a power of two.

        Zero means that only single-token signatures are used.
        """
        allowed_overlap_per_group = sum(range(len(self.class_bounds) + 1))
        max_groups = (
            (self.least_overlap(size) - 1) // allowed_overlap_per_group
            if allowed_overlap_per_group
            else 0
        )
        return 1 << max_groups.bit_length() >> 1
