"""Pairs of token sets that may overlap enough, by counts of hashed token groups.

Tokens are hashed into groups, and a set is the point of its group counts. Two sets
share at most the sum over groups of the smaller count. Points are packed into an R-tree
of leaves; the upper corners of two leaves bound all their pairs at once, so most leaf
pairs fall away before any points are compared.
"""

from __future__ import annotations

import numpy as np

GROUPS = 64
LEAF = 32
#: Groups for each token, at least, where two points are compared closely. With few groups,
#: tokens that two sets don't share would often count as shared.
PER_TOKEN = 2
#: Counts that are compared at once.
CHUNK = 1 << 22


def group_counts(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts per token group of each set in a list array, one row per set."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    cells = owner * GROUPS + (tokens[offsets[0]:offsets[-1]] & (GROUPS - 1))
    return np.bincount(cells, minlength=(len(offsets) - 1) * GROUPS).reshape(-1, GROUPS)


def may_reach(shared: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether ``shared`` common tokens give a Jaccard similarity of ``percent`` or more."""
    return (100 + percent) * shared >= percent * (size_a + size_b)


def near_pairs(counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of points whose bound reaches the similarity, found leaf by leaf."""
    order = np.lexsort((counts[:, 1], counts[:, 0], counts.sum(axis=1)))
    leaves = [order[i:i + LEAF] for i in range(0, len(order), LEAF)]
    upper = np.array([counts[leaf].max(axis=0) for leaf in leaves])
    sizes = counts.sum(axis=1)
    smallest = np.array([sizes[leaf].min() for leaf in leaves])
    left, right = [], []
    for i, leaf in enumerate(leaves):
        bound = np.minimum(upper[i], upper[i:]).sum(axis=1)
        for j in i + np.flatnonzero(may_reach(bound, smallest[i], smallest[i:], percent)):
            other = leaves[j]
            shared = np.minimum(counts[leaf][:, None], counts[other][None]).sum(axis=2)
            a, b = np.nonzero(may_reach(shared, sizes[leaf][:, None], sizes[other][None], percent))
            keep = a < b if i == j else slice(None)
            left.append(leaf[a[keep]])
            right.append(other[b[keep]])
    return np.concatenate(left), np.concatenate(right)


def fine_counts(tokens: np.ndarray) -> np.ndarray:
    """Counts in as many groups as the set needs, a power of two times ``GROUPS``."""
    groups = max(GROUPS, 1 << (len(tokens) * PER_TOKEN).bit_length())
    return np.bincount((tokens & (groups - 1)).astype(np.int64), minlength=groups)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same tokens counted in fewer groups."""
    return counts if len(counts) == groups else counts.reshape(-1, groups).sum(axis=0, dtype=np.uint32)


def shared_at_most(points: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many tokens the sets of each index pair can share, by the finest groups that
    both are counted in."""
    groups = np.array([len(point) for point in points])
    common, shared = np.minimum(groups[a], groups[b]), np.zeros(len(a), dtype=np.int64)
    for n in np.unique(common):
        pairs = np.flatnonzero(common == n)
        used, place = np.unique(np.concatenate([a[pairs], b[pairs]]), return_inverse=True)
        counts = np.stack([folded(points[i], n) for i in used])
        left, right = place[:len(pairs)], place[len(pairs):]
        for part in np.array_split(np.arange(len(pairs)), -(-len(pairs) * n // CHUNK)):
            shared[pairs[part]] = np.minimum(counts[left[part]], counts[right[part]]).sum(axis=1)
    return shared
