"""Set similarity self-join by dual traversal of a signature tree, for a bounded number of sets.

Each leaf stores one set as a token bitmap. Each internal node stores the bitwise OR of the bitmaps
in its subtree and bounds on their set sizes. A pair of nodes gives an upper bound on the overlap
between their sets, and is expanded only if that bound can meet the Jaccard threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from reviewmart.llm.arrays import sizes_to_offsets, concat_ranges, run_starts

_PAIRS_PER_STEP = 2048
_BITMAP_WORDS_PER_STEP = 2**21
# Bitmap width as a multiple of the mean set size, chosen so bit collisions have little effect.
_BITS_PER_TOKEN = 16
_MIXED_GROUP = -1


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one level of the tree. Node i has children 2i and 2i + 1.

    Attributes:
        hidden: Maximum number of tokens that any set in the subtree lost to bit collisions.
        smallest: Minimum set size in the subtree.
        largest: Maximum number of tokens that any set in the subtree shares with other sets.
    """

    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.hidden)

    def parents(self) -> Self:
        pair_starts = np.arange(0, len(self), 2)
        return _TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, pair_starts),
            np.maximum.reduceat(self.hidden, pair_starts),
            np.minimum.reduceat(self.smallest, pair_starts),
            np.maximum.reduceat(self.largest, pair_starts),
        )

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        common_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            1, np.int64
        )
        bitmap_bound = common_bits + np.minimum(self.hidden[left], self.hidden[right])
        max_overlap = np.minimum(
            bitmap_bound, np.minimum(self.largest[left], self.largest[right])
        )
        return _is_similar(
            max_overlap, self.smallest[left] + self.smallest[right], threshold_pct
        )


def _is_similar(
    overlap: np.ndarray, size_sum: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return 100 * overlap >= threshold_pct * (size_sum - overlap)


class OverlapCounter:
    """Computes exact intersection sizes for batches of set pairs. Sets may be empty."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        unique_tokens, self._numbers = np.unique(tokens, return_inverse=True)
        self._sizes = sizes
        self._bounds = sizes_to_offsets(sizes)
        self._marked = np.zeros(len(unique_tokens), bool)

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair.

        Builds a membership mask once per left set and probes it with all the paired right sets.
        """
        order = pairs[0].argsort()
        overlaps = np.zeros(pairs.shape[1], np.int64)
        for pair_idx in np.split(order, run_starts(pairs[0, order]))[1:]:
            left_id = pairs[0, pair_idx[0]]
            right_ids = pairs[1, pair_idx]
            left_tokens = self._numbers[
                self._bounds[left_id] : self._bounds[left_id + 1]
            ]
            right_tokens = self._numbers[
                concat_ranges(self._bounds[right_ids], self._sizes[right_ids])
            ]
            self._marked[left_tokens] = True
            matches = np.flatnonzero(self._marked[right_tokens])
            self._marked[left_tokens] = False
            overlaps[pair_idx] = np.diff(
                np.searchsorted(matches, sizes_to_offsets(self._sizes[right_ids]))
            )
        return overlaps


def merge_similar_groups(
    tokens: np.ndarray, sizes: np.ndarray, groups: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Merge groups containing similar sets, and return each set's smallest connected group id.

    Args:
        tokens: The concatenated sets. Each must be non-empty and have no duplicate tokens.
        groups: Initial group id of each set. Sets with the same id are already connected.

    Node pairs whose sets all belong to the same group are also pruned, so a large cluster of
    near-duplicates costs little more than one comparison per member.
    """
    offsets = sizes_to_offsets(sizes)

    def verify_pair(left: int, right: int) -> bool:
        left_tokens, right_tokens = (
            tokens[offsets[i] : offsets[i + 1]] for i in (left, right)
        )
        overlap = len(np.intersect1d(left_tokens, right_tokens, assume_unique=True))
        return _is_similar(overlap, len(left_tokens) + len(right_tokens), threshold_pct)

    unique_groups, labels = np.unique(groups, return_inverse=True)
    for pairs in _generate_candidate_pairs(tokens, sizes, labels, threshold_pct):
        for left, right in pairs.T.tolist():
            if labels[left] != labels[right] and verify_pair(left, right):
                min_label, max_label = sorted([labels[left], labels[right]])
                labels[labels == max_label] = min_label
    return unique_groups[labels]


def find_similar_pairs(
    tokens: np.ndarray, sizes: np.ndarray, groups: np.ndarray, threshold_pct: int
) -> Iterator[np.ndarray]:
    """Yield each pair of similar sets from different groups once, in batches of bounded size."""
    counter = OverlapCounter(tokens, sizes)
    labels = np.unique(groups, return_inverse=True)[1]
    for pairs in _generate_candidate_pairs(tokens, sizes, labels, threshold_pct):
        yield pairs[
            :, _is_similar(counter.of(pairs), sizes[pairs].sum(0), threshold_pct)
        ]


def _generate_candidate_pairs(
    tokens: np.ndarray, sizes: np.ndarray, labels: np.ndarray, threshold_pct: int
) -> Iterator[np.ndarray]:
    """Build the tree and yield batches of candidate set pairs from different groups.

    The caller may merge groups between batches by updating ``labels`` in place, which prunes the
    remaining traversal.
    """
    # Sets with the same minimum token tend to be similar, so this order keeps node bitmaps sparse.
    leaves = np.lexsort(
        [sizes, np.minimum.reduceat(tokens, sizes_to_offsets(sizes)[:-1])]
    )
    levels = [_build_leaf_level(tokens, leaves.argsort().repeat(sizes), sizes[leaves])]
    while len(levels[-1]) > 1:
        levels.append(levels[-1].parents())

    node_groups = _node_groups(labels[leaves])
    batch_size = max(
        1, min(_PAIRS_PER_STEP, _BITMAP_WORDS_PER_STEP // levels[0].bitmaps.shape[1])
    )
    stack = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        left_group, right_group = node_groups[height][pairs]
        pairs = pairs[:, (left_group != right_group) | (left_group == _MIXED_GROUP)]
        pairs = pairs[:, levels[height].may_link(*pairs, threshold_pct)]
        if height:
            children = _child_pairs(pairs, len(levels[height - 1]))
            batches = np.split(
                children, range(batch_size, children.shape[1], batch_size), axis=1
            )
            stack += [(height - 1, pairs) for pairs in batches if pairs.size]
        elif pairs.size:
            yield leaves[pairs]
            node_groups = _node_groups(labels[leaves])


def _build_leaf_level(
    tokens: np.ndarray, leaf_idx: np.ndarray, sizes: np.ndarray
) -> _TreeLevel:
    """Build the leaf bitmaps, skipping tokens unique to one set since they cannot add overlap."""
    _, token_ids, token_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    n_words = min(is_shared.sum(), _BITS_PER_TOKEN * int(sizes.mean())) // 64 + 1
    keep_mask = is_shared[token_ids]
    leaf_idx = leaf_idx[keep_mask]
    bit = np.cumsum(is_shared)[token_ids[keep_mask]] % (64 * n_words)
    bitmaps = np.zeros((len(sizes), n_words), np.uint64)
    np.bitwise_or.at(
        bitmaps.ravel(), leaf_idx * n_words + bit // 64, 1 << (bit % 64).view(np.uint64)
    )
    n_shared = np.bincount(leaf_idx, minlength=len(sizes))
    return _TreeLevel(
        bitmaps, n_shared - np.bitwise_count(bitmaps).sum(1, np.int64), sizes, n_shared
    )


def _node_groups(labels: np.ndarray) -> list[np.ndarray]:
    """Return each node's group label by level, or ``_MIXED_GROUP`` if it spans multiple groups."""
    levels = [labels]
    while len(levels[-1]) > 1:
        pair_starts = np.arange(0, len(levels[-1]), 2)
        min_label, max_label = (
            op.reduceat(levels[-1], pair_starts) for op in (np.minimum, np.maximum)
        )
        levels.append(np.where(min_label == max_label, min_label, _MIXED_GROUP))
    return levels


def _child_pairs(pairs: np.ndarray, n_children: int) -> np.ndarray:
    child_offsets = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    left, right = children = (
        2 * pairs[:, :, None] + child_offsets[:, None, :]
    ).reshape(2, -1)
    return children[:, (left <= right) & (right < n_children)]
