"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

A suffix is *S-type* if it is smaller than the suffix starting at the next byte, and *L-type*
otherwise. Only S-type suffixes are sorted directly; the L-type order is induced from them.
"""

import numpy as np

from reviewmart.llm.arrays import (
    uint64_windows,
    sizes_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by the first ``depth`` bytes of each suffix.

    Suffixes that tie on that prefix are adjacent, in unspecified order.
    """
    s_mask = _is_s_type(data)
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_counts = np.bincount(data[s_mask], minlength=256)
    # S-type suffixes sort last within each first-byte bucket.
    s_starts = bucket_offsets[1:] - s_counts
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[concat_ranges(s_starts, s_counts)] = _sort_by_prefix(
        data, np.flatnonzero(s_mask), depth
    )
    _induce_l_type(data, s_mask, suffix_array, bucket_offsets, s_starts)
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous sorted suffix.

    Lengths are capped at ``depth``. If two adjacent suffixes share a first byte and are still
    adjacent without it, their LCP is one more than that of the shorter pair. Only the last pair in
    each such chain is compared directly.
    """
    size = len(data)
    if size < 2:
        return np.zeros(size, np.int64)
    prev_suffix = np.full(size, size)
    prev_suffix[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = prev_suffix[1:] == prev_suffix[:-1] + 1
    is_reducible &= data[:-1] == data.take(prev_suffix[:-1], mode="clip")
    chain_ends = np.flatnonzero(np.append(~is_reducible, True))
    match_ends = chain_ends + _compute_pairwise_lcp(
        data, chain_ends, prev_suffix[chain_ends], depth
    )
    permuted_lcp = np.repeat(match_ends, np.diff(chain_ends, prepend=-1)) - np.arange(
        size
    )
    return np.minimum(permuted_lcp[suffix_array], depth)


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Return the S-type mask. In a run of equal bytes, the next distinct byte sets the type."""
    starts = run_starts(data)
    values = data[starts].astype(np.int16)
    return np.repeat(np.diff(values, append=-1) > 0, run_lengths(starts, len(data)))


def _sort_by_prefix(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as a uint64, then break ties on ``depth`` bytes."""
    sort_keys = uint64_windows(data)[positions].byteswap()
    order = sort_keys.argsort()
    positions = positions[order]
    sort_keys = sort_keys[order]
    sizes = run_lengths(run_starts(sort_keys), len(sort_keys))
    tied_idx = np.flatnonzero(np.repeat(sizes > 1, sizes))
    width = max(depth, 8)
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    prefixes = np.ndarray(len(data), f"S{width}", padded, strides=(1,))
    # Use descending positions so the shorter suffix sorts first when zero padding causes a tie.
    tied_positions = np.sort(positions[tied_idx])[::-1]
    positions[tied_idx] = tied_positions[
        prefixes[tied_positions].argsort(kind="stable")
    ]
    return positions


def _induce_l_type(
    data: np.ndarray,
    s_mask: np.ndarray,
    suffix_array: np.ndarray,
    bucket_offsets: np.ndarray,
    s_starts: np.ndarray,
) -> None:
    """Scan the buckets in order, writing each L-type predecessor to its bucket's next free slot."""
    bucket_heads = bucket_offsets[:-1].copy()
    has_l_predecessor = np.append(False, ~s_mask)

    def place_predecessors(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[has_l_predecessor[suffixes]] - 1
        first_bytes = data[l_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = l_suffixes[
            first_bytes.argsort(kind="stable")
        ]
        np.add(bucket_heads, counts, out=bucket_heads)

    place_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        # Runs of this byte append more suffixes to the bucket during the scan.
        while cursor < bucket_heads[byte]:
            pending = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            place_predecessors(pending)
        place_predecessors(suffix_array[s_starts[byte] : bucket_offsets[byte + 1]])


def _compute_pairwise_lcp(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix pair's LCP length, up to ``depth``, comparing eight bytes at a time."""
    windows = uint64_windows(data)
    max_lcp = np.minimum(len(data) - np.maximum(left, right), depth)
    lcp = np.zeros(len(left), np.int64)
    active_idx = np.flatnonzero(max_lcp > 0)
    while len(active_idx):
        offsets = lcp[active_idx]
        diff_bits = (
            windows[left[active_idx] + offsets] ^ windows[right[active_idx] + offsets]
        )
        equal_bytes = np.bitwise_count((diff_bits - 1) & ~diff_bits) // 8
        lcp[active_idx] += equal_bytes
        active_idx = active_idx[
            (equal_bytes == 8) & (offsets + 8 < max_lcp[active_idx])
        ]
    return np.minimum(lcp, max_lcp)
