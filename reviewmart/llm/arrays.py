"""NumPy and Arrow array utilities shared by the operators."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finalizer.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one-to-one to uniformly distributed uint64 hashes (SplitMix64)."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    combined = left >> 29
    combined ^= left
    combined *= _FIRST_MULTIPLIER
    combined += right
    return combined


def window_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Hash each sliding window of ``length`` items, given hashes of ``covered``-item windows."""
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return mix64(hashes)


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. Ends are exclusive."""
    if not len(starts):
        return starts, ends
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def outside_spans_mask(starts: np.ndarray, ends: np.ndarray, total: int) -> np.ndarray:
    """Return a mask of the positions outside all spans. Spans must be sorted and disjoint."""
    edges = np.column_stack([starts, ends]).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 0, np.diff(edges, prepend=0, append=total)
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Group sorted spans by the texts delimited by ``bounds``, with text-relative offsets."""
    span_offsets = np.searchsorted(starts, bounds)
    text_starts = np.repeat(bounds[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(span_offsets, spans)
