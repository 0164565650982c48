"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewmart.llm.arrays import (
    to_binary_array,
    uint64_windows,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

Texts = pa.Array | pa.ChunkedArray


def concat_text_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by a space, and return the bytes and text offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    return np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of ``data``. Text i spans words bounds[i] to bounds[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, lower: bool = False) -> Self:
        """Tokenize on ASCII whitespace. ``lower`` lowercases A-Z only."""
        data, offsets = concat_text_bytes(pc.ascii_lower(texts) if lower else texts)
        transitions = np.flatnonzero(np.diff(_is_whitespace(data), prepend=True))
        starts = transitions[0::2].copy()
        ends = transitions[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            sizes_to_offsets(self.ends - self.starts),
            self.data[~_is_whitespace(self.data)],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = uint64_windows(self.data)

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            # Shift out bytes past the word's end; add the remaining length to distinguish chunks.
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                mix64(windows[starts] << excess_bits) + remaining.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes
