"""A read-only lookup table from 64-bit hashes to numeric rows, memory-mapped by workers.

Each shard is a file with the sorted entries for one hash range. An entry takes eight bytes: the
hash with its shard prefix shifted out and its lowest bits replaced by an index into the shard's
dictionary of distinct rows. Counts have low cardinality, so the dictionary is small; the false
positive rate for an absent hash is about one in a hundred million.
"""

import os
import uuid
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from reviewmart.llm.arrays import combine_hashes, mix64, run_lengths, run_starts
from reviewmart.llm.exchange import leading_bits


@dataclass(frozen=True)
class ShardedHashTable:
    """A hash table stored in ``folder``, with ``2 ** bits`` shards and ``width`` values per row."""

    folder: str
    bits: int
    width: int

    def write_shard(self, keys: np.ndarray, rows: np.ndarray) -> None:
        """Write one shard's sorted keys and rows. A retried task overwrites the whole file."""
        row_hashes = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            row_hashes = combine_hashes(row_hashes, mix64(column))
        _, unique_indices, codes = np.unique(
            row_hashes, return_index=True, return_inverse=True
        )
        entries = (keys << self.bits) & ~_code_mask(len(unique_indices)) | codes.view(
            np.uint64
        )

        filesystem, folder = self._system_and_path()
        path = f"{folder}/{leading_bits(keys[:1], self.bits)[0]}.bin"
        tmp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(tmp_path) as file:
            for part in (
                np.array([len(unique_indices)], np.uint64),
                rows[unique_indices],
                entries,
            ):
                file.write(part.tobytes())
        filesystem.move(tmp_path, path)

    def publish(self, spark: SparkSession) -> None:
        """Distribute the table to workers via SparkFiles, unless it is on a mounted filesystem."""
        if not self._is_mounted():
            spark.sparkContext.addFile(self.folder, recursive=True)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the columns for each key, or zeros if absent. Shards are searched in key order."""
        order = keys.argsort()
        starts = run_starts(keys[order])
        unique_keys = keys[order[starts]]
        values = np.zeros((len(unique_keys), self.width))
        shard_ids = leading_bits(unique_keys, self.bits)
        folder = self._local_folder()
        bounds = np.append(run_starts(shard_ids), len(shard_ids))
        for begin, end in zip(bounds, bounds[1:]):
            if shard := _memory_map_shard(
                f"{folder}/{shard_ids[begin]}.bin", self.width
            ):
                entries, rows = shard
                mask = _code_mask(len(rows))
                search_keys = (unique_keys[begin:end] << self.bits) & ~mask
                codes = (
                    entries.take(entries.searchsorted(search_keys), mode="clip")
                    ^ search_keys
                )
                match_indices = np.flatnonzero(codes <= mask)
                values[begin + match_indices] = rows[codes[match_indices]]
        inverse_indices = np.empty(len(keys), np.int64)
        inverse_indices[order] = np.arange(len(starts)).repeat(
            run_lengths(starts, len(keys))
        )
        return values.take(inverse_indices, axis=0).T

    def _is_mounted(self) -> bool:
        return urlparse(self.folder).scheme == "file"

    def _system_and_path(self) -> tuple[fs.FileSystem, str]:
        if self._is_mounted():
            return fs.LocalFileSystem(), self._local_folder()
        return fs.FileSystem.from_uri(self.folder.replace("s3a://", "s3://", 1))

    def _local_folder(self) -> str:
        path = urlparse(self.folder).path
        return path if self._is_mounted() else SparkFiles.get(os.path.basename(path))


def _code_mask(n_rows: int) -> np.uint64:
    return np.uint64(2 ** (n_rows - 1).bit_length() - 1)


@lru_cache(maxsize=512)
def _memory_map_shard(path: str, width: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Memory-map a shard and return its entries and rows.

    Returns None for an empty shard, which has no file. The table directory must still exist.
    """
    if os.path.isdir(os.path.dirname(path)) and not os.path.exists(path):
        return None
    data = np.asarray(np.memmap(path, np.uint64, mode="r"))
    entries_offset = 1 + int(data[0]) * width
    return data[entries_offset:], data[1:entries_offset].view(np.float64).reshape(
        -1, width
    )
