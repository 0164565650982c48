"""Batched shuffle for small records, such as one per word of a corpus.

As Spark rows, such records would take several times the space of the texts. Each task therefore
sorts its records by ``address``, a uniformly distributed 64-bit hash used as the shuffle key, and
serializes each hash range into one binary payload. Spark shuffles the payloads, and each range (a
shard) is processed in a single function call.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reviewmart.llm.arrays import run_lengths, run_starts
from reviewmart.llm.tasks import Columns, map_blocks, map_groups

PAYLOAD_SCHEMA = "shard bigint, parcel binary"
SHARD_BYTES = 8 * 2**20

_MIN_SHARD_BYTES = 2**19

Records = dict[str, np.ndarray]


def choose_shard_count(
    spark: SparkSession, n_bytes: int, shard_bytes: int = SHARD_BYTES
) -> int:
    """Choose a shard count that respects ``shard_bytes`` and, given enough data, uses all cores."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_SHARD_BYTES
    )
    return max(1, parallelism, math.ceil(n_bytes / shard_bytes))


def leading_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> 1 >> (63 - bits)).view(np.int64)


def sorted_by_address(records: Records) -> Records:
    hashes = records["address"]
    if np.all(hashes[:-1] <= hashes[1:]):
        return records
    order = hashes.argsort()
    return {name: column[order] for name, column in records.items()}


def summed_by_address(records: Records) -> Records:
    """Group records by ``address`` and sum all other columns. The result is sorted by address."""
    records = sorted_by_address(records)
    starts = run_starts(records["address"])
    return {
        name: column[starts] if name == "address" else np.add.reduceat(column, starts)
        for name, column in records.items()
    }


@dataclass(frozen=True)
class Exchange:
    """Partitions records by ``address`` into ``2 ** bits`` shards.

    A block is split into at most ``2 ** bits_per_hop`` payloads to amortize serialization overhead.
    With more shards than that, records are shuffled in multiple passes, as in a radix sort.
    """

    bits: int
    bits_per_hop: int = 9

    @classmethod
    def for_text(
        cls, spark: SparkSession, n_bytes: int, shard_bytes: int = SHARD_BYTES
    ) -> Self:
        """Create an exchange sized for at most ``shard_bytes`` of source text per shard."""
        return cls((choose_shard_count(spark, n_bytes, shard_bytes) - 1).bit_length())

    @property
    def shards(self) -> int:
        return 2**self.bits

    def shard_start(self, hashes: np.ndarray) -> np.ndarray:
        """Return the lower bound of the shard range that contains each hash."""
        return hashes & ~np.uint64(2 ** (64 - self.bits) - 1)

    def post(self, records: Records) -> Columns:
        """Partition records by ``address`` and serialize them as ``PAYLOAD_SCHEMA`` rows."""
        return _partition_records(records, min(self.bits, self.bits_per_hop))

    def deliver(
        self,
        payloads_df: DataFrame,
        func: Callable[[Records], Iterable[Columns]],
        schema: str,
        combine: Callable[[Records], Records] = sorted_by_address,
    ) -> DataFrame:
        """Shuffle the payloads and call ``func`` on each shard's records, sorted by address.

        ``combine`` pre-aggregates at every intermediate pass, so that a hot key ends up with few
        records regardless of how many blocks emitted it.
        """
        for prefix_bits in range(self.bits_per_hop, self.bits, self.bits_per_hop):
            reshard = partial(
                _combine_payloads,
                combine,
                min(self.bits, prefix_bits + self.bits_per_hop),
            )
            # Sort by all columns so that a retried task produces the same blocks.
            shuffled_df = payloads_df.hint("rebalance", "shard").sortWithinPartitions(
                "shard", "parcel"
            )
            payloads_df = map_blocks(shuffled_df, reshard, PAYLOAD_SCHEMA, by="parcel")

        def process_shard(shard: pa.Table) -> Iterable[Columns]:
            return func(sorted_by_address(_deserialize_records(shard)))

        return map_groups(payloads_df, ["shard"], process_shard, schema, self.shards)


def _partition_records(records: Records, bits: int) -> Columns:
    records = sorted_by_address(records)
    shard_ids = leading_bits(records["address"], bits)
    starts = run_starts(shard_ids)
    table = pa.table(records)
    partitions = map(table.slice, starts, run_lengths(starts, len(shard_ids)))
    return {
        "shard": shard_ids[starts],
        "parcel": [_serialize_records(part) for part in partitions],
    }


def _combine_payloads(
    combine: Callable[[Records], Records], bits: int, block: pa.RecordBatch
) -> Iterator[Columns]:
    yield _partition_records(combine(_deserialize_records(block)), bits)


def _serialize_records(records: pa.Table) -> bytes:
    """Serialize records as a small Parquet file to benefit from delta and dictionary encoding."""
    float_columns = [
        field.name for field in records.schema if pa.types.is_floating(field.type)
    ]
    int_columns = [name for name in records.column_names if name not in float_columns]
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        compression="zstd",
        use_dictionary=float_columns,
        column_encoding=dict.fromkeys(int_columns, "DELTA_BINARY_PACKED"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_records(payloads: pa.Table | pa.RecordBatch) -> Records:
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in payloads["parcel"]
    )
    table = pa.concat_tables(file.read(use_threads=False) for file in files)
    return {name: table[name].to_numpy() for name in table.column_names}
