"""Pack tokenized documents into fixed-capacity training sequences using minimum bin slack.

Only documents longer than a sequence are split. Chunks are hash-partitioned into shards so that
each shard has the same length distribution, and shards are packed independently: each sequence
takes the longest remaining chunk, and a subset-sum search picks the chunks that best fill the rest
(Gupta and Ho, 1999; Fleszar and Hindi, 2002). Sharding adds about one sequence in several thousand.
"""

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm import arrays
from reviewmart.llm.corpus import doc_id, deduplicate_by_id, text
from reviewmart.llm.tasks import Columns, IntermediateTables, map_blocks, map_groups
from reviewmart.llm.tokens import encoder_for
from reviewmart.sources.files import FileSystemClient

MAX_SEQUENCE_LENGTH = 2048

# Smaller than the default, since each worker also holds the tokenizer and its word cache.
_BLOCK_BYTES = 2**21
_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = "doc_id bigint, piece int, sequence_id bigint, offset bigint"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    ``end_id`` is appended to each document, so a null or empty text yields one token. Only a
    document's first chunk may be shorter than ``capacity``. Rows with a null doc_id are dropped and
    the rest are deduplicated by doc_id. Other columns are ignored. Empty input gives empty output.

    Args:
        tokenizer_path: Local path or URI of a JSON file for the tokenizers library. Executors do
            not need access to it.

    Returns:
        One row per chunk: doc_id, ``piece`` (zero-based chunk index), ``start`` (token offset in
        the document), length and ``ids`` (little-endian unsigned 32-bit).
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    uri = (
        tokenizer_path
        if "://" in tokenizer_path
        else f"file://{os.path.abspath(tokenizer_path)}"
    )
    tokenizer = spark.sparkContext.broadcast(
        FileSystemClient(spark, uri).read_text(uri)
    )
    unique_docs = deduplicate_by_id(docs.select(doc_id(), text()))
    chunk_block = partial(_chunk_block, tokenizer, capacity, end_id)
    return map_blocks(
        unique_docs, chunk_block, _CHUNKS_SCHEMA, block_bytes=_BLOCK_BYTES
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    chunks_per_shard: int = 50_000,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to (doc_id, piece, length) rows, keeping other columns.

    The search uses only the lengths. Chunks of equal length are placed in (doc_id, piece) order,
    so the result does not depend on how the input is partitioned.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    saved = IntermediateTables(chunks.sparkSession, "pieces").save(
        unassigned,
        n=F.count("*"),
        misfits=F.count_if(~F.col("length").between(1, capacity)),
    )
    if saved.metrics["misfits"]:
        raise ValueError(f"pieces must have from 1 to {capacity} tokens")
    shards = max(1, math.ceil(saved.metrics["n"] / chunks_per_shard))
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).alias("shard")
    lengths = saved.rows.select(shard, "doc_id", "piece", "length")
    placements = map_groups(
        lengths,
        ["shard"],
        partial(_pack_shard, capacity, shards),
        _PLACEMENTS_SCHEMA,
        shards,
    )
    return saved.rows.join(placements, ["doc_id", "piece"])


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its chunks' doc_ids and lengths in order."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("members"))
        .selectExpr(
            "sequence_id",
            "aggregate(members.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "members.doc_id AS doc_ids",
            "members.length AS lengths",
        )
    )


def minimum_slack_bins(
    length_counts: Counter[int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Pack all lengths into bins, yielding each bin pattern and the number of bins that use it."""
    length_counts = Counter(dict(sorted(length_counts.items(), reverse=True)))
    while length_counts:
        longest = next(iter(length_counts))
        length_counts[longest] -= 1
        pattern = Counter(
            [longest, *_solve_subset_sum(length_counts, capacity - longest)]
        )
        length_counts[longest] += 1
        # Reuse the pattern while enough chunks remain, since the search would find it again.
        repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                del length_counts[length]
        yield list(pattern.elements()), repeats


def _solve_subset_sum(length_counts: Counter[int], max_sum: int) -> list[int]:
    """Return the subset of lengths with the largest sum not exceeding ``max_sum``.

    Bit s of an integer bitset is set if some subset sums to s. Long chunks are tried first and the
    search stops at an exact fit, which saves short chunks for the gaps that need them.
    """
    reachable = 1
    mask = 2 ** (max_sum + 1) - 1
    history = []
    for length, available in length_counts.items():
        for _ in range(min(available, max_sum // length)):
            extended = (reachable | reachable << length) & mask
            if extended == reachable:
                break
            history.append((length, reachable))
            reachable = extended
        if reachable >> max_sum:
            break
    selected = []
    remaining = reachable.bit_length() - 1
    for length, reachable_before in reversed(history):
        if not reachable_before >> remaining & 1:
            selected.append(length)
            remaining -= length
    return selected


def _chunk_block(
    tokenizer: Broadcast, capacity: int, end_id: int, block: pa.RecordBatch
) -> Iterator[Columns]:
    token_ids, token_counts = encoder_for(tokenizer.value).encode(block["text"])
    token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
    n_chunks = token_counts // capacity + 1
    chunk_index = arrays.concat_ranges(0, n_chunks)
    end = (token_counts % capacity + 1).repeat(n_chunks) + chunk_index * capacity
    length = np.minimum(end, capacity)
    yield {
        "doc_id": block["doc_id"].to_numpy().repeat(n_chunks),
        "piece": chunk_index,
        "start": end - length,
        "length": length,
        "ids": arrays.to_binary_array(4 * arrays.sizes_to_offsets(length), token_ids),
    }


def _pack_shard(capacity: int, shards: int, shard: pa.Table) -> Iterator[Columns]:
    chunks = shard.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "piece")]
    )
    placements, n_bins = [], 0
    for lengths, repeats in minimum_slack_bins(
        Counter(chunks["length"].to_pylist()), capacity
    ):
        layout = list(zip(lengths, arrays.sizes_to_offsets(lengths).tolist()))
        bin_ids, n_bins = range(n_bins, n_bins + repeats), n_bins + repeats
        placements += [
            (length, bin_id, offset) for bin_id in bin_ids for length, offset in layout
        ]
    _, bin_id, offset = np.array(sorted(placements)).T
    yield {
        "doc_id": chunks["doc_id"].to_numpy(),
        "piece": chunks["piece"].to_numpy(),
        "sequence_id": bin_id * shards + shard["shard"][0].as_py(),
        "offset": offset,
    }
