"""Remove long duplicate byte substrings from a corpus using suffix arrays.

A suffix array over the whole corpus does not fit on one machine, so the corpus is partitioned such
that identical fixed-length byte windows land in the same shard. A window's *anchor* is its
minimizer: the minimum hash of its shorter substrings. Consecutive windows usually share an anchor,
and together they form a *chunk*. Identical windows have identical anchors, so:

* a chunk with a unique anchor contains no duplicates, and its bytes need not be shuffled;
* identical chunks are shuffled once, with a copy count;
* the remaining chunks are sharded by anchor, and each shard is searched with suffix arrays.

An anchor with too many distinct chunks, such as a licence line in many different contexts, is a
skewed key (flagged as ``crowded``). Its chunks are processed recursively with longer anchors, which
split them up. The longest anchor is the window itself, so the recursion ends after a few levels
without missing any duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm import arrays
from reviewmart.llm.corpus import doc_id, deduplicate_by_id, text
from reviewmart.llm.exchange import choose_shard_count
from reviewmart.llm.suffix_array import build_lcp_array, build_suffix_array
from reviewmart.llm.tasks import (
    Columns,
    IntermediateTables,
    map_blocks,
    map_groups,
    batch_ranges,
)
from reviewmart.llm.words import concat_text_bytes
from reviewmart.operators.joins import lookup

_BYTES_PER_SCAN = 2**16
_BYTES_PER_SUFFIX_ARRAY = 2**17
_BYTES_PER_SHARD = 2**22
# The slack (window length minus anchor length) shrinks by this factor at each recursion level.
_NARROWING_FACTOR = 8

_CHUNKS_SCHEMA = "id bigint, start bigint, size int, anchor bigint, digest bigint, copies bigint, sites int"
_CHUNK_TEXTS_SCHEMA = (
    "anchor bigint, digest bigint, copies bigint, crowded boolean, text binary"
)
_SPANS_SCHEMA = "id bigint, start bigint, end bigint"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, pieces_per_anchor: int = 512
) -> DataFrame:
    """Remove every byte covered by a window of ``length`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary, and are detected on the original input. Chunks are treated
    as identical when two independent 64-bit hashes match.

    Nothing is removed from texts that are null, empty or shorter than ``length``, and long texts
    are not truncated. Rows are deduplicated by id, and null ids are dropped. Other columns are
    ignored, and empty input gives empty output.

    Args:
        pieces_per_anchor: Anchors with more distinct chunks than this are split. Bounds the size
            of a suffix array and does not affect the result.

    Returns:
        One row per document: doc_id, n_bytes, n_removed, ``removed`` (maximal byte spans, end
        exclusive) and ``kept`` (the remaining bytes, which may include partial UTF-8 characters).
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    unique_docs = deduplicate_by_id(docs.select(doc_id(), text()))
    texts = unique_docs.selectExpr(
        "doc_id AS id", "1L AS copies", "binary(text) AS text"
    )
    finder = _RepeatedSpanFinder(
        IntermediateTables(docs.sparkSession, "suffixes"), length, pieces_per_anchor
    )
    spans = finder.repeats_in(texts, slack=length - max(8, length // 6))
    return map_blocks(
        texts.join(_collect_spans(spans), "id", "left"), _remove_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    steps: IntermediateTables
    length: int
    pieces_per_anchor: int

    def repeats_in(self, texts: DataFrame, slack: int) -> DataFrame:
        """Find the spans (id, start, end) covered by duplicate windows in texts (id, copies, text).

        ``slack`` is the window length minus the anchor length, in bytes.
        """
        all_chunks = self.steps.save(
            map_blocks(
                texts, partial(_split_into_chunks, self.length, slack), _CHUNKS_SCHEMA
            )
        )
        anchor_counts = all_chunks.rows.groupBy("anchor").agg(
            F.expr("sum(copies * sites) AS n")
        )
        repeated_anchors = anchor_counts.filter("n > 1").select("anchor")
        candidates = self.steps.save(
            lookup(all_chunks.rows, repeated_anchors, "anchor", "left_semi")
        )
        self.steps.discard(all_chunks)

        distinct = self.steps.save(
            self._distinct_pieces(candidates.rows, texts, may_split=slack > 0),
            n_bytes=F.sum(F.length("text")),
            n_crowded=F.count_if("crowded"),
        )
        matches = self._by_suffix_arrays(
            distinct.rows.filter("NOT crowded"), distinct.metrics
        )
        if distinct.metrics["n_crowded"]:
            skewed_chunks = distinct.rows.filter("crowded").select(
                "id", "copies", "text"
            )
            matches = matches.union(
                self.repeats_in(skewed_chunks, slack // _NARROWING_FACTOR)
            )

        merged = _collect_spans(matches).withColumn(
            "spans", _merge_overlapping_spans(F.col("spans"))
        )
        chunk_spans = distinct.rows.select("id", "anchor", "digest").join(merged, "id")
        matched_chunks = lookup(
            candidates.rows, chunk_spans.drop("id"), ["anchor", "digest"]
        )
        exploded = matched_chunks.selectExpr("id", "start AS origin", "inline(spans)")
        spans = self.steps.save(
            exploded.selectExpr("id", "origin + start start", "origin + end end")
        )
        self.steps.discard(candidates)
        self.steps.discard(distinct)
        return spans.rows

    def _distinct_pieces(
        self, chunks: DataFrame, texts: DataFrame, may_split: bool
    ) -> DataFrame:
        """Deduplicate chunks, fetch their bytes and assign each a new id."""
        distinct = chunks.groupBy("anchor", "digest").agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("id", "start", "size")).alias("place"),
        )
        is_skewed = F.lit(may_split) & (
            F.count_distinct("digest") > self.pieces_per_anchor
        )
        anchors = chunks.groupBy("anchor").agg(is_skewed.alias("crowded"))
        chunk_ref = F.struct(
            "place.start", "place.size", "anchor", "digest", "copies", "crowded"
        )
        by_text = lookup(distinct, anchors, "anchor").groupBy(
            F.col("place.id").alias("id")
        )
        requests = texts.select("id", "text").join(
            by_text.agg(F.collect_list(chunk_ref)), "id"
        )
        chunk_texts = map_blocks(
            requests.toDF("id", "text", "wanted"),
            _fetch_chunk_texts,
            _CHUNK_TEXTS_SCHEMA,
        )
        return chunk_texts.withColumn("id", F.monotonically_increasing_id())

    def _by_suffix_arrays(
        self, chunks: DataFrame, metrics: dict[str, int]
    ) -> DataFrame:
        n_shards = choose_shard_count(
            chunks.sparkSession, metrics["n_bytes"] or 0, _BYTES_PER_SHARD
        )
        shard = F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard")
        sharded = chunks.select(shard, "anchor", "id", "copies", "text")
        return map_groups(
            sharded,
            ["shard"],
            partial(_search_shard, self.length),
            _SPANS_SCHEMA,
            n_shards,
        )


def _collect_spans(spans: DataFrame) -> DataFrame:
    """Collect spans into one array per text. The array size is bounded by the text length."""
    return spans.groupBy("id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans so that only a few are joined back to each copy of a chunk."""

    def merge_span(acc: Column, span: Column) -> Column:
        latest = F.get(acc, 0)
        earlier = F.slice(acc, 2, F.size(acc))
        merged = latest.withField("end", F.greatest(latest["end"], span["end"]))
        on_overlap = F.when(
            span["start"] <= latest["end"], F.array_prepend(earlier, merged)
        )
        return on_overlap.otherwise(F.array_prepend(acc, span))

    empty_spans = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return F.aggregate(F.sort_array(spans), empty_spans, merge_span)


def _split_into_chunks(
    length: int, slack: int, block: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield chunk metadata for each text. ``sites`` counts the anchor's occurrences in a chunk."""
    data, offsets = concat_text_bytes(block["text"])
    if len(data) < length:
        return
    change_points, anchors = _find_anchor_changes(data, length, slack)
    start_limits = np.maximum(offsets[1:] - length, offsets[:-1])
    boundaries = np.unique(np.concatenate([change_points, offsets, start_limits]))
    row_idx = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    in_bounds = boundaries[:-1] < start_limits[row_idx]
    start, end, row_idx = (
        boundaries[:-1][in_bounds],
        boundaries[1:][in_bounds],
        row_idx[in_bounds],
    )
    anchor = anchors[np.searchsorted(change_points, start, side="right") - 1]

    # In periodic text the same anchor recurs every period; merge such runs, up to a bounded size.
    run_starts = arrays.run_starts(
        row_idx, anchor, (start - offsets[row_idx]) // length
    )
    run_lengths = arrays.run_lengths(run_starts, len(start))
    start, end, row_idx = (
        start[run_starts],
        end[run_starts + run_lengths - 1] + length - 1,
        row_idx[run_starts],
    )
    view = memoryview(data)
    digests = [
        xxhash.xxh3_64_intdigest(view[a:b])
        for a, b in zip(start.tolist(), end.tolist())
    ]
    yield {
        "id": block["id"].take(row_idx),
        "start": start - offsets[row_idx],
        "size": end - start,
        "anchor": anchor[run_starts].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "copies": block["copies"].take(row_idx),
        "sites": run_lengths,
    }


def _find_anchor_changes(
    data: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the new anchors."""
    uint64_windows = arrays.uint64_windows(data)
    position_mask = np.uint64(2 ** (_BYTES_PER_SCAN + slack).bit_length() - 1)
    starts, positions, anchors = [], [], []
    for scan_start in range(0, len(data) - length + 1, _BYTES_PER_SCAN):
        scan_end = min(scan_start + _BYTES_PER_SCAN + length - 1, len(data))
        hashes = arrays.mix64(uint64_windows[scan_start : scan_end - 7].copy())
        hashes = arrays.window_hashes(hashes, length - slack, covered=8)
        # Pack the position into the low bits so the minimum hash also gives its first occurrence.
        packed = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
        minima = arrays.window_minima(packed, slack + 1)
        change_points = arrays.run_starts(minima)
        local_positions = (minima[change_points] & position_mask).view(np.int64)
        starts.append(scan_start + change_points)
        positions.append(scan_start + local_positions)
        anchors.append(hashes[local_positions])
    run_starts = arrays.run_starts(np.concatenate(positions))
    return np.concatenate(starts)[run_starts], np.concatenate(anchors)[run_starts]


def _fetch_chunk_texts(block: pa.RecordBatch) -> Iterator[Columns]:
    texts = block["text"].to_pylist()
    row_idx = pc.list_parent_indices(block["wanted"]).to_pylist()
    chunk_refs = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
    for lo, hi in batch_ranges(chunk_refs["size"].to_numpy(), _BYTES_PER_SHARD):
        batch = chunk_refs[lo:hi]
        locations = zip(
            row_idx[lo:hi], batch["start"].to_pylist(), batch["size"].to_pylist()
        )
        chunk_texts = [texts[i][start : start + size] for i, start, size in locations]
        yield {name: batch[name] for name in batch.column_names} | {"text": chunk_texts}


def _search_shard(length: int, shard: pa.Table) -> Iterator[Columns]:
    """Search a shard for repeated spans in batches, keeping each anchor's chunks together."""
    chunks = shard.sort_by("anchor")
    group_starts = arrays.run_starts(chunks["anchor"].to_numpy())
    group_bytes = np.add.reduceat(
        pc.binary_length(chunks["text"]).to_numpy(), group_starts
    )
    offsets = np.append(group_starts, len(chunks))
    for lo, hi in batch_ranges(group_bytes, _BYTES_PER_SUFFIX_ARRAY):
        yield _find_repeated_spans(chunks[offsets[lo] : offsets[hi]], length)


def _find_repeated_spans(chunks: pa.Table, length: int) -> Columns:
    data, offsets = concat_text_bytes(chunks["text"])
    suffix_array = build_suffix_array(data, length)
    group_starts = np.flatnonzero(build_lcp_array(data, suffix_array, length) < length)

    # Weight each position by its chunk's copy count, or 0 if its window runs past the chunk's end.
    n_windows = np.diff(offsets) - length
    weight = np.zeros(len(data), np.int64)
    weight[arrays.concat_ranges(offsets[:-1], n_windows)] = (
        chunks["copies"].to_numpy().repeat(n_windows)
    )
    weight = weight[suffix_array]
    is_repeated = np.add.reduceat(weight, group_starts) > 1
    repeat_starts = np.sort(
        suffix_array[
            is_repeated.repeat(arrays.run_lengths(group_starts, len(data)))
            & (weight > 0)
        ]
    )

    starts, ends = arrays.merge_spans(repeat_starts, repeat_starts + length)
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    ids = chunks["id"].to_numpy()
    return {
        "id": ids[row_idx],
        "start": starts - offsets[row_idx],
        "end": ends - offsets[row_idx],
    }


def _remove_spans(block: pa.RecordBatch) -> Iterator[Columns]:
    data, offsets = concat_text_bytes(block["text"])
    base_offsets = offsets[pc.list_parent_indices(block["spans"]).to_numpy()]
    starts, ends = (
        base_offsets + field.to_numpy() for field in block["spans"].flatten().flatten()
    )
    starts, ends = arrays.merge_spans(starts, ends)
    keep_mask = arrays.outside_spans_mask(starts, ends, len(data))
    keep_mask[offsets[1:] - 1] = False
    n_bytes = np.diff(offsets) - 1
    n_removed = np.diff(
        arrays.sizes_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    )
    yield {
        "doc_id": block["id"],
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "removed": arrays.group_spans_by_text(starts, ends, offsets),
        "kept": arrays.to_binary_array(
            arrays.sizes_to_offsets(n_bytes - n_removed), data[keep_mask]
        ),
    }
