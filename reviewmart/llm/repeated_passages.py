"""Deduplicate passages across documents using Aho-Corasick automata.

1. Hash every sliding window of words to find candidate duplicates and an earlier source document
   for each.
2. Hash-partition the documents into shards by id. Each shard gets a dictionary of the candidate
   passages for its documents, extracted from the source documents.
3. Scan every document with its shard's automaton. Only exact matches are removed, so a hash
   collision never causes a word to be removed incorrectly.

Sharding by document avoids skew: a passage that appears in a third of the corpus adds just one
pattern to each shard, and each document is scanned in only one shard.
"""

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm import arrays
from reviewmart.llm.corpus import Corpus, prefilter_by_bitmap
from reviewmart.llm.exchange import (
    PAYLOAD_SCHEMA,
    SHARD_BYTES,
    Exchange,
    Records,
    sorted_by_address,
)
from reviewmart.llm.tasks import (
    Columns,
    IntermediateTables,
    map_blocks,
    map_cogroups,
    batch_ranges,
)
from reviewmart.llm.words import Words
from reviewmart.operators.joins import lookup

# Split passages at source offsets that are multiples of this, so long passages share segments.
_WINDOWS_PER_PASSAGE = 256
_WORDS_PER_AUTOMATON = 500_000
# Each word is encoded as two characters. The first comes from a small alphabet because the
# automaton searches a node's children linearly.
_FIRST_LETTER_COUNT = 32

_RUNS_SCHEMA = "doc_id bigint, source_id bigint, start bigint, length bigint"
_PASSAGES_SCHEMA = "source_id bigint, start bigint, length bigint, passage binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, "
    "removed array<struct<start: bigint, end: bigint>>, kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared without normalization, and always against the original input rather than the
    deduplicated output. The first document to contain a passage keeps all its occurrences.

    Null texts, empty texts and texts shorter than ``window`` have nothing removed; long texts are
    scanned in full. Rows with a null id are dropped and duplicate ids count once. Other columns
    are ignored. Empty input produces empty output.

    Returns:
        One row per document: doc_id, n_words, n_removed, ``removed`` (maximal spans of word
        positions, end exclusive) and ``kept_text`` (the remaining words, joined by single spaces).
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = Corpus.by_id(docs)
    scratch = IntermediateTables(docs.sparkSession, "passages")
    exchange = Exchange.for_text(docs.sparkSession, corpus.n_bytes, shard_bytes)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(exchange.shards)).alias("shard")
    join_keys = ["source_id", "start", "length"]

    runs_df = _find_candidate_runs(corpus.rows, exchange, window)
    ranges_df = scratch.save(runs_df.select(shard, *join_keys).distinct()).rows
    passages_df = scratch.save(_fetch_passage_texts(corpus.rows, ranges_df)).rows
    dictionary_df = lookup(ranges_df, passages_df, join_keys).select(
        "shard", "source_id", "passage"
    )
    sharded_df = corpus.rows.select(shard, "doc_id", "text")
    return map_cogroups(
        sharded_df,
        dictionary_df,
        "shard",
        _deduplicate_shard,
        _RESULT_SCHEMA,
        exchange.shards,
    )


def _find_candidate_runs(docs: DataFrame, exchange: Exchange, window: int) -> DataFrame:
    """For each document, find the word ranges in earlier documents with matching window hashes."""
    # Sort so that a retried task produces the same blocks, and therefore the same records.
    sorted_df = docs.sortWithinPartitions("doc_id")
    windows_df = map_blocks(
        sorted_df, partial(_emit_windows, exchange, window), PAYLOAD_SCHEMA
    )
    emit_repeats = partial(_emit_repeats, exchange)
    repeats_df = exchange.deliver(
        windows_df, emit_repeats, PAYLOAD_SCHEMA, _salt_local_duplicates
    )
    return exchange.deliver(
        repeats_df, partial(_merge_windows_into_runs, window), _RUNS_SCHEMA
    )


def _emit_windows(
    exchange: Exchange, window: int, block: pa.RecordBatch
) -> Iterator[Columns]:
    words = Words.of(block["text"])
    window_counts = np.maximum(words.counts - window + 1, 0)
    fingerprints = arrays.window_hashes(words.hashes(), window)
    records = {
        "address": fingerprints[arrays.concat_ranges(words.bounds[:-1], window_counts)],
        "doc_id": np.repeat(block["doc_id"].to_numpy(), window_counts),
        "position": arrays.concat_ranges(0, window_counts),
    }
    yield exchange.post(_salt_local_duplicates(records))


def _salt_local_duplicates(records: Records) -> Records:
    """Salt the addresses of duplicate windows within a block so hot keys do not skew a shard.

    Only the earliest document keeps the original address, for matching across blocks. Occurrences
    in later documents go to a salted address, along with a copy of the earliest record.
    """
    records = sorted_by_address(records)
    later_idx, earliest_idx = _find_later_occurrences(records)
    salted_addresses = arrays.mix64(
        records["address"] + arrays.mix64(records["doc_id"])
    )
    copy_idx = np.unique(earliest_idx)
    salted_records = {
        name: np.append(column, column[copy_idx]) for name, column in records.items()
    }
    salted_records["address"][later_idx] = salted_addresses[earliest_idx]
    salted_records["address"][len(salted_addresses) :] = salted_addresses[copy_idx]
    return salted_records


def _find_later_occurrences(records: Records) -> tuple[np.ndarray, np.ndarray]:
    """Find records whose address also occurs with a smaller doc_id.

    Returns:
        The indices of those records and, for each, the index of the earliest matching record.
    """
    sizes = arrays.run_lengths(
        arrays.run_starts(records["address"]), len(records["address"])
    )
    dup_idx = np.flatnonzero(np.repeat(sizes > 1, sizes))
    dup_idx = dup_idx[
        np.lexsort([records[key][dup_idx] for key in ("position", "doc_id", "address")])
    ]
    sizes = sizes[sizes > 1]
    earliest_idx = np.repeat(dup_idx[arrays.sizes_to_offsets(sizes)[:-1]], sizes)
    is_later = records["doc_id"][dup_idx] > records["doc_id"][earliest_idx]
    return dup_idx[is_later], earliest_idx[is_later]


def _emit_repeats(exchange: Exchange, records: Records) -> Iterator[Columns]:
    later_idx, earliest_idx = _find_later_occurrences(records)
    doc_id = records["doc_id"]
    position = records["position"]
    yield exchange.post(
        {
            "address": arrays.mix64(doc_id[later_idx]),
            "doc_id": doc_id[later_idx],
            "source_id": doc_id[earliest_idx],
            "start": position[earliest_idx],
            "shift": position[later_idx] - position[earliest_idx],
        }
    )


def _merge_windows_into_runs(window: int, records: Records) -> Iterator[Columns]:
    """Merge windows that are consecutive in both the document and its source."""
    sort_keys = [records[name] for name in ("start", "shift", "source_id", "doc_id")]
    order = np.lexsort(sort_keys)
    start, shift, source_id, doc_id = (key[order] for key in sort_keys)
    run_key = start - np.arange(len(start))
    segment_id = start // _WINDOWS_PER_PASSAGE
    first_idx = arrays.run_starts(doc_id, source_id, shift, run_key, segment_id)
    yield {
        "doc_id": doc_id[first_idx],
        "source_id": source_id[first_idx],
        "start": start[first_idx],
        "length": arrays.run_lengths(first_idx, len(start)) + window - 1,
    }


def _fetch_passage_texts(docs: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Extract the text of each word range. A source's length bounds its number of ranges."""
    doc_ranges_df = ranges_df.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set(F.struct("start", "length")).alias("places")
    )
    sources_df = prefilter_by_bitmap(
        docs, ranges_df.selectExpr("source_id AS doc_id"), "doc_id"
    )
    return map_blocks(
        sources_df.join(doc_ranges_df, "doc_id"), _extract_passages, _PASSAGES_SCHEMA
    )


def _extract_passages(block: pa.RecordBatch) -> Iterator[Columns]:
    words = Words.of(block["text"])
    row_idx = pc.list_parent_indices(block["places"]).to_numpy()
    start, length = (field.to_numpy() for field in block["places"].flatten().flatten())
    first_word = words.bounds[row_idx] + start
    byte_ranges = zip(words.starts[first_word], words.ends[first_word + length - 1])
    yield {
        "source_id": block["doc_id"].take(row_idx),
        "start": start,
        "length": length,
        "passage": [words.data[begin:end].tobytes() for begin, end in byte_ranges],
    }


def _deduplicate_shard(docs: pa.Table, dictionary: pa.Table) -> Iterator[Columns]:
    words = Words.of(docs["text"])
    values = words.values()
    matches = np.array(
        list(_find_passage_matches(docs["doc_id"], words, values, dictionary)), np.int64
    )
    row_idx, starts, ends = matches.reshape(-1, 3).T
    # Pad each document by one position so spans never merge across document boundaries.
    padded_offsets = words.bounds + np.arange(len(words.bounds))
    starts, ends = arrays.merge_spans(
        padded_offsets[row_idx] + starts, padded_offsets[row_idx] + ends
    )
    keep_mask = np.delete(
        arrays.outside_spans_mask(starts, ends, padded_offsets[-1]),
        padded_offsets[1:] - 1,
    )
    kept_offsets = arrays.sizes_to_offsets(keep_mask)[words.bounds]
    kept_words = arrays.to_list_array(
        kept_offsets, values.filter(keep_mask).cast(pa.string())
    )
    yield {
        "doc_id": docs["doc_id"].combine_chunks(),
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(kept_offsets),
        "removed": arrays.group_spans_by_text(starts, ends, padded_offsets),
        "kept_text": pc.binary_join(kept_words, " "),
    }


def _find_passage_matches(
    doc_ids: pa.ChunkedArray, words: Words, values: pa.Array, dictionary: pa.Table
) -> Iterator[tuple[int, int, int]]:
    """Yield (row index, start word, end word) for each match of an earlier document's passage."""
    passage_words = Words.of(dictionary["passage"])
    vocabulary = pc.unique(passage_words.values())
    patterns = _encode_words(passage_words.values(), passage_words.bounds, vocabulary)
    encoded_docs = _encode_words(values, words.bounds, vocabulary)
    source_ids = dictionary["source_id"].to_pylist()
    for start, stop in batch_ranges(passage_words.counts, _WORDS_PER_AUTOMATON):
        automaton = ahocorasick.Automaton()
        for pattern, source_id in zip(patterns[start:stop], source_ids[start:stop]):
            entry = (source_id, len(pattern) // 2)
            automaton.add_word(pattern, min(entry, automaton.get(pattern, entry)))
        automaton.make_automaton()
        for row_idx, (doc_id, encoded_doc) in enumerate(
            zip(doc_ids.to_pylist(), encoded_docs)
        ):
            for last_char_idx, (source_id, length) in automaton.iter(encoded_doc):
                if source_id < doc_id:
                    match_end = last_char_idx // 2 + 1
                    yield row_idx, match_end - length, match_end


def _encode_words(
    values: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> list[str]:
    """Encode texts as two characters per word. All out-of-vocabulary words share one code."""
    word_ids = pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy()
    high, low = np.divmod(word_ids, _FIRST_LETTER_COUNT)
    code_points = np.column_stack([1 + low, 1 + _FIRST_LETTER_COUNT + high]).astype(
        "<u4"
    )
    encoded = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    return [encoded[2 * start : 2 * end] for start, end in zip(offsets, offsets[1:])]
