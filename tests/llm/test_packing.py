"""Test sequence packing with token ID round trips and exhaustive subset sums."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewmart.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    minimum_slack_bins,
    pack_chunks,
)
from reviewmart.llm.queries import get_tokenizer_path
from reviewmart.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, numbered, generate_text

FRAGMENTS = [
    *" \n\t\r\u00a0\u2003\u0085\u3000.'é中😀1",
    "  ",
    "\n\n",
    "the",
    "'s",
    "<|endoftext|>",
]


@cache
def both_tokenizers(name):
    tokenizer_json = Path(get_tokenizer_path()).with_name(name).read_text()
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_cached_encoding_matches_tokenizer_ids(name, texts):
    tokenizer, encoder = both_tokenizers(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_includes_longest_remaining_chunk_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for combination, repeats in minimum_slack_bins(Counter(lengths), 30):
        for _ in range(repeats):
            *others, longest = sorted(remaining.elements())
            subset_sums = {longest}
            for length in others:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert longest in combination and sum(combination) == max(subset_sums)
            assert Counter(combination) <= remaining
            remaining -= Counter(combination)
    assert not remaining


@pytest.mark.parametrize(("capacity", "pieces_per_shard"), [(2048, 50_000), (256, 300)])
def test_packed_sequences_preserve_document_tokens(spark, capacity, pieces_per_shard):
    boundary_texts = [
        " the" * (capacity + delta) for delta in (-2, -1, 0, capacity - 1)
    ]
    random_texts = [generate_text(seed, seed * 7 % 500) for seed in range(300)]
    texts = numbered(
        [*EDGE_CASE_TEXTS, *boundary_texts, *random_texts, generate_text(1, 30_000)]
    )
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), get_tokenizer_path(), capacity
    )
    packed_df = pack_chunks(chunks_df, capacity, pieces_per_shard)
    packed_rows = packed_df.collect()
    chunks_by_doc = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.piece):
        chunks_by_doc[row.doc_id].append(row)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        chunks_by_sequence[row.sequence_id].append(row)

    tokenizer, _ = both_tokenizers("byte_bpe_50k.json")
    for doc_id, text in texts.items():
        chunks, expected = chunks_by_doc[doc_id], tokenizer.encode(
            text or "", add_special_tokens=False
        )
        assert np.frombuffer(b"".join(row.ids for row in chunks), "<u4").tolist() == [
            *expected.ids,
            0,
        ]
        assert [row.piece for row in chunks] == list(range(len(chunks)))
        assert [row.start for row in chunks] == [
            0,
            *accumulate(row.length for row in chunks[:-1]),
        ]
        assert chunks[0].length > 0 and all(
            row.length == capacity for row in chunks[1:]
        )
    for chunks in chunks_by_sequence.values():
        *offsets, total = accumulate((row.length for row in chunks), initial=0)
        assert [row.offset for row in chunks] == offsets and total <= capacity

    min_sequences = math.ceil(sum(row.length for row in packed_rows) / capacity)
    assert (
        len(chunks_by_sequence)
        <= 1.02 * min_sequences + len(packed_rows) // pieces_per_shard
    )
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        key: b"".join(row.ids for row in chunks)
        for key, chunks in chunks_by_sequence.items()
    }
