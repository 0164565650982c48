"""Test vectorized word splitting, the packed shuffle and memory-mapped hash tables."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmart.llm.arrays import mix64
from reviewmart.llm.exchange import (
    PAYLOAD_SCHEMA,
    Exchange,
    leading_bits,
    summed_by_address,
)
from reviewmart.llm.hash_arrays import ShardedHashTable
from reviewmart.llm.tasks import map_blocks
from reviewmart.llm.words import Words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    generate_text,
    split_words,
)


@settings(deadline=None)
@given(st.lists(st.text("aAé\x00 \n\u00a0", max_size=40), max_size=6))
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array(texts, pa.string()), lower=True)
    expected = [
        word.encode() for text in texts for word in split_words(text, lower=True)
    ]
    assert words.values().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@pytest.mark.parametrize(
    "exchange", [Exchange(0), Exchange(2), Exchange(3, bits_per_hop=1)]
)
def test_shuffle_colocates_equal_keys_for_any_hop_count(spark, exchange):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 300) for seed in range(20))]

    def emit_word_counts(block):
        hashes = Words.of(block["text"]).hashes()
        yield exchange.post({"address": hashes, "n": np.ones(len(hashes), np.int64)})

    docs_df = documents(spark, numbered(texts)).fillna("")
    payloads_df = map_blocks(
        docs_df, emit_word_counts, PAYLOAD_SCHEMA, block_bytes=5000
    )
    counts_df = exchange.deliver(
        payloads_df, lambda records: [summed_by_address(records)], "n bigint"
    )
    expected = Counter(word for text in texts for word in split_words(text))
    assert sorted(row.n for row in counts_df.collect()) == sorted(expected.values())


def test_lookup_returns_stored_values_and_zeros_for_missing_keys(tmp_path):
    table = ShardedHashTable(tmp_path.as_uri(), bits=2, width=2)
    keys = np.sort(mix64(np.arange(5000)))
    rows = np.column_stack([np.arange(5000) % 7 + 1, np.arange(5000) / 3])
    is_stored = (np.arange(5000) % 2 == 0) & (leading_bits(keys, 2) < 3)
    for shard in range(3):
        in_shard = is_stored & (leading_bits(keys, 2) == shard)
        table.write_shard(keys[in_shard], rows[in_shard])
    indices = np.random.default_rng(0).integers(0, 5000, 9000)
    assert np.array_equal(
        table.lookup(keys[indices]).T, (rows * is_stored[:, None])[indices]
    )


def test_lookup_raises_when_model_path_is_missing(tmp_path):
    with pytest.raises(FileNotFoundError):
        ShardedHashTable((tmp_path / "elsewhere").as_uri(), bits=1, width=1).lookup(
            mix64(np.arange(3))
        )
