"""Test repeated passage and byte string removal against brute-force implementations."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmart.llm.exchange import Exchange
from reviewmart.llm.repeated_bytes import remove_repeated_bytes
from reviewmart.llm.repeated_passages import remove_repeated_passages
from reviewmart.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    replace_words,
    numbered,
    generate_text,
    find_true_spans,
    split_words,
)

LICENCE_TEXT = generate_text(1, 90)
LONG_TEXT = generate_text(2, 30_000)
CORPUS = numbered(
    [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[3:],
        "ab " * 60,
        "b" * 401,
        "c" * 400,
        LONG_TEXT,
        replace_words(LONG_TEXT, 3, 40),
        LICENCE_TEXT.replace(" ", "\n\t"),
        f"{generate_text(4, 80)} {generate_text(4, 80)}",
        *(
            f"{generate_text(n, n % 70)} {LICENCE_TEXT} {generate_text(1000 + n, 30)}"
            for n in range(100, 160)
        ),
        *(
            f"{generate_text(n, 60)} {LICENCE_TEXT[: n - 100]} {generate_text(n + 1, 9)}"
            for n in range(300, 560, 9)
        ),
        *(replace_words(generate_text(5, 400), seed, 3) for seed in range(25)),
        *(generate_text(seed, 200) for seed in range(600, 620)),
    ]
)


def coverage_mask(starts, span_length, total_length):
    mask = [False] * total_length
    for start in starts:
        mask[start : start + span_length] = [True] * span_length
    return mask


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 2**23), (50, 2**17), (3, 2**18), (1, 2**23)]
)
def test_passages_match_brute_force(spread_out, window, shard_bytes):
    result = by_id(
        remove_repeated_passages(documents(spread_out, CORPUS), window, shard_bytes)
    )
    assert result.keys() == CORPUS.keys()
    seen_ngrams = set()
    for doc_id, text in sorted(CORPUS.items()):
        words = split_words(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removal_mask = coverage_mask(
            [i for i, ngram in enumerate(ngrams) if ngram in seen_ngrams],
            window,
            len(words),
        )
        seen_ngrams.update(ngrams)
        expected_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        assert result[doc_id] == (
            doc_id,
            len(words),
            sum(removal_mask),
            find_true_spans(removal_mask),
            expected_text,
        )


def test_multi_hop_exchange_matches_direct_exchange(spark, monkeypatch):
    docs_df = documents(spark, CORPUS)
    direct_result = by_id(remove_repeated_passages(docs_df))
    monkeypatch.setattr(Exchange, "for_text", lambda *_: Exchange(3, bits_per_hop=1))
    assert by_id(remove_repeated_passages(docs_df)) == direct_result


def test_passage_removal_requires_full_fifty_word_window(spark):
    texts = {
        1: generate_text(7, 60),
        2: generate_text(7, 49),
        3: f"Own words. {generate_text(7, 50)} More.",
    }
    result = by_id(remove_repeated_passages(documents(spark, texts)))
    assert [result[doc_id].n_removed for doc_id in texts] == [0, 0, 50]
    assert result[3].kept_text == "Own words. More."


@pytest.mark.parametrize(
    ("length", "pieces_per_anchor"), [(400, 512), (400, 4), (30, 8)]
)
def test_byte_strings_match_brute_force(spread_out, length, pieces_per_anchor):
    result = by_id(
        remove_repeated_bytes(documents(spread_out, CORPUS), length, pieces_per_anchor)
    )
    assert result.keys() == CORPUS.keys()
    bytes_by_doc = {doc_id: (text or "").encode() for doc_id, text in CORPUS.items()}
    hashes_by_doc = {
        doc_id: [
            hash(doc_bytes[i : i + length]) for i in range(len(doc_bytes) - length + 1)
        ]
        for doc_id, doc_bytes in bytes_by_doc.items()
    }
    hash_counts = Counter(
        window_hash for hashes in hashes_by_doc.values() for window_hash in hashes
    )
    for doc_id, doc_bytes in bytes_by_doc.items():
        duplicate_offsets = [
            i
            for i, window_hash in enumerate(hashes_by_doc[doc_id])
            if hash_counts[window_hash] > 1
        ]
        removal_mask = coverage_mask(duplicate_offsets, length, len(doc_bytes))
        expected_bytes = bytes(
            byte for byte, is_removed in zip(doc_bytes, removal_mask) if not is_removed
        )
        assert result[doc_id] == (
            doc_id,
            len(doc_bytes),
            sum(removal_mask),
            find_true_spans(removal_mask),
            expected_bytes,
        )


def test_byte_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(8, 100)
    first, second = text[:250], text[251:500]
    docs_df = documents(spark, {1: first, 2: second, 3: f"{first} {second}"}).orderBy(
        "doc_id"
    )
    assert (
        not remove_repeated_bytes(docs_df.coalesce(1)).filter("n_removed > 0").count()
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 1, 97, 255]), min_size=1, max_size=80),
    st.integers(1, 30),
)
def test_two_stage_suffix_sort_matches_naive_sort(values, depth):
    data = np.array(values, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(values)))
    prefixes = [values[offset : offset + depth] for offset in suffix_array]
    assert prefixes == sorted(prefixes)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *lcp_lengths]
