"""Test the quality rules against a pure Python reference implementation."""

import math
import random
from collections import Counter

import pytest

from reviewmart.llm.quality_rules import assess_quality, language_references
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    numbered,
    generate_text,
    split_words,
)
from tests.runs import get_physical_plan

CLEAN_DOCS = [(n, generate_text(n, 50 + 9 * n)) for n in range(40)]


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_base_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "A", "b", "<|>", "😀#", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 300))) for _ in range(300)
    ]
    half_repeated_texts = [
        f"{generate_text(1, 25)} {generate_text(2, n_filler)} {generate_text(1, 25)}"
        for n_filler in (49, 50)
    ]
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            *half_repeated_texts,
            generate_text(3, 49),
            generate_text(3, 50),
            generate_text(4, 100_000),
        ]
    )
    result_df = assess_quality(documents(spark, texts))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    for doc_id, row in by_id(result_df).items():
        assert tuple(row[name] for name in metric_columns) == compute_reference_metrics(
            texts[doc_id]
        )
        assert not (row.base_failed and row.kept)
    assert "Python" not in get_physical_plan(result_df)


def test_supports_selecting_subset_of_input_columns(spark):
    docs_df = documents(spark, CLEAN_DOCS).selectExpr(
        "*", "1 AS `a.b`", "2 AS Kept", "3 AS words"
    )
    row = assess_quality(docs_df).drop("text").filter("doc_id = 5").first()
    assert (row.lang, row["a.b"], row.words, row.kept) == ("en", 1, 3, True)


def test_reports_expected_rejection_reasons(spread_out):
    text = generate_text(99, 300)
    cases = {
        100: (text.upper(), "en", "odd_characters"),
        101: (text.replace(" ", "### "), "en", "odd_characters"),
        102: (
            " ".join(word for word in text.split() if len(word) > 4),
            "en",
            "odd_words",
        ),
        103: ("buy now " * 100, "en", "repetitive"),
        104: (None, "en", "too_short"),
        105: (text.upper(), "rare", None),
        106: (text, None, None),
    }
    docs_df = documents(
        spread_out, [*CLEAN_DOCS, *((n, *row[:2]) for n, row in cases.items())]
    )
    result = by_id(assess_quality(docs_df))
    assert all(result[n].kept for n, _ in CLEAN_DOCS)
    assert {n: result[n].reason for n in cases} == {
        n: row[2] for n, row in cases.items()
    }
    assert result[105].char_distance is None


def test_word_distance_is_bias_corrected_jensen_shannon(spark):
    references_df = language_references(documents(spark, CLEAN_DOCS))
    reference = references_df.first()
    assert set(reference.common_words) == set(
        "the of and to a in is that it for was on".split()
    )
    words = [*["The"] * 60, *(f"word{n}" for n in range(140))]
    word_probs = [0.3 * (word == "the") for word in reference.common_words] + [0.7]
    divergence = sum(
        prob * math.log2(2 * prob / (p + q)) / 2
        for p, q in zip(word_probs, reference.word_shares)
        for prob in (p, q)
        if prob
    )
    docs_df = documents(spark, {1: " ".join(words), 2: " ".join(words[5:64])})
    result = by_id(assess_quality(docs_df, references=references_df))
    sampling_bias = 12 / (8 * math.log(2) * 200)
    assert result[1].word_distance == pytest.approx(
        math.sqrt(divergence - sampling_bias)
    )
    assert result[2].word_distance is None
