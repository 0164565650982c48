"""Test benchmark leak detection against brute-force alignment of every probe with every text."""

import random
import re

import numpy as np
import pytest

from reviewmart.llm.decontamination import (
    MatchThresholds,
    find_leaks,
    flag_contaminated,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, numbered, generate_text

BENCHMARK_ITEMS = {
    1: generate_text(1, 40),
    2: generate_text(2, 17),
    3: generate_text(3, 8),
    4: "too short",
    5: None,
    6: "a" * 120,
}


def benchmark(spark):
    return make_df(
        spark,
        "item_id bigint, text string",
        [*BENCHMARK_ITEMS.items(), *BENCHMARK_ITEMS.items()],
    )


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def least_edits(probes, text):
    """Return each equal-length probe's minimum edit distance to any substring (unbanded)."""
    codepoints = np.array([ord(char) for char in text], np.int32)
    positions = np.arange(len(text) + 1, dtype=np.int32)
    cost = np.zeros((len(probes), len(text) + 1), np.int32)
    for column in np.array(
        [[ord(char) for char in probe] for probe in probes], np.int32
    ).T:
        next_cost = cost + 1
        next_cost[:, 1:] = np.minimum(
            next_cost[:, 1:], cost[:, :-1] + (codepoints != column[:, None])
        )
        cost = np.minimum.accumulate(next_cost - positions, axis=1) + positions
    return cost.min(axis=1).tolist()


def brute_force_leaks(items, texts, thresholds):
    expected = set()
    for item_id, item in ((key, normalize_text(value)) for key, value in items.items()):
        if len(item) < thresholds.min_chars:
            continue
        for length in {min(n_chars, len(item)) for n_chars in thresholds.lengths}:
            probes = list({item[i : i + length] for i in range(len(item) - length + 1)})
            for doc_id, text in texts.items():
                for probe, edits in zip(
                    probes, least_edits(probes, normalize_text(text))
                ):
                    if edits <= thresholds.budget(length):
                        expected.add((doc_id, item_id, probe, edits))
    return expected


def corrupt_text(text, seed, n_edits):
    """Corrupt text with random character insertions, deletions or substitutions."""
    rng, chars = random.Random(seed), list(text)
    replacements = rng.choice([[["q"]], [[]], [["q", "z"]], [["q"], [], ["q", "z"]]])
    for _ in range(n_edits):
        position = rng.randrange(len(chars))
        chars[position : position + 1] = rng.choice(replacements)
    return "".join(chars)


@pytest.mark.parametrize(
    ("sensitivity", "index_chars"),
    [(MatchThresholds(), 2**21), (MatchThresholds(60, 20, 15, 4), 400)],
)
def test_leaks_match_full_alignment(spark, sensitivity, index_chars):
    contaminated_texts = [
        f"{generate_text(seed, seed % 30)} {corrupt_text(BENCHMARK_ITEMS[1 + seed % 3], seed, seed % 23)} "
        + generate_text(seed + 1, seed % 4)
        for seed in range(100, 220)
    ]
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *contaminated_texts,
            BENCHMARK_ITEMS[2][:50],
            BENCHMARK_ITEMS[2][50:],
            BENCHMARK_ITEMS[2][7:],
            BENCHMARK_ITEMS[4],
        ]
    )
    expected = brute_force_leaks(BENCHMARK_ITEMS, texts, sensitivity)
    assert 30 < len({row[0] for row in expected}) < len(contaminated_texts)
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark), sensitivity, index_chars
    )
    assert_rows_equal(leaks_df, expected)


def test_excerpts_at_every_offset_match_full_alignment(spark):
    # The items and their corrupted excerpts are synthetic test data.
    items = {
        1: normalize_text(BENCHMARK_ITEMS[1]),
        2: "zzzz" + normalize_text(BENCHMARK_ITEMS[2]),
    }
    excerpts = [
        corrupt_text(items[1][i : i + 70 + i % 50], i, i % 13)
        for i in range(len(items[1]) - 69)
    ]
    # Boundary case: a block's first text is missing a prefix that repeats its first character.
    texts = numbered([items[2][3:], *excerpts])
    items_df = make_df(spark, "item_id bigint, text string", [*items.items()])
    assert_rows_equal(
        find_leaks(documents(spark, texts), items_df),
        brute_force_leaks(items, texts, MatchThresholds()),
    )


@pytest.mark.parametrize(("length", "n_edits"), [(100, 0), (120, 8), (78, 0)])
def test_detects_excerpts_at_every_item_offset(spark, length, n_edits):
    # The item and its corrupted excerpts are synthetic test data.
    item = normalize_text(generate_text(7, 260))
    texts = {
        i: f"{generate_text(i + 10, 9)} {corrupt_text(item[i : i + length], i, n_edits)} {generate_text(8, 9)}"
        for i in range(len(item) - length + 1)
    }
    items_df = make_df(spark, "item_id bigint, text string", [(1, item)])
    flags = by_id(flag_contaminated(documents(spark, texts), items_df))
    missed = {
        doc_id: text for doc_id, text in texts.items() if flags[doc_id].item_ids != [1]
    }
    # One corruption can cost two edits, so some excerpts exceed the edit budget.
    assert not (
        brute_force_leaks({1: item}, missed, MatchThresholds()) if n_edits else missed
    )


def test_detects_leaks_in_long_and_reformatted_texts(spark):
    filler = normalize_text(generate_text(9, 60_000))
    texts = {
        n: f"{filler[: 2**17 - 20 * n]} {BENCHMARK_ITEMS[2]} {filler}" for n in range(6)
    }
    texts |= {
        6: BENCHMARK_ITEMS[1].upper().replace(" ", "!!\n"),
        7: filler,
        8: None,
        9: "a" * 200_000,
    }
    flags = by_id(
        flag_contaminated(documents(spark, texts).repartition(10), benchmark(spark))
    )
    assert [flags[n].item_ids for n in texts] == [[2]] * 6 + [[1], [], [], [6]]
    assert flags[7] == (7, False, 0, [], None)


def test_empty_benchmark_flags_no_documents(spark):
    flags_df = flag_contaminated(
        documents(spark, {1: BENCHMARK_ITEMS[1]}), benchmark(spark).limit(0)
    )
    assert not flags_df.first().contaminated
