"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmart.llm.jaccard_join import _SignatureTreeJoin, group_near_duplicates
from reviewmart.llm.signature_tree import merge_similar_groups, find_similar_pairs
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    numbered,
    generate_text,
    split_words,
)


def brute_force_similar_pairs(sets, percent):
    for (left_id, left), (right_id, right) in combinations(sets.items(), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            yield left_id, right_id


def components(sets, percent):
    labels = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id in brute_force_similar_pairs(sets, percent):
        min_label, max_label = sorted([labels[left_id], labels[right_id]])
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return labels


def shingles(text, width):
    words = split_words(text, lower=True)
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def make_similarity_chain(text, steps):
    """Yield successive edits of a text, so that only nearby versions are similar."""
    for step in range(steps):
        yield (text := replace_words(text, 900 + step, 3))


CORPUS = numbered(
    [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("two words", "TWO \n words", "two words words", "É", "é"),
        *(generate_text(1, 20_000), replace_words(generate_text(1, 20_000), 0, 300)),
        *[generate_text(2, 80)] * 30,
        *(
            replace_words(generate_text(3, 150), seed, 1 + seed % 6)
            for seed in range(120)
        ),
        *make_similarity_chain(generate_text(4, 150), 25),
        *(
            f"{generate_text(5, 100)} {generate_text(seed, seed % 40)}"
            for seed in range(200, 260)
        ),
        *(generate_text(seed, 120) for seed in range(300, 330)),
    ]
)


@pytest.mark.parametrize(
    ("width", "percent", "part_weight"),
    [(5, 75, 2**20), (5, 75, 6000), (2, 50, 20_000)],
)
def test_components_match_brute_force(spark, width, percent, part_weight):
    sets = {doc_id: shingles(text, width) for doc_id, text in CORPUS.items()}
    expected = [
        (doc_id, len(sets[doc_id]), label)
        for doc_id, label in components(sets, percent).items()
    ]
    docs_df = documents(spark, CORPUS)
    assert_rows_equal(
        group_near_duplicates(docs_df, width, percent, part_weight), expected
    )


@pytest.mark.parametrize(
    ("width", "percent", "part_weight"), [(5, 75, 6000), (2, 50, 2**20)]
)
def test_counts_each_link_once_per_endpoint(spark, width, percent, part_weight):
    sets = {doc_id: shingles(text, width) for doc_id, text in CORPUS.items()}
    n_links = Counter(chain(*brute_force_similar_pairs(sets, percent)))
    labels = components(sets, percent)
    expected = [
        (doc_id, len(sets[doc_id]), labels[doc_id], n_links[doc_id]) for doc_id in sets
    ]
    docs_df = documents(spark, CORPUS)
    groups_df = group_near_duplicates(
        docs_df, width, percent, part_weight, count_links=True
    )
    assert_rows_equal(groups_df, expected)


def test_count_links_handles_empty_input(spark):
    groups_df = group_near_duplicates(documents(spark, {}), count_links=True)
    assert groups_df.columns[-1] == "n_links" and groups_df.isEmpty()


def test_shared_boilerplate_below_threshold_yields_no_candidate_pairs(
    spark, monkeypatch
):
    # Each text is 80% boilerplate, so every pair has a Jaccard similarity of 2/3.
    boilerplate = generate_text(6, 104)
    texts = {
        n: f"{boilerplate} " + " ".join(f"{n}.{i}" for i in range(25))
        for n in range(2000)
    }
    member_counts = []
    original_links = _SignatureTreeJoin._links

    def links_spy(join, members):
        member_counts.append(members.count())
        return original_links(join, members)

    monkeypatch.setattr(_SignatureTreeJoin, "_links", links_spy)
    groups_df = group_near_duplicates(documents(spark, texts), part_weight=5000)
    assert groups_df.filter(
        "doc_id = component_id"
    ).count() == 2000 and member_counts == [0]


def test_similarity_threshold_is_inclusive(spread_out):
    texts = {
        1: "a b c d e f g h",
        2: "a b c d e f g",
        3: "p q r s t u v",
        4: "p q r s t u",
    }
    groups_df = group_near_duplicates(documents(spread_out, texts))
    assert_rows_equal(groups_df, [(1, 4, 1), (2, 3, 1), (3, 3, 3), (4, 2, 4)])


def flatten_sets(sets):
    tokens = np.array([token for members in sets for token in members])
    return tokens, np.array([len(members) for members in sets]), np.arange(len(sets))


def tree_components(sets, percent):
    return dict(enumerate(merge_similar_groups(*flatten_sets(sets), percent)))


def tree_pairs(sets, percent):
    batches = find_similar_pairs(*flatten_sets(sets), percent)
    return sorted(tuple(sorted(pair)) for pairs in batches for pair in pairs.T.tolist())


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=30),
    st.integers(1, 100),
)
def test_tree_pruning_preserves_all_similar_pairs(sets, percent):
    assert tree_components(sets, percent) == components(dict(enumerate(sets)), percent)
    assert tree_pairs(sets, percent) == list(
        brute_force_similar_pairs(dict(enumerate(sets)), percent)
    )


def test_signature_bit_collisions_preserve_all_similar_pairs():
    rng = np.random.default_rng(1)
    originals = [rng.choice(10**6, 8, replace=False).tolist() for _ in range(200)]
    sets = [
        set(members[: rng.integers(5, 9)]) for members in originals for _ in range(2)
    ]
    assert tree_components(sets, 75) == components(dict(enumerate(sets)), 75)
    assert tree_pairs(sets, 75) == list(
        brute_force_similar_pairs(dict(enumerate(sets)), 75)
    )
