"""Test both Kneser-Ney models against a dictionary-based textbook implementation."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reviewmart.llm.kneser_ney import discounts
from reviewmart.llm.language_model import train_language_model
from reviewmart.llm.perplexity_filter import (
    classify_by_perplexity,
    score_with_weights,
    train_weights,
)
from reviewmart.llm.tasks import IntermediateTables
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    numbered,
    generate_text,
    split_words,
)

START, END = ("start",), ("end",)
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed % 50, 40 + 5 * seed) for seed in range(60)),
]
SCORING_DOCS = numbered(
    [
        *EDGE_CASE_TEXTS,
        "unseen WORDS of the",
        generate_text(3, 100),
        generate_text(99, 20_000),
    ]
)


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.unigrams = Counter(ngram[-1] for ngram in counts.elements())
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[n] = (
                0,
                *discounts([count_of_counts[count] for count in (1, 2, 3, 4)]),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            history: (
                sum(next_counts.values()),
                sum(self.discount(history, c) for c in next_counts.values()),
            )
            for history, next_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text, lower=True) + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def discount(self, history, count):
        return self.discounts[len(history) + 1][min(count, 3)]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        history = ngram[:-1]
        backoff_prob = self.probability(ngram[1:])
        if history not in self.sums:
            return backoff_prob
        (total, mass), count = self.sums[history], self.followers[history].get(
            ngram[-1], 0
        )
        return (count - self.discount(history, count) + mass * backoff_prob) / total

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_discounts_match_published_estimate():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([5, 0, 0, 0]) == discounts([1, 1, 100, 1]) == (0.5, 1.0, 1.5)


@pytest.mark.parametrize(
    "history", [(START, START), ("of", "the"), ("no", "the"), ("no", "way")]
)
def test_reference_probabilities_sum_to_one(history):
    model = ReferenceModel(TRAINING_TEXTS, 3)
    tokens = [*model.unigrams, "unknown"]
    assert sum(
        model.probability((*history, token)) for token in tokens
    ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "shard_bytes"), [(1, 2**23), (3, 2**14), (4, 2**23)])
def test_memory_mapped_model_scores_match_reference(spark, order, shard_bytes):
    reference = ReferenceModel(TRAINING_TEXTS, order)
    model = train_language_model(
        documents(spark, numbered(TRAINING_TEXTS)), order, shard_bytes
    )
    counts = reference.unigrams
    assert (model.train_tokens, model.vocabulary_size) == (counts.total(), len(counts))
    scores = by_id(model.score(documents(spark, SCORING_DOCS)))
    for doc_id, text in SCORING_DOCS.items():
        row, tokens = scores[doc_id], [*split_words(text, lower=True), END]
        denominator = counts.total() + len(counts) + 1
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.score == pytest.approx(reference.score(text), rel=1e-7)
        assert row.unigram_score == pytest.approx(
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        )


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    row = (
        train_language_model(documents(spark, {}))
        .score(documents(spark, {1: "a b"}))
        .first()
    )
    assert (row.n_tokens, row.n_known, row.score, row.unigram_score) == (3, 0, 0, 0)


@pytest.mark.parametrize(("order", "screen_bits"), [(3, 2), (3, 16), (1, 8), (2, 10)])
def test_join_based_scores_match_reference(spread_out, order, screen_bits):
    def make_model_docs(texts, model_id):
        docs_df = documents(spread_out, texts).fillna("")
        return docs_df.withColumn("model", F.xxhash64(F.lit(model_id)))

    intermediates = IntermediateTables(spread_out, "test")
    weights = train_weights(
        make_model_docs(numbered(TRAINING_TEXTS), 1), order, intermediates
    )
    scoring_df = make_model_docs(SCORING_DOCS, 1).union(
        make_model_docs({0: "of the"}, 2)
    )
    scores = by_id(score_with_weights(scoring_df, weights, order, screen_bits))
    reference = ReferenceModel(TRAINING_TEXTS, order)
    assert scores[0].score == 0
    for doc_id, text in SCORING_DOCS.items():
        assert scores[doc_id].score == pytest.approx(reference.score(text), rel=1e-9)


def test_perplexity_threshold_is_per_language(spark):
    def generate_foreign_text(seed):
        return generate_text(seed, 150)[::-1]

    clean_rows = [(n, generate_text(n, 150), "en") for n in range(100)]
    clean_rows += [(n, generate_foreign_text(n), None) for n in range(100, 200)]
    outlier_rows = [
        (200, generate_foreign_text(200), "en"),
        (201, generate_text(201, 150), None),
        (202, "%% ## " * 50, "en"),
    ]
    unscored_rows = [(203, "%% ## " * 50, "xx")]
    trusted_df = spark.range(200).filter("id % 4 > 0").toDF("doc_id")
    docs_df = documents(spark, [*clean_rows, *outlier_rows, *unscored_rows])
    result = by_id(
        classify_by_perplexity(
            docs_df, trusted_df.union(trusted_df), training_bytes=100_000
        )
    )

    assert [result[n].kept for n in range(200, 204)] == [False, False, False, True]
    assert result[203].perplexity is None and result[203].bucket is None
    assert sum(result[n].kept for n in range(0, 200, 4)) >= 46
    assert result[0].threshold != result[100].threshold
    bucket_counts = Counter(result[n].bucket for n in range(100))
    assert all(
        30 <= bucket_counts[bucket] <= 37 for bucket in ("head", "middle", "tail")
    )
