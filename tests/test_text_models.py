"""Tests for the text models on synthetic reviews with known sentiment and topics."""

import random

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from reviewmart.learning.sentiment import predict_stars
from reviewmart.learning.topics import (
    EMPTY_TEXT_TOPIC,
    assign_topics,
    get_top_words_per_topic,
)
from tests.builders import make_df


def test_predict_stars_learns_negation_and_uses_end_of_long_text(spark):
    examples = [
        (5.0, "good"),
        (1.0, "not good"),
        (1.0, "bad"),
        (5.0, "not bad"),
        (3.0, None),
    ]
    train_df = make_df(spark, "stars double, review_text string", examples * 40)
    long_positive, long_negative = (
        "and so on " * 3000 + suffix for suffix in ("not bad", "not good")
    )
    texts = [
        "Good!",
        "NOT good",
        "bad",
        "not bad",
        long_positive,
        long_negative,
        "",
        None,
    ]
    test_df = make_df(spark, "review_text string", [(text,) for text in texts])
    stars = dict(predict_stars(train_df, test_df).collect())
    assert (
        min(stars["Good!"], stars["not bad"]) > 4
        and max(stars["NOT good"], stars["bad"]) < 2
    )
    assert stars[long_positive] > stars[long_negative] + 1
    assert stars[""] == stars[None]


def test_assign_topics_recovers_synthetic_topics(spark):
    rng = random.Random(3)
    suffixes = [first + second for first in "abcdef" for second in "abcdefgh"]
    vocabularies = {
        theme: [theme + suffix for suffix in suffixes] for theme in ("car", "tea")
    }
    texts = [
        (theme, " ".join(rng.sample(vocabularies[theme], 7)))
        for theme in [*vocabularies] * 1000
    ]
    assignments_df = assign_topics(
        make_df(spark, "theme string, review_text string", texts), 2
    )
    top_words = dict(get_top_words_per_topic(assignments_df).collect())
    assert (
        np.mean(
            [
                top_words[row.topic].startswith(row.theme)
                for row in assignments_df.collect()
            ]
        )
        > 0.95
    )


def test_assign_topics_labels_every_row_of_small_corpus(spark):
    texts = [
        *["the tea was hot", "the car was fast"] * 8,
        "the",
        "unheard",
        "!!!",
        None,
    ]
    assignments_df = assign_topics(
        make_df(spark, "review_text string", [(text,) for text in texts]), 2
    )
    topics = {" ".join(row.words): row.topic for row in assignments_df.collect()}
    assert assignments_df.count() == 20 and topics.pop("") == EMPTY_TEXT_TOPIC
    assert set(topics.values()) == {1, 2}


def test_kmeans_partition_size_stays_bounded_as_corpus_grows(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_fit, partition_sizes = KMeans.fit, []

    def spy_fit(estimator, features_df):
        partition_counts_df = features_df.groupBy(F.spark_partition_id()).count()
        partition_sizes.append(
            [row_count for _, row_count in partition_counts_df.collect()]
        )
        return original_fit(estimator, features_df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr(
        "reviewmart.learning.topics._BYTES_PER_TASK", 50_000, raising=False
    )
    for corpus_size in (600, 2400):
        texts = [("hot green tea",), ("fast red car",)] * (corpus_size // 2)
        assignments_df = assign_topics(make_df(session, "review_text string", texts), 2)
        assert dict(assignments_df.groupBy("topic").count().collect()) == {
            1: corpus_size // 2,
            2: corpus_size // 2,
        }
        assert (
            sum(partition_sizes[-1]) == corpus_size and max(partition_sizes[-1]) < 300
        )
