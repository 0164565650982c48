"""Topic modeling of review text, with topic weights per category.

Topics are clusters of similar texts, found by spherical k-means on TF-IDF vectors (Dhillon and
Modha, 2001). Every iteration uses all texts and all words: feature hashing replaces a fixed
vocabulary, and common words are down-weighted rather than removed as stop words.
"""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.ratings import (
    mean_stars,
    rating_aggregates,
    rollup_rating_aggregates,
)
from reviewmart.functions.text import words
from reviewmart.layers import relations
from reviewmart.layers.mart import Mart
from reviewmart.learning import (
    NUM_HASH_FEATURES,
    MAX_ITERATIONS,
    SEED,
    require_converged,
)
from reviewmart.operators.joins import lookup
from reviewmart.operators.ranking import top_per_group
from reviewmart.operators.sizing import repartition_if_small
from reviewmart.sources.scratch import ScratchSpace, materialize

EMPTY_TEXT_TOPIC = 0
WORDS_PER_TOPIC = 8

# Give words that occur in every text a positive weight, so no text with words has a zero vector.
_MIN_WEIGHT = 0.001

# Approximate in-memory size of a text's feature vector, and the memory budget per training task.
_BYTES_PER_TEXT = 200
_BYTES_PER_WORD = 12
_BYTES_PER_TASK = 64 * 2**20


def assign_topics(
    reviews: DataFrame,
    num_topics: int,
    num_features: int = NUM_HASH_FEATURES,
    tolerance: float = 0.001,
) -> DataFrame:
    """Replace ``review_text`` with its distinct ``words`` and its assigned ``topic``.

    Topics are numbered from 1, and texts with no words get ``EMPTY_TEXT_TOPIC``. Training stops
    when no centroid moves by more than ``tolerance`` in cosine distance.
    """
    passthrough_cols = [name for name in reviews.columns if name != "review_text"]
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="words", outputCol="terms"
    )
    has_words = F.size("words") > 0
    with ScratchSpace(reviews.sparkSession, "words") as scratch:
        tokenized = repartition_if_small(reviews).select(
            *passthrough_cols, F.array_distinct(words("review_text")).alias("words")
        )
        vector_bytes = F.sum(
            F.when(has_words, _BYTES_PER_TEXT + _BYTES_PER_WORD * F.size("words"))
        )
        texts = scratch.save(
            tokenized, with_words=F.count_if(has_words), vector_bytes=vector_bytes
        )
        assignments = texts.rows.filter(~has_words).withColumn(
            "topic", F.lit(EMPTY_TEXT_TOPIC)
        )
        if texts.metrics["with_words"]:
            hashed = hashing_tf.transform(texts.rows.filter(has_words))
            idf_weights = (
                IDF(inputCol="terms", outputCol="features").fit(hashed).idf
                + _MIN_WEIGHT
            )
            scaler = ElementwiseProduct(
                scalingVec=idf_weights, inputCol="terms", outputCol="features"
            )
            terms = _repartition_by_size(
                hashed.select("terms"), texts.metrics["vector_bytes"]
            )
            model = KMeans(
                k=num_topics,
                distanceMeasure="cosine",
                tol=tolerance,
                maxIter=MAX_ITERATIONS,
                seed=SEED,
            ).fit(scaler.transform(terms))
            require_converged("the topics", model.summary.numIter)
            vectors = scaler.transform(hashed)
            clustered = model.transform(vectors).select(
                *passthrough_cols, "words", F.col("prediction") + 1
            )
            assignments = assignments.union(clustered)
        return materialize(
            assignments.withColumn("topic", F.col("topic").cast("bigint")), "topics"
        )


def _repartition_by_size(vectors: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition vectors by in-memory size, as k-means caches them and reads them every iteration.

    Scan partitions are based on the on-disk size of the words, which is several times smaller.
    """
    num_partitions = math.ceil(size_bytes / _BYTES_PER_TASK)
    if num_partitions <= vectors.rdd.getNumPartitions():
        return vectors
    # Initial centroids are sampled by position, so row order must be deterministic after a shuffle.
    numbered = vectors.withColumn("number", F.monotonically_increasing_id())
    return (
        numbered.repartition(num_partitions, "number")
        .sortWithinPartitions("number")
        .drop("number")
    )


def get_top_words_per_topic(assignments: DataFrame) -> DataFrame:
    """Return each topic's ``top_words``: those most overrepresented relative to the corpus."""
    counts = assignments.select("topic", F.explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    counts = materialize(counts.agg(F.count("*").alias("uses")), "topic-words")
    word_totals = counts.groupBy("word").agg(F.sum("uses").alias("of_word"))
    topic_totals = counts.groupBy("topic").agg(F.sum("uses").alias("of_topic"))
    expected_count = F.col("of_word") * (
        F.col("of_topic") / counts.agg(F.sum("uses")).scalar()
    )
    scored = lookup(
        lookup(counts, word_totals, "word"), topic_totals, "topic"
    ).withColumn("excess", F.col("uses") * F.log(F.col("uses") / expected_count))
    top_words = top_per_group(
        scored, ["topic"], [F.desc("excess"), "word"], WORDS_PER_TOPIC
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("position", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, ", ").alias("top_words")
    )


def review_topics(spark: SparkSession, data_dir: str, topics: int = 8) -> DataFrame:
    """Fit topics on all review texts and report the topic distribution per category.

    Each review in a category is assigned one topic; topic 0 holds reviews with no words.
    ``weight`` is the topic's share of the category's reviews and sums to 1 per category.
    """
    mart = Mart.open(spark, data_dir)
    reviews = mart[schemas.FACT_REVIEW].select("business_id", "stars", "review_text")
    assignments = assign_topics(reviews, topics)
    per_business = assignments.groupBy("business_id", "topic").agg(*rating_aggregates())
    per_category = (
        lookup(per_business, relations.business_categories(mart), "business_id")
        .groupBy("category_name", "topic")
        .agg(*rollup_rating_aggregates())
    )
    return lookup(
        per_category, get_top_words_per_topic(assignments), "topic", "left"
    ).select(
        "category_name",
        "topic",
        "top_words",
        "review_count",
        F.expr(
            "review_count / sum(review_count) OVER (PARTITION BY category_name) AS weight"
        ),
        mean_stars(),
    )
