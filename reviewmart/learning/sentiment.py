"""Predict star ratings from review text."""

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.ratings import MIDDLE_RATING, clip_stars, has_valid_stars
from reviewmart.functions.text import words
from reviewmart.layers.mart import Mart
from reviewmart.learning import (
    NUM_HASH_FEATURES,
    HOLDOUT_YEAR,
    MAX_ITERATIONS,
    require_converged,
)
from reviewmart.operators.sizing import repartition_if_small
from reviewmart.sources.scratch import ScratchSpace


def _with_term_features(reviews: DataFrame, num_features: int) -> DataFrame:
    """Add hashed unigram and bigram ``features``. Bigrams capture phrases such as "not good"."""
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        repartition_if_small(reviews).withColumn("words", words("review_text"))
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="counts"
    )
    hashed = hashing_tf.transform(
        with_bigrams.withColumn("terms", F.concat("words", "pairs"))
    )
    normalized = Normalizer(inputCol="counts", outputCol="features").transform(hashed)
    return normalized.select(*reviews.columns, "features")


def predict_stars(
    train_df: DataFrame,
    reviews: DataFrame,
    penalty: float = 1.0,
    num_features: int = NUM_HASH_FEATURES,
    tolerance: float = 0.001,
) -> DataFrame:
    """Fit a ridge regression on the training texts and add ``predicted_stars`` to ``reviews``.

    Training stops when the loss or gradient converges to within ``tolerance``.
    """
    labeled_texts = train_df.select("stars", "review_text")
    vectors = _with_term_features(labeled_texts, num_features).drop("review_text")
    with ScratchSpace(train_df.sparkSession, "sentiment") as scratch:
        # Tokenization costs more than all training passes combined, so materialize features once.
        examples = scratch.save(vectors, size=F.count("*"))
        if not examples.metrics["size"]:
            return reviews.withColumn("predicted_stars", F.lit(MIDDLE_RATING))
        model = LinearRegression(
            labelCol="stars",
            regParam=penalty / examples.metrics["size"],
            standardization=False,
            solver="l-bfgs",
            tol=tolerance,
            maxIter=MAX_ITERATIONS,
        ).fit(examples.rows)
        require_converged("the sentiment model", model.summary.totalIterations)
    scored = model.transform(_with_term_features(reviews, num_features))
    return scored.select(
        *reviews.columns, clip_stars(F.col("prediction")).alias("predicted_stars")
    )


def review_star_prediction(
    spark: SparkSession, data_dir: str, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict the star ratings of holdout reviews from their text alone."""
    reviews = Mart.open(spark, data_dir)[schemas.FACT_REVIEW].filter(has_valid_stars())
    is_holdout = F.col("review_year") >= holdout_year
    holdout_df = reviews.filter(is_holdout).select("review_id", "stars", "review_text")
    return predict_stars(reviews.filter(~is_holdout), holdout_df).drop("review_text")
