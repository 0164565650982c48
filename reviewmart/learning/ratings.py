"""Baseline rating model: global mean plus business bias plus user bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.ratings import (
    MIDDLE_RATING,
    clip_stars,
    has_valid_stars,
    mean_stars,
    rating_aggregates,
    rollup_rating_aggregates,
)
from reviewmart.layers.mart import Mart
from reviewmart.learning import HOLDOUT_YEAR
from reviewmart.operators.graph import add_reverse_edges, messenger
from reviewmart.operators.joins import lookup
from reviewmart.operators.linear import solve_symmetric, weighted_sums
from reviewmart.operators.ranking import with_node_ids
from reviewmart.sources.scratch import ScratchSpace, materialize

_ENTITY_KEYS = ("user_id", "business_id")


@dataclass(frozen=True)
class RatingBiases:
    """The global mean rating and the bias (``offset``) of each user and business."""

    mean: float
    users: DataFrame
    businesses: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars`` to (user_id, business_id) rows. Unseen ids get zero bias."""
        joined, prediction = pairs, F.lit(self.mean)
        for key, biases in zip(
            _ENTITY_KEYS, (self.users, self.businesses), strict=True
        ):
            offsets = biases.select(key, F.col("offset").alias(f"{key}_offset"))
            joined = lookup(joined, offsets, key, "left")
            prediction += F.coalesce(f"{key}_offset", F.lit(0.0))
        return joined.select(
            *pairs.columns, clip_stars(prediction).alias("predicted_stars")
        )


def _aggregate_user_business_ratings(reviews: DataFrame) -> tuple[DataFrame, float]:
    """Return the rating aggregates per user-business pair and the global mean rating."""
    pairs = ScratchSpace(reviews.sparkSession, "ratings").save(
        reviews.filter(F.isnotnull("stars"))
        .groupBy(*_ENTITY_KEYS)
        .agg(*rating_aggregates()),
        mean=F.coalesce(
            F.try_divide(F.sum("star_total"), F.sum("rated")), F.lit(MIDDLE_RATING)
        ),
    )
    return pairs.rows, pairs.metrics["mean"]


def fit_biases(reviews: DataFrame, penalty: float, error: float) -> RatingBiases:
    """Fit the user and business biases. Business rows also keep their rating aggregates.

    The biases minimize the squared residuals of mean + business bias + user bias, plus a ridge
    penalty. User biases have a closed form given the business biases, so only the latter are solved
    for, which halves the iterations. Businesses are coupled through the users they share.

    The system is strictly diagonally dominant, and a row's slack is its margin of dominance. If
    every residual is within ``error`` times its slack, every bias is accurate to within ``error``.
    """
    pairs, mean = _aggregate_user_business_ratings(reviews)
    endpoints = pairs.unpivot(
        ["review_count", "rated", "star_total"], _ENTITY_KEYS, "side", "id"
    )
    nodes = with_node_ids(
        endpoints.groupBy("side", "id").agg(*rollup_rating_aggregates()), ["side", "id"]
    )
    users, businesses = (
        nodes.filter(F.col("side") == key).withColumnRenamed("id", key)
        for key in _ENTITY_KEYS
    )

    num_ratings = F.col("rated")
    centered_sum = F.col("star_total") - mean * num_ratings
    user_stats = users.select(
        "user_id",
        F.col("node").alias("src"),
        (num_ratings + penalty).alias("damping"),
        (centered_sum / (num_ratings + penalty)).alias("generosity"),
    )
    indexed_pairs = lookup(
        pairs, businesses.selectExpr("business_id", "node AS dst"), "business_id"
    )
    edges = lookup(indexed_pairs, user_stats, "user_id").select(
        "src",
        "dst",
        (num_ratings / F.sqrt("damping")).alias("weight"),
        (centered_sum - num_ratings * F.col("generosity")).alias("unexplained"),
        (num_ratings * penalty / F.col("damping")).alias("slack"),
    )
    edges = materialize(edges, "links")

    targets = edges.groupBy(F.col("dst").alias("node")).agg(
        F.sum("unexplained").alias("target"),
        ((F.sum("slack") + penalty) * error).alias("tolerance"),
    )
    equations = businesses.select(
        "node", (num_ratings + penalty).alias("diagonal")
    ).join(targets, "node")
    with messenger(add_reverse_edges(edges.select("src", "dst", "weight"))) as send:
        solution = solve_symmetric(
            equations, lambda biases: weighted_sums(send, weighted_sums(send, biases))
        )
    business_biases = businesses.join(solution.toDF("node", "offset"), "node")
    pairs_with_bias = lookup(
        pairs, business_biases.select("business_id", "offset"), "business_id"
    )
    user_bias = F.sum(centered_sum - num_ratings * F.col("offset")) / (
        F.sum(num_ratings) + penalty
    )
    return RatingBiases(
        mean,
        pairs_with_bias.groupBy("user_id").agg(user_bias.alias("offset")),
        business_biases,
    )


def bias_adjusted_ratings(
    spark: SparkSession, data_dir: str, penalty: float = 5.0, error: float = 0.0005
) -> DataFrame:
    """Compute each business's rating, adjusted for the bias of its reviewers."""
    biases = fit_biases(Mart.open(spark, data_dir)[schemas.FACT_REVIEW], penalty, error)
    adjusted_rating = (F.col("offset") + biases.mean).alias("adjusted_rating")
    return biases.businesses.select(
        "business_id", "review_count", mean_stars(), adjusted_rating
    )


def user_business_rating_prediction(
    spark: SparkSession,
    data_dir: str,
    holdout_year: int = HOLDOUT_YEAR,
    penalty: float = 2.0,
    error: float = 0.01,
) -> DataFrame:
    """Predict the rating of each holdout user-business pair from the earlier ratings."""
    reviews = Mart.open(spark, data_dir)[schemas.FACT_REVIEW].filter(has_valid_stars())
    is_holdout = F.col("review_year") >= holdout_year
    pairs = (
        reviews.filter(is_holdout)
        .groupBy(*_ENTITY_KEYS)
        .agg(F.avg("stars").alias("actual_stars"))
    )
    return fit_biases(reviews.filter(~is_holdout), penalty, error).predict(pairs)
