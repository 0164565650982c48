"""The star rating scale, and partial aggregates for pre-aggregating reviews before a join."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWEST_RATING = 1.0
MIDDLE_RATING = 3.0
HIGHEST_RATING = 5.0
# Inclusive thresholds for classifying a rating as low or high.
LOW_RATING, HIGH_RATING = 2, 4


def has_valid_stars() -> Column:
    """Check whether a review's star rating is within the valid range."""
    return F.col("stars").between(LOWEST_RATING, HIGHEST_RATING)


def clip_stars(stars: Column) -> Column:
    """Clip a predicted rating to the valid range."""
    return F.least(F.greatest(stars, F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING))


def rating_aggregates() -> list[Column]:
    """Return additive review aggregates: review_count, rated and star_total."""
    return [
        F.count("*").alias("review_count"),
        F.count("stars").alias("rated"),
        F.sum("stars").alias("star_total"),
    ]


def rollup_rating_aggregates() -> list[Column]:
    """Return expressions that roll up ``rating_aggregates`` results to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("review_count", "rated", "star_total")]


def mean_stars() -> Column:
    """Compute the mean rating from a row of aggregates, or null if it has no rated reviews."""
    return F.try_divide("star_total", "rated").alias("avg_stars")
