"""Term statistics for review text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.ratings import HIGH_RATING, LOW_RATING
from reviewmart.functions.text import words
from reviewmart.layers.mart import Mart


def review_terms_by_rating(
    spark: SparkSession, data_dir: str, min_reviews: int = 5
) -> DataFrame:
    """Aggregate review ratings by word, counting each word once per review."""
    reviews = Mart.open(spark, data_dir)[schemas.FACT_REVIEW].filter(
        F.isnotnull("stars")
    )
    stars = F.col("stars")
    return (
        reviews.select(
            stars, F.explode(F.array_distinct(words("review_text"))).alias("word")
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("review_count"),
            F.avg(stars).alias("avg_stars"),
            F.count_if(stars <= LOW_RATING).alias("low_reviews"),
            F.count_if(stars >= HIGH_RATING).alias("high_reviews"),
        )
        .filter(F.col("review_count") >= min_reviews)
    )
