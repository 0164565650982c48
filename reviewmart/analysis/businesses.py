"""Business analytics: rankings, rating trends, top reviews and audience overlap."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.dates import month_number
from reviewmart.functions.ratings import mean_stars, rating_aggregates
from reviewmart.layers import gold, relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.operators.overlap import top_overlaps
from reviewmart.operators.ranking import top_per_group, with_node_ids
from reviewmart.sources.scratch import materialize


def top_businesses_per_city(
    spark: SparkSession, data_dir: str, limit: int = 5, min_reviews: int = 5
) -> DataFrame:
    """Return the top-rated businesses per city among those with at least ``min_reviews``."""
    mart = Mart.open(spark, data_dir)
    review_stats = gold.aggregate_reviews_by_business(mart[schemas.FACT_REVIEW])
    eligible = review_stats.filter(
        (F.col("total_reviews") >= min_reviews) & F.isnotnull("avg_rating")
    )
    city_keys = ["state", "city"]
    candidates = lookup(
        relations.business_locations(mart, city_keys), eligible, "business_id"
    )
    order_by = [F.desc("avg_rating"), F.desc("total_reviews"), "business_id"]
    top_businesses = top_per_group(candidates, city_keys, order_by, limit)
    return top_businesses.select(
        *city_keys, "position", "business_id", "total_reviews", "avg_rating"
    )


def business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's monthly rating, rolling 3-calendar-month mean and running count."""
    mart = Mart.open(spark, data_dir)
    group_keys = ["business_id", "review_yearmonth"]
    monthly = mart[schemas.FACT_REVIEW].groupBy(*group_keys).agg(*rating_aggregates())
    monthly = monthly.withColumn("month", month_number("review_yearmonth"))

    # Pre-aggregation limits each window partition to one row per month, regardless of review count.
    cumulative_window = Window.partitionBy("business_id").orderBy("month")
    rolling_window = cumulative_window.rangeBetween(-2, 0)
    rolling_mean = F.try_divide(
        F.sum("star_total").over(rolling_window), F.sum("rated").over(rolling_window)
    )
    trend = monthly.select(
        *group_keys,
        "review_count",
        mean_stars(),
        rolling_mean.alias("avg_stars_3m"),
        F.sum("review_count").over(cumulative_window).alias("reviews_to_date"),
    )
    return trend.join(
        relations.business_locations(mart, []), "business_id", "left_semi"
    )


def business_review_spikes(
    spark: SparkSession,
    data_dir: str,
    lookback_days: int = 28,
    factor: int = 3,
    min_reviews: int = 3,
) -> DataFrame:
    """Find days when a business's review count is at least ``factor`` times its trailing mean.

    The baseline is the daily mean over the preceding ``lookback_days``. A spike combined with a
    rating shift suggests a campaign or an incident. Reviews are deduplicated per day, and the
    baseline for the first days after the cutoff includes reviews from before the cutoff.
    """
    mart = Mart.open(spark, data_dir)
    source = schemas.REVIEW
    cutoff_date = date.fromisoformat(mart.cutoff(source))
    lookback_start = (cutoff_date - timedelta(lookback_days)).isoformat()
    reviews = gold.filter_valid_reviews(
        relations.staged(mart.raw(source), source, lookback_start)
    )
    group_keys = ["business_id", "review_date"]
    daily = (
        reviews.withColumn("review_date", F.col("reviewed_at").cast("date"))
        .groupBy(*group_keys, "review_id")
        .agg(F.max("stars").alias("stars"))
        .groupBy(*group_keys)
        .agg(*rating_aggregates())
    )

    # Pre-aggregation limits each window partition to one row per day, regardless of review count.
    lookback_window = (
        Window.partitionBy("business_id")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    baseline_stars = F.try_divide(
        F.sum("star_total").over(lookback_window), F.sum("rated").over(lookback_window)
    )
    with_baseline = daily.withColumn("day", F.unix_date("review_date")).select(
        *group_keys,
        "review_count",
        mean_stars(),
        F.coalesce(F.sum("review_count").over(lookback_window), F.lit(0)).alias(
            "reviews_before"
        ),
        baseline_stars.alias("avg_stars_before"),
    )
    count = F.col("review_count")
    is_spike = (count >= min_reviews) & (
        count * lookback_days >= factor * F.col("reviews_before")
    )
    spikes = with_baseline.filter(is_spike & (F.col("review_date") >= cutoff_date))
    return relations.filter_known_businesses(mart, spikes)


def top_useful_reviews(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return each business's most useful reviews, taking the maximum vote count for duplicates."""
    mart = Mart.open(spark, data_dir)
    reviews = (
        relations.reviews_with_timestamps(mart)
        .groupBy("business_id", "review_id")
        .agg(F.max("useful").alias("useful"), F.max("reviewed_at").alias("reviewed_at"))
        .filter(F.col("useful") >= 1)
    )
    order_by = [F.desc("useful"), F.desc("reviewed_at"), "review_id"]
    top_reviews = top_per_group(reviews, ["business_id"], order_by, limit)
    return top_reviews.join(
        relations.business_locations(mart, []), "business_id", "left_semi"
    ).select(
        "business_id",
        "position",
        "review_id",
        "useful",
        F.col("reviewed_at").cast("date").alias("review_date"),
    )


def co_reviewed_businesses(
    spark: SparkSession, data_dir: str, limit: int = 5, min_shared: int = 3
) -> DataFrame:
    """For each business, find the businesses that share the most reviewers with it.

    ``overlap`` is the Jaccard similarity of the two businesses' reviewer sets.
    """
    mart = Mart.open(spark, data_dir)
    interactions = mart[schemas.FACT_REVIEW].select("user_id", "business_id").distinct()
    interactions = materialize(interactions, "visits")
    reviewer_counts = interactions.groupBy("business_id").agg(
        F.count("*").alias("audience")
    )
    eligible = reviewer_counts.filter(F.col("audience") >= min_shared)
    businesses = with_node_ids(
        relations.filter_known_businesses(mart, eligible), ["business_id"]
    )

    basket_items = lookup(interactions, businesses, "business_id").select(
        "user_id", "node"
    )
    basket_items = materialize(basket_items.toDF("basket", "item"), "baskets")
    pairs = top_overlaps(basket_items, min_shared, limit)
    pairs = lookup(pairs, businesses.toDF("business_id", "audience", "src"), "src")
    pairs = lookup(
        pairs, businesses.toDF("other_business_id", "other_audience", "dst"), "dst"
    )
    union_size = F.col("audience") + F.col("other_audience") - F.col("shared")
    return pairs.select(
        "business_id",
        "position",
        "other_business_id",
        F.col("shared").alias("shared_users"),
        (F.col("shared") / union_size).alias("overlap"),
    )
