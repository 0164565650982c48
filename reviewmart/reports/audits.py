"""Data quality checks for unenforced constraints: unique keys, foreign keys, formats and totals."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.dates import parse_day, parse_time
from reviewmart.layers import bronze, gold, relations, silver
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.schemas import Source
from reviewmart.settings import Settings


def _with_shares(counts: DataFrame, count_col: str) -> DataFrame:
    """Add each row's share of the total count. Only suitable for a small, fixed number of rows."""
    agg = counts.agg(
        F.collect_list(F.struct("*")).alias("rows"), F.sum(count_col).alias("total")
    )
    exploded = agg.select(F.inline("rows"), "total")
    return exploded.withColumn("share", F.col(count_col) / F.col("total")).drop("total")


def audit_duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate user ids in the silver table. Null ids are treated as one group."""
    return Mart.open(spark, data_dir).derive(schemas.DUPLICATE_USERS)


def audit_multi_review_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business ids that occur more than once in the review fact."""
    return Mart.open(spark, data_dir).derive(schemas.MULTI_REVIEW_BUSINESSES)


def audit_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate review ids. One version means exact duplicates; more mean a conflict."""
    reviews = relations.reviews_with_timestamps(Mart.open(spark, data_dir))
    # Group by a SHA-256 hash of the text, since the full text would dominate the shuffle size.
    versions = (
        reviews.withColumn("text", F.unhex(F.sha2("text", 256)))
        .groupBy(*schemas.REVIEW.columns)
        .count()
    )
    return (
        versions.groupBy("review_id")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
    )


def audit_dim_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate dimension keys, which would cause fan-out in joins to the fact tables."""
    mart = Mart.open(spark, data_dir)
    duplicates = [
        gold.find_duplicate_keys(mart[table], key).select(
            F.lit(table.name).alias("table_name"),
            F.col(key).alias("key_value"),
            "row_count",
        )
        for table, key in (
            (schemas.DIM_BUSINESS, "business_id"),
            (schemas.DIM_USER, "user_id"),
        )
    ]
    return reduce(DataFrame.unionByName, duplicates)


def audit_unmatched_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state codes with no region mapping, with their business count and review volume."""
    mart = Mart.open(spark, data_dir)
    businesses = mart[schemas.SILVER_BUSINESS].filter(
        gold.has_join_keys(schemas.BUSINESS)
    )
    unmatched = lookup(businesses, relations.state_regions(mart), "state", "left_anti")
    return unmatched.groupBy("state").agg(
        F.count_distinct("business_id").alias("business_count"),
        F.sum("review_count").alias("review_volume"),
    )


def audit_unparsed_join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user rows by join date format. The user dimension only parses the "date" format."""
    users = Mart.open(spark, data_dir)[schemas.SILVER_USER].filter(
        gold.has_join_keys(schemas.USER)
    )
    member_since = F.col("member_since")
    date_format = (
        F.when(parse_day(member_since).isNotNull(), "date")
        .when(parse_time(member_since).isNotNull(), "date_time")
        .otherwise("other")
    )
    counts = users.groupBy(date_format.alias("date_form")).agg(
        F.count("*").alias("user_rows")
    )
    return _with_shares(counts, "user_rows")


def audit_orphan_reviews(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count reviews by whether their business and user are kept, filtered out or unknown.

    Each source is filtered independently, so "filtered" is expected. "unknown" indicates a
    referential integrity violation.
    """
    mart = Mart.open(spark, data_dir, settings)

    def with_status(reviews: DataFrame, source: Source) -> DataFrame:
        status_col = f"{source.name}_status"
        passes_filters = bronze.in_scope(
            source, mart.cutoff(source)
        ) & silver.is_usable(source)
        status_expr = F.when(F.bool_or(passes_filters), "kept").otherwise("filtered")
        statuses = (
            mart.raw(source).groupBy(source.key).agg(status_expr.alias(status_col))
        )
        return lookup(reviews, statuses, source.key, "left").fillna(
            {status_col: "unknown"}
        )

    reviews = with_status(mart[schemas.FACT_REVIEW], schemas.BUSINESS)
    per_user = with_status(
        reviews.groupBy("user_id", "business_status").count(), schemas.USER
    )
    status_counts = per_user.groupBy("business_status", "user_status").agg(
        F.sum("count").alias("review_count")
    )
    return _with_shares(status_counts, "review_count")


def audit_stated_totals(
    spark: SparkSession,
    data_dir: str,
    star_tolerance: float = 1.0,
    count_factor: float = 2.0,
    min_reviews: int = 10,
) -> DataFrame:
    """Return businesses whose stated review count or rating does not reconcile with their reviews.

    The business measures depend on the stated values. These are lifetime figures, so they are
    compared with reviews from all dates, deduplicated by review id. Each distinct stated
    (count, rating) pair is checked once, regardless of duplicate deliveries.

    ``reason`` is "count" if one count exceeds ``count_factor`` times the other and they differ by
    at least ``min_reviews``. It is "rating" if there are at least ``min_reviews`` rated reviews and
    their mean differs from the stated rating by more than ``star_tolerance``, and
    "count and rating" if both apply.
    """
    mart = Mart.open(spark, data_dir)
    observed = (
        mart.raw(schemas.REVIEW)
        .filter(gold.has_join_keys(schemas.REVIEW))
        .groupBy("business_id", "review_id")
        .agg(F.max("stars").alias("stars"))
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n"),
            F.count("stars").alias("rated"),
            F.avg("stars").alias("mean"),
        )
    )
    businesses = mart[schemas.SILVER_BUSINESS].filter(
        gold.has_join_keys(schemas.BUSINESS)
    )
    stated = businesses.select("business_id", "review_count", "stars").distinct()
    joined = lookup(stated, observed, "business_id", "left").fillna({"n": 0})

    larger = F.greatest("review_count", "n")
    smaller = F.least("review_count", "n")
    count_differs = (larger > count_factor * smaller) & (
        larger - smaller >= min_reviews
    )
    rating_delta = F.abs(F.col("stars") - F.col("mean"))
    rating_differs = (F.col("rated") >= min_reviews) & (rating_delta > star_tolerance)
    reason = F.concat_ws(
        " and ", F.when(count_differs, "count"), F.when(rating_differs, "rating")
    )
    return joined.filter(count_differs | rating_differs).select(
        "business_id",
        F.col("review_count").alias("stated_count"),
        F.col("n").alias("observed_count"),
        F.col("stars").alias("stated_rating"),
        F.col("mean").alias("observed_rating"),
        reason.alias("reason"),
    )
