"""Gold layer: build the star schema from the silver tables.

Source ids are not enforced as unique keys. An id with conflicting versions gets one dimension row
per version, and duplicate reviews and users remain in the fact tables. The audits report these.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.dates import parse_day, parse_time
from reviewmart.functions.profiles import sum_counters, is_filled, list_length
from reviewmart.functions.text import clean_category
from reviewmart.operators.joins import lookup
from reviewmart.operators.ranking import number_rows
from reviewmart.schemas import (
    BRIDGE,
    BUSINESS,
    COMPLIMENTS,
    DIM_BUSINESS,
    DIM_USER,
    FACT_REVIEW,
    REVIEW,
    USER,
    Source,
)

_ID_COLUMNS = {
    BUSINESS: ("business_id",),
    USER: ("user_id",),
    REVIEW: ("review_id", "user_id", "business_id"),
}


def has_join_keys(source: Source) -> Column:
    """Check that all of a record's star schema join keys are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _ID_COLUMNS[source]))


def has_valid_date() -> Column:
    """Check that a review's date parses as a timestamp in the source format. Never null."""
    return parse_time(F.col("date")).isNotNull()


def filter_complete_states(states: DataFrame) -> DataFrame:
    """Return the states with a non-null code, name and region."""
    return states.dropna().withColumnRenamed("region", "region_name")


def dim_state(states: DataFrame) -> DataFrame:
    """Assign surrogate keys to the complete state rows, ordered by code, name and region."""
    return number_rows(
        filter_complete_states(states),
        ["state", "state_name", "region_name"],
        "state_id",
    )


def explode_categories(businesses: DataFrame) -> DataFrame:
    """Explode categories to (business_id, category_name), keeping duplicates and empty names."""
    exploded = businesses.select("business_id", F.explode("categories").alias("piece"))
    return exploded.select(
        "business_id", clean_category("piece").alias("category_name")
    )


def category_names(businesses: DataFrame) -> DataFrame:
    """Return the distinct category names, including those of businesses with a null id."""
    return explode_categories(businesses).select("category_name").distinct()


def dim_category(businesses: DataFrame) -> DataFrame:
    """Build the category dimension, with surrogate keys assigned in name order."""
    return number_rows(category_names(businesses), ["category_name"], "category_id")


def bridge(businesses: DataFrame, categories: DataFrame) -> DataFrame:
    """Build the business-to-category bridge table, keeping duplicate pairs."""
    business_categories = explode_categories(businesses.filter(has_join_keys(BUSINESS)))
    return lookup(business_categories, categories, "category_name").select(
        *BRIDGE.columns
    )


def dim_business(businesses: DataFrame) -> DataFrame:
    """Build the business dimension from each business's distinct names and locations."""
    return (
        businesses.filter(has_join_keys(BUSINESS))
        .select(*DIM_BUSINESS.columns)
        .distinct()
    )


def dim_user(users: DataFrame) -> DataFrame:
    """Return each user's distinct profiles. ``member_since`` is null unless it is date-only."""
    parsed = users.filter(has_join_keys(USER)).withColumn(
        "member_since", parse_day(F.col("member_since"))
    )
    return parsed.select(*DIM_USER.columns).distinct()


def fact_business(businesses: DataFrame, create_date: Column) -> DataFrame:
    """Average the source ratings and sum the review counts per business and ``create_date``."""
    return (
        businesses.filter(has_join_keys(BUSINESS))
        .groupBy("business_id", create_date.alias("create_date"))
        .agg(F.avg("stars").alias("stars"), F.sum("review_count").alias("review_count"))
        .select("business_id", "stars", "review_count", "create_date")
    )


def fact_user(users: DataFrame, create_date: Column) -> DataFrame:
    """Build the user fact table: votes, compliments, friends and elite status per user row."""
    return users.filter(has_join_keys(USER)).select(
        "user_id",
        "review_count",
        "average_stars",
        *(F.col(vote).alias(f"{vote}_votes") for vote in ("useful", "funny", "cool")),
        "fans",
        sum_counters(COMPLIMENTS).alias("compliment_total"),
        list_length("friends").alias("friends_count"),
        is_filled("elite").alias("is_elite"),
        list_length("elite").alias("elite_year_count"),
        create_date.alias("create_date"),
    )


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with all join keys and a valid date, and add the ``reviewed_at`` timestamp."""
    valid = reviews.filter(has_join_keys(REVIEW) & has_valid_date())
    return valid.withColumn("reviewed_at", F.col("date").try_cast("timestamp_ntz"))


def invalid_review_dates(reviews: DataFrame) -> DataFrame:
    """Return the reviews excluded from the fact table solely because of an invalid date."""
    return reviews.filter(has_join_keys(REVIEW) & ~has_valid_date())


def fact_review(reviews: DataFrame, create_date: Column) -> DataFrame:
    """Build the review fact table from valid reviews, deriving the date, year and month."""
    derived_columns = {
        "review_text": F.col("text"),
        "review_date": F.col("reviewed_at").cast("date"),
        "review_year": F.substring("date", 1, 4).try_cast("bigint"),
        "review_yearmonth": F.substring("date", 1, 7),
        "create_date": create_date,
    }
    return (
        filter_valid_reviews(reviews)
        .withColumns(derived_columns)
        .select(*FACT_REVIEW.columns)
    )


def aggregate_reviews_by_business(reviews: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the review count, mean stars, useful votes and any ``extra_aggs`` per business."""
    return reviews.groupBy("business_id").agg(
        F.count("*").alias("total_reviews"),
        F.avg("stars").alias("avg_rating"),
        F.sum("useful").alias("total_useful_votes"),
        *extra_aggs,
    )


def business_summary(dimension: DataFrame, review_totals: DataFrame) -> DataFrame:
    """Join each business's review totals to all of its dimension rows.

    Reviews are pre-aggregated to one row per business, so popular businesses cannot skew the join.
    """
    return lookup(dimension, review_totals, "business_id")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of ``key``, including null, with their ``row_count``."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
