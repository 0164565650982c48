"""Silver layer: filter and clean bronze rows, and select the columns the gold layer needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.text import split_categories, state_code
from reviewmart.schemas import (
    BUSINESS,
    REVIEW,
    SILVER_BUSINESS,
    SILVER_REVIEW,
    SILVER_USER,
    STATE,
    USER,
    Source,
)


def is_usable(source: Source) -> Column:
    """Check that businesses and users have a review count and states a code. All reviews pass."""
    if source is REVIEW:
        return F.lit(True)
    return F.col("abbreviation" if source is STATE else "review_count").isNotNull()


def businesses(bronze_df: DataFrame) -> DataFrame:
    """Return usable businesses with normalized state codes and categories split into an array."""
    cleaned = {
        "state": state_code("state"),
        "categories": split_categories("categories"),
    }
    return (
        bronze_df.filter(is_usable(BUSINESS))
        .withColumns(cleaned)
        .select(*SILVER_BUSINESS.columns)
    )


def reviews(bronze_df: DataFrame) -> DataFrame:
    """Return reviews with their text and votes. The date remains an unparsed string."""
    return bronze_df.filter(is_usable(REVIEW)).select(*SILVER_REVIEW.columns)


def users(bronze_df: DataFrame) -> DataFrame:
    """Return usable users with their profile columns and compliment counters."""
    return bronze_df.filter(is_usable(USER)).select(*SILVER_USER.columns)


def states(bronze_df: DataFrame) -> DataFrame:
    """Return usable states with trimmed values and codes normalized to match the businesses."""
    return bronze_df.filter(is_usable(STATE)).select(
        state_code("abbreviation").alias("state"),
        F.trim("name").alias("state_name"),
        F.trim("region").alias("region"),
    )
