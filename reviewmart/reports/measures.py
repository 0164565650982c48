"""Queries for dashboard visuals that show a single measure or slicer selection."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.layers import relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.distinct import count_distinct_members
from reviewmart.operators.joins import lookup
from reviewmart.reports.model import (
    HEADLINE_MEASURES,
    STAR_THRESHOLDS,
    FilterContext,
    null_if_zero,
    evaluate_measures,
    resolve_star_threshold,
)

# The three selection states of the threshold slicer.
THRESHOLD_SELECTIONS = {"none": (), "single": (5,), "several": (2, 3)}

# A two-year slicer combined with a four- and five-star cross-filter from another visual.
RECENT_POSITIVE_REVIEWS = FilterContext(
    slicers={"review_year": (2022, 2023)}, cross_filters={"stars": (4, 5)}
)


def m_business_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct businesses per state and city."""
    return evaluate_measures(
        Mart.open(spark, data_dir), ["business_count"], ["state", "city"]
    )


def m_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per state, city and year. State and city are null for unknown businesses."""
    group_cols = ["state", "city", "review_year"]
    context = FilterContext(keep_orphans=True)
    return evaluate_measures(
        Mart.open(spark, data_dir), ["review_count"], group_cols, context
    )


def m_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct reviewers per category, under both measure names used by the dashboard."""
    mart = Mart.open(spark, data_dir)
    authors = mart[schemas.FACT_REVIEW].selectExpr(
        "business_id AS key", "user_id AS member"
    )
    counts = count_distinct_members(
        authors, relations.business_categories(mart).toDF("key", "label")
    )
    renamed = counts.toDF("category_name", "active_users")
    return renamed.withColumn("users_reviewed", F.col("active_users"))


def m_high_rated_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each state's businesses that are rated four stars or more."""
    return evaluate_measures(
        Mart.open(spark, data_dir), ["business_count", "high_rated_pct"], ["state"]
    )


def m_regional_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean business rating per region and category."""
    measures = ["business_count", "avg_rating"]
    return evaluate_measures(
        Mart.open(spark, data_dir), measures, ["region_name", "category_name"]
    )


def m_regional_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stated review volume per state and its share of the regional total."""
    states = evaluate_measures(
        Mart.open(spark, data_dir), ["review_volume"], ["region_name", "state"]
    )
    region_total = F.sum("review_volume").over(Window.partitionBy("region_name"))
    return states.withColumn(
        "region_share", F.try_divide("review_volume", region_total)
    )


def m_weighted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-rated share per state and category, down-weighted for low review volume."""
    measures = ["review_volume", "high_rated_pct", "weighted_score"]
    return evaluate_measures(
        Mart.open(spark, data_dir), measures, ["state", "category_name"]
    )


def m_sliced_reviews(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] = (2021, 2022),
    stars: Collection[float] = (1, 2),
) -> DataFrame:
    """Count reviews, active users and engaged users per month under the year and star slicers."""
    measures = ["review_count", "active_users", "engaged_users"]
    context = FilterContext(slicers={"review_year": years, "stars": stars})
    return evaluate_measures(
        Mart.open(spark, data_dir), measures, ["review_yearmonth"], context
    )


def m_cross_filtered(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = HEADLINE_MEASURES,
    by: Sequence[str] = ("region_name", "review_year"),
    context: FilterContext = RECENT_POSITIVE_REVIEWS,
) -> DataFrame:
    """Evaluate the given measures per group under any combination of slicers and cross-filters.

    Defaults to all nine headline measures per region and year, for four- and five-star reviews from
    2022 and 2023 and the businesses that received them.
    """
    return evaluate_measures(Mart.open(spark, data_dir), measures, by, context)


def _count_engaged_by_threshold(mart: Mart, by: Sequence[str]) -> DataFrame:
    """Count engaged users for every threshold in a single pass, as the map column ``engaged``."""
    max_stars = (
        mart[schemas.FACT_REVIEW]
        .groupBy("user_id", *by)
        .agg(F.max("stars").alias("best"))
    )
    users = lookup(max_stars, relations.user_status(mart), "user_id", "left")

    def count_engaged(threshold: int) -> Column:
        has_profile = F.col("is_elite").isNotNull()
        return null_if_zero(F.count_if(has_profile & (F.col("best") >= threshold)))

    thresholds = F.lit(list(STAR_THRESHOLDS)).cast("array<bigint>")
    counts = F.array(*(count_engaged(threshold) for threshold in STAR_THRESHOLDS))
    return users.groupBy(*by).agg(
        F.map_from_arrays(thresholds, counts).alias("engaged")
    )


def m_engaged_users(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Collection[int]] = THRESHOLD_SELECTIONS,
) -> DataFrame:
    """Count known users with a review at or above the threshold, per year and slicer selection."""
    thresholds = [
        F.struct(
            F.lit(name).alias("selection"),
            F.lit(resolve_star_threshold(selection)).cast("bigint").alias("threshold"),
        )
        for name, selection in selections.items()
    ]
    yearly_counts = _count_engaged_by_threshold(
        Mart.open(spark, data_dir), ["review_year"]
    )
    return yearly_counts.select("*", F.inline(F.array(*thresholds))).select(
        "selection",
        "review_year",
        "threshold",
        F.col("engaged")[F.col("threshold")].alias("engaged_users"),
    )


def m_engaged_users_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall number of engaged users at each star threshold."""
    overall = _count_engaged_by_threshold(Mart.open(spark, data_dir), [])
    return overall.select(F.explode("engaged").alias("threshold", "engaged_users"))
