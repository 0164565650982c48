"""User engagement analytics: cohort retention, activity over time and elite status by year."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.dates import month_number
from reviewmart.functions.profiles import list_items
from reviewmart.layers import gold
from reviewmart.layers.mart import Mart


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first review."""
    reviews = Mart.open(spark, data_dir)[schemas.FACT_REVIEW]
    # Each set and window partition holds one entry per month, regardless of review or user count.
    users = reviews.groupBy("user_id").agg(
        F.collect_set("review_yearmonth").alias("months")
    )
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort").orderBy("months_later")
    )
    months_later = month_number("month") - month_number("cohort")
    return (
        users.select(F.array_min("months").alias("cohort"), "months")
        .select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_users"))
        .select("cohort", months_later.alias("months_later"), "active_users")
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def _longest_gap(dates: Column) -> Column:
    """Return the longest gap in days between consecutive dates in a sorted array."""
    gaps = F.transform(
        dates, lambda day, index: F.datediff(day, F.get(dates, index - 1))
    )
    return F.array_max(gaps)


def _longest_month_streak(dates: Column) -> Column:
    """Return the longest streak of consecutive calendar months in a sorted array of dates."""

    def build_state(month: Column, streak: Column, longest: Column) -> Column:
        return F.struct(
            month.alias("month"), streak.alias("streak"), longest.alias("longest")
        )

    def update_state(acc: Column, month: Column) -> Column:
        streak = F.when(month == acc["month"] + 1, acc["streak"] + 1).otherwise(1)
        return build_state(month, streak, F.greatest(streak, acc["longest"]))

    months = F.array_distinct(
        F.transform(dates, lambda day: F.year(day) * 12 + F.month(day))
    )
    return F.aggregate(months, build_state(F.lit(0), F.lit(0), F.lit(0)), update_state)[
        "longest"
    ]


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's review and business counts, date range, longest gap and month streak."""
    reviews = Mart.open(spark, data_dir)[schemas.FACT_REVIEW]
    # The collected sets hold one entry per calendar day, regardless of a user's review count.
    user_business_stats = reviews.groupBy("user_id", "business_id").agg(
        F.count("*").alias("reviews"), F.collect_set("review_date").alias("days")
    )
    is_first = F.col("index") == 0
    dates = F.col("days")
    user_stats = (
        user_business_stats.select(
            "user_id", "reviews", F.posexplode(dates).alias("index", "day")
        )
        .groupBy("user_id")
        .agg(
            F.sum(F.when(is_first, F.col("reviews"))).alias("review_count"),
            F.count_if(is_first).alias("businesses"),
            F.sort_array(F.collect_set("day")).alias("days"),
        )
    )
    return user_stats.select(
        "user_id",
        "review_count",
        "businesses",
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
        _longest_gap(dates).cast("bigint").alias("longest_gap_days"),
        _longest_month_streak(dates).cast("bigint").alias("longest_month_streak"),
    )


def elite_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, first-time and retained elite users per year."""
    users = Mart.open(spark, data_dir)[schemas.SILVER_USER].filter(
        gold.has_join_keys(schemas.USER)
    )
    previous_elite_year = F.lag("elite_year").over(
        Window.partitionBy("user_id").orderBy("elite_year")
    )
    return (
        users.select("user_id", F.explode(list_items("elite")).alias("piece"))
        .filter(F.col("piece").rlike(r"\A\d{4}\z"))
        .select("user_id", F.col("piece").cast("bigint").alias("elite_year"))
        .distinct()
        .withColumn("pause", F.col("elite_year") - previous_elite_year)
        .groupBy("elite_year")
        .agg(
            F.count("*").alias("elite_users"),
            F.count_if(F.isnull("pause")).alias("first_time_users"),
            F.count_if(F.col("pause") == 1).alias("retained_users"),
        )
    )
