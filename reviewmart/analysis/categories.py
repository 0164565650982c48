"""Category analytics: yearly growth and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.ratings import (
    mean_stars,
    rating_aggregates,
    rollup_rating_aggregates,
)
from reviewmart.layers import relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.operators.overlap import count_pairs
from reviewmart.sources.scratch import materialize


def category_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review count, mean rating and year-over-year growth per category and year."""
    mart = Mart.open(spark, data_dir)
    business_stats = (
        mart[schemas.FACT_REVIEW]
        .groupBy("business_id", "review_year")
        .agg(*rating_aggregates())
    )
    category_stats = (
        lookup(business_stats, relations.business_categories(mart), "business_id")
        .groupBy("category_name", "review_year")
        .agg(*rollup_rating_aggregates())
    )
    previous_year_window = (
        Window.partitionBy("category_name").orderBy("review_year").rangeBetween(-1, -1)
    )
    previous_count = F.coalesce(
        F.sum("review_count").over(previous_year_window), F.lit(0)
    )
    return category_stats.select(
        "category_name",
        "review_year",
        "review_count",
        mean_stars(),
        previous_count.alias("previous_count"),
    ).withColumn(
        "growth",
        F.try_divide(F.col("review_count") - F.col("previous_count"), "previous_count"),
    )


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count businesses per category pair. Lift above 1 means more co-occurrence than by chance."""
    categories = relations.business_categories(Mart.open(spark, data_dir))
    categories = categories.filter(F.col("category_name") != "")
    basket_items = materialize(categories.toDF("basket", "item"), "categories")

    pairs = count_pairs(basket_items)
    item_counts = basket_items.groupBy("item").count()
    for side in ("src", "dst"):
        pairs = lookup(pairs, item_counts.toDF(side, f"{side}_size"), side)
    total_businesses = basket_items.agg(F.count_distinct("basket")).scalar()
    return pairs.select(
        F.col("src").alias("category_a"),
        F.col("dst").alias("category_b"),
        F.col("shared").alias("business_count"),
        (
            F.col("shared") / F.col("src_size") * total_businesses / F.col("dst_size")
        ).alias("lift"),
    )
