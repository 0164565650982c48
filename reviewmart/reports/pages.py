"""Datasets for the dashboard pages: headline KPIs, regions, categories, elite users and trends."""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.ratings import mean_stars, rating_aggregates
from reviewmart.layers import relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.operators.ranking import top_per_group
from reviewmart.plans.build import write_missing_tables
from reviewmart.reports.model import (
    BUSINESS_MEASURES,
    HEADLINE_MEASURES,
    NO_FILTERS,
    PLACE_ATTRIBUTES,
    FilterContext,
    business_measures,
    evaluate_measures,
    selected_places,
    selected_reviews,
)
from reviewmart.settings import Settings
from reviewmart.sources.table import Partitioning, Table
from reviewmart.sources.warehouse import Warehouse

HEADLINE = Table(
    "reports",
    "headline_measures",
    {
        "business_count": "bigint",
        "avg_rating": "double",
        "review_volume": "bigint",
        "high_rated_pct": "double",
        "weighted_score": "double",
        "review_count": "bigint",
        "active_users": "bigint",
        "users_reviewed": "bigint",
        "engaged_users": "bigint",
    },
)

# Dimension columns of the report pages. All other page columns are measures.
_LABELS = {
    "level": "string",
    "region_name": "string",
    "state": "string",
    "city": "string",
    "category_name": "string",
    "is_elite": "boolean",
    "review_year": "bigint",
    "review_yearmonth": "string",
}
PAGES = Table(
    "reports",
    "sliced_pages",
    {"page": "string", **_LABELS, "measure": "string", "value": "double"},
    Partitioning("page"),
)

# Default slicer selection: high-rated reviews for two years and two regions.
DEFAULT_FILTER_CONTEXT = FilterContext(
    slicers={
        "review_year": (2021, 2022),
        "stars": (4, 5),
        "region_name": ("Highlands", "Seaboard"),
    }
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Overwrite the headline table with unfiltered measures computed from the stored fact tables.

    Missing fact tables are built first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    mart = Mart(data_dir, warehouse, settings)
    write_missing_tables(mart, schemas.FACTS)
    warehouse.replace(HEADLINE, evaluate_measures(mart, HEADLINE_MEASURES))
    return warehouse.read(HEADLINE)


def business_region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full business dimension, enriched with state name and region where available."""
    mart = Mart.open(spark, data_dir)
    return relations.with_region(mart, mart[schemas.DIM_BUSINESS])


def regional_kpis(
    spark: SparkSession, data_dir: str, context: FilterContext = NO_FILTERS
) -> DataFrame:
    """Compute the business measures per region."""
    return evaluate_measures(
        Mart.open(spark, data_dir), BUSINESS_MEASURES, ["region_name"], context
    )


def category_kpis(
    spark: SparkSession, data_dir: str, context: FilterContext = NO_FILTERS
) -> DataFrame:
    """Compute the business measures per category.

    A business can have several categories, so the measures are not additive across rows.
    """
    return evaluate_measures(
        Mart.open(spark, data_dir), BUSINESS_MEASURES, ["category_name"], context
    )


def regional_review_patterns(
    spark: SparkSession, data_dir: str, context: FilterContext = NO_FILTERS
) -> DataFrame:
    """Aggregate review activity and ratings by region and year."""
    measures = [
        "review_count",
        "active_users",
        "reviewed_businesses",
        "avg_stars",
        "high_share",
    ]
    return evaluate_measures(
        Mart.open(spark, data_dir), measures, ["region_name", "review_year"], context
    )


def region_drilldown(
    spark: SparkSession, data_dir: str, context: FilterContext = NO_FILTERS
) -> DataFrame:
    """Compute the business measures at the grand total, region, state and city levels.

    A business with two addresses counts in both cities but only once in their state, so locations
    are rolled up per business before aggregating. ``level`` distinguishes subtotals from nulls in
    the data.
    """
    mart = Mart.open(spark, data_dir)
    level = F.lit(["city", "state", "region", "total"])[F.bit_count(F.grouping_id())]
    depths = range(len(PLACE_ATTRIBUTES) + 1)
    grouping_sets = [["business_id", *PLACE_ATTRIBUTES[:depth]] for depth in depths]
    location_rollup = (
        selected_places(mart, context)
        .groupingSets(grouping_sets, "business_id", *PLACE_ATTRIBUTES)
        .agg(level.alias("level"))
    )
    joined = lookup(location_rollup, mart[schemas.FACT_BUSINESS], "business_id")
    return joined.groupBy("level", *PLACE_ATTRIBUTES).agg(*business_measures())


def category_treemap(
    spark: SparkSession,
    data_dir: str,
    context: FilterContext = NO_FILTERS,
    tiles: int = 10,
) -> DataFrame:
    """Return the top ``tiles`` categories by review volume in each region.

    ``share`` is relative to the total volume of all categories in the region.
    """
    group_cols = ["region_name", "category_name"]
    volumes = evaluate_measures(
        Mart.open(spark, data_dir), ["review_volume"], group_cols, context
    )
    totals = volumes.groupBy("region_name").agg(F.sum("review_volume").alias("total"))
    top = top_per_group(
        volumes, ["region_name"], [F.desc("review_volume"), "category_name"], tiles
    )
    return lookup(top, totals, "region_name").select(
        "region_name",
        "position",
        "category_name",
        "review_volume",
        F.try_divide("review_volume", "total").alias("share"),
    )


def elite_impact(
    spark: SparkSession, data_dir: str, context: FilterContext = NO_FILTERS
) -> DataFrame:
    """Compute review measures by elite status. ``is_elite`` is null for users without a profile."""
    measures = ["review_count", "active_users", "avg_stars", "useful_votes"]
    return evaluate_measures(
        Mart.open(spark, data_dir), measures, ["is_elite"], context
    )


def elite_business_popularity(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Count non-elite reviews in the ``days`` before and after a business's first elite review."""
    mart = Mart.open(spark, data_dir)
    elite_users = relations.user_status(mart).filter("is_elite")
    daily_counts = (
        lookup(mart[schemas.FACT_REVIEW], elite_users, "user_id", "left")
        .groupBy("business_id", "review_date")
        .agg(
            F.count("is_elite").alias("elite"),
            F.count_if(F.isnull("is_elite")).alias("ordinary"),
        )
    )
    # Pre-aggregation bounds each window partition to one row per day, regardless of review volume.
    elite_review_date = F.when(F.col("elite") > 0, F.col("review_date"))
    first_elite_date = F.min(elite_review_date).over(Window.partitionBy("business_id"))
    daily_counts = daily_counts.withColumn("first_elite_date", first_elite_date)

    def count_non_elite_reviews(min_offset: int, max_offset: int) -> Column:
        in_range = F.datediff("review_date", "first_elite_date").between(
            min_offset, max_offset
        )
        return F.sum(F.when(in_range, F.col("ordinary")).otherwise(0))

    popularity = (
        daily_counts.filter(F.isnotnull("first_elite_date"))
        .groupBy("business_id")
        .agg(
            F.sum("elite").alias("elite_reviews"),
            F.sum("ordinary").alias("ordinary_reviews"),
            F.min("first_elite_date").alias("first_elite_date"),
            count_non_elite_reviews(-days, -1).alias("reviews_before"),
            count_non_elite_reviews(1, days).alias("reviews_after"),
        )
    )
    return relations.filter_known_businesses(mart, popularity)


def review_trend(
    spark: SparkSession, data_dir: str, context: FilterContext = NO_FILTERS
) -> DataFrame:
    """Compute the review count, active users, new users and average rating per month."""
    reviews = selected_reviews(Mart.open(spark, data_dir), context)
    # collect_set is bounded to one entry per month, regardless of a user's review count.
    user_counts = (
        reviews.groupBy("user_id")
        .agg(F.sort_array(F.collect_set("review_yearmonth")).alias("months"))
        .select(F.posexplode("months").alias("nth", "review_yearmonth"))
        .groupBy("review_yearmonth")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("nth") == 0).alias("new_users"),
        )
    )
    totals = reviews.groupBy("review_yearmonth").agg(
        F.min("review_year").alias("review_year"), *rating_aggregates()
    )
    return totals.join(user_counts, "review_yearmonth").select(
        "review_year",
        "review_yearmonth",
        "review_count",
        "active_users",
        "new_users",
        mean_stars(),
    )


def sliced_report_pages(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    context: FilterContext = DEFAULT_FILTER_CONTEXT,
) -> DataFrame:
    """Overwrite the five stored pages for a filter context, unpivoted to one row per measure."""
    pages = (
        elite_impact,
        review_trend,
        regional_review_patterns,
        region_drilldown,
        category_treemap,
    )
    unpivoted_dfs = []
    for page in pages:
        page_df = page(spark, data_dir, context)
        measures = [name for name in page_df.columns if name not in _LABELS]
        aligned_df = page_df.select(
            F.lit(page.__name__).alias("page"),
            *(
                F.expr(
                    name
                    if name in page_df.columns
                    else f"CAST(NULL AS {dtype}) AS {name}"
                )
                for name, dtype in _LABELS.items()
            ),
            *(F.col(name).cast("double") for name in measures),
        )
        unpivoted_dfs.append(
            aligned_df.unpivot(["page", *_LABELS], measures, "measure", "value")
        )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(PAGES, reduce(DataFrame.union, unpivoted_dfs), clustered=True)
    return warehouse.read(PAGES)


def _slicer_positions(cell: Column) -> Column:
    """Return an array of the four slicer combinations that include a (review_year, stars) cell."""
    combinations = (
        F.struct(
            F.lit(all_years).alias("all_years"),
            F.lit(all_stars).alias("all_stars"),
            F.when(F.lit(not all_years), cell["review_year"]).alias("review_year"),
            F.when(F.lit(not all_stars), cell["stars"]).alias("stars"),
        )
        for all_years, all_stars in product((False, True), repeat=2)
    )
    return F.array(*combinations)


def slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review measures for every combination of the year and star slicers, including "all".

    Distinct counts are not additive, and a cube would shuffle every ID once per combination.
    Instead, each ID is shuffled with its small set of (review_year, stars) cells. IDs are counted
    per distinct set, and only those counts are exploded into slicer combinations.
    """
    reviews = Mart.open(spark, data_dir)[schemas.FACT_REVIEW]
    cell = F.struct("review_year", "stars")
    distinct_count_keys = {
        "active_users": "user_id",
        "reviewed_businesses": "business_id",
    }
    counts = reviews.groupBy("review_year", "stars").agg(
        F.count("*").alias("review_count")
    )
    counts = counts.select(F.array(cell).alias("cells"), "review_count")
    for measure, key in distinct_count_keys.items():
        cells_by_id = reviews.groupBy(key).agg(
            F.sort_array(F.collect_set(cell)).alias("cells")
        )
        distinct_counts = cells_by_id.groupBy("cells").agg(F.count("*").alias(measure))
        counts = counts.unionByName(distinct_counts, allowMissingColumns=True)

    combinations = F.array_distinct(F.flatten(F.transform("cells", _slicer_positions)))
    return (
        counts.select("*", F.inline(combinations))
        .groupBy("all_years", "all_stars", "review_year", "stars")
        .agg(
            *(
                F.sum(measure).alias(measure)
                for measure in ("review_count", *distinct_count_keys)
            )
        )
    )
