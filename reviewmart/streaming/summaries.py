"""Streaming aggregations per business, and per region over a seven-day sliding window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reviewmart import schemas
from reviewmart.functions.ratings import (
    mean_stars,
    rating_aggregates,
    rollup_rating_aggregates,
)
from reviewmart.layers import gold, relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.plans.build import write_missing_tables
from reviewmart.sources.scratch import cached
from reviewmart.sources.table import SINGLE_PARTITION, Partitioning, Table
from reviewmart.sources.warehouse import Warehouse
from reviewmart.streaming.replay import replay

WINDOW_DAYS = 7

LIVE_SUMMARY = Table(
    "live",
    "business_summary",
    {
        **schemas.DIM_BUSINESS.columns,
        "total_reviews": "bigint",
        "avg_rating": "double",
        "total_useful_votes": "bigint",
        "last_review_date": "date",
    },
    SINGLE_PARTITION,
    key=("business_id",),
)
REGIONAL_WINDOWS = Table(
    "live",
    "regional_windows",
    {
        "region_name": "string",
        "window_start": "date",
        "review_count": "bigint",
        "rated": "bigint",
        "star_total": "double",
        "last_batch": "bigint",
    },
    Partitioning("window_year", "string(year(window_start))"),
)


def _with_valid_review_date(reviews: DataFrame, mart: Mart) -> DataFrame:
    source = schemas.REVIEW
    valid = gold.filter_valid_reviews(
        relations.staged(reviews, source, mart.cutoff(source))
    )
    return valid.withColumn("review_date", F.col("reviewed_at").cast("date"))


def track_businesses(reviews: DataFrame, mart: Mart) -> DataStreamWriter:
    """Incrementally update the business summary from a stream of raw reviews.

    The state store holds one row of aggregates per business. Each batch emits the cumulative totals
    of the businesses it updated, so the upsert is idempotent.
    """
    mart.warehouse.create_if_missing(LIVE_SUMMARY)
    write_missing_tables(mart, [schemas.DIM_BUSINESS])

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) as totals:
            summary = gold.business_summary(mart[schemas.DIM_BUSINESS], totals)
            mart.warehouse.merge(LIVE_SUMMARY, totals.select("business_id"), summary)

    last_review_date = F.max("review_date").alias("last_review_date")
    totals = gold.aggregate_reviews_by_business(
        _with_valid_review_date(reviews, mart), last_review_date
    )
    return totals.writeStream.outputMode("update").foreachBatch(write_batch)


def track_regions(reviews: DataFrame, mart: Mart) -> DataStreamWriter:
    """Maintain review totals per region and seven-day window from a stream of raw reviews.

    Each batch is pre-aggregated by business and day before the region join, and by region and day
    before it is exploded into windows. Each stored row records the last batch ID it includes, so a
    retried batch is not double-counted.
    """
    warehouse = mart.warehouse
    warehouse.create_if_missing(REGIONAL_WINDOWS)
    write_missing_tables(mart, [schemas.DIM_BUSINESS])
    keys = ["region_name", "window_start"]
    rollups = rollup_rating_aggregates()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily_totals = batch.groupBy("business_id", "review_date").agg(
            *rating_aggregates()
        )
        regions = relations.business_locations(mart, ["region_name"])
        increments = (
            lookup(daily_totals, regions, "business_id")
            .groupBy("region_name", "review_date")
            .agg(*rollups)
            .withColumn("age", F.explode(F.lit(list(range(WINDOW_DAYS)))))
            .withColumn("window_start", F.date_sub("review_date", "age"))
            .withColumn("last_batch", F.lit(batch_id))
            .select(*REGIONAL_WINDOWS.columns)
        )
        # A full read is cheap: there is one row per region and day, regardless of review volume.
        existing = warehouse.read(REGIONAL_WINDOWS)
        applied_keys = existing.filter(F.col("last_batch") >= batch_id).select(*keys)
        combined = existing.unionByName(
            lookup(increments, applied_keys, keys, "left_anti")
        )
        windows = combined.groupBy(*keys).agg(
            *rollups, F.max("last_batch").alias("last_batch")
        )
        warehouse.replace_partitions(REGIONAL_WINDOWS, windows)

    projected = _with_valid_review_date(reviews, mart).select(
        "business_id", "review_date", "stars"
    )
    return projected.writeStream.foreachBatch(write_batch)


def regional_windows(warehouse: Warehouse) -> DataFrame:
    """Return the current review count and mean stars per region and window."""
    windows = warehouse.read(REGIONAL_WINDOWS)
    return windows.select("region_name", "window_start", "review_count", mean_stars())


def stream_business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed reviews as a stream and return the live business summary."""
    mart = Mart(data_dir, Warehouse(spark))
    replay(
        mart.raw(schemas.REVIEW).drop("text"),
        lambda reviews: track_businesses(reviews, mart),
    )
    return mart.warehouse.read(LIVE_SUMMARY)


def stream_regional_review_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed reviews as a stream and return the sliding weekly totals per region."""
    mart = Mart(data_dir, Warehouse(spark))
    replay(
        mart.raw(schemas.REVIEW).drop("text"),
        lambda reviews: track_regions(reviews, mart),
    )
    return regional_windows(mart.warehouse)
