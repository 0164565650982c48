"""Warehouse maintenance jobs: file compaction and an end-to-end run of every load mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.analysis.businesses import top_useful_reviews
from reviewmart.concurrency import map_concurrently
from reviewmart.incremental import dimensions, totals
from reviewmart.incremental.facts import merge_changes
from reviewmart.incremental.ledger import get_ledger_table
from reviewmart.incremental.periods import backfill_reviews
from reviewmart.layers.mart import Mart
from reviewmart.plans.build import (
    build_from_landed,
    publish_summary,
    write_tables_once,
    write_missing_tables,
)
from reviewmart.settings import Settings
from reviewmart.sources.landed import read_feed
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import ROWS_PER_FILE, Warehouse
from reviewmart.streaming import loads, sessions, summaries
from reviewmart.streaming.replay import replay

_OTHER_MUTABLE_TABLES = (
    dimensions.HISTORY,
    dimensions.TIMELINE,
    totals.JOURNAL,
    totals.TOTALS,
    loads.CHANGE_LOG,
    loads.REJECTED_LINES,
    sessions.REVIEW_EVENTS,
    sessions.SESSIONS,
    summaries.LIVE_SUMMARY,
)


def list_mutable_tables(warehouse: Warehouse) -> list[Table]:
    """List the stored tables that merges and streaming jobs write to."""
    tables = list(_OTHER_MUTABLE_TABLES)
    for source, downstream in schemas.DOWNSTREAM_TABLES.items():
        tables += [
            *downstream,
            *(get_ledger_table(table, source.key) for table in downstream),
        ]
    return list(filter(warehouse.has, tables))


def list_obsolete_folders(warehouse: Warehouse) -> list[str]:
    """List superseded folders from earlier runs. The owner is responsible for deleting them."""
    return [
        path
        for table in list_mutable_tables(warehouse)
        for path in warehouse.superseded(table)
    ]


def compact_warehouse(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Compact every table that needs it. Query results are unaffected."""
    tables = list_mutable_tables(warehouse)
    map_concurrently(
        warehouse.spark, lambda table: warehouse.compact(table, rows_per_file), tables
    )


def warehouse_compaction(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Merge the review feed in batches by arrival month, then compact the review fact.

    Returns the review totals and data file count for each review month.
    """
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    fact = schemas.FACT_REVIEW
    write_missing_tables(mart, [fact])
    feed = read_feed(spark, data_dir, schemas.REVIEW)
    arrival_month = F.trunc("arrived_at", "month")
    for (month,) in sorted(feed.select(arrival_month).distinct().collect()):
        merge_changes(mart, schemas.REVIEW, feed.filter(arrival_month == month))
    mart.warehouse.compact(fact, rows_per_file)
    return (
        mart.warehouse.read_files(fact)
        .groupBy("review_yearmonth")
        .agg(
            F.count("*").alias("review_count"),
            F.count_distinct("review_id").alias("distinct_reviews"),
            F.sum("useful").alias("useful_votes"),
            F.count_distinct("file_path").alias("data_files"),
        )
    )


def warehouse_lifecycle(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    new_cutoff: str = "2018-01-01",
    live_from: str = "2024-03-01",
) -> DataFrame:
    """Build, backfill, merge and stream in sequence; return each business's totals and top review.

    Changes that arrived before ``live_from`` are merged as one batch and the rest are streamed.
    The result matches a full rebuild from the latest reviews.
    """
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir))
    build_from_landed(mart)
    backfill_reviews(mart, new_cutoff)
    feed = read_feed(spark, data_dir, schemas.REVIEW)
    is_live = F.col("arrived_at") >= F.lit(live_from).cast("timestamp_ntz")
    merge_changes(mart, schemas.REVIEW, feed.filter(~is_live))
    replay(
        feed.filter(is_live),
        lambda changes: loads.apply_changes(changes, mart, schemas.REVIEW),
    )
    write_tables_once(mart, [schemas.FACT_REVIEW])

    summary = (
        publish_summary(mart)
        .drop("name", "city", "state")
        .dropDuplicates(["business_id"])
    )
    top_reviews = top_useful_reviews(spark, mart.warehouse.root, limit=1)
    top_review_ids = top_reviews.selectExpr("business_id", "review_id AS top_review_id")
    return summary.join(top_review_ids, "business_id", "left")
