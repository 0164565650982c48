"""Jobs that write whole date partitions of a fact: periodic snapshots and monthly backfills."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.concurrency import map_concurrently
from reviewmart.incremental.facts import get_stored_layer_tables
from reviewmart.incremental.ledger import get_ledger_table
from reviewmart.layers import bronze, gold, relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.changes import latest_changes
from reviewmart.plans.build import write_missing_tables
from reviewmart.settings import DEFAULT_CUTOFF, Settings
from reviewmart.sources.landed import read_feed
from reviewmart.sources.table import Partitioning, Table
from reviewmart.sources.warehouse import Warehouse

SNAPSHOTS = Table(
    "gold",
    "fact_business_snapshots",
    {
        "create_date": "date",
        "business_id": "string",
        "stars": "double",
        "review_count": "bigint",
    },
    Partitioning("create_date"),
)

# The first day of each month from the landed documents through the end of their change feeds.
MONTH_STARTS = tuple(date(2024, month, 1) for month in (1, 2, 3, 4))


def store_snapshots(mart: Mart, feed: DataFrame, days: Collection[date]) -> None:
    """Snapshot the business fact as of the start of each day, overwriting only those partitions."""
    source = schemas.BUSINESS
    key_columns = ["business_id", "create_date"]
    exploded_dates = F.explode(F.lit(sorted(set(days))))

    def build_fact(documents: DataFrame, create_date: Column) -> DataFrame:
        staged = relations.staged(documents, source, mart.cutoff(source))
        return gold.fact_business(staged, create_date)

    prior_changes = feed.withColumn("create_date", exploded_dates).filter(
        F.col("changed_at").cast("date") < F.col("create_date")
    )
    changed = build_fact(
        latest_changes(prior_changes, key_columns), F.col("create_date")
    )

    first_changes = feed.groupBy("business_id").agg(
        F.min("changed_at").cast("date").alias("until")
    )
    unchanged = (
        build_fact(mart.raw(source), mart.snapshot_date)
        .join(first_changes, "business_id", "left")
        .withColumn("create_date", exploded_dates)
        .filter(F.isnull("until") | (F.col("create_date") <= F.col("until")))
        .drop("until")
    )
    snapshots = changed.unionByName(unchanged).select(*SNAPSHOTS.columns)
    mart.warehouse.create_if_missing(SNAPSHOTS)
    mart.warehouse.replace_partitions(
        SNAPSHOTS, snapshots, [day.isoformat() for day in days]
    )


def backfill_reviews(mart: Mart, new_cutoff: str) -> None:
    """Backfill the stored review tables to an earlier cutoff.

    Only the months with backfilled reviews are written. The new cutoff is persisted for all later
    loads, and rerunning is a no-op.
    """
    warehouse, source = mart.warehouse, schemas.REVIEW
    mart = replace(mart, settings=replace(mart.settings, cutoff=None))
    tables = get_stored_layer_tables(mart, source)
    old_cutoff = mart.cutoff(source)
    if Settings(new_cutoff).cutoff >= old_cutoff:
        return
    if tables[0] is schemas.RAW[source]:
        tables.pop(0)
    elif warehouse.has(get_ledger_table(tables[0], source.key)):
        raise ValueError(
            "without a raw layer, old reviews would bypass the changes merged so far"
        )

    was_in_scope = bronze.in_scope(source, old_cutoff)
    reviews = relations.staged(mart.raw(source), source, new_cutoff)
    missing_reviews = reviews.filter(~was_in_scope)

    def backfill_partitions(table: Table, rows: DataFrame, was_stored: Column) -> None:
        # The old cutoff's month may be partially loaded already; its existing rows are rewritten.
        warehouse.rewrite(table)
        existing_rows = warehouse.read(
            table, warehouse.partitions_of(table, rows)
        ).filter(was_stored)
        warehouse.replace_partitions(table, rows.unionByName(existing_rows))

    def backfill_table(table: Table) -> None:
        if table is schemas.SILVER_REVIEW:
            backfill_partitions(table, missing_reviews, was_in_scope)
        elif table is schemas.FACT_REVIEW:
            rows = gold.fact_review(missing_reviews, mart.snapshot_date)
            backfill_partitions(table, rows, F.col("review_date") >= old_cutoff)
        elif table is schemas.INVALID_REVIEW_DATES:
            rows = gold.invalid_review_dates(reviews).select(*table.columns)
            warehouse.merge(table, rows.select(source.key).distinct(), rows)
        else:
            # Bronze is not partitioned by date. Using the date range as the writer id makes the
            # append idempotent.
            warehouse.merge(
                table,
                None,
                missing_reviews,
                (f"backfill {new_cutoff} to {old_cutoff}", 0),
            )

    map_concurrently(mart.spark, backfill_table, tables)
    # The first table's cutoff is the source of truth, so update it last.
    for table in reversed(tables):
        warehouse.note(table, cutoff=new_cutoff)


def fact_business_snapshots(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    days: Collection[date] = MONTH_STARTS,
) -> DataFrame:
    """Snapshot the business fact on each given day to track ratings and review counts over time."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir))
    store_snapshots(mart, read_feed(spark, data_dir, schemas.BUSINESS), days)
    return mart.warehouse.read(SNAPSHOTS)


def fact_review_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
    new_cutoff: str = "2018-01-01",
) -> DataFrame:
    """Backfill the review fact to an earlier cutoff and return its monthly totals."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    write_missing_tables(mart, [schemas.FACT_REVIEW])
    backfill_reviews(mart, new_cutoff)
    is_backfilled = F.concat("review_yearmonth", F.lit("-01")) < (
        settings.cutoff or DEFAULT_CUTOFF
    )
    return (
        mart.warehouse.read(schemas.FACT_REVIEW)
        .groupBy("review_yearmonth")
        .agg(
            is_backfilled.alias("backfilled"),
            F.count("*").alias("review_count"),
            F.count_distinct("review_id").alias("distinct_reviews"),
            F.sum("useful").alias("useful_votes"),
        )
    )
