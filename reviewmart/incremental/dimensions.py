"""Incremental updates from the business feed to the category and SCD Type 2 history dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.text import state_code
from reviewmart.layers import bronze, gold, silver
from reviewmart.layers.mart import Mart
from reviewmart.operators.changes import latest_changes, join_version_as_of, versions
from reviewmart.operators.joins import lookup
from reviewmart.operators.ranking import number_rows, top_per_group
from reviewmart.operators.sizing import broadcast_if_small
from reviewmart.plans.build import write_missing_tables
from reviewmart.sources.landed import read_feed
from reviewmart.sources.scratch import ScratchSpace
from reviewmart.sources.table import SINGLE_PARTITION, Table
from reviewmart.sources.warehouse import Warehouse

_TRACKED_COLUMNS = {
    "name": "string",
    "city": "string",
    "state": "string",
    "is_open": "bigint",
}

HISTORY = Table(
    "gold",
    "dim_business_history",
    {
        "business_id": "string",
        "version": "bigint",
        **_TRACKED_COLUMNS,
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    SINGLE_PARTITION,
    key=("business_id",),
)
# Keeps no-op entries too: a late-arriving change that precedes one can turn it into a version.
TIMELINE = Table(
    "silver",
    "business_timeline",
    {
        "business_id": "string",
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
        **_TRACKED_COLUMNS,
    },
    SINGLE_PARTITION,
)


def _to_timeline_entries(documents: DataFrame) -> DataFrame:
    valid_documents = documents.filter(gold.has_join_keys(schemas.BUSINESS))
    return valid_documents.withColumn("state", state_code("state")).select(
        *TIMELINE.columns
    )


def initialize_history(warehouse: Warehouse, businesses: DataFrame) -> None:
    """Write the initial version of every business, open or closed.

    Duplicates are resolved by keeping the row that sorts first on the tracked columns.
    """
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    null_change_columns = {
        "changed_at": null_timestamp,
        "change_id": F.lit(None).cast("bigint"),
    }
    entries = _to_timeline_entries(businesses.withColumns(null_change_columns))
    initial_entries = top_per_group(
        entries, ["business_id"], list(_TRACKED_COLUMNS), 1
    ).drop("position")
    warehouse.replace(TIMELINE, initial_entries)

    scd_columns = {
        "version": F.lit(1).cast("bigint"),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
        "is_current": F.lit(True),
    }
    history = warehouse.read(TIMELINE).withColumns(scd_columns)
    warehouse.replace(HISTORY, history.select(*HISTORY.columns))


def merge_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Recompute the version history of businesses that have unprocessed changes.

    The timeline is written last, so a retry after a failure still treats the changes as new.
    """
    stored_timeline = warehouse.read(TIMELINE)
    with ScratchSpace(warehouse.spark, "history") as scratch:
        feed_keys = broadcast_if_small(feed.select("business_id").distinct())
        timeline = scratch.save(
            lookup(stored_timeline, feed_keys, "business_id", "left_semi")
        ).rows
        applied_ids = timeline.select("change_id").dropna()
        new_entries = (
            _to_timeline_entries(feed)
            .distinct()
            .join(applied_ids, "change_id", "left_anti")
        )
        new_entries = scratch.save(new_entries.select(*TIMELINE.columns)).rows
        affected_keys = scratch.save(new_entries.select("business_id").distinct()).rows
        entries = lookup(timeline, affected_keys, "business_id", "left_semi").union(
            new_entries
        )
        entries = latest_changes(entries, ["business_id", "changed_at"])
        history = versions(entries, "business_id", "changed_at", list(_TRACKED_COLUMNS))
        warehouse.merge(
            HISTORY,
            affected_keys,
            history.withColumn("is_current", F.isnull("valid_to")),
        )
        warehouse.append(TIMELINE, new_entries)


def extend_categories(mart: Mart, businesses: DataFrame) -> None:
    """Append new categories from raw business documents to the category dimension.

    Existing surrogate keys never change, so the stored bridge table stays valid.
    """
    dim_category = mart.warehouse.read(schemas.DIM_CATEGORY)
    source = schemas.BUSINESS
    staged = silver.businesses(bronze.select(businesses, source, mart.cutoff(source)))
    new_categories = gold.category_names(staged).join(
        dim_category, "category_name", "left_anti"
    )
    max_id = dim_category.agg(F.max("category_id")).first()[0] or 0
    new_rows = number_rows(new_categories, ["category_name"], "category_id", max_id + 1)
    mart.warehouse.append(schemas.DIM_CATEGORY, new_rows)


def dim_business_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the history: one version per change of name, location or open status."""
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.has(HISTORY):
        initialize_history(warehouse, Mart(data_dir, warehouse).raw(schemas.BUSINESS))
    merge_history(warehouse, read_feed(spark, data_dir, schemas.BUSINESS))
    return warehouse.read(HISTORY)


def reviews_by_business_version(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate reviews by the business version that was valid when they were posted or edited.

    This shows how ratings changed after a rename or relocation, and which reviews were received
    while a business was closed. Each review is counted once, as of its latest change.
    """
    history = dim_business_history(spark, data_dir, warehouse_dir)
    feed = read_feed(spark, data_dir, schemas.REVIEW)
    reviews = latest_changes(feed, ["review_id"]).filter(
        gold.has_join_keys(schemas.REVIEW)
    )
    events = reviews.select("review_id", "business_id", "changed_at", "stars")
    join_keys = ["business_id", "version"]
    totals = (
        join_version_as_of(events, history, "business_id", "changed_at")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("review_count"), F.avg("stars").alias("avg_stars"))
    )
    return history.join(totals, join_keys).drop("is_current")


def dim_category_extend(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the business feed to the category dimension and return the dimension.

    ``is_new`` flags the categories added since the dimension was built.
    """
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir))
    write_missing_tables(mart, [schemas.DIM_CATEGORY])
    extend_categories(mart, read_feed(spark, data_dir, schemas.BUSINESS))
    initial_row_count = mart.warehouse.completion(schemas.DIM_CATEGORY).row_count
    return mart[schemas.DIM_CATEGORY].withColumn(
        "is_new", F.col("category_id") > initial_row_count
    )
