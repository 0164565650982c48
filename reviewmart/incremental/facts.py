"""Merge change feeds into every stored layer of the warehouse.

The latest change for a key replaces all of that key's rows. Changes follow the same rules as a full
build, so one that no longer passes the filters, such as a closure, deletes the key. Every layer is
updated, so all reports reflect the change and refreshing a table from upstream does not revert it.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.concurrency import map_concurrently
from reviewmart.errors import IncompleteTableError
from reviewmart.incremental.dimensions import extend_categories
from reviewmart.incremental.ledger import pending_changes
from reviewmart.layers import bronze, gold, relations, silver
from reviewmart.layers.mart import Mart
from reviewmart.plans.build import (
    control_totals,
    write_missing_tables,
    write_missing_gold_tables,
)
from reviewmart.reports.model import HEADLINE_MEASURES, evaluate_measures
from reviewmart.schemas import Source
from reviewmart.settings import Settings
from reviewmart.sources.landed import read_deletes, read_feed
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import StreamBatchId, Warehouse


def get_stored_layer_tables(mart: Mart, source: Source) -> list[Table]:
    """Return the stored tables downstream of a source, in layer order.

    Raises if there are none, they come from different builds, or the configured cutoff differs
    from the stored one.
    """
    tables = list(filter(mart.warehouse.has, schemas.DOWNSTREAM_TABLES[source]))
    if not tables:
        raise IncompleteTableError(
            f"{mart.warehouse.root} has no {source.name} table; build it"
        )
    for table in tables:
        mart.warehouse.require_current(table)
    if (stored_cutoff := mart.remembered_cutoff(source)) not in (
        None,
        mart.cutoff(source),
    ):
        raise ValueError(
            f"the {source.name} tables have the cutoff {stored_cutoff}; give no other"
        )
    return tables


def merge_documents(
    mart: Mart,
    source: Source,
    keys: DataFrame | None,
    documents: DataFrame,
    create_date: Column,
    batch_id: StreamBatchId | None = None,
) -> None:
    """In each stored layer, delete rows matching ``keys`` and insert rows for the raw documents."""
    tables = get_stored_layer_tables(mart, source)
    cutoff = mart.cutoff(source)
    if source is schemas.BUSINESS and mart.warehouse.has(schemas.DIM_CATEGORY):
        extend_categories(mart, documents)
    staged = relations.staged(documents, source, cutoff)
    row_builders = {
        schemas.RAW[source]: lambda: documents,
        schemas.BRONZE[source]: lambda: bronze.select(documents, source, cutoff),
        schemas.SILVER_BUSINESS: lambda: silver.businesses(staged),
        schemas.SILVER_REVIEW: lambda: staged,
        schemas.SILVER_USER: lambda: staged,
        schemas.FACT_BUSINESS: lambda: gold.fact_business(staged, create_date),
        schemas.FACT_REVIEW: lambda: gold.fact_review(staged, create_date),
        schemas.FACT_USER: lambda: gold.fact_user(staged, create_date),
        schemas.DIM_BUSINESS: lambda: gold.dim_business(silver.businesses(staged)),
        schemas.DIM_USER: lambda: gold.dim_user(staged),
        schemas.BRIDGE: lambda: gold.bridge(
            silver.businesses(staged), mart[schemas.DIM_CATEGORY]
        ),
        schemas.INVALID_REVIEW_DATES: lambda: gold.invalid_review_dates(staged),
    }

    def merge_into(table: Table) -> None:
        mart.warehouse.merge(
            table, keys, row_builders[table]().select(*table.columns), batch_id
        )

    map_concurrently(mart.spark, merge_into, tables)


def merge_changes(mart: Mart, source: Source, feed: DataFrame) -> None:
    """Apply a batch of changes to a source's stored tables, idempotently and in any order.

    A change whose optional ``is_delete`` column is true deletes its document from all layers.
    """
    with pending_changes(
        mart.warehouse, get_stored_layer_tables(mart, source)[0], source.key, feed
    ) as changes:
        upserts = (
            changes.filter("is_delete IS NOT TRUE")
            if "is_delete" in changes.columns
            else changes
        )
        documents = relations.with_raw_metadata(
            upserts, f"{source.name}_feed", F.col("change_id")
        )
        change_date = F.col("changed_at").cast("date")
        merge_documents(
            mart, source, changes.select(source.key), documents, change_date
        )


def merge_feed(mart: Mart, source: Source, with_deletes: bool = False) -> None:
    """Apply a source's change feed from the mart's data directory, optionally including deletes."""
    feed = read_feed(mart.spark, mart.data_dir, source)
    if with_deletes:
        deletes = read_deletes(mart.spark, mart.data_dir, source)
        feed = feed.unionByName(deletes, allowMissingColumns=True)
    merge_changes(mart, source, feed)


def _merge_and_read_fact(mart: Mart, source: Source) -> DataFrame:
    (fact,) = set(schemas.FACTS) & set(schemas.DOWNSTREAM_TABLES[source])
    write_missing_tables(mart, [fact])
    merge_feed(mart, source)
    return mart.warehouse.read(fact)


def fact_review_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert reviews into the review fact. An edit can move a review to another month."""
    return _merge_and_read_fact(
        Mart(data_dir, Warehouse(spark, warehouse_dir), settings), schemas.REVIEW
    )


def fact_business_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert new, reopened and changed businesses into the business fact; delete closed ones."""
    return _merge_and_read_fact(
        Mart(data_dir, Warehouse(spark, warehouse_dir), settings), schemas.BUSINESS
    )


def fact_user_metrics_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Upsert profile changes into the user fact and return its main columns."""
    merged = _merge_and_read_fact(
        Mart(data_dir, Warehouse(spark, warehouse_dir), settings), schemas.USER
    )
    return merged.drop("useful_votes", "funny_votes", "cool_votes", "elite_year_count")


def star_schema_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge all three feeds into the star schema and return the resulting category report.

    The report reads every merged table and matches a full rebuild from the latest documents.
    """
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    write_missing_gold_tables(mart)
    map_concurrently(spark, partial(merge_feed, mart), schemas.JSON_SOURCES)
    return evaluate_measures(mart, HEADLINE_MEASURES, ["category_name"])


def facts_after_deletes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge the three change feeds and the delete feed, then return each fact's control totals.

    Deletes are ordered like any other change: a newer version restores the document, but a
    late-arriving older version does not.
    """
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    write_missing_tables(mart, schemas.FACTS)
    map_concurrently(
        spark, partial(merge_feed, mart, with_deletes=True), schemas.JSON_SOURCES
    )
    return control_totals(mart.warehouse)
