"""Run full warehouse builds and resume interrupted ones."""

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.concurrency import map_concurrently
from reviewmart.errors import BadInputError
from reviewmart.layers import gold
from reviewmart.layers.mart import Mart
from reviewmart.plans.ingest import (
    LoadCounts,
    copy_landed,
    get_last_load_counts,
    load_export,
)
from reviewmart.schemas import Source
from reviewmart.settings import Settings
from reviewmart.sources import exports
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Warehouse

# Each stage depends only on earlier stages, so its tables can be written concurrently.
STAGES = {
    "bronze": tuple(schemas.BRONZE.values()),
    "silver": schemas.SILVER_TABLES,
    "star": (*schemas.FACTS, *schemas.DIMENSIONS, schemas.INVALID_REVIEW_DATES),
    "bridge and audits": (
        schemas.BRIDGE,
        schemas.DUPLICATE_USERS,
        schemas.MULTI_REVIEW_BUSINESSES,
    ),
}
_AFTER_BRONZE = tuple(STAGES)[1:]

# Key and control total column of each fact table, used to detect missing or duplicate rows.
_CONTROL_COLUMNS = {
    schemas.FACT_BUSINESS: ("business_id", "review_count"),
    schemas.FACT_USER: ("user_id", "review_count"),
    schemas.FACT_REVIEW: ("review_id", "useful"),
}


def write_tables_once(
    mart: Mart, tables: Sequence[Table], build_id: str | None = None
) -> dict[str, int]:
    """Rebuild independent tables from their inputs and return row counts by folder.

    Tables already completed under the same ``build_id`` are skipped unless their inputs changed.
    """

    def write_table(table: Table) -> int:
        if _is_up_to_date(mart.warehouse, table, build_id):
            return mart.warehouse.completion(table).row_count
        if table is schemas.FACT_REVIEW and mart.settings.strict:
            _validate_review_dates(mart)
        # Stored silver reviews are clustered by month, so the largest table is shuffled only once.
        clustered = table is schemas.FACT_REVIEW and mart.warehouse.has(
            schemas.SILVER_REVIEW
        )
        metadata = {"build_id": build_id, **mart.provenance(table)}
        return mart.warehouse.replace(table, mart.derive(table), clustered, **metadata)

    counts = map_concurrently(mart.spark, write_table, tables)
    return {table.folder: count for table, count in zip(tables, counts, strict=True)}


def write_missing_tables(mart: Mart, tables: Sequence[Table]) -> None:
    """Write any of the given independent tables that are missing from the warehouse."""
    write_tables_once(
        mart, [table for table in tables if not mart.warehouse.has(table)]
    )


def write_missing_gold_tables(mart: Mart) -> None:
    """Write any star schema tables that are missing from the warehouse."""
    write_missing_tables(mart, [*schemas.DIMENSIONS, *schemas.FACTS])
    write_missing_tables(mart, [schemas.BRIDGE])


def _is_up_to_date(warehouse: Warehouse, table: Table, build_id: str | None) -> bool:
    if build_id is None or not warehouse.has(table):
        return False
    completion = warehouse.completion(table)
    return completion.build_id == build_id and not warehouse.changed_inputs(completion)


def _validate_review_dates(mart: Mart) -> None:
    invalid = (
        mart.derive(schemas.INVALID_REVIEW_DATES).select("review_id", "date").first()
    )
    if invalid:
        raise BadInputError(
            f"review {invalid.review_id} has the invalid date {invalid.date!r}"
        )


def run_stages(
    mart: Mart, stages: Sequence[str] = tuple(STAGES), build_id: str | None = None
) -> dict[str, int]:
    """Run the given stages in order and return row counts by table folder."""
    counts = {}
    for stage in stages:
        counts |= write_tables_once(mart, STAGES[stage], build_id)
    return counts


def publish_summary(mart: Mart) -> DataFrame:
    """Create or replace the summary temp view over the gold tables and return it."""
    totals = gold.aggregate_reviews_by_business(mart[schemas.FACT_REVIEW])
    summary = gold.business_summary(mart[schemas.DIM_BUSINESS], totals)
    summary.createOrReplaceTempView(schemas.SUMMARY_VIEW)
    return mart.spark.table(schemas.SUMMARY_VIEW)


def publish_tables(mart: Mart) -> None:
    """Register temp views for the silver tables (silver_<source>), gold tables and summary."""
    for table in schemas.SILVER_TABLES:
        mart[table].createOrReplaceTempView(f"silver_{table.name}")
    for table in schemas.GOLD_TABLES:
        mart[table].createOrReplaceTempView(table.name)
    publish_summary(mart)


def build_warehouse(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    settings: Settings = Settings(),
    build_id: str | None = None,
) -> dict[str, int]:
    """Build the raw, bronze, silver and gold layers from export files and publish the summary view.

    Returns the row count of every table. To resume after a failure, rerun with the same input,
    settings and ``build_id``: tables already completed by that build are skipped.
    """
    mart = Mart(input_dir, Warehouse(spark, warehouse_dir), settings)
    exports.validate_source_paths(spark, input_dir, schemas.SOURCES, settings.paths)

    def load_source(source: Source) -> LoadCounts:
        if _is_up_to_date(mart.warehouse, schemas.BRONZE[source], build_id):
            return get_last_load_counts(mart.warehouse, source)
        return load_export(mart, source, build_id)

    counts = {}
    load_results = map_concurrently(spark, load_source, schemas.SOURCES)
    for source, load_counts in zip(schemas.SOURCES, load_results, strict=True):
        if raw_table := schemas.RAW.get(source):
            counts[raw_table.folder] = load_counts.raw_rows
            counts[f"{raw_table.folder} (quarantined)"] = load_counts.quarantined_lines
        counts[schemas.BRONZE[source].folder] = load_counts.bronze_rows
    counts |= run_stages(mart, _AFTER_BRONZE, build_id)
    publish_summary(mart)
    return counts


def build_from_landed(mart: Mart) -> dict[str, int]:
    """Copy the landed documents into the raw layer and build all downstream layers."""
    map_concurrently(mart.spark, partial(copy_landed, mart), schemas.SOURCES)
    return write_tables_once(mart, schemas.BRONZE_JSON_TABLES) | run_stages(
        mart, _AFTER_BRONZE
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each fact table's row count, distinct key count and control sum to reconcile runs."""
    totals = [
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key_col).alias("distinct_keys"),
            F.coalesce(F.sum(sum_col), F.lit(0)).alias("control_total"),
        )
        for table, (key_col, sum_col) in _CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def warehouse_end_to_end(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build every layer from the export files and return the business summary."""
    warehouse = Warehouse(spark, warehouse_dir)
    build_warehouse(spark, input_dir, warehouse.root, settings)
    return spark.table(schemas.SUMMARY_VIEW)


def gold_star_schema_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the star schema, summary view and audits, and return gold table and view row counts.

    The landed documents are first staged as silver tables, which the gold layer then reads.
    """
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    run_stages(mart, _AFTER_BRONZE)
    outputs = {table.name: mart.warehouse.read(table) for table in schemas.GOLD_TABLES}
    outputs[schemas.SUMMARY_VIEW] = publish_summary(mart)
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def warehouse_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Simulate recovery: stop a build after the dimensions, resume it and return control totals.

    The second run includes all stages and uses completion markers to skip finished tables.
    """
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    build_id = uuid.uuid4().hex
    run_stages(mart, ["bronze", "silver"], build_id)
    write_tables_once(mart, schemas.DIMENSIONS, build_id)
    run_stages(mart, build_id=build_id)
    return control_totals(mart.warehouse)
