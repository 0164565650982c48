"""Operational reports on load counts, schema drift, change feed health and schema conformance."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.dates import is_late_arrival
from reviewmart.functions.records import json_field_types
from reviewmart.layers import bronze, gold, silver
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.plans.build import write_missing_gold_tables
from reviewmart.schemas import Source
from reviewmart.settings import Settings
from reviewmart.sources import exports
from reviewmart.sources.footers import read_footers
from reviewmart.sources.landed import read_feed
from reviewmart.sources.scratch import materialize
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Warehouse


def load_counts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count the rows that pass each layer's filters, in a single scan of each raw source."""
    mart = Mart.open(spark, data_dir, settings)

    def count_by_layer(source: Source) -> DataFrame:
        in_bronze = bronze.in_scope(source, mart.cutoff(source))
        in_silver = in_bronze & silver.is_usable(source)
        if source is schemas.STATE:
            in_gold = in_silver & F.isnotnull("name") & F.isnotnull("region")
        else:
            in_gold = in_silver & gold.has_join_keys(source)
        if source is schemas.REVIEW:
            in_gold &= gold.has_valid_date()
        return mart.raw(source).agg(
            F.lit(source.name).alias("source"),
            F.count("*").alias("raw_rows"),
            F.count_if(in_bronze).alias("bronze_rows"),
            F.count_if(in_silver).alias("silver_rows"),
            F.count_if(in_gold).alias("gold_rows"),
        )

    return reduce(DataFrame.unionByName, map(count_by_layer, schemas.SOURCES))


def raw_schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the export to detect schema drift before loading.

    A duplicate field within a document counts once, using its last value, as it does in a load.
    """
    sources = [
        exports.read_lines(spark, input_dir, source).withColumn(
            "source", F.lit(source.name)
        )
        for source in schemas.JSON_SOURCES
    ]
    # Append a null sentinel to each document's fields. Counting sentinels gives the number of
    # documents, including empty ones, without parsing the lines again.
    field_types = F.array_append(json_field_types(F.col("line")), None)
    counts = (
        reduce(DataFrame.unionByName, sources)
        .select("source", F.inline(field_types).alias("field_name", "json_type"))
        .groupBy("source", "field_name", "json_type")
        .agg(F.count("*").alias("documents"))
    )
    counts = materialize(counts, "field-counts")
    totals = counts.filter(F.isnull("field_name")).select(
        "source", F.col("documents").alias("all")
    )
    fields = lookup(counts.filter(F.isnotnull("field_name")), totals, "source")
    return fields.withColumn("share", F.col("documents") / F.col("all")).drop("all")


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes, duplicate deliveries and lateness per change feed and arrival date."""
    feeds = [
        read_feed(spark, data_dir, source).select(
            F.lit(source.name).alias("source"), *schemas.CHANGE_COLUMNS
        )
        for source in schemas.JSON_SOURCES
    ]
    delay = F.timestamp_diff("SECOND", "changed_at", "arrived_at")
    return (
        reduce(DataFrame.unionByName, feeds)
        .groupBy("source", *schemas.CHANGE_COLUMNS)
        .count()
        .groupBy("source", F.col("arrived_at").cast("date").alias("arrival_date"))
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.col("count") - 1).alias("repeated_deliveries"),
            F.count_if(is_late_arrival()).alias("late_changes"),
            F.max(delay).alias("longest_delay_seconds"),
        )
    )


def describe_stored(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Compare stored and declared schemas, returning one row per table, column and stored type.

    A declared column missing from some files gets a row with a null ``stored_type``. An undeclared
    column has a null ``position`` and ``declared_type``. Counts cover only the matching files.
    """
    files = [
        (table.name, path, table.columns)
        for table in tables
        for path in warehouse.read_files(table).inputFiles()
    ]
    footers = read_footers(warehouse.spark, files)
    columns = [
        F.struct(F.lit(table.name), F.lit(name), F.lit(position), F.lit(data_type))
        for table in tables
        for position, (name, data_type) in enumerate(table.columns.items(), start=1)
    ]
    keys = ["table_name", "column_name"]
    declared = warehouse.spark.range(1).select(F.inline(F.array(*columns)))
    stored = footers.groupBy(*keys, "stored_type").agg(
        F.count("*").alias("files"),
        F.sum("rows").alias("rows"),
        F.sum("nulls").alias("nulls"),
    )
    # A table with no files has no stored schema to compare, so treat it as conforming.
    return stored.join(
        declared.toDF(*keys, "position", "declared_type"), keys, "full"
    ).selectExpr(
        "table_name",
        "bigint(position) AS position",
        "column_name",
        "declared_type",
        "if(files IS NULL, declared_type, stored_type) AS stored_type",
        "coalesce(rows, 0) AS row_count",
        "coalesce(nulls, 0) AS null_count",
        "files IS NULL OR declared_type <=> stored_type AS conforms",
    )


def gold_schema_conformance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Check each stored gold column against the declared schema and count its nulls.

    This reports the physical schema that external readers see. Missing tables are built first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    write_missing_gold_tables(Mart(data_dir, warehouse, settings))
    return describe_stored(warehouse, schemas.GOLD_TABLES)
