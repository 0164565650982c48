"""Register the gold tables and summary view in the catalog so they persist across sessions."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.layers.mart import Mart
from reviewmart.plans.build import write_tables_once
from reviewmart.settings import Settings
from reviewmart.sources.files import FileSystemClient
from reviewmart.sources.table import (
    SINGLE_PARTITION,
    SINGLE_PARTITION_FOLDER,
    Table,
    to_ddl,
)
from reviewmart.sources.warehouse import Warehouse

SUMMARY_VIEW_SQL = """
SELECT business_id, name, city, state, total_reviews, avg_rating, total_useful_votes
FROM {database}.dim_business_data
JOIN (SELECT business_id, count(*) AS total_reviews, avg(stars) AS avg_rating,
             sum(useful) AS total_useful_votes
      FROM {database}.fact_review GROUP BY business_id) USING (business_id)
"""


def publish_catalog(warehouse: Warehouse, database: str) -> None:
    """Register the gold tables as external tables in ``database`` and create the summary view.

    No data is copied. Entries last as long as the session's catalog, so a metastore makes them
    permanent. Republish after a build or merge to register new month partitions and compact merged
    changes into the base files, the only files other tools read. Open sessions must then run
    REFRESH TABLE.
    """
    if not database.isidentifier():
        raise ValueError(f"{database!r} is no database name")
    spark = warehouse.spark
    location = _quote_sql_literal(
        FileSystemClient(spark, warehouse.root).qualified(f"{warehouse.root}/catalog")
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")
    for table in schemas.GOLD_TABLES:
        warehouse.require_current(table)
    for table in schemas.GOLD_TABLES:
        warehouse.rewrite(table)
        _register_external_table(warehouse, table, f"{database}.{table.name}")
    view_sql = SUMMARY_VIEW_SQL.format(database=database)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{schemas.SUMMARY_VIEW} AS {view_sql}")


def _register_external_table(warehouse: Warehouse, table: Table, name: str) -> None:
    spark = warehouse.spark
    fs = FileSystemClient(warehouse.spark, warehouse.root)
    # Only external tables are safe to drop. Dropping a managed table would delete its data files.
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{name} is taken by something that is not an external table")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    path, partition_sql = warehouse.path(table), ""
    if table.partitioning is SINGLE_PARTITION:
        path = f"{path}/{SINGLE_PARTITION_FOLDER}"
        fs.make_folder(path)
    elif table.partitioning:
        partition_sql = f"PARTITIONED BY ({table.partitioning.column})"
    location = _quote_sql_literal(fs.qualified(path))
    schema = to_ddl(table.columns)
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet {partition_sql} LOCATION {location}"
    )
    if partition_sql:
        spark.catalog.recoverPartitions(name)


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def count_published_rows(spark: SparkSession, database: str) -> DataFrame:
    """Return is_view and row_count for each published table and view, read through the catalog."""
    counts = []
    for name in (*(table.name for table in schemas.GOLD_TABLES), schemas.SUMMARY_VIEW):
        full_name = f"{database}.{name}"
        spark.catalog.refreshTable(full_name)
        is_view = spark.catalog.getTable(full_name).tableType == "VIEW"
        counts.append(
            spark.table(full_name).agg(F.lit(name), F.lit(is_view), F.count("*"))
        )
    return reduce(DataFrame.union, counts).toDF("table_name", "is_view", "row_count")


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    database: str | None = None,
    cutoffs: Sequence[str] = ("2022-01-01", "2020-01-01"),
) -> DataFrame:
    """Build and publish the star schema for each cutoff, and count its rows from another session.

    If ``database`` is omitted, a unique name is generated.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    reader = spark.newSession()
    database = database or f"reviewmart_{uuid.uuid4().hex}"
    results = []
    for cutoff in cutoffs:
        mart = Mart(data_dir, warehouse, Settings(cutoff))
        write_tables_once(mart, list(filter(warehouse.has, schemas.BRONZE_JSON_TABLES)))
        write_tables_once(mart, list(filter(warehouse.has, schemas.SILVER_TABLES)))
        write_tables_once(mart, [*schemas.DIMENSIONS, *schemas.FACTS])
        write_tables_once(mart, [schemas.BRIDGE])
        publish_catalog(warehouse, database)
        results += [
            (cutoff, *row) for row in count_published_rows(reader, database).collect()
        ]
    schema = "cutoff string, table_name string, is_view boolean, row_count bigint"
    return spark.createDataFrame(results, schema)
