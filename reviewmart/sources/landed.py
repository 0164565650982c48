"""Readers for the Parquet landing tables and their change feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reviewmart.schemas import CHANGE_COLUMNS, DELETE_COLUMNS, Source
from reviewmart.sources.table import to_ddl


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(columns)).parquet(path)


def read_landed(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source's landing table without filtering."""
    return read_parquet(
        spark, f"{data_dir}/{source.landed_table}.parquet", source.columns
    )


def read_feed(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source's change feed. Each row is a complete new version of a document."""
    columns = {**CHANGE_COLUMNS, **source.columns}
    return read_parquet(spark, f"{data_dir}/{source.name}_feed.parquet", columns)


def read_deletes(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source's deletes as tombstones: change metadata, the key and ``is_delete``."""
    deletes = read_parquet(spark, f"{data_dir}/delete_feed.parquet", DELETE_COLUMNS)
    tombstones = deletes.filter(deletes["source"] == source.name)
    return tombstones.selectExpr(
        *CHANGE_COLUMNS, f"document_id AS {source.key}", "true AS is_delete"
    )
