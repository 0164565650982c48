"""Load export files into the raw and bronze tables.

Functions that take ``(spark, input_dir)`` run a single load and return its result. They write to
``warehouse_dir``, or to a new scratch directory if none is given.
"""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.concurrency import map_concurrently
from reviewmart.errors import BadInputError
from reviewmart.layers import gold, relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.schemas import Source
from reviewmart.settings import Settings
from reviewmart.sources import exports
from reviewmart.sources.landed import read_landed
from reviewmart.sources.scratch import materialize
from reviewmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """Raw, quarantined and bronze row counts from loading one source."""

    raw_rows: int
    quarantined_lines: int
    bronze_rows: int


def load_export(mart: Mart, source: Source, build_id: str | None = None) -> LoadCounts:
    """Overwrite a source's raw and bronze tables from the export in the mart's data directory.

    Malformed lines are quarantined. In strict mode, any malformed line fails the load before a
    table is modified.
    """
    warehouse = mart.warehouse
    bronze_table = schemas.BRONZE[source]
    lines = exports.read_lines(mart.spark, mart.data_dir, source, mart.settings.paths)
    if source is schemas.STATE:
        row_count = warehouse.replace(
            bronze_table, exports.parse_states(lines), build_id=build_id
        )
        return LoadCounts(row_count, 0, row_count)

    if mart.settings.strict:
        _raise_on_malformed_lines(lines)
    metrics = Observation()
    parsed = exports.parse_documents(lines, source, mart.settings.field_names).observe(
        metrics, F.count("malformed_line").alias("malformed")
    )
    line_count = warehouse.replace(
        schemas.RAW[source], parsed, clustered=True, build_id=build_id
    )
    metadata = {"build_id": build_id, **mart.provenance(bronze_table)}
    bronze_count = warehouse.replace(
        bronze_table, mart.derive(bronze_table), **metadata
    )
    counts = LoadCounts(
        line_count - metrics.get["malformed"], metrics.get["malformed"], bronze_count
    )
    logger.info("loaded the %s export: %s", source.name, counts)
    return counts


def copy_landed(mart: Mart, source: Source) -> None:
    """Overwrite a source's raw table (bronze for states) with a copy of its landed documents."""
    documents = read_landed(mart.spark, mart.data_dir, source)
    if source is schemas.STATE:
        mart.warehouse.replace(schemas.BRONZE[source], documents)
    else:
        raw_df = relations.with_raw_metadata(
            documents, source.landed_table, F.lit(None)
        )
        table = schemas.RAW[source]
        mart.warehouse.replace(table, raw_df.select(*table.columns), clustered=True)


def _raise_on_malformed_lines(lines: DataFrame) -> None:
    invalid = (
        lines.filter(exports.is_malformed()).select("file_name", "line_id").first()
    )
    if invalid:
        raise BadInputError(
            f"line {invalid.line_id} of {invalid.file_name} is not one JSON object"
        )


def quarantined_lines(warehouse: Warehouse, source: Source) -> DataFrame:
    """Return the malformed lines from a source's last load, with their file names and line ids."""
    quarantine = warehouse.read(schemas.RAW[source], [schemas.QUARANTINE])
    return quarantine.select(
        "file_name", "line_id", F.col("malformed_line").alias("line")
    )


def get_last_load_counts(warehouse: Warehouse, source: Source) -> LoadCounts:
    """Return the row counts from a source's last completed load."""
    bronze_count = warehouse.completion(schemas.BRONZE[source]).row_count
    if source is schemas.STATE:
        return LoadCounts(bronze_count, 0, bronze_count)
    malformed_count = quarantined_lines(warehouse, source).count()
    line_count = warehouse.completion(schemas.RAW[source]).row_count
    return LoadCounts(line_count - malformed_count, malformed_count, bronze_count)


def load_whole_files(mart: Mart, source: Source) -> DataFrame:
    """Overwrite a raw table from files with no malformed lines and return a per-file report."""
    warehouse = mart.warehouse
    lines = exports.read_lines(mart.spark, mart.data_dir, source, mart.settings.paths)
    flagged = lines.withColumn(
        "bad_line_id", F.when(exports.is_malformed(), F.col("line_id"))
    )
    stats = flagged.groupBy("file_name").agg(
        F.count_if(exports.is_blank()).alias("blank_lines"),
        F.count("bad_line_id").alias("malformed_lines"),
        F.min("bad_line_id").alias("first_bad_line_id"),
    )
    stats = materialize(
        stats.withColumn("accepted", F.col("malformed_lines") == 0), "file-checks"
    )

    rejected_files = stats.filter(~F.col("accepted")).select("file_name")
    accepted_lines = lookup(lines, rejected_files, "file_name", "left_anti")
    documents = exports.parse_documents(
        accepted_lines, source, mart.settings.field_names
    )
    warehouse.replace(schemas.RAW[source], documents, clustered=True)

    loaded_counts = warehouse.read(schemas.RAW[source]).groupBy("file_name").count()
    return stats.join(loaded_counts, "file_name", "left").select(
        F.lit(source.name).alias("source"),
        *stats.columns,
        F.coalesce("count", F.lit(0)).alias("loaded_rows"),
    )


def _load_bronze_table(
    source: Source,
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
    settings: Settings,
) -> DataFrame:
    warehouse = Warehouse(spark, warehouse_dir)
    load_export(Mart(input_dir, warehouse, settings), source)
    return warehouse.read(schemas.BRONZE[source])


def bronze_business(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the business export into bronze, keeping only open businesses."""
    return _load_bronze_table(
        schemas.BUSINESS, spark, input_dir, warehouse_dir, settings
    )


def bronze_review(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the review export into bronze, keeping only reviews dated after the cutoff."""
    return _load_bronze_table(schemas.REVIEW, spark, input_dir, warehouse_dir, settings)


def bronze_user(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the user export into bronze, keeping only users who joined after the cutoff."""
    return _load_bronze_table(schemas.USER, spark, input_dir, warehouse_dir, settings)


def bronze_state(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the state-to-region mapping into bronze, unfiltered."""
    return _load_bronze_table(
        schemas.STATE, spark, input_dir, warehouse_dir, Settings()
    )


def strict_file_load(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the NDJSON exports, accepting or rejecting whole files, and report each file's outcome.

    A malformed line often indicates a truncated export, so the entire file is rejected.
    """
    mart = Mart(input_dir, Warehouse(spark, warehouse_dir), settings)
    exports.validate_source_paths(
        spark, input_dir, schemas.JSON_SOURCES, settings.paths
    )
    reports = map_concurrently(
        spark, partial(load_whole_files, mart), schemas.JSON_SOURCES
    )
    return reduce(DataFrame.unionByName, reports)


def quarantine_report(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Count the lines quarantined by a non-strict load, by export file and reason.

    The reasons are "broken_object", "not_an_object" and, for reviews, "invalid_date". Exports that
    are missing from the warehouse are loaded first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    mart = Mart(input_dir, warehouse, settings)
    missing_sources = [
        source for source, table in schemas.RAW.items() if not warehouse.has(table)
    ]
    map_concurrently(spark, partial(load_export, mart), missing_sources)

    def label_errors(source: Source, lines: DataFrame, reason: Column) -> DataFrame:
        source_col = F.lit(source.name).alias("source")
        return lines.select(source_col, "file_name", reason.alias("reason"), "line_id")

    parse_error = F.when(F.ltrim("line").startswith("{"), "broken_object").otherwise(
        "not_an_object"
    )
    error_dfs = [
        label_errors(source, quarantined_lines(warehouse, source), parse_error)
        for source in schemas.RAW
    ]
    reviews = warehouse.read(schemas.RAW[schemas.REVIEW], [schemas.DOCUMENTS])
    staged_reviews = relations.staged(
        reviews, schemas.REVIEW, mart.cutoff(schemas.REVIEW)
    )
    invalid_reviews = gold.invalid_review_dates(staged_reviews)
    error_dfs.append(
        label_errors(schemas.REVIEW, invalid_reviews, F.lit("invalid_date"))
    )
    return (
        reduce(DataFrame.unionByName, error_dfs)
        .groupBy("source", "file_name", "reason")
        .agg(F.count("*").alias("lines"), F.min("line_id").alias("first_line_id"))
    )
