"""Streaming ingestion of review files and change feeds into the warehouse and the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reviewmart import schemas
from reviewmart.functions.dates import is_late_arrival
from reviewmart.incremental.facts import merge_changes, merge_documents
from reviewmart.layers import gold, relations
from reviewmart.layers.mart import Mart
from reviewmart.schemas import Source
from reviewmart.settings import Settings
from reviewmart.sources import exports
from reviewmart.sources.landed import read_feed
from reviewmart.sources.scratch import cached
from reviewmart.sources.table import Partitioning, Table
from reviewmart.sources.warehouse import Warehouse
from reviewmart.streaming.replay import replay

_QUERY_ID_PROPERTY = "sql.streaming.queryId"

REJECTED_LINES = Table(
    "quarantine",
    "live_review_lines",
    {"file_name": "string", "reason": "string", "content": "string"},
    Partitioning("reason"),
    key=("file_name",),
)
CHANGE_LOG = Table(
    "live",
    "review_change_log",
    {
        "change_id": "bigint",
        "review_id": "string",
        "business_id": "string",
        "stars": "double",
        "changed_at": "timestamp_ntz",
        "is_late": "boolean",
    },
    Partitioning("change_month", "left(string(changed_at), 7)"),
)


def load_reviews(
    lines: DataFrame, warehouse: Warehouse, settings: Settings = Settings()
) -> DataStreamWriter:
    """Append reviews from a stream of NDJSON lines to every materialized layer, exactly once.

    If the warehouse has no review tables, an empty review fact table is created first. Malformed
    lines and reviews with an invalid date are quarantined.
    """
    source = schemas.REVIEW
    if not any(map(warehouse.has, schemas.DOWNSTREAM_TABLES[source])):
        metadata = Mart(warehouse.root, warehouse, settings).provenance(
            schemas.FACT_REVIEW
        )
        warehouse.create_if_missing(schemas.FACT_REVIEW, **metadata)
    warehouse.create_if_missing(REJECTED_LINES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it lasts as long as the batch ID sequence.
        stream_batch = (
            batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY),
            batch_id,
        )
        mart = Mart(warehouse.root, warehouse, settings)
        with cached(batch) as parsed:
            documents = parsed.withColumn("line_id", F.lit(None).cast("bigint"))
            merge_documents(
                mart, source, None, documents, mart.snapshot_date, stream_batch
            )
            malformed = parsed.filter(F.isnotnull("malformed_line")).select(
                "file_name", F.lit("malformed"), "malformed_line"
            )
            staged = relations.staged(parsed, source, mart.cutoff(source))
            invalid_dates = gold.invalid_review_dates(staged).select(
                "file_name", F.lit("invalid_date"), F.to_json(F.struct(*source.columns))
            )
            rejected = malformed.union(invalid_dates).toDF(*REJECTED_LINES.columns)
            warehouse.merge(REJECTED_LINES, None, rejected, stream_batch)

    parsed_lines = exports.parse_documents(lines, source, settings.field_names)
    return parsed_lines.writeStream.foreachBatch(write_batch)


def apply_changes(feed: DataFrame, mart: Mart, source: Source) -> DataStreamWriter:
    """Merge a streaming change feed into every materialized layer. Batch retries are idempotent."""
    return feed.writeStream.foreachBatch(
        lambda batch, _: merge_changes(mart, source, batch)
    )


def log_changes(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Deduplicate a streaming review change feed and append it to the change log.

    Duplicates can arrive at any time, so a state store would have to retain every ID indefinitely.
    Each batch is anti-joined against the log instead. Duplicates share their changed_at, so only
    the batch's month partitions are read. This also makes batch retries idempotent.
    """
    warehouse.create_if_missing(CHANGE_LOG)

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch) as changes:
            logged = warehouse.read(
                CHANGE_LOG, warehouse.partitions_of(CHANGE_LOG, changes)
            )
            warehouse.append(
                CHANGE_LOG, changes.distinct().join(logged, "change_id", "left_anti")
            )

    flagged = feed.withColumn("is_late", is_late_arrival())
    return flagged.select(*CHANGE_LOG.columns).writeStream.foreachBatch(write_batch)


def stream_fact_review(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replay the full review export as a stream and return the review fact table."""
    warehouse = Warehouse(spark)
    export = exports.read_lines(spark, input_dir, schemas.REVIEW).select(
        "file_name", "line"
    )
    replay(export, lambda lines: load_reviews(lines, warehouse))
    warehouse.compact(schemas.FACT_REVIEW)
    return warehouse.read(schemas.FACT_REVIEW).drop("create_date")


def stream_review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the review feed and return the deduplicated change log with late arrivals flagged."""
    warehouse = Warehouse(spark)
    feed = read_feed(spark, data_dir, schemas.REVIEW)
    projected = feed.select(
        *schemas.CHANGE_COLUMNS, "review_id", "business_id", "stars"
    )
    replay(projected, lambda changes: log_changes(changes, warehouse))
    return warehouse.read(CHANGE_LOG)
