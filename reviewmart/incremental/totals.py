"""Incrementally maintain review totals per business as reviews are added, edited or withdrawn.

Changes carry no before-image, so a narrow journal records each review's contribution. Each batch
appends entries that reverse its reviews' previous contributions and record their new ones. The
unapplied entries are then merged into the totals. Both steps are atomic and idempotent, so a
failed run is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.layers import bronze, gold
from reviewmart.layers.mart import Mart
from reviewmart.operators.changes import latest_changes
from reviewmart.operators.joins import lookup
from reviewmart.operators.sizing import broadcast_if_small
from reviewmart.settings import Settings
from reviewmart.sources.landed import read_feed
from reviewmart.sources.scratch import ScratchSpace
from reviewmart.sources.table import SINGLE_PARTITION, Table
from reviewmart.sources.warehouse import Warehouse

# A single review's contribution to the totals of its business.
_MEASURE_EXPRESSIONS = {
    "reviews": "1L",
    "rated": "if(stars IS NULL, 0L, 1L)",
    "star_total": "coalesce(stars, 0D)",
    "voted": "if(useful IS NULL, 0L, 1L)",
    "vote_total": "coalesce(useful, 0L)",
}
_MEASURE_TYPES = {
    name: "double" if name == "star_total" else "bigint"
    for name in _MEASURE_EXPRESSIONS
}
_WRITER_ID = "journal"

TOTALS = Table(
    "summaries",
    "business_totals",
    {"business_id": "string", **_MEASURE_TYPES},
    SINGLE_PARTITION,
    key=("business_id",),
)
# A change that withdraws its review is recorded with a null business_id.
JOURNAL = Table(
    "summaries",
    "review_journal",
    {
        "review_id": "string",
        **TOTALS.columns,
        "changed_at": "timestamp_ntz",
        "change_id": "bigint",
        "batch": "bigint",
    },
    SINGLE_PARTITION,
    key=("review_id",),
)


def initialize_totals(warehouse: Warehouse, reviews: DataFrame, cutoff: str) -> None:
    """Initialize the journal and totals from review fact rows, before any changes are applied."""
    change_column_types = ["timestamp_ntz", "bigint"]
    metadata_exprs = [
        *(f"CAST(NULL AS {dtype})" for dtype in change_column_types),
        "0L",
    ]
    entries = reviews.selectExpr(
        "review_id", "business_id", *_MEASURE_EXPRESSIONS.values(), *metadata_exprs
    )
    warehouse.replace(JOURNAL, entries.toDF(*JOURNAL.columns), cutoff=cutoff)
    inputs = {JOURNAL.folder: warehouse.write_id(JOURNAL.folder)}
    warehouse.replace(
        TOTALS, _sum_entries(warehouse.read(JOURNAL), "business_id"), inputs=inputs
    )


def refresh_totals(warehouse: Warehouse, feed: DataFrame) -> None:
    """Apply a batch of changes to the totals, skipping duplicate and stale changes."""
    with ScratchSpace(warehouse.spark, "totals") as scratch:
        _append_to_journal(warehouse, feed, scratch)
        _catch_up(warehouse, scratch)


def business_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored review count, average rating and useful votes per business."""
    return warehouse.read(TOTALS).selectExpr(
        "business_id",
        "reviews AS total_reviews",
        "try_divide(star_total, rated) AS avg_rating",
        "if(voted > 0, vote_total, NULL) AS total_useful_votes",
    )


def _sum_entries(entries: DataFrame, *by: str) -> DataFrame:
    totals = entries.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_TYPES)
    )
    return totals.filter(F.isnotnull("business_id"))


def _get_last_batch_id(warehouse: Warehouse, table: Table) -> int:
    return warehouse.completion(table).deliveries.get(_WRITER_ID, 0)


def _append_to_journal(
    warehouse: Warehouse, feed: DataFrame, scratch: ScratchSpace
) -> None:
    source = schemas.REVIEW
    cutoff = warehouse.completion(JOURNAL).cutoff
    is_eligible = (
        bronze.in_scope(source, cutoff)
        & gold.has_join_keys(source)
        & gold.has_valid_date()
    )
    incoming_entries = feed.filter(F.isnotnull("review_id")).select(
        "review_id",
        F.when(is_eligible, F.col("business_id")).alias("business_id"),
        *(
            F.expr(expression).alias(name)
            for name, expression in _MEASURE_EXPRESSIONS.items()
        ),
        "changed_at",
        "change_id",
    )
    changes = scratch.save(latest_changes(incoming_entries, ["review_id"])).rows
    review_ids = broadcast_if_small(changes.select("review_id"))
    prior_entries = scratch.save(
        lookup(warehouse.read(JOURNAL), review_ids, "review_id", "left_semi")
    ).rows

    version = F.struct("changed_at", "change_id")
    applied_versions = prior_entries.groupBy("review_id").agg(
        F.max(version).alias("seen")
    )
    joined = changes.join(applied_versions, "review_id", "left")
    new_entries = joined.filter(F.isnull("seen") | (version > F.col("seen"))).drop(
        "seen"
    )
    net_contributions = _sum_entries(prior_entries, "review_id", "business_id").filter(
        "reviews > 0"
    )
    reversals = net_contributions.join(
        new_entries, "review_id", "left_semi"
    ).withColumns({name: -F.col(name) for name in _MEASURE_TYPES})
    batch_id = _get_last_batch_id(warehouse, JOURNAL) + 1
    entries = new_entries.unionByName(reversals, allowMissingColumns=True)
    batch_entries = entries.withColumn("batch", F.lit(batch_id).cast("bigint"))
    warehouse.merge(JOURNAL, None, batch_entries, (_WRITER_ID, batch_id))


def _catch_up(warehouse: Warehouse, scratch: ScratchSpace) -> None:
    pending_entries = warehouse.read(JOURNAL).filter(
        F.col("batch") > _get_last_batch_id(warehouse, TOTALS)
    )
    deltas = scratch.save(_sum_entries(pending_entries, "business_id")).rows
    affected_keys = deltas.select("business_id")
    current_totals = lookup(
        warehouse.read(TOTALS),
        broadcast_if_small(affected_keys),
        "business_id",
        "left_semi",
    )
    updated_totals = _sum_entries(current_totals.union(deltas), "business_id").filter(
        "reviews > 0"
    )
    warehouse.merge(
        TOTALS,
        affected_keys,
        updated_totals,
        (_WRITER_ID, _get_last_batch_id(warehouse, JOURNAL)),
    )


def business_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Apply the review feed; return review count, average rating and useful votes per business."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    if not mart.warehouse.has(TOTALS):
        initialize_totals(
            mart.warehouse, mart[schemas.FACT_REVIEW], mart.cutoff(schemas.REVIEW)
        )
    refresh_totals(mart.warehouse, read_feed(spark, data_dir, schemas.REVIEW))
    return business_totals(mart.warehouse)
