"""Sessionize a review stream by user to detect bursts of reviews, allowing for late arrivals."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reviewmart import schemas
from reviewmart.layers import gold, relations
from reviewmart.operators.joins import lookup
from reviewmart.operators.sessions import with_sessions
from reviewmart.operators.sizing import broadcast_if_small
from reviewmart.settings import DEFAULT_CUTOFF
from reviewmart.sources.landed import read_landed
from reviewmart.sources.scratch import ScratchSpace
from reviewmart.sources.table import Partitioning, Table
from reviewmart.sources.warehouse import Warehouse
from reviewmart.streaming.replay import replay

GAP_SECONDS = 30 * 60

_CROSSING_PARTITION = "crossing"
_EPOCH_DATE = date(1970, 1, 1)
_USER_DAY_KEYS = ["user_id", "day"]

REVIEW_EVENTS = Table(
    "live",
    "review_postings",
    {
        "user_id": "string",
        "reviewed_at": "timestamp_ntz",
        "review_id": "string",
        "business_id": "string",
        "day": "int",
    },
    Partitioning("month", "left(string(reviewed_at), 7)"),
    order=("day",),
)
# Sessions with more than one event. Those that cross a month boundary go in a dedicated partition,
# so reading a month's sessions scans only two partitions.
SESSIONS = Table(
    "live",
    "review_sessions",
    {
        "user_id": "string",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "reviews": "bigint",
        "businesses": "bigint",
    },
    Partitioning(
        "month",
        "if(left(string(first_at), 7) = left(string(last_at), 7), "
        f"left(string(first_at), 7), '{_CROSSING_PARTITION}')",
    ),
    key=("user_id", "first_at"),
)


def _to_epoch_day(timestamp: Column) -> Column:
    return F.unix_date(timestamp.cast("date"))


def _to_year_months(epoch_days: Iterable[int]) -> set[str]:
    max_day = (date.max - _EPOCH_DATE).days
    return {
        (_EPOCH_DATE + timedelta(min(day, max_day))).isoformat()[:7]
        for day in epoch_days
    }


def _explode_days(start: Column, end: Column) -> Column:
    """Explode an inclusive timestamp range into one row per epoch day."""
    return F.explode(F.sequence(_to_epoch_day(start), _to_epoch_day(end))).alias("day")


def _days_within_gap(events: DataFrame) -> DataFrame:
    """Return the distinct (user_id, day) pairs within the session gap of any event."""
    earliest, latest = (
        F.timestamp_add("SECOND", F.lit(offset), F.col("reviewed_at"))
        for offset in (-GAP_SECONDS, GAP_SECONDS)
    )
    return events.select("user_id", _explode_days(earliest, latest)).distinct()


def _events_to_reprocess(
    events: DataFrame, user_days: DataFrame, stale: DataFrame
) -> DataFrame:
    """Return all events on ``user_days``, plus the events of stale sessions on other days."""
    extra_days = lookup(stale, user_days, _USER_DAY_KEYS, "left_anti")
    spans = broadcast_if_small(
        user_days.unionByName(extra_days, allowMissingColumns=True)
    )
    event_time = F.col("reviewed_at")
    in_range = F.isnull("first_at") | event_time.between(
        F.col("first_at"), F.col("last_at")
    )
    matched = lookup(events, spans, _USER_DAY_KEYS).filter(in_range)
    return matched.select(*REVIEW_EVENTS.columns)


def _sessions(events: DataFrame) -> DataFrame:
    sessionized = with_sessions(
        events, "user_id", "reviewed_at", GAP_SECONDS, min_events=2
    )
    sessions = sessionized.groupBy("user_id", "session").agg(
        F.min("reviewed_at").alias("first_at"),
        F.max("reviewed_at").alias("last_at"),
        F.count_distinct("review_id").alias("reviews"),
        F.count_distinct("business_id").alias("businesses"),
    )
    return sessions.drop("session")


def add_review_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Append new events and recompute the sessions they may start, extend or merge.

    Only sessions for the same user and days are affected, so only those days' events are read and
    only those sessions are written. Sessions count distinct IDs, so duplicate events do not change
    any multi-review session.
    """
    warehouse.append(REVIEW_EVENTS, events)
    span_columns = ["user_id", "first_at", "last_at"]
    session_days = _explode_days(F.col("first_at"), F.col("last_at"))
    distinct_days = F.collect_set("day")

    with ScratchSpace(warehouse.spark, "sessions") as scratch:
        user_days = scratch.save(_days_within_gap(events), calendar=distinct_days)
        existing = warehouse.read(
            SESSIONS,
            {*_to_year_months(user_days.metrics["calendar"]), _CROSSING_PARTITION},
        )
        overlapping = lookup(
            existing.select(*span_columns, session_days),
            user_days.rows,
            _USER_DAY_KEYS,
            "left_semi",
        )
        exploded = (
            overlapping.select(*span_columns).distinct().select("*", session_days)
        )
        stale = scratch.save(exploded, calendar=distinct_days)

        affected_days = sorted(
            {*user_days.metrics["calendar"], *stale.metrics["calendar"]}
        )
        if affected_days:
            day_filter = f"day IN ({', '.join(map(str, affected_days))})"
            stored_events = warehouse.read(
                REVIEW_EVENTS, _to_year_months(affected_days)
            ).filter(day_filter)
            affected_events = scratch.save(
                _events_to_reprocess(stored_events, user_days.rows, stale.rows)
            ).rows
            delete_keys = stale.rows.select(*SESSIONS.key).distinct()
            warehouse.merge(SESSIONS, delete_keys, _sessions(affected_events))


def track_sessions(
    reviews: DataFrame, warehouse: Warehouse, cutoff: str
) -> DataStreamWriter:
    """Incrementally update each user's sessions from a stream of raw reviews.

    Spark's session window closes sessions at the watermark and drops later events. Sessions are
    stored in a table instead, so a late review can still merge two of them.
    """
    warehouse.create_if_missing(REVIEW_EVENTS)
    warehouse.create_if_missing(SESSIONS)
    valid = gold.filter_valid_reviews(relations.staged(reviews, schemas.REVIEW, cutoff))
    events = valid.withColumn("day", _to_epoch_day(F.col("reviewed_at"))).select(
        *REVIEW_EVENTS.columns
    )
    return events.writeStream.foreachBatch(
        lambda batch, _: add_review_events(warehouse, batch)
    )


def read_multi_review_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the stored sessions that have more than one review."""
    return warehouse.read(SESSIONS).filter(F.col("reviews") > 1)


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed reviews as a stream and return the multi-review sessions."""
    warehouse = Warehouse(spark)
    reviews = read_landed(spark, data_dir, schemas.REVIEW)
    projected = reviews.select("review_id", "user_id", "business_id", "date")
    replay(projected, lambda stream: track_sessions(stream, warehouse, DEFAULT_CUTOFF))
    return read_multi_review_sessions(warehouse)
