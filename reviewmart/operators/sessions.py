"""Sessionize events per key using an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.functions.dates import epoch_seconds
from reviewmart.operators.joins import lookup


def with_sessions(
    events: DataFrame, key: str, time_col: str, gap_seconds: int, min_events: int = 1
) -> DataFrame:
    """Add ``session``, a per-key index that increments after each gap longer than ``gap_seconds``.

    Sessions with fewer than ``min_events`` events are dropped.

    Events are grouped into time buckets of ``gap_seconds``, so a bucket never spans two sessions.
    Window functions run over buckets instead of events, so the time range bounds their input size.
    """
    seconds = epoch_seconds(F.col(time_col))
    bucketed = events.withColumn("slot", F.floor(seconds / gap_seconds))
    buckets = bucketed.groupBy(key, "slot").agg(
        F.min(seconds).alias("first"),
        F.max(seconds).alias("last"),
        F.count("*").alias("events"),
    )
    window = Window.partitionBy(key).orderBy("slot")
    sessions = (
        buckets.withColumn("pause", F.col("first") - F.lag("last").over(window))
        .withColumn("session", F.count_if(F.col("pause") > gap_seconds).over(window))
        .withColumn("events", F.sum("events").over(Window.partitionBy(key, "session")))
        .filter(F.col("events") >= min_events)
    )
    return lookup(
        bucketed, sessions.select(key, "slot", "session"), [key, "slot"]
    ).drop("slot")
