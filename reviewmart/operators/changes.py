"""Change feed operators: latest record per key, SCD Type 2 history and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.operators.ranking import sort_into_range_partitions, top_per_group


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key by changed_at, breaking ties by highest change_id."""
    newest_first = [F.desc("changed_at"), F.desc("change_id")]
    return top_per_group(changes, keys, newest_first, 1).drop("position")


def versions(
    records: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history of numbered versions per key, with valid_from and valid_to.

    A version starts at a key's first record and whenever a tracked column changes. The input must
    have at most one record per key and timestamp. Null timestamps sort first.

    Long timelines are range-partitioned into slices that are scanned independently. Only one
    summary row per slice is needed to propagate values and counts across slice boundaries.
    """
    slice_keys = [key, "slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy("ordinal")
    key_window = Window.partitionBy(key).orderBy("slice")
    states = records.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*tracked_cols).alias("state")
    )
    partitioned = sort_into_range_partitions(states, [key, "valid_from"])

    last_states = partitioned.groupBy(*slice_keys).agg(
        F.max_by("state", "ordinal").alias("last")
    )
    prev_states = last_states.select(
        *slice_keys, F.lag("last").over(key_window).alias("carried")
    )
    version_starts = (
        partitioned.join(prev_states, slice_keys)
        .withColumn("before", F.coalesce(F.lag("state").over(slice_window), "carried"))
        .filter(~F.col("state").eqNullSafe(F.col("before")))
    )

    slice_stats = version_starts.groupBy(*slice_keys).agg(
        F.count("*").alias("starts"), F.min("valid_from").alias("first_start")
    )
    slice_boundaries = slice_stats.select(
        *slice_keys,
        (F.sum("starts").over(key_window) - F.col("starts")).alias("earlier_starts"),
        F.lead("first_start").over(key_window).alias("next_start"),
    )
    return version_starts.join(slice_boundaries, slice_keys).select(
        key,
        (F.col("earlier_starts") + F.row_number().over(slice_window)).alias("version"),
        "state.*",
        "valid_from",
        F.coalesce(F.lead("valid_from").over(slice_window), "next_start").alias(
            "valid_to"
        ),
    )


def join_version_as_of(
    events: DataFrame, history: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add the key's ``version`` as of each event's time, or null before its first version.

    ``history`` is the output of ``versions``. A range join would compare every event of a key with
    all of its versions. Instead, both inputs are sorted into one timeline and versions are
    forward-filled onto events. Long timelines are scanned in range-partitioned slices.
    """
    version_starts = history.select(
        key, F.col("valid_from").alias(time_col), F.col("version").alias("started")
    )
    timeline = events.unionByName(version_starts, allowMissingColumns=True)
    sort_cols = [
        key,
        time_col,
        F.col("started").asc_nulls_last(),
        F.xxhash64(*events.columns),
    ]
    partitioned = sort_into_range_partitions(timeline, sort_cols)

    slice_keys = [key, "slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy("ordinal")
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_versions = partitioned.groupBy(*slice_keys).agg(F.max("started").alias("last"))
    prev_versions = last_versions.select(
        *slice_keys, F.max("last").over(preceding_window).alias("carried")
    )
    filled_events = partitioned.withColumn(
        "own", F.max("started").over(slice_window)
    ).filter(F.isnull("started"))
    version = F.coalesce("own", "carried").alias("version")
    return filled_events.join(prev_versions, slice_keys, "left").select(
        *events.columns, version
    )
