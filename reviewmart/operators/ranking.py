"""Ranking and row numbering without sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewmart.sources.scratch import materialize


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``position``.

    Filtering directly on the row number lets Spark apply the group limit in each map task before
    the shuffle, which reduces the data shuffled for skewed groups.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn("position", position).filter(F.col("position") <= limit)
    return top_rows.withColumn("position", F.col("position").cast("bigint"))


def sort_into_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows globally and materialize them with ``slice`` and ``ordinal`` columns.

    ``slice`` identifies a range partition; partitions are roughly equal in size. ``ordinal`` is
    unique, increases in sort order and is consecutive within a partition. Range bounds are sampled
    and vary between runs, so the result is materialized to keep the values stable across reads.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = sorted_df.select(
        "*",
        F.spark_partition_id().alias("slice"),
        F.monotonically_increasing_id().alias("ordinal"),
    )
    return materialize(numbered, "sorted")


def with_node_ids(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Add ``node``, a unique numeric id that preserves key order and is much cheaper to shuffle."""
    return (
        sort_into_range_partitions(df, keys)
        .drop("slice")
        .withColumnRenamed("ordinal", "node")
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add a consecutive global row number as the first column."""
    sorted_df = sort_into_range_partitions(df, order_by)
    # Collects only one row per shuffle partition, regardless of table size.
    partition_stats = (
        sorted_df.groupBy("slice").agg(F.min("ordinal"), F.count("*")).collect()
    )
    offsets, next_number = [], start
    for partition_id, first_ordinal, row_count in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [next_number - first_ordinal]
        next_number += row_count
    offset_sql = f"cast(array({', '.join(map(str, offsets))}) AS array<bigint>)[slice]"
    return sorted_df.select(
        F.expr(f"ordinal + {offset_sql}").alias(output_col), *df.columns
    )
