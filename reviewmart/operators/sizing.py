"""Size-based heuristics for partition counts and broadcast joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Task size bounds, assuming narrow rows. Smaller tasks are not worth the scheduling overhead.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 5_000_000

_BROADCAST_CONFIG_KEY = "spark.reviewmart.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_OVERHEAD_PER_ROW = 48


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate a partition count from a row count, for when input size would mislead Spark."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(num_rows / _MAX_ROWS_PER_TASK))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, if there are few partitions."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(_BROADCAST_CONFIG_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def estimate_broadcast_size(columns: Sequence[str]) -> Column:
    """Estimate the per-row broadcast size of the given columns, in bytes."""
    cast_args = "".join(f", string(`{name}`)" for name in columns)
    return F.expr(f"octet_length(concat_ws(''{cast_args})) + {_OVERHEAD_PER_ROW}")


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a narrow DataFrame and return whether its estimated size fits the broadcast limit."""
    size_bytes = df.select(F.sum(estimate_broadcast_size(df.columns))).first()[0] or 0
    return size_bytes <= get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it fits the limit, to avoid shuffling the other side of a join."""
    return F.broadcast(df) if fits_broadcast(df) else df
