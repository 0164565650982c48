"""Skew-resistant joins that distribute hot keys across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a dimension table with few rows per key.

    No join hints are used: Spark broadcasts the dimension if it is small enough and shuffles
    otherwise. Adaptive query execution (AQE) splits skewed partitions, but only if neither of the
    join's shuffles is shared with an upstream or downstream aggregation. Null-safe equality
    prevents that sharing, because it partitions by different expressions than a groupBy.

    As a result, null keys match each other. ``how`` is inner, left, left_semi or left_anti.
    """
    keys = [on] if isinstance(on, str) else on
    aliases = {key: f"_matched_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(dimension.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile: int = 1000
) -> DataFrame:
    """Perform a salted inner join for keys that are skewed on both sides.

    On each side, a key's rows are hashed into buckets of about ``tile`` rows, and every pair of
    buckets becomes a separate join key. ``key`` must be the only column the inputs have in common.
    """

    def count_buckets(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(key).agg(F.ceil(F.count("*") / tile).alias(f"{side}_parts"))

    bucket_counts = count_buckets(left, "left").join(count_buckets(right, "right"), key)

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup(df, bucket_counts, key).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"{side}_parts").alias(f"{side}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_parts") - 1)).alias(
                f"{other_side}_part"
            ),
        )

    join_keys = [key, "left_part", "right_part"]
    # An explicit count stops AQE from coalescing partitions with a small input but a large output.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_left = add_salt(left, "left", "right").repartition(
        num_partitions, *join_keys
    )
    joined = salted_left.join(
        add_salt(right, "right", "left").repartition(num_partitions, *join_keys),
        join_keys,
    )
    return joined.drop("left_part", "right_part")
