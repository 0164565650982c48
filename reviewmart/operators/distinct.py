"""Exact distinct counts across a many-to-many relationship."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.joins import lookup
from reviewmart.operators.ranking import with_node_ids
from reviewmart.sources.scratch import materialize

_BITS = 64


def count_distinct_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Count the distinct ``members`` per label, given (key, member) and (key, label) rows.

    A plain join would fan out each member to one row per label of its key. Instead, labels are
    packed into 64-bit masks, most frequent first, so the fan-out is only one row per mask. Members
    with identical masks are aggregated before the bits are decoded back into labels. Any extra
    columns of ``members`` are used as additional grouping keys.
    """
    group_cols = [name for name in members.columns if name not in ("key", "member")]
    labels = with_node_ids(
        groups.groupBy("label").count(), [F.desc("count"), "label"]
    ).selectExpr("label", f"node DIV {_BITS} AS word", f"int(node % {_BITS}) AS bit")
    bitmask_agg = F.expr("bit_or(shiftleft(1L, bit)) AS bits")
    key_bitmasks = (
        lookup(groups, labels, "label").groupBy("key", "word").agg(bitmask_agg)
    )
    counts = (
        lookup(members, materialize(key_bitmasks, "label-bits"), "key")
        .groupBy("member", "word", *group_cols)
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("word", "bits", *group_cols)
        .count()
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_BITS - 1))))
        .filter(F.bit_get("bits", "bit") == 1)
        .groupBy("word", "bit", *group_cols)
        .agg(F.sum("count").alias("members"))
    )
    return labels.join(counts, ["word", "bit"]).select("label", *group_cols, "members")
