"""Iterative algorithms on undirected graphs.

A graph is an edge list (src, dst) of numeric node ids, with each edge stored in both directions.
Every iteration is checkpointed to scratch space, which keeps query plans short and limits
recomputation after an executor failure to part of one iteration.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.joins import lookup
from reviewmart.operators.sizing import estimate_num_partitions
from reviewmart.sources.scratch import ScratchSpace, cached

EDGES_PER_PARTITION = 100_000
_LEADER_HOPS = 2
_LEVELS_BETWEEN_PRUNING = 8

SendMessages = Callable[[DataFrame], DataFrame]


def add_reverse_edges(links: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving any other columns."""
    forward = F.struct("src", "dst")
    backward = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    other_cols = [name for name in links.columns if name not in ("src", "dst")]
    return links.select(F.inline(F.array(forward, backward)), *other_cols)


def to_undirected(pairs: DataFrame) -> DataFrame:
    """Build an undirected graph from (src, dst) pairs, dropping duplicates and self-loops."""
    ordered = pairs.filter(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return add_reverse_edges(ordered.distinct())


@contextmanager
def messenger(
    links: DataFrame, links_per_part: int = EDGES_PER_PARTITION
) -> Iterator[SendMessages]:
    """Yield a function that sends each (node, ...) row as a message to the node's neighbours.

    Output rows have the recipient in ``node``, plus any extra edge columns. Edges are partitioned
    and sorted once, so each iteration shuffles only node rows. The edges of a high-degree node
    (hub) are salted into several buckets, and its row is replicated to each of them.
    """
    spark = links.sparkSession
    scratch = ScratchSpace(spark, "hubs")
    salt_counts = links.groupBy("src").agg(
        F.ceil(F.count("*") / links_per_part).alias("parts")
    )
    hubs = scratch.save(salt_counts.filter(F.col("parts") > 1), size=F.count("*"))
    join_keys = ["src", "part"] if hubs.metrics["size"] else ["src"]
    num_partitions = estimate_num_partitions(spark, links.count())

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if "part" not in join_keys:
            return df
        with_counts = lookup(df, hubs.rows, "src", "left").fillna({"parts": 1})
        return with_counts.withColumn("part", salt).drop("parts")

    salted = add_salt(links, F.pmod(F.xxhash64("dst"), "parts"))
    with cached(
        salted.repartition(num_partitions, *join_keys).sortWithinPartitions(*join_keys)
    ) as cached_edges:

        def send(messages: DataFrame) -> DataFrame:
            all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
            senders = add_salt(messages.withColumnRenamed("node", "src"), all_salts)
            return (
                cached_edges.join(senders, join_keys)
                .drop(*join_keys)
                .withColumnRenamed("dst", "node")
            )

        yield send


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node in the edge list with a ``component``, identified by one of its node ids.

    In each iteration, every node follows a few edges towards smaller hashes, and nodes that reach
    the same leader are contracted. Reseeding the hash removes a constant fraction of the nodes each
    time, so even a long path needs only O(log n) iterations (based on Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    scratch = ScratchSpace(links.sparkSession, "components")
    leader_maps, previous = [], None
    for iteration in count():
        leader_maps.append(scratch.save(_find_leaders(links, iteration)).rows)
        contracted = links.filter(F.col("src") < F.col("dst"))
        for endpoint in ("src", "dst"):
            joined = lookup(
                contracted,
                leader_maps[-1].withColumnRenamed("node", endpoint),
                endpoint,
            )
            contracted = joined.withColumn(endpoint, F.col("leader")).drop("leader")
        remaining = scratch.save(to_undirected(contracted), size=F.count("*"))
        if previous:
            scratch.discard(previous)
        if not remaining.metrics["size"]:
            break
        links, previous = remaining.rows, remaining

    components = leader_maps.pop().toDF("node", "component")
    for leader_map in reversed(leader_maps):
        resolved = lookup(
            leader_map, components.toDF("leader", "component"), "leader", "left"
        )
        components = resolved.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _find_leaders(links: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_neighbours = links.groupBy("src").agg(
        F.min_by("dst", hash_node("dst")).alias("dst")
    )
    leader = F.when(hash_node("dst") < hash_node("src"), F.col("dst")).otherwise(
        F.col("src")
    )
    next_hops = min_neighbours.select("src", leader).toDF("leader", "next")
    # The first hop always moves to a neighbour, so all leaves of a star merge in one iteration.
    leaders = min_neighbours.toDF("node", "leader")
    for _ in range(_LEADER_HOPS):
        joined = lookup(leaders, next_hops, "leader")
        leaders = joined.select("node", F.col("next").alias("leader"))
    return leaders


def find_nearest_origins(
    links: DataFrame, origins: DataFrame, links_per_part: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each reachable node's nearest ``origin`` (lowest id on ties) and distance in ``hops``.

    Runs a multi-source breadth-first search. A node's neighbours are in the same or an adjacent
    level, so only the last two levels are needed to identify unvisited nodes. Edges to visited
    nodes are pruned every few levels, so a long tail of levels does not rescan the whole graph.
    """
    scratch = ScratchSpace(links.sparkSession, "levels")
    initial_frontier = origins.selectExpr("node", "node AS origin", "0 AS hops")
    levels = [scratch.save(initial_frontier, size=F.count("*"))]
    message_aggs = [F.expr("min(origin) AS origin"), F.expr("min(hops) + 1 AS hops")]
    while True:
        with messenger(links, links_per_part) as send:
            for _ in range(_LEVELS_BETWEEN_PRUNING):
                candidates = send(levels[-1].rows).groupBy("node").agg(*message_aggs)
                frontier = candidates.join(
                    scratch.read_together(levels[-2:]), "node", "left_anti"
                )
                levels.append(scratch.save(frontier, size=F.count("*")))
                if not levels[-1].metrics["size"]:
                    return scratch.read_together(levels)
        visited = scratch.read_together(levels).selectExpr("node AS dst")
        links = scratch.save(lookup(links, visited, "dst", "left_anti")).rows
