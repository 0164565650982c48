"""Friendship graph analytics over all users, regardless of signup date."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions.profiles import is_filled, list_items
from reviewmart.layers import gold
from reviewmart.layers.mart import Mart
from reviewmart.operators.graph import (
    connected_components,
    messenger,
    find_nearest_origins,
    to_undirected,
)
from reviewmart.operators.joins import lookup
from reviewmart.operators.linear import solve_symmetric, weighted_sums
from reviewmart.operators.ranking import with_node_ids
from reviewmart.sources.scratch import materialize

DAMPING = 0.85


@dataclass(frozen=True)
class FriendGraph:
    """User vertices (user_id, is_elite, node) and the edges between their node IDs."""

    users: DataFrame
    links: DataFrame


def build_friend_graph(mart: Mart) -> FriendGraph:
    """Build a graph with an edge where either user lists the other. Unknown IDs are ignored."""
    profiles = mart.raw(schemas.USER).filter(gold.has_join_keys(schemas.USER))
    users = profiles.groupBy("user_id").agg(F.max(is_filled("elite")).alias("is_elite"))
    users = with_node_ids(users, ["user_id"])
    nodes = users.select("user_id", "node")

    src_profiles = lookup(profiles, nodes.toDF("user_id", "src"), "user_id")
    friends = src_profiles.select(
        "src", F.explode(list_items("friends")).alias("friend_id")
    )
    edges = lookup(friends, nodes.toDF("friend_id", "dst"), "friend_id")
    return FriendGraph(users, materialize(to_undirected(edges), "links"))


def friend_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a connected component, identified by its smallest user ID."""
    graph = build_friend_graph(Mart.open(spark, data_dir))
    user_components = graph.users.join(
        connected_components(graph.links), "node", "left"
    )
    user_components = user_components.select(
        "user_id", F.coalesce("component", "node").alias("component")
    )
    user_components = materialize(user_components, "components")
    component_stats = user_components.groupBy("component").agg(
        F.min("user_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup(user_components, component_stats, "component").drop("component")


def friend_influence_rank(
    spark: SparkSession, data_dir: str, rel_tol: float = 0.01
) -> DataFrame:
    """Compute each user's PageRank, scaled to average 1, within relative tolerance ``rel_tol``.

    Solving for each user's contribution per edge makes the linear system symmetric. If every
    residual is within ``rel_tol`` times the base rank, no rank's relative error exceeds ``rel_tol``.
    """
    graph = build_friend_graph(Mart.open(spark, data_dir))
    base_rank = round(1 - DAMPING, 12)
    degrees = graph.links.groupBy(F.col("src").alias("node")).agg(
        F.count("*").alias("links")
    )
    equations = degrees.toDF("node", "diagonal").withColumns(
        {"target": F.lit(base_rank), "tolerance": F.lit(rel_tol * base_rank)}
    )
    with messenger(graph.links.withColumn("weight", F.lit(DAMPING))) as send_messages:
        contributions = solve_symmetric(
            equations, partial(weighted_sums, send_messages)
        )
    return graph.users.join(degrees.join(contributions, "node"), "node", "left").select(
        "user_id",
        F.coalesce("links", F.lit(0)).alias("links"),
        "is_elite",
        F.coalesce(F.col("value") * F.col("links"), F.lit(base_rank)).alias(
            "influence"
        ),
    )


def elite_friend_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop count to the nearest elite user, or null if none is reachable."""
    graph = build_friend_graph(Mart.open(spark, data_dir))
    distances = find_nearest_origins(graph.links, graph.users.filter("is_elite"))
    elite_ids = graph.users.filter("is_elite").select("node", "user_id")
    nearest_elites = lookup(
        distances, elite_ids.toDF("origin", "nearest_elite_id"), "origin"
    )
    return graph.users.join(nearest_elites, "node", "left").select(
        "user_id", F.col("hops").cast("bigint").alias("hops"), "nearest_elite_id"
    )
