"""Recommend businesses based on their popularity in the markets a user visits.

The model is a count-based mixture. Each market (a city) is weighted by the user's visits to it, and
each business by its share of the market's visits. One smoothing pseudo-count is distributed by
global popularity. All visits are used, and no pairwise comparisons are needed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.layers import relations
from reviewmart.layers.mart import Mart
from reviewmart.learning import HOLDOUT_YEAR
from reviewmart.operators.joins import lookup
from reviewmart.operators.ranking import number_rows, top_per_group
from reviewmart.operators.sizing import broadcast_if_small, estimate_num_partitions
from reviewmart.sources.scratch import ScratchSpace, materialize

_USER_MARKET_KEY = ["user_id", "market"]
_MARKET_RANK_KEY = ["market", "rank"]
# A candidate holds two ids and is both grouped and sorted, so it takes the memory of several rows.
_ROWS_PER_RECOMMENDATION = 5


def recommend(visits: DataFrame, limit: int) -> DataFrame:
    """Rank unvisited businesses for each user, given (user_id, business_id, market) rows.

    Each business must have one non-null market. ``score`` is the probability of being the user's
    next visit. It increases with popularity within a market, so the only candidates are the most
    popular unvisited businesses in the user's markets and globally. This gives the model's exact
    top-k without a cross join of users and businesses.
    """
    spark = visits.sparkSession
    scratch = ScratchSpace(spark, "recommendations")
    distinct_visits = scratch.save(visits.distinct(), size=F.count("*"))
    rankings = _rank_businesses_by_market(
        distinct_visits.rows, distinct_visits.metrics["size"]
    )
    ranked_visits = lookup(distinct_visits.rows.drop("market"), rankings, "business_id")
    profiles = scratch.save(
        _build_user_market_profiles(ranked_visits, limit), size=F.count("*")
    )

    # Candidates far outnumber visits, so generate, score and rank them within each user's
    # partition. Only the top entries of each ranking are needed for this.
    exploded_rank = F.explode("ranks").alias("rank")
    required_ranks = profiles.rows.select("market", exploded_rank).distinct()
    top_businesses = scratch.save(
        lookup(rankings, required_ranks, _MARKET_RANK_KEY, "left_semi")
    ).rows
    num_partitions = estimate_num_partitions(
        spark, profiles.metrics["size"] * limit * _ROWS_PER_RECOMMENDATION
    )
    candidate_ranks = profiles.rows.repartition(num_partitions, "user_id").select(
        "*", exploded_rank
    )
    candidates = lookup(
        candidate_ranks, broadcast_if_small(top_businesses), _MARKET_RANK_KEY
    )

    # A global candidate located in one of the user's markets is also a candidate for that market,
    # where it gets its full probability, so take the max.
    market_score = F.when(F.isnull("market"), 0).otherwise(
        F.col("visits") * F.col("share")
    )
    probability = (market_score + F.col("overall_share")) / (F.col("all_visits") + 1)
    scored = candidates.groupBy("user_id", "business_id").agg(
        F.max(probability).alias("score")
    )
    recommendations = top_per_group(
        scored, ["user_id"], [F.desc("score"), "business_id"], limit
    )
    return recommendations.select("user_id", "position", "business_id", "score")


def _rank_businesses_by_market(visits: DataFrame, total_visits: int) -> DataFrame:
    """Compute each business's 1-based ``rank`` and ``share`` of visits within its market.

    The null market holds the global ranking. ``overall_share`` is the share of ``total_visits``.
    """
    visit_counts = visits.groupBy("market", "business_id").count()
    with_global = visit_counts.withColumn(
        "market", F.explode(F.array("market", F.lit(None)))
    )
    numbered = number_rows(
        with_global, ["market", F.desc("count"), "business_id"], "number"
    )
    market_stats = numbered.groupBy("market").agg(
        F.min("number").alias("first"), F.sum("count").alias("total")
    )
    rankings = lookup(numbered, market_stats, "market").selectExpr(
        "market",
        "business_id",
        "number - first + 1 AS rank",
        "count / total AS share",
        f"count / {total_visits} AS overall_share",
    )
    return materialize(rankings, "charts")


def _build_user_market_profiles(ranked_visits: DataFrame, limit: int) -> DataFrame:
    """Compute ``visits``, ``all_visits`` and the top unvisited ``ranks`` per user and market.

    To find ``limit`` ranks, skip each visited rank preceded by fewer than ``limit`` unvisited ones.
    """
    unvisited_before = F.col("rank") - F.row_number().over(
        Window.partitionBy(*_USER_MARKET_KEY).orderBy("rank")
    )
    by_user = ranked_visits.select(*_USER_MARKET_KEY, "rank").repartition("user_id")
    profiles = (
        by_user.withColumn("near_top", F.when(unvisited_before < limit, F.col("rank")))
        .groupBy(*_USER_MARKET_KEY)
        .agg(F.count("*").alias("visits"), F.collect_list("near_top").alias("skipped"))
    )
    ranks = F.array_except(F.sequence(F.lit(1), F.size("skipped") + limit), "skipped")
    all_visits = F.max("visits").over(Window.partitionBy("user_id"))
    return profiles.select(
        *_USER_MARKET_KEY,
        "visits",
        all_visits.alias("all_visits"),
        ranks.alias("ranks"),
    )


def business_recommendations(
    spark: SparkSession,
    data_dir: str,
    holdout_year: int = HOLDOUT_YEAR,
    limit: int = 10,
) -> DataFrame:
    """Recommend open businesses to each user, based on reviews before ``holdout_year``."""
    mart = Mart.open(spark, data_dir)
    market_key = F.concat_ws(", ", F.lower(F.trim("city")), "state")
    locations = relations.business_locations(mart, ["state", "city"])
    markets = locations.groupBy("business_id").agg(F.max(market_key).alias("market"))
    history = mart[schemas.FACT_REVIEW].filter(F.col("review_year") < holdout_year)
    visits = lookup(history.select("user_id", "business_id"), markets, "business_id")
    return recommend(visits, limit)
