"""Exact item co-occurrence counts from distinct (basket, item) rows.

A basket of n items produces n * (n - 1) / 2 pairs. Only baskets up to a size threshold are
collected into arrays and exploded, which bounds the fan-out per input row. Larger baskets use a
salted join or bitmasks, both of which are also exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.graph import add_reverse_edges
from reviewmart.operators.joins import lookup, tiled_join
from reviewmart.operators.ranking import top_per_group
from reviewmart.sources.scratch import ScratchSpace, materialize

MAX_SMALL_BASKET_SIZE = 256

_MAX_BITMASK_BASKETS = 63


def count_pairs(
    basket_items: DataFrame, small_basket: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Count the baskets ``shared`` by each co-occurring item pair (src < dst)."""
    small, large = _split_by_basket_size(
        basket_items, small_basket, ScratchSpace(basket_items.sparkSession, "pairs")
    )
    pairs = _explode_pairs(small)
    if large is not None:
        sides = [
            large.select("basket", F.col("item").alias(endpoint))
            for endpoint in ("src", "dst")
        ]
        large_pairs = tiled_join(*sides, "basket").filter(F.col("src") < F.col("dst"))
        pairs = pairs.unionByName(large_pairs.select("src", "dst"))
    return pairs.groupBy("src", "dst").agg(F.count("*").alias("shared"))


def top_overlaps(
    basket_items: DataFrame,
    min_shared: int,
    limit: int,
    small_basket: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """For each item ``src``, return the top ``limit`` items ``dst`` by shared basket count.

    Pairs must share at least ``min_shared`` baskets, and ties go to the smaller dst. The largest
    baskets, which account for most pairs, are not exploded. Membership in them is encoded as one
    bitmask per item, so a pair's overlap in those baskets is a single popcount.
    """
    sizes = basket_items.groupBy("basket").count().filter(F.col("count") > small_basket)
    largest_baskets = [
        row.basket
        for row in sizes.orderBy(F.desc("count"), "basket").take(_MAX_BITMASK_BASKETS)
    ]
    # Assign the lowest bit to the smallest of these baskets.
    bit = (
        F.array_position(F.lit(largest_baskets[::-1]), F.col("basket")) - 1
        if largest_baskets
        else F.lit(-1)
    )
    counts = count_pairs(basket_items.filter(bit < 0), small_basket)
    if largest_baskets:
        bitmask_agg = F.expr("bit_or(shiftleft(1L, int(bit))) AS word")
        item_bits = basket_items.withColumn("bit", bit).filter("bit >= 0")
        bitmasks = materialize(
            item_bits.groupBy("item").agg(bitmask_agg), "giant-baskets"
        )
        for endpoint in ("src", "dst"):
            counts = lookup(
                counts, bitmasks.toDF(endpoint, f"{endpoint}_word"), endpoint, "left"
            )
        counts = counts.selectExpr(
            "src",
            "dst",
            "shared + coalesce(bit_count(src_word & dst_word), 0) AS shared",
        )
    top_pairs = _top_pairs_per_item(counts, min_shared, limit)
    if not largest_baskets:
        return top_pairs
    # A pair sharing only bitmask baskets can be top-k overall only if it is top-k by bitmask alone.
    top_bitmask_pairs = _top_pairs_per_item(
        find_bitmask_pairs(bitmasks, min_shared, limit), min_shared, limit
    )
    candidates = (
        top_pairs.union(top_bitmask_pairs)
        .groupBy("src", "dst")
        .agg(F.max("shared").alias("shared"))
    )
    return top_per_group(candidates, ["src"], [F.desc("shared"), "dst"], limit)


def find_bitmask_pairs(bitmasks: DataFrame, min_shared: int, limit: int) -> DataFrame:
    """Return distinct top-k candidate pairs and their ``shared`` bit counts from (item, word) rows.

    A pair is emitted only at its lowest shared bit, and only if enough set bits remain to reach
    ``min_shared``. Among items with identical bitmasks, only the first ``limit + 1`` can win a
    tie-break, so only those are considered as neighbours.
    """
    top_items = top_per_group(bitmasks, ["word"], ["item"], limit + 1).select(
        "item", "position"
    )
    item_bits = (
        bitmasks.join(top_items, "item", "left")
        .withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(_MAX_BITMASK_BASKETS - 1)))
        )
        .filter(
            f"bit_get(word, bit) = 1 AND bit_count(shiftright(word, bit)) >= {min_shared}"
        )
    )
    candidates = item_bits.dropna().selectExpr(
        "bit", "item AS other", "word AS other_word"
    )
    return (
        tiled_join(item_bits, candidates, "bit")
        .filter("word & other_word & (shiftleft(1L, bit) - 1) = 0")
        .filter("item < other OR position IS NULL")
        .selectExpr(
            "item AS src",
            "other AS dst",
            "bigint(bit_count(word & other_word)) AS shared",
        )
    )


def _top_pairs_per_item(pairs: DataFrame, min_shared: int, limit: int) -> DataFrame:
    edges = add_reverse_edges(pairs.filter(F.col("shared") >= min_shared))
    return top_per_group(edges, ["src"], [F.desc("shared"), "dst"], limit)


def _split_by_basket_size(
    basket_items: DataFrame, small_basket: int, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame | None]:
    """Return small-basket rows, and large-basket rows with their ``size`` (None if empty)."""
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = scratch.save(
        sizes.filter(F.col("size") > small_basket), baskets=F.count("*")
    )
    if not large_baskets.metrics["baskets"]:
        return basket_items, None
    large_basket_items = scratch.save(
        lookup(basket_items, large_baskets.rows, "basket")
    )
    return (
        lookup(basket_items, large_baskets.rows, "basket", "left_anti"),
        large_basket_items.rows,
    )


def _explode_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("index", "src"))
    remaining_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded.select("src", F.explode(remaining_items).alias("dst"))
