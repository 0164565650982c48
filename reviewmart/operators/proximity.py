"""Count, exactly, the others that lie within reach and share a tag.

Space is cut into cubes. Where they hold few points, neighbours are compared one by one. In crowded
cubes that would be quadratic, so whole boxes of ids are counted at once, and only boxes that the
edge of the reach runs through are split further. An id's sites in crowded cubes, its *anchor*, stay
together: a box holds ids whose anchors lie in the same cells, and has one part for each site.
"""

import math
from collections.abc import Callable, Iterable
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.joins import lookup, tiled_join
from reviewmart.operators.ranking import top_per_group
from reviewmart.operators.sizing import estimate_num_partitions
from reviewmart.sources.scratch import ScratchSpace

DENSITY_THRESHOLD = 2000
# An id's further sites in crowds are compared one by one, in tiles.
SITES_PER_ANCHOR = 8

_AXES = ("x", "y", "z")
# A box is split into four along each axis. A surface runs through about twenty of the parts.
_SPLIT_BITS = 2
_PAIRS_PER_SPLIT = 20 * 20


def count_neighbours(
    points: DataFrame, reach: float, crowd: int = DENSITY_THRESHOLD
) -> DataFrame:
    """For rows of (id, x, y, z, tags) with whole-number coordinates, return (id, neighbours).

    An id may have several rows. Another id is its neighbour, once, if any two of their rows are
    within ``reach`` and share a tag. A cube with more than ``crowd`` sites is crowded.
    """
    scratch = ScratchSpace(points.sparkSession, "proximity")
    bits = max(math.ceil(math.log2(reach + 1)), 1)
    sites = (
        points.select("id", *_AXES, F.explode_outer("tags").alias("tag"))
        .groupBy("id", *_AXES)
        .agg(F.collect_set("tag").alias("tags"))
        .select(
            "id",
            F.struct(*_AXES, "tags").alias("site"),
            F.xxhash64(*(F.shiftright(axis, bits + 1) for axis in _AXES)).alias("cube"),
        )
    )
    sites = scratch.save(sites).rows

    crowds = sites.groupBy("cube").count().filter(F.col("count") > crowd)
    in_crowds = lookup(sites, crowds, "cube", "left_semi")
    chosen = top_per_group(in_crowds, ["id"], ["site"], SITES_PER_ANCHOR).groupBy("id")
    anchors = scratch.save(
        chosen.agg(F.collect_list("site").alias("anchor")),
        widest=F.max(F.size("anchor")),
    )
    owners = sites.groupBy("id").agg((F.count("*") == 1).alias("sole"))
    described = lookup(sites, owners.join(anchors.rows, "id", "left"), "id")
    join = tiled_join if anchors.metrics["widest"] == SITES_PER_ANCHOR else lookup

    counts = [
        owners.select("id", F.lit(0).cast("bigint").alias("neighbours")),
        _count_neighbours_pairwise(described, reach, bits + 1, join),
    ]
    if anchors.metrics["widest"]:
        counts.append(_count_in_boxes(anchors.rows, reach, bits, scratch))
    together = reduce(DataFrame.unionByName, counts)
    return together.groupBy("id").agg(F.sum("neighbours").alias("neighbours"))


def _is_within_radius(offsets: Iterable[Column], reach: float) -> Column:
    as_doubles = [offset.cast("double") for offset in offsets]
    return reduce(add, (offset * offset for offset in as_doubles)) <= reach**2


def _sites_match(one: Column, other: Column, reach: float) -> Column:
    near = _is_within_radius((one[axis] - other[axis] for axis in _AXES), reach)
    return near & F.arrays_overlap(one["tags"], other["tags"])


def _any_pair_matches(
    ones: Column, others: Column, test: Callable[[Column, Column], Column]
) -> Column:
    return F.exists(ones, lambda one: F.exists(others, lambda other: test(one, other)))


def _anchors_match(one: Column, other: Column, reach: float) -> Column:
    return _any_pair_matches(
        one, other, lambda here, there: _sites_match(here, there, reach)
    ).eqNullSafe(True)


def _count_neighbours_pairwise(
    sites: DataFrame, reach: float, cube_bits: int, join: Callable[..., DataFrame]
) -> DataFrame:
    """Count the neighbours other than those whose anchors are neighbours too."""
    # Cubes are at least twice the reach wide, so the reach touches at most two along each axis.
    margins = (-math.ceil(reach), math.ceil(reach))
    ends = [
        [F.shiftright(F.col("site")[axis] + m, cube_bits) for m in margins]
        for axis in _AXES
    ]
    touched = F.array_distinct(
        F.array(*(F.xxhash64(*corner) for corner in product(*ends)))
    )

    described = F.struct("id", "site", "sole", "anchor")
    in_anchor = F.array_contains("anchor", F.col("site")).eqNullSafe(True)
    probes = sites.select(
        described.alias("a"),
        in_anchor.alias("from_anchor"),
        F.explode(touched).alias("cube"),
    )
    targets = sites.filter(~in_anchor).select(described.alias("b"), "cube")

    a, b = F.col("a"), F.col("b")
    pairs = join(probes, targets, "cube").filter(
        _sites_match(a["site"], b["site"], reach)
        & F.when(F.col("from_anchor"), a["id"] != b["id"]).otherwise(a["id"] < b["id"])
    )

    # Ids with a single site meet only once. Their partners stay unnamed, so they add up at once.
    def credit(one: Column, other: Column) -> Column:
        partner = F.when(~(one["sole"] & other["sole"]), other["id"])
        return F.struct(one["id"].alias("id"), partner.alias("partner"))

    is_new = ~_anchors_match(a["anchor"], b["anchor"], reach)
    credits = pairs.select(
        F.inline(F.when(is_new, F.array(credit(a, b), credit(b, a))))
    )
    found = F.when(F.isnull("partner"), F.count("*")).otherwise(1)
    return (
        credits.groupBy("id", "partner").agg(found.alias("neighbours")).drop("partner")
    )


def _explode_anchor_tags(anchors: DataFrame) -> DataFrame:
    """One row per anchor and tag, with the anchor's more common tags in ``commoner``.

    A pair is counted under its most common shared tag, where the two ``commoner`` lists are
    disjoint. Common tags have few such lists, so their many anchors fall into few boxes.
    """
    tags = F.array_distinct(F.flatten("anchor.tags"))
    tagged = anchors.select("id", F.explode(tags).alias("tag"))
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "tag")), asc=False)[
        "tag"
    ]

    def marked(site: Column) -> Column:
        tagged = F.array_contains(site["tags"], F.col("tag"))
        return site.withField("tagged", tagged).dropFields("tags")

    return (
        lookup(tagged, tagged.groupBy("tag").count(), "tag")
        .groupBy("id")
        .agg(by_frequency.alias("tags"))
        .join(anchors, "id")
        .select("*", F.posexplode("tags").alias("index", "tag"))
        .select(
            "id",
            F.transform("anchor", marked).alias("sites"),
            "tag",
            F.slice("tags", 1, F.col("index")).alias("commoner"),
        )
    )


def _with_cells(members: DataFrame, bits: int) -> DataFrame:
    """Order each member's sites by their ``cells``, which also tell whether they are tagged."""

    def placed(site: Column) -> Column:
        cell = F.array(*(F.shiftright(site[axis], bits) for axis in _AXES)).alias(
            "cell"
        )
        place = F.struct(cell, site["tagged"].alias("tagged"))
        return F.struct(place.alias("place"), site.alias("site"))

    ordered = members.withColumn("ordered", F.sort_array(F.transform("sites", placed)))
    return ordered.withColumns(
        {"sites": F.col("ordered.site"), "cells": F.col("ordered.place")}
    )


def _build_bounding_boxes(
    members: DataFrame, key: list[str], scratch: ScratchSpace
) -> DataFrame:
    """Group members into numbered boxes, each a struct of its size and the extents of its parts."""
    sites = members.select(*key, F.posexplode("sites").alias("nth", "site"))
    extents = [
        F.struct(F.min(a).alias("low"), F.max(a).alias("high")).alias(a) for a in _AXES
    ]
    part = F.struct(*extents, F.max("tagged").alias("tagged")).alias("part")
    flat = sites.select(*key, "nth", "site.*")
    parts = flat.groupBy(*key, "nth").agg(F.count("*").alias("n"), part)
    grouped = parts.groupBy(*key).agg(
        F.max("n").alias("size"), F.collect_list("part").alias("parts")
    )
    box = F.struct(F.monotonically_increasing_id().alias("number"), "size", "parts")
    return scratch.save(grouped.select(*key, box.alias("box"))).rows


def _classify_box_pairs(pairs: DataFrame, reach: float) -> DataFrame:
    """Sum the boxes whose ids are "all" neighbours of those of a box, and name the ``other`` ones.

    Those are to "split" if the edge of the reach runs through them. Where it does not, but only
    sites without the tag are within reach, their ids are left to "compare" by their other tags.
    """

    def inside(one: Column, other: Column) -> Column:
        extents = [(one[axis], other[axis]) for axis in _AXES]
        spans = [
            F.greatest(p["high"] - q["low"], q["high"] - p["low"]) for p, q in extents
        ]
        return _is_within_radius(spans, reach)

    def touching(one: Column, other: Column) -> Column:
        extents = [(one[axis], other[axis]) for axis in _AXES]
        gaps = [
            F.greatest(p["low"] - q["high"], q["low"] - p["high"], F.lit(0))
            for p, q in extents
        ]
        return _is_within_radius(gaps, reach)

    def relation(one: Column, other: Column) -> Column:
        return (
            F.when(~touching(one, other), "none")
            .when(~inside(one, other), "split")
            .when(one["tagged"] & other["tagged"], "all")
            .otherwise("compare")
        )

    rows = F.transform(
        "a.parts", lambda one: F.transform("b.parts", lambda it: relation(one, it))
    )
    verdict = F.expr(
        """CASE WHEN array_contains(found, 'all') OR found = array('compare') THEN 'all'
                WHEN array_contains(found, 'split') THEN 'split'
                WHEN array_contains(found, 'compare') THEN 'compare' END"""
    )
    # Out of a generator, the relations are computed once however often they are named.
    related = pairs.withColumn(
        "found", F.explode(F.array(F.array_distinct(F.flatten(rows))))
    )
    return (
        related.withColumn("verdict", verdict)
        .dropna(subset="verdict")
        .groupBy(
            F.col("a.number").alias("parent"),
            "verdict",
            F.expr("if(verdict = 'all', NULL, b.number) AS other"),
        )
        .agg(F.sum("b.size").alias("neighbours"))
    )


def _find_adjacent_boxes(boxes: DataFrame) -> DataFrame:
    """The pairs (a, b) of boxes that have adjacent cells and share no more common tag."""
    cells = boxes.select(
        "tag", "commoner", F.explode(F.array_distinct("cells.cell")), "box"
    )
    steps = F.explode(
        F.lit([list(step) for step in product((-1, 0, 1), repeat=len(_AXES))])
    )
    around = cells.toDF("tag", "own", "cell", "a").withColumn("step", steps)
    moved = around.withColumn(
        "cell", F.zip_with("cell", "step", lambda cell, step: cell + step)
    )
    met = lookup(moved, cells.toDF("tag", "commoner", "cell", "b"), ["tag", "cell"])
    return met.filter(~F.arrays_overlap("own", "commoner")).select("a", "b").distinct()


def _count_member_matches(
    verdicts: DataFrame, members: DataFrame, anchors: DataFrame, reach: float
) -> DataFrame:
    anchored = lookup(members.select("id", "parent"), anchors, "id")
    asking = anchored.join(verdicts.filter("verdict = 'compare'"), "parent")
    asked = anchored.selectExpr(
        "parent AS other", "id AS other_id", "anchor AS other_anchor"
    )
    pairs = tiled_join(asking.select("id", "anchor", "other"), asked, "other")
    matching = pairs.filter(
        _anchors_match(F.col("anchor"), F.col("other_anchor"), reach)
    )
    return matching.groupBy("id").agg(F.count("*").alias("neighbours"))


def _count_in_boxes(
    anchors: DataFrame, reach: float, bits: int, scratch: ScratchSpace
) -> DataFrame:
    """Count each anchor's neighbours among the anchors, splitting boxes until all is decided."""
    members = _with_cells(scratch.save(_explode_anchor_tags(anchors)).rows, bits)
    key = ["tag", "commoner", "cells"]
    boxes = _build_bounding_boxes(members, key, scratch)
    pairs = _find_adjacent_boxes(boxes)

    itself = anchors.filter(F.size(F.flatten("anchor.tags")) > 0).selectExpr(
        "id", "-1L neighbours"
    )
    counts, levels = [itself], []
    while True:
        verdicts = scratch.save(
            _classify_box_pairs(pairs, reach),
            **{
                name: F.count_if(F.col("verdict") == name)
                for name in ("split", "compare")
            },
        )
        outcomes = verdicts.rows.groupBy("parent").agg(
            F.expr("sum(neighbours) FILTER (WHERE verdict = 'all') AS neighbours"),
            F.expr("bool_or(verdict = 'split') AS to_split"),
        )
        boxed = lookup(members, boxes, key).selectExpr(
            "id", "sites", "box.number AS parent"
        )
        levels.append(scratch.save(lookup(boxed, outcomes, "parent")))
        if verdicts.metrics["compare"]:
            compared = _count_member_matches(
                verdicts.rows, levels[-1].rows, anchors, reach
            )
            counts.append(scratch.save(compared).rows)
        if not verdicts.metrics["split"]:
            break

        bits = max(bits - _SPLIT_BITS, 0)
        key = ["parent", "cells"]
        members = _with_cells(levels[-1].rows.filter("to_split"), bits)
        boxes = _build_bounding_boxes(members, key, scratch)
        tasks = estimate_num_partitions(
            anchors.sparkSession, verdicts.metrics["split"] * _PAIRS_PER_SPLIT
        )
        pairs = verdicts.rows.filter("verdict = 'split'").select("parent", "other")
        pairs = pairs.repartition(tasks, "parent")
        for side, name in (("parent", "a"), ("other", "b")):
            pairs = pairs.join(boxes.select("parent", "box").toDF(side, name), side)

    return reduce(
        DataFrame.union,
        counts,
        scratch.read_together(levels).select("id", "neighbours"),
    )
