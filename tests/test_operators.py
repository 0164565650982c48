"""Tests for the generic operators against brute force, with low thresholds to cover every path."""

import math
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import combinations, groupby, permutations

import pytest
from pyspark.sql import functions as F

from reviewmart.errors import NotConvergedError
from reviewmart.operators import (
    changes,
    graph,
    joins,
    linear,
    overlap,
    proximity,
    ranking,
    sizing,
)
from reviewmart.operators.distinct import count_distinct_members
from reviewmart.operators.sessions import with_sessions
from tests import brute_force
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.runs import get_physical_plan


@pytest.fixture
def chance():
    return random.Random(5)


def test_row_numbers_are_consecutive_across_partitions(spread_out, chance):
    names = [chance.choice("aAbÉz") * chance.randint(0, 9) for _ in range(300)]
    df = make_df(spread_out, "name string", [(name,) for name in names])
    assert_rows_equal(
        ranking.number_rows(df, ["name"], "id", start=7), enumerate(sorted(names), 7)
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn(
        "group", F.nullif(F.col("id") % 2, F.lit(0))
    )
    top_df = ranking.top_per_group(df, ["group"], [F.desc("id")], 2)
    assert_rows_equal(
        top_df, [(999, 1, 1), (997, 1, 2), (998, None, 1), (996, None, 2)]
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_lookup_allows_aqe_skew_join_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    joined_df = (
        joins.lookup(skewed_df, counts_df, "key")
        .groupBy("key")
        .agg(F.expr("max(id * count)"))
    )
    assert len(joined_df.collect()) == 5000
    assert "skew=true" in get_physical_plan(joined_df)


def test_tiled_join_matches_inner_join(spread_out):
    left_df = make_df(
        spread_out, "key bigint, a bigint", [(n % 3, n % 11) for n in range(40)]
    )
    right_df = make_df(
        spread_out, "key bigint, b bigint", [(n % 4, n) for n in range(30)]
    )
    assert_rows_equal(
        joins.tiled_join(left_df, right_df, "key", tile=4),
        left_df.join(right_df, "key"),
    )


def test_fits_broadcast_uses_measured_size_in_bytes(spark):
    session = spark.newSession()
    session.conf.set("spark.reviewmart.broadcastBytes", "1000")
    assert sizing.fits_broadcast(make_df(session, "key string", [("a",), (None,)]))
    assert not sizing.fits_broadcast(make_df(session, "key string", [("a" * 1000,)]))


def test_counts_distinct_members_per_label_across_bitmask_words(spark, chance):
    groups = [(0, label) for label in range(200)]
    groups += [(chance.randrange(1, 40), chance.randrange(260)) for _ in range(300)]
    members = [
        (chance.choice([0, chance.randrange(30)]), chance.randrange(90))
        for _ in range(200)
    ]
    distinct_pairs = {
        (label, member)
        for key, label in groups
        for member_key, member in members
        if member_key == key
    }
    counts_df = count_distinct_members(
        make_df(spark, "key bigint, member bigint", members),
        make_df(spark, "key bigint, label bigint", groups),
    )
    assert_rows_equal(counts_df, Counter(label for label, _ in distinct_pairs).items())


def test_sessions_split_only_when_gap_is_exceeded(spread_out, chance):
    events = sorted((chance.choice("aab"), chance.randrange(3000)) for _ in range(400))
    expected = []
    for key, key_events in groupby(events, lambda event: event[0]):
        session_id, previous_second = 0, None
        for _, second in key_events:
            session_id += previous_second is not None and second - previous_second > 10
            expected.append((key, second, session_id))
            previous_second = second
    events_df = make_df(spread_out, "key string, second bigint", events)
    timestamped_df = events_df.withColumn(
        "at", F.timestamp_seconds("second").cast("timestamp_ntz")
    )
    assert_rows_equal(
        with_sessions(timestamped_df, "key", "at", 10).drop("at"), expected
    )


def test_scd2_versions_and_as_of_join_span_time_slices(spread_out, chance):
    entries = [
        ("hot", time, chance.choice(["x"] * 9 + [None])) for time in range(0, 400, 2)
    ]
    entries += [("steady", time, "x") for time in (None, *range(150))] + [
        ("late", 90, None)
    ]
    expected = []
    for key, key_entries in groupby(entries, lambda entry: entry[0]):
        starts = [next(run) for _, run in groupby(key_entries, lambda entry: entry[2])]
        ends = [time for _, time, _ in starts[1:]] + [None]
        for version, ((_, start, value), end) in enumerate(
            zip(starts, ends, strict=True), 1
        ):
            expected.append((key, version, value, start, end))
    entries_df = make_df(spread_out, "key string, time bigint, value string", entries)
    history_df = changes.versions(entries_df, "key", "time", ["value"])
    assert_rows_equal(history_df, expected)

    def get_version_as_of(key, time):
        started_versions = [
            n for k, n, _, start, _ in expected if k == key and (start or 0) <= time
        ]
        return max(started_versions, default=None)

    events = [
        (key, time)
        for key in ("hot", "steady", "late", "unknown")
        for time in range(300)
    ]
    joined_df = changes.join_version_as_of(
        make_df(spread_out, "key string, time bigint", events),
        history_df,
        "key",
        "time",
    )
    assert_rows_equal(
        joined_df, [(key, time, get_version_as_of(key, time)) for key, time in events]
    )


@pytest.fixture
def baskets(chance):
    sizes = [1, 2, 3, 4] * 12 + [6, 9, 12, 15, 20, 25, 40, 40]
    return [sorted(chance.sample(range(40), size)) for size in sizes]


def _create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, "basket bigint, item bigint", rows)


def test_counts_pairs_in_small_and_large_baskets(spark, baskets):
    expected = Counter(pair for items in baskets for pair in combinations(items, 2))
    counts_df = overlap.count_pairs(
        _create_basket_items_df(spark, baskets), small_basket=4
    )
    assert_rows_equal(counts_df, [(*pair, count) for pair, count in expected.items()])


@pytest.mark.parametrize("min_shared", [1, 3])
def test_top_overlaps_are_exact_without_expanding_large_baskets(
    spark, baskets, min_shared
):
    candidates_by_item = defaultdict(list)
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))
    for (src, dst), count in pair_counts.items():
        if count >= min_shared:
            candidates_by_item[src].append((-count, dst))
    expected = [
        (src, dst, -count, rank)
        for src, candidates in candidates_by_item.items()
        for rank, (count, dst) in enumerate(sorted(candidates)[:2], 1)
    ]
    top_df = overlap.top_overlaps(
        _create_basket_items_df(spark, baskets), min_shared, limit=2, small_basket=4
    )
    assert_rows_equal(top_df, expected)


def test_top_overlaps_handles_more_large_baskets_than_bitmask_width(spark):
    baskets = [
        [0, 1, 2 + basket_id % 2, 10 + basket_id, 200 + basket_id]
        for basket_id in range(80)
    ]
    top_df = overlap.top_overlaps(
        _create_basket_items_df(spark, baskets), min_shared=2, limit=1, small_basket=4
    )
    assert_rows_equal(
        top_df, [(0, 1, 80, 1), (1, 0, 80, 1), (2, 0, 40, 1), (3, 0, 40, 1)]
    )


def test_find_bitmask_pairs_emits_no_duplicates(spark, chance):
    bitmasks = [(item, chance.getrandbits(20)) for item in range(200)]
    pairs = overlap.find_bitmask_pairs(
        make_df(spark, "item bigint, word bigint", bitmasks), 3, 5
    ).collect()
    naive_pair_count = sum(
        (left[1] & right[1]).bit_count() for left, right in combinations(bitmasks, 2)
    )
    assert (
        len({frozenset(pair[:2]) for pair in pairs})
        == len(pairs)
        < naive_pair_count / 4
    )


def test_counts_multi_location_ids_in_dense_clusters_without_pair_expansion(spark):
    # Two dense clusters, far apart, with 900 million possible ID pairs.
    locations_df = spark.range(30_000).selectExpr(
        "id", "explode(array(0, 40, 1000000)) AS place"
    )
    points_df = locations_df.selectExpr(
        "id",
        "place + id % 7 AS x",
        "id % 5 AS y",
        "0L AS z",
        "array(string(place)) AS tags",
    )
    counts_df = proximity.count_neighbours(points_df, reach=1000)
    assert_rows_equal(counts_df.groupBy("neighbours").count(), [(29_999, 30_000)])


def test_neighbour_counts_are_exact_in_and_around_dense_clusters(spark, chance):
    def make_point(point_id, extent):
        coords = [chance.randint(-extent, extent) for _ in range(3)]
        return point_id, *coords, chance.sample("abcd", chance.randint(0, 3))

    points = [make_point(n, 14) for n in range(150)] + [
        make_point(n, 60) for n in range(120, 260)
    ]
    points += [(n, 3, 3, 3, ["a", "b"]) for n in range(250, 280)] + points[:5]
    points += [make_point(n, 14) for n in [*range(40), *[7] * 30]]
    neighbours = {point_id: set() for point_id, *_ in points}
    for (src, *src_coords, src_tags), (dst, *dst_coords, dst_tags) in permutations(
        points, 2
    ):
        if (
            src != dst
            and math.dist(src_coords, dst_coords) <= 15
            and set(src_tags) & set(dst_tags)
        ):
            neighbours[src].add(dst)
    points_df = make_df(
        spark, "id bigint, x bigint, y bigint, z bigint, tags array<string>", points
    )
    counts_df = proximity.count_neighbours(points_df, reach=15, crowd=18)
    assert_rows_equal(
        counts_df,
        [
            (point_id, len(neighbour_ids))
            for point_id, neighbour_ids in neighbours.items()
        ],
    )


def _links(spark, edges):
    return graph.to_undirected(make_df(spark, "src bigint, dst bigint", edges))


def test_connected_components_handles_long_chain(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(500, n) for n in range(500, 540)]
    edges = [*chain, *star, (900, 901), (901, 900)]
    nodes_by_component = defaultdict(set)
    for node, component in graph.connected_components(_links(spark, edges)).collect():
        nodes_by_component[component].add(node)
    expected = [set(range(301)), set(range(500, 540)), {900, 901}]
    assert sorted(nodes_by_component.values(), key=min) == expected


@pytest.fixture
def hub_pairs(chance):
    hub_edges = [(0, n) for n in range(1, 30)]
    return hub_edges + [(n, chance.randrange(n)) for n in range(25, 60)] + [(70, 71)]


def test_find_nearest_origins_traverses_split_hub_and_long_chain(spark, hub_pairs):
    edges = [*hub_pairs, (1, 80), *((n, n + 1) for n in range(80, 88))]
    origins = [9, 4, 55, 99]
    expected = brute_force.nearest_origins(brute_force.build_graph(edges), origins)
    origins_df = make_df(spark, "node bigint", [(node,) for node in origins])
    nearest_df = graph.find_nearest_origins(
        _links(spark, edges), origins_df, links_per_part=5
    )
    assert {
        row.node: (row.hops, row.origin) for row in nearest_df.collect()
    } == expected


def _solve_pagerank(spark, edges, tolerance, max_steps):
    edges_df = _links(spark, edges)
    degrees_df = edges_df.groupBy("src").count().toDF("node", "diagonal")
    with graph.messenger(
        edges_df.withColumn("weight", F.lit(0.85)), links_per_part=5
    ) as send_messages:
        equations_df = degrees_df.withColumns(
            {"target": F.lit(0.15), "tolerance": F.lit(tolerance)}
        )
        coupling = partial(linear.weighted_sums, send_messages)
        return linear.solve_symmetric(equations_df, coupling, max_steps)


def test_solver_converges_with_split_hub(spark, hub_pairs):
    neighbours = brute_force.build_graph(hub_pairs)
    solution_df = _solve_pagerank(spark, hub_pairs, tolerance=0.0015, max_steps=30)
    ranks = {
        node: value * len(neighbours[node]) for node, value in solution_df.collect()
    }
    assert ranks == pytest.approx(brute_force.page_rank(neighbours), rel=0.01)


def test_solver_raises_when_not_converged(spark, hub_pairs):
    with pytest.raises(NotConvergedError):
        _solve_pagerank(spark, hub_pairs, tolerance=1e-9, max_steps=1)
