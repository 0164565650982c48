"""Tests on synthetic visits that top-N recommendations are exact and scale with visit count."""

import random
import re
from collections import Counter

import pytest

from reviewmart.learning.recommendations import recommend
from tests.builders import make_df

VISITS_SCHEMA = "user_id string, business_id string, market string"
MARKETS = {f"b{n}": f"m{n % 4}" for n in range(120)} | {"lone": "village"}


def _generate_visits():
    rng = random.Random(5)
    business_ids = list(MARKETS)
    weights = [1 / rank for rank in range(1, len(business_ids) + 1)]
    visits_by_user = {
        f"u{n}": rng.choices(business_ids, weights, k=rng.randint(1, 6))
        for n in range(200)
    }
    visits_by_user |= {
        "all": business_ids,
        "most": business_ids[:-4],
        "half": business_ids[::2],
        "local": ["lone"],
    }
    return [
        (user, business, MARKETS[business])
        for user, visited in visits_by_user.items()
        for business in visited
    ]


def _brute_force_recommendations(visits, limit):
    visits = set(visits)
    visitor_counts = Counter(business for _, business, _ in visits)
    market_totals = Counter(market for _, _, market in visits)
    for user in sorted({user for user, _, _ in visits}):
        visited = {business for visitor, business, _ in visits if visitor == user}
        user_market_counts = Counter(MARKETS[business] for business in visited)
        scores = {}
        for business in set(visitor_counts) - visited:
            market_score = user_market_counts[MARKETS[business]] * (
                visitor_counts[business] / market_totals[MARKETS[business]]
            )
            scores[business] = (
                market_score + visitor_counts[business] / len(visits)
            ) / (len(visited) + 1)
        top_n = sorted((-score, business) for business, score in scores.items())[:limit]
        yield from (
            (user, rank, business, scores[business])
            for rank, (_, business) in enumerate(top_n, 1)
        )


@pytest.mark.parametrize(
    ("session", "limit"), [("spark", 10), ("spread_out", 10), ("spark", 1)]
)
def test_recommendations_match_brute_force(request, session, limit):
    visits_df = make_df(
        request.getfixturevalue(session), VISITS_SCHEMA, _generate_visits()
    )
    actual = sorted(map(tuple, recommend(visits_df, limit).collect()))
    assert actual == list(_brute_force_recommendations(_generate_visits(), limit))


def test_ranks_candidates_without_shuffling_them(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    recommendations_df = recommend(
        make_df(session, VISITS_SCHEMA, _generate_visits()), 10
    )
    recommendation_count = len(recommendations_df.collect())
    recommendations_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < recommendation_count
