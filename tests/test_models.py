"""Tests for jobs with no SQL equivalent, using brute force, error bounds or held-out reviews."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from reviewmart import schemas
from reviewmart.definitions import get_query_sql
from tests import brute_force
from tests.builders import business, review, user, write_tables
from tests.compare import assert_rows_equal, select
from tests.runs import JOBS, started

JOBS_WITHOUT_SQL = [name for name, job in JOBS.items() if get_query_sql(job) is None]
FROM_RATED_REVIEWS = "FROM kept_reviews WHERE stars BETWEEN 1 AND 5"


@pytest.fixture(scope="module")
def sparse_dir(tmp_path_factory):
    """Write data too sparse to train on: one rating value, user class and word, and no friends."""
    training_reviews = [
        review(f"r{n}", text="tea" if n < 3 else None) for n in range(40)
    ]
    return write_tables(
        tmp_path_factory.mktemp("sparse"),
        raw_businesses=[business("b1")],
        raw_reviews=[
            *training_reviews,
            review("new", user_id="u2", date="2023-05-06 07:08:09"),
        ],
        raw_users=[user("u1"), user("old", member_since="2015-01-01", elite="2016")],
    )


@pytest.fixture(
    scope="module", params=["sample_dir", "awkward_dir", "sparse_dir", "empty_dir"]
)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def enough_to_learn(data_dir, sample_dir):
    return data_dir == sample_dir


@pytest.fixture(scope="module")
def rows_of(request, spark, data_dir):
    selected_tests = {item.originalname for item in request.session.items}
    job_names = [name for name in JOBS_WITHOUT_SQL if f"test_{name}" in selected_tests]
    with started(spark, data_dir, job_names) as get_result:
        yield lambda name: get_result(name).rows


def _load_friend_graph(data_dir):
    """Return each user's elite flag and the friend graph as an adjacency mapping."""
    profiles_sql = "SELECT user_id, elite, friends FROM raw_users WHERE user_id NOTNULL"
    profiles = select(data_dir, profiles_sql)
    elite_by_user = defaultdict(bool)
    for user_id, elite_years, _ in profiles:
        elite_by_user[user_id] |= bool(elite_years)
    edges = [
        (user_id, friend_id.strip(" "))
        for user_id, _, friends in profiles
        if friends is not None
        for friend_id in friends.split(",")
    ]
    return elite_by_user, brute_force.build_graph(
        edge for edge in edges if edge[1] in elite_by_user
    )


def _error_ratio(actual, predicted, baseline):
    actual = np.array(actual)
    return np.linalg.norm(actual - predicted) / np.linalg.norm(actual - baseline)


def test_friend_components(data_dir, rows_of):
    users, friends = _load_friend_graph(data_dir)
    components = {
        user_id: brute_force.shortest_distances(friends, user_id) for user_id in users
    }
    expected = [
        (user_id, min(component), len(component))
        for user_id, component in components.items()
    ]
    assert_rows_equal(rows_of("friend_components"), expected)


def test_friend_influence_rank(data_dir, rows_of):
    elite_by_user, friends = _load_friend_graph(data_dir)
    ranks = brute_force.page_rank(friends)
    rows = rows_of("friend_influence_rank")
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (user_id, len(friends.get(user_id, ())), is_elite)
            for user_id, is_elite in elite_by_user.items()
        ],
    )
    for row in rows:
        assert row.influence == pytest.approx(ranks.get(row.user_id, 0.15), rel=0.01)


def test_elite_friend_reach(data_dir, rows_of):
    elite_by_user, friends = _load_friend_graph(data_dir)
    nearest = brute_force.nearest_origins(
        friends, [user_id for user_id in elite_by_user if elite_by_user[user_id]]
    )
    expected = [
        (user_id, *nearest.get(user_id, (None, None))) for user_id in elite_by_user
    ]
    assert_rows_equal(rows_of("elite_friend_reach"), expected)


def test_bias_adjusted_ratings(data_dir, rows_of):
    from_clause = "FROM kept_reviews WHERE stars NOTNULL"
    ratings = select(data_dir, f"SELECT user_id, business_id, stars {from_clause}")
    expected = brute_force.adjusted_ratings(ratings, 5)
    rows = rows_of("bias_adjusted_ratings")
    unadjusted = select(
        data_dir, f"SELECT business_id, count(*), avg(stars) {from_clause} GROUP BY ALL"
    )
    assert_rows_equal([row[:3] for row in rows], unadjusted)
    assert {row.business_id: row.adjusted_rating for row in rows} == pytest.approx(
        expected, rel=0.001
    )


def test_approx_active_users(data_dir, rows_of):
    exact_counts = select(
        data_dir,
        """SELECT ['region_year', 'region', 'year', 'total']
                      [grouping(region_name, review_year) + 1],
                  region_name, review_year, count(DISTINCT user_id) AS users
           FROM kept_reviews JOIN business_regions USING (business_id)
           GROUP BY CUBE (region_name, review_year) HAVING users > 0""",
    )
    estimates = {row[:3]: row.active_users for row in rows_of("approx_active_users")}
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact_counts}, rel=0.05, abs=2
    )


def test_approx_review_length_quantiles(data_dir, rows_of):
    groups = select(
        data_dir,
        """SELECT review_year, stars, list(length(text) ORDER BY length(text))
           FROM kept_reviews WHERE text NOTNULL GROUP BY ALL""",
    )
    rows = {row[:2]: row for row in rows_of("approx_review_length_quantiles")}
    assert len(rows) == len(groups)
    for year, stars, lengths in groups:
        row, count = rows[year, stars], len(lengths)
        assert row.review_count == count and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank for rank, length in enumerate(lengths, 1) if length == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_review_star_prediction(data_dir, rows_of, enough_to_learn):
    rows = rows_of("review_star_prediction")
    holdout_rows = select(
        data_dir,
        f"SELECT review_id, stars {FROM_RATED_REVIEWS} AND review_year >= 2023",
    )
    assert_rows_equal([row[:2] for row in rows], holdout_rows)
    assert all(1 <= row.predicted_stars <= 5 for row in rows)
    if enough_to_learn:
        [(train_mean,)] = select(
            data_dir, f"SELECT avg(stars) {FROM_RATED_REVIEWS} AND review_year < 2023"
        )
        _, stars, predicted = zip(*rows, strict=True)
        assert _error_ratio(stars, predicted, train_mean) < 0.72


def test_user_business_rating_prediction(data_dir, rows_of, enough_to_learn):
    rows = rows_of("user_business_rating_prediction")
    holdout_sql = f"SELECT user_id, business_id, avg(stars) {FROM_RATED_REVIEWS} AND review_year >= 2023 GROUP BY ALL"
    assert_rows_equal([row[:3] for row in rows], select(data_dir, holdout_sql))
    assert all(1 <= row.predicted_stars <= 5 for row in rows)
    if enough_to_learn:
        [(train_mean,)] = select(
            data_dir, f"SELECT avg(stars) {FROM_RATED_REVIEWS} AND review_year < 2023"
        )
        *_, stars, predicted = zip(*rows, strict=True)
        assert _error_ratio(stars, predicted, train_mean) < 0.85


def test_business_recommendations(data_dir, rows_of, enough_to_learn):
    visits_sql = "SELECT DISTINCT user_id, business_id FROM kept_reviews"
    history_sql = f"{visits_sql} SEMI JOIN kept_businesses USING (business_id) WHERE review_year < 2023"
    history = set(select(data_dir, history_sql))
    visitor_counts = Counter(business_id for _, business_id in history)
    by_popularity = sorted(
        visitor_counts,
        key=lambda business_id: (-visitor_counts[business_id], business_id),
    )
    recs_by_user = defaultdict(list)
    for row in sorted(rows_of("business_recommendations")):
        recs_by_user[row.user_id].append(row)
    assert set(recs_by_user) <= {user_id for user_id, _ in history}

    recommended, popularity_baseline = set(), set()
    for user_id in {user_id for user_id, _ in history}:
        candidates = [
            business_id
            for business_id in by_popularity
            if (user_id, business_id) not in history
        ]
        user_recs, scores = recs_by_user[user_id], [
            row.score for row in recs_by_user[user_id]
        ]
        assert [row.position for row in user_recs] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.business_id for row in user_recs} & set(candidates)) == len(
            user_recs
        )
        assert scores == sorted(scores, reverse=True)
        recommended |= {(user_id, row.business_id) for row in user_recs}
        popularity_baseline |= {
            (user_id, business_id) for business_id in candidates[:10]
        }
    if enough_to_learn:
        holdout_visits = set(
            select(data_dir, f"{visits_sql} WHERE review_year >= 2023")
        )
        assert recommended != popularity_baseline
        assert len(recommended & holdout_visits) >= 0.9 * len(
            popularity_baseline & holdout_visits
        )


def test_elite_user_prediction(data_dir, rows_of, enough_to_learn):
    rows = rows_of("elite_user_prediction")
    holdout_users = select(
        data_dir,
        """SELECT user_id, bool_or(coalesce(elite <> '', false)) FROM raw_users
           WHERE user_id NOTNULL AND review_count NOTNULL AND member_since NOTNULL
           GROUP BY ALL HAVING max(member_since) > '2020-01-01'""",
    )
    assert_rows_equal([row[:2] for row in rows], holdout_users)
    assert all(0 <= row.elite_score <= 1 for row in rows)
    if enough_to_learn:
        elite_scores, non_elite_scores = (
            [row.elite_score for row in rows if row.is_elite == label]
            for label in (1, 0)
        )
        roc_auc = (
            np.sign(np.subtract.outer(elite_scores, non_elite_scores)).mean() + 1
        ) / 2
        assert roc_auc >= 0.8


def test_user_segments(data_dir, rows_of, enough_to_learn):
    column_groups = (
        ["review_count"],
        ["useful", "funny", "cool"],
        ["fans"],
        schemas.COMPLIMENTS,
    )
    sum_exprs = [
        " + ".join(f"greatest({column}, 0)" for column in columns)
        for columns in column_groups
    ]
    aggregates_sql = ", ".join(f"max({expr})" for expr in sum_exprs)
    rows = rows_of("user_segments")
    expected = select(
        data_dir, f"SELECT user_id, {aggregates_sql} FROM kept_users GROUP BY ALL"
    )
    assert_rows_equal([row[:5] for row in rows], expected)
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})
    assert all(1 <= row.segment <= 5 for row in rows)
    if enough_to_learn:
        features = np.log1p([row[1:5] for row in rows])
        labels = np.array([row[5] - 1 for row in rows])
        assert len(set(labels)) == 5
        centroids = np.array(
            [features[labels == segment].mean(axis=0) for segment in range(5)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * features.var(
            axis=0
        ).sum() * len(features)
        assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_review_topics(data_dir, rows_of, enough_to_learn):
    count_sql = (
        "SELECT category_name, count(*) FROM kept_reviews JOIN business_categories"
    )
    expected_counts = dict(
        select(data_dir, f"{count_sql} USING (business_id) GROUP BY ALL")
    )
    rows = rows_of("review_topics")
    weights = Counter()
    counts = Counter()
    for row in rows:
        weights[row.category_name] += row.weight
        counts[row.category_name] += row.review_count
    assert counts == expected_counts
    assert list(weights.values()) == pytest.approx([1] * len(weights))
    if enough_to_learn:
        assert len({(row.topic, row.top_words) for row in rows if row.topic}) == 8
