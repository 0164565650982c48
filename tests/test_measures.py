"""Tests for how slicers, cross-filters and groupings affect the dashboard's measures."""

import re

import pytest

from reviewmart import schemas
from reviewmart.layers.mart import Mart
from reviewmart.plans.build import write_tables_once
from reviewmart.reports.model import (
    FilterContext,
    evaluate_measures,
    resolve_star_threshold,
)
from reviewmart.settings import LANDED_SETTINGS
from tests.builders import business, review, state, user, write_tables
from tests.compare import assert_rows_equal
from tests.runs import JOBS, get_physical_plan

TIMESTAMP_2022 = "2022-06-01 12:00:00"


@pytest.fixture(scope="module")
def mart(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("measures"),
        raw_states=[state("AA", "North"), state("AA", "North"), state("BB", "South")],
        raw_businesses=[
            business("b1", categories="Tea, tea, Cake", stars=4.5, review_count=999),
            business("b2", categories="Tea", stars=2.0, review_count=1, state="BB"),
            business("b3", categories="Cars", stars=3.0, review_count=5, state="ZZ"),
            business("closed", is_open=0),
        ],
        raw_users=[user("u1", elite="2021"), user("u1"), user("u2")],
        raw_reviews=[
            review("r1", stars=5.0),
            review("r2", stars=1.0, user_id="u2"),
            review(
                "r3", stars=4.0, user_id="u2", business_id="b2", date=TIMESTAMP_2022
            ),
            review(
                "r4",
                stars=5.0,
                user_id="stranger",
                business_id="b3",
                date=TIMESTAMP_2022,
            ),
            review("r5", stars=None, business_id="closed"),
        ],
    )
    return Mart.open(spark, data_dir)


CASES = {
    "the bridge never multiplies, and the score is damped below 1,000 reviews": (
        ["business_count", "review_count", "high_rated_pct", "weighted_score"],
        ["category_name"],
        FilterContext(),
        [
            ("tea", 2, 3, 0.5, 0.5),
            ("cake", 1, 2, 1.0, 0.999),
            ("cars", 1, 1, None, None),
        ],
    ),
    "users count once per category, under a blank for unknown businesses": (
        ["review_count", "active_users", "engaged_users", "reviewed_businesses"],
        ["category_name"],
        FilterContext(keep_orphans=True),
        [
            ("tea", 3, 2, 2, 2),
            ("cake", 2, 2, 1, 1),
            ("cars", 1, 1, None, 1),
            (None, 1, 1, None, 1),
        ],
    ),
    "users per category follow places, years and the star slicer": (
        ["active_users", "engaged_users"],
        ["state", "category_name", "review_year"],
        FilterContext(slicers={"stars": [1], "category_name": ["tea", "cars"]}),
        [
            ("AA", "tea", 2021, 1, 1),
            ("BB", "tea", 2022, None, 1),
            ("ZZ", "cars", 2022, None, None),
        ],
    ),
    "a business in two picked categories counts once": (
        ["business_count", "review_volume", "review_count"],
        [],
        FilterContext(slicers={"category_name": ["tea", "cake"]}),
        [(2, 1000, 3)],
    ),
    "a slicer on reviews leaves the businesses alone": (
        ["business_count", "review_count"],
        [],
        FilterContext(slicers={"review_year": [2022]}),
        [(3, 2)],
    ),
    "a cross-filter on reviews narrows the businesses": (
        ["business_count", "avg_rating", "review_count"],
        [],
        FilterContext(cross_filters={"review_year": [2022]}),
        [(2, 2.5, 2)],
    ),
    "filters on the same attribute intersect": (
        ["business_count", "active_users"],
        ["state"],
        FilterContext({"state": ["AA", "BB"]}, {"state": ["BB", "ZZ"]}),
        [("BB", 1, 1)],
    ),
    "blanks can be picked": (
        ["business_count", "review_count", "engaged_users"],
        [],
        FilterContext(slicers={"region_name": [None]}),
        [(1, 1, None)],
    ),
    "engaged users replace the star slicer": (
        ["review_count", "active_users", "engaged_users"],
        [],
        FilterContext(slicers={"stars": [1]}),
        [(1, 1, 2)],
    ),
    "engaged users replace a grouping by stars": (
        ["review_count", "engaged_users"],
        ["stars"],
        FilterContext(thresholds=[5]),
        [(1.0, 1, 1), (4.0, 1, 1), (5.0, 2, 1), (None, 1, 1)],
    ),
    "elite status reaches businesses through their reviews": (
        ["business_count", "review_count"],
        ["is_elite"],
        FilterContext(),
        [(True, 1, 2), (False, 2, 2), (None, 1, 1)],
    ),
    "reviews of unknown businesses can be kept under a blank": (
        ["review_count"],
        ["state"],
        FilterContext(keep_orphans=True),
        [("AA", 2), ("BB", 1), ("ZZ", 1), (None, 1)],
    ),
    "an empty selection is blank, not zero": (
        ["business_count", "weighted_score", "review_count", "active_users"],
        [],
        FilterContext(slicers={"city": ["Nowhere"]}),
        [(None, None, None, None)],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_filter_context(mart, case):
    measures, by, context, expected = CASES[case]
    assert_rows_equal(evaluate_measures(mart, measures, by, context), expected)


def test_star_threshold_uses_default_unless_one_value_is_selected():
    selections = ([], [5], [2, 2], [2, 3])
    assert [resolve_star_threshold(selection) for selection in selections] == [
        4,
        5,
        2,
        4,
    ]


@pytest.mark.parametrize(
    ("measures", "by"), [([], []), (["fame"], []), (["avg_stars"], ["moon"])]
)
def test_rejects_invalid_measures_and_groupings(mart, measures, by):
    with pytest.raises(ValueError):
        evaluate_measures(mart, measures, by)


def test_year_slicer_prunes_partitions(mart, warehouse):
    materialized_mart = Mart(mart.data_dir, warehouse, LANDED_SETTINGS)
    write_tables_once(materialized_mart, [schemas.FACT_REVIEW])
    result_df = evaluate_measures(
        materialized_mart, ["review_count"], [], FilterContext({"review_year": [2022]})
    )
    assert_rows_equal(result_df, [(2,)])
    assert re.search(
        r"PartitionFilters: \[[^\]]*review_yearmonth", get_physical_plan(result_df)
    )


@pytest.mark.parametrize(
    "name", ["vw_business_performance_summary", "m_cross_filtered"]
)
def test_reports_prune_large_columns(spark, mart, name):
    assert not re.search(
        r"\b(text|friends|hours)#", get_physical_plan(JOBS[name](spark, mart.data_dir))
    )
