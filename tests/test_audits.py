"""Test audit and alert jobs on small datasets that are easy to verify by hand."""

from datetime import date, timedelta

from tests.builders import business, review, write_tables
from tests.compare import assert_rows_equal
from tests.runs import JOBS


def test_spike_detection_ignores_steady_volume_and_duplicates(spark, tmp_path):
    days = [date(2019, 11, 20) + timedelta(n) for n in range(70)]
    steady_reviews = [
        review(f"{day}/{n}", date=f"{day} 10:00:00") for day in days for n in range(5)
    ]
    duplicate_reviews = [review("again", business_id="b2")] * 3
    spike_reviews = [review(f"s{n}", business_id="b3") for n in range(3)]
    businesses = [business(business_id) for business_id in ("b1", "b2", "b3")]
    reviews = steady_reviews + duplicate_reviews + spike_reviews
    data_dir = write_tables(tmp_path, raw_businesses=businesses, raw_reviews=reviews)
    spikes_df = JOBS["business_review_spikes"](spark, data_dir)
    assert_rows_equal(spikes_df.select("business_id", "review_count"), [("b3", 3)])


def test_stated_totals_audit_reports_only_large_discrepancies_with_reason(
    spark, tmp_path
):
    businesses = [
        *[business("twice", review_count=14)] * 3,
        business("count", review_count=90),
        business("rating", review_count=12, stars=1.5),
        business("both", review_count=1, stars=1.0),
    ]
    business_ids = {row["business_id"] for row in businesses}
    reviews = [
        review(f"{business_id}{n}", business_id=business_id)
        for business_id in business_ids
        for n in range(12)
    ]
    data_dir = write_tables(tmp_path, raw_businesses=businesses, raw_reviews=reviews)
    assert_rows_equal(
        JOBS["audit_stated_totals"](spark, data_dir).select("business_id", "reason"),
        [("count", "count"), ("rating", "rating"), ("both", "count and rating")],
    )


def test_schema_drift_counts_duplicate_keys_once_and_tolerates_nested_duplicates(
    spark, tmp_path
):
    lines = [
        '{"a": "x\\":", "a": 2}',
        '{"a": 1, "attributes": {"wifi": true, "wifi": "no"}}',
    ]
    raw_rows = [(line_id, "one.json", line) for line_id, line in enumerate(lines)]
    data_dir = write_tables(tmp_path, business_lines=raw_rows)
    assert_rows_equal(
        JOBS["raw_schema_drift"](spark, data_dir).drop("source"),
        [("a", "number", 2, 1.0), ("attributes", "object", 1, 0.5)],
    )
