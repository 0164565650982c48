"""Test incremental loads with batched, out-of-order and duplicate changes, and crash recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest

from reviewmart import cli, schemas
from reviewmart.incremental import dimensions, facts, periods, totals
from reviewmart.layers.mart import Mart
from reviewmart.plans.build import write_tables_once
from reviewmart.settings import LANDED_SETTINGS, DEFAULT_CUTOFF, Settings
from reviewmart.sources.warehouse import Warehouse
from tests.builders import (
    business,
    change,
    data_files,
    make_df,
    review,
    user,
    write_tables,
)
from tests.compare import assert_rows_equal


@pytest.fixture
def open_mart(warehouse, tmp_path):
    return lambda **tables: Mart(
        write_tables(tmp_path / "data", **tables), warehouse, LANDED_SETTINGS
    )


def _feed(spark, source, *changes):
    return make_df(spark, {**schemas.CHANGE_COLUMNS, **source.columns}, changes)


def test_stale_changes_do_not_revert_updates_or_deletes(spark, open_mart):
    mart = open_mart(
        raw_reviews=[review("r1"), review("r1"), review("r2"), review("r3")]
    )
    write_tables_once(mart, [schemas.FACT_REVIEW])
    latest_changes = [
        change(5, "2024-02-01", review("r1", stars=1.0, date="2022-07-07 07:07:07")),
        change(6, "2024-02-01", review("r2", user_id=None)),
    ]
    stale_changes = [
        change(4, "2024-02-01", review("r1")),
        change(7, "2024-01-09", review("r2")),
    ]
    for batch in (latest_changes, stale_changes + latest_changes[:1]):
        facts.merge_changes(mart, schemas.REVIEW, _feed(spark, schemas.REVIEW, *batch))
        assert_rows_equal(
            mart[schemas.FACT_REVIEW].select(
                "review_id", "review_yearmonth", "create_date"
            ),
            [("r1", "2022-07", date(2024, 2, 1)), ("r3", "2021-03", date(2024, 1, 1))],
        )


def test_merge_interrupted_between_tables_completes_on_retry(
    spark, open_mart, monkeypatch
):
    mart = open_mart(
        raw_users=[user("u1")],
        user_feed=[change(1, "2024-02-01", user("u1", name="Sam", fans=9))],
    )
    write_tables_once(mart, [schemas.FACT_USER, schemas.DIM_USER])
    original_merge = Warehouse.merge

    def fail_on_dimension(warehouse, table, *args):
        if table is schemas.DIM_USER:
            raise OSError("storage went away")
        original_merge(warehouse, table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "merge", fail_on_dimension)
        facts.merge_feed(mart, schemas.USER)
    cli.main(["merge", mart.data_dir, mart.warehouse.root, "--feeds", "user"])
    assert_rows_equal(mart[schemas.FACT_USER].select("fans"), [(9,)])
    assert_rows_equal(mart[schemas.DIM_USER].select("name"), [("Sam",)])


def test_changes_are_reapplied_after_fact_rebuild(open_mart):
    closure = change(1, "2024-02-01", business("b1", is_open=0))
    mart = open_mart(
        raw_businesses=[business("b1"), business("b2")], business_feed=[closure]
    )
    for _ in range(2):
        write_tables_once(mart, [schemas.FACT_BUSINESS])
        facts.merge_feed(mart, schemas.BUSINESS)
        assert_rows_equal(mart[schemas.FACT_BUSINESS].select("business_id"), [("b2",)])


def test_totals_update_when_review_moves_between_businesses(
    spark, warehouse, open_mart
):
    mart = open_mart(
        raw_reviews=[review("r1"), review("r1"), review("r2", business_id="calm")]
    )
    totals.initialize_totals(warehouse, mart[schemas.FACT_REVIEW], DEFAULT_CUTOFF)
    move_to_b2 = change(1, "2024-01-05", review("r1", business_id="b2", stars=2.0))
    move_to_b3 = change(
        2, "2024-01-06", review("r1", business_id="b3", stars=None, useful=None)
    )
    b3_totals = ("b3", 1, None, None)
    for update, expected in (
        (move_to_b2, ("b2", 1, 2.0, 1)),
        (move_to_b3, b3_totals),
        (move_to_b2, b3_totals),
    ):
        totals.refresh_totals(warehouse, _feed(spark, schemas.REVIEW, update))
        assert_rows_equal(
            totals.business_totals(warehouse), [expected, ("calm", 1, 4.0, 1)]
        )
    # Three initial rows, plus a reversal and a new entry for each of the two distinct changes.
    assert warehouse.read(totals.JOURNAL).count() == 7


def test_totals_recover_from_crash_after_journal_write(spark, open_mart, monkeypatch):
    mart = open_mart(raw_reviews=[review("r1")])
    totals.initialize_totals(mart.warehouse, mart[schemas.FACT_REVIEW], DEFAULT_CUTOFF)
    feed_df = _feed(
        spark, schemas.REVIEW, change(1, "2024-01-05", review("r2", stars=2.0))
    )
    with monkeypatch.context() as patch:
        patch.setattr(totals, "_catch_up", lambda *_: None)
        totals.refresh_totals(mart.warehouse, feed_df)
    totals.refresh_totals(mart.warehouse, feed_df)
    assert_rows_equal(totals.business_totals(mart.warehouse), [("b1", 2, 3.0, 2)])


def test_late_arriving_change_turns_noop_change_into_new_version(spark, warehouse):
    source = schemas.BUSINESS
    dimensions.initialize_history(
        warehouse, make_df(spark, source.columns, [business("b1")])
    )
    noop_change = change(2, "2024-03-01", business("b1"))
    late_change = change(1, "2024-02-01", business("b1", name="Pub"))
    for batch in ([noop_change], [late_change], [late_change, noop_change]):
        dimensions.merge_history(warehouse, _feed(spark, source, *batch))
    february = datetime(2024, 2, 1)
    march = datetime(2024, 3, 1)
    assert_rows_equal(
        warehouse.read(dimensions.HISTORY).select(
            "version", "name", "valid_from", "valid_to"
        ),
        [
            (1, "Inn", None, february),
            (2, "Pub", february, march),
            (3, "Inn", march, None),
        ],
    )


def test_new_categories_are_appended_once(spark, open_mart):
    mart = open_mart(raw_businesses=[business("b1", categories="Tea, Cake")])
    write_tables_once(mart, [schemas.DIM_CATEGORY])
    new_businesses_df = make_df(
        spark, schemas.BUSINESS.columns, [business("b2", categories="Zoo, Art, TEA")]
    )
    for _ in range(2):
        dimensions.extend_categories(mart, new_businesses_df)
    assert_rows_equal(
        mart[schemas.DIM_CATEGORY], enumerate(["cake", "tea", "art", "zoo"], 1)
    )


def test_snapshot_rerun_overwrites_only_requested_date(spark, warehouse, open_mart):
    mart = open_mart(raw_businesses=[business("b1")])
    source = schemas.BUSINESS
    february = date(2024, 2, 1)
    march = date(2024, 3, 1)
    periods.store_snapshots(mart, _feed(spark, source), [february, march])
    closure = change(1, "2024-01-15", business("b1", is_open=0))
    periods.store_snapshots(mart, _feed(spark, source, closure), [march])
    assert_rows_equal(warehouse.read(periods.SNAPSHOTS), [(february, "b1", 4.0, 10)])


def test_repeated_backfill_matches_full_load_and_preserves_later_partitions(
    warehouse, open_mart
):
    days = ["2017-12-31", "2018-01-01", "2020-03-09", "2020-03-10", "2020-04-01"]
    source_mart = open_mart(
        raw_reviews=[review(day, date=f"{day} 00:00:00") for day in days]
    )
    mart = Mart(source_mart.data_dir, warehouse, Settings(cutoff="2020-03-10"))
    write_tables_once(mart, [schemas.FACT_REVIEW])
    files_before = data_files(warehouse.root)
    for _ in range(2):
        periods.backfill_reviews(mart, "2018-01-01")
    assert_rows_equal(
        mart[schemas.FACT_REVIEW].select("review_id"), [(day,) for day in days[1:]]
    )
    unchanged_files = files_before & data_files(warehouse.root)
    assert {Path(file_path).parent.name for file_path in unchanged_files} == {
        "review_yearmonth=2020-04"
    }


def test_merge_uses_cutoff_updated_by_backfill(spark, warehouse, open_mart):
    old_review = review("r1", date="2019-05-05 05:05:05")
    mart = open_mart(
        raw_reviews=[old_review],
        review_feed=[change(1, "2024-02-01", {**old_review, "useful": 7})],
    )
    periods.fact_review_backfill(spark, mart.data_dir, warehouse.root)
    merged_df = facts.fact_review_upsert(spark, mart.data_dir, warehouse.root)
    assert_rows_equal(merged_df.select("review_id", "useful"), [("r1", 7)])
    with pytest.raises(ValueError, match="2018-01-01"):
        facts.fact_review_upsert(
            spark, mart.data_dir, warehouse.root, Settings("2020-01-01")
        )
