"""Streaming tests for late-arriving data and crashes between a micro-batch's writes and commit."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from reviewmart import cli, schemas
from reviewmart.definitions import get_query_sql
from reviewmart.layers.mart import Mart
from reviewmart.settings import LANDED_SETTINGS, DEFAULT_CUTOFF
from reviewmart.sources.table import to_ddl
from reviewmart.streaming import loads, sessions, summaries
from reviewmart.streaming.replay import run_available_now
from tests.builders import business, change, review, state, write_rows, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal


def _remove_checkpoint_commit(checkpoint_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash just after its writes."""
    for file_name in (str(batch_id), f".{batch_id}.crc"):
        (checkpoint_dir / "commits" / file_name).unlink()


@pytest.fixture
def stream_with_crash(spark, tmp_path):
    """Return a runner that streams batches in order, replaying the second after a lost commit."""

    def run_batches(columns, job, *batches):
        input_dir = tmp_path / "inbox"
        checkpoint_dir = tmp_path / "progress"
        for batch_id, rows in enumerate(batches):
            write_rows(input_dir / f"{batch_id}.parquet", columns, rows)
            if batch_id == 2:
                _remove_checkpoint_commit(checkpoint_dir, 1)
            run_available_now(
                job(spark.readStream.schema(to_ddl(columns)).parquet(str(input_dir))),
                str(checkpoint_dir),
            )

    return run_batches


@pytest.fixture
def mart(warehouse, tmp_path):
    raw_tables = {
        "raw_businesses": [business("b1")],
        "raw_states": [state("AA", "North")],
    }
    return Mart(
        write_tables(tmp_path / "data", **raw_tables), warehouse, LANDED_SETTINGS
    )


LATE_REVIEWS = (
    [review("r1", date="2022-01-02 10:00:00")],
    [
        review("r2", date="2022-01-01 10:00:00", stars=2.0),
        review("r3", business_id="unknown"),
    ],
    [review("r4", date="2020-06-07 10:00:00", stars=None)],
)


def test_review_files_are_loaded_exactly_once(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    command = ["stream", str(input_dir), warehouse.root, "--once"]
    documents = [review("r1"), review("r1"), review("r2", date="soon")]
    # The last line is intentionally malformed.
    (input_dir / "a.json").write_text("\n".join([*map(json.dumps, documents), "oops"]))
    cli.main(command)
    _remove_checkpoint_commit(Path(warehouse.root) / "progress" / "load_reviews", 0)
    (input_dir / "b.json").write_text(json.dumps(review("r3")))
    cli.main(command)
    loaded_df = warehouse.read(schemas.FACT_REVIEW).select("review_id")
    assert_rows_equal(loaded_df, [("r1",), ("r1",), ("r3",)])
    (stream_id,) = warehouse.completion(schemas.FACT_REVIEW).deliveries
    assert (
        stream_id
        in Path(f"{warehouse.root}/progress/load_reviews/metadata").read_text()
    )
    rejected_df = warehouse.read(loads.REJECTED_LINES).select("file_name", "reason")
    assert_rows_equal(
        rejected_df, [("a.json", "malformed"), ("a.json", "invalid_date")]
    )


def test_change_log_deduplicates_within_and_across_batches(
    warehouse, stream_with_crash
):
    on_time_change = change(1, "2024-01-31", review("r1"), "2024-02-01")
    late_change = change(2, "2024-02-01", review(None), "2024-02-02 00:00:01")
    columns = {**schemas.CHANGE_COLUMNS, **schemas.REVIEW.columns}
    batches = (
        [on_time_change, on_time_change],
        [late_change],
        [on_time_change, late_change],
    )
    stream_with_crash(
        columns, lambda stream_df: loads.log_changes(stream_df, warehouse), *batches
    )
    change_log_df = warehouse.read(loads.CHANGE_LOG)
    assert_rows_equal(
        change_log_df.select("change_id", "is_late"), [(1, False), (2, True)]
    )


def test_live_summary_counts_late_reviews_once(mart, stream_with_crash):
    stream_with_crash(
        schemas.REVIEW.columns,
        lambda stream_df: summaries.track_businesses(stream_df, mart),
        *LATE_REVIEWS,
    )
    expected = [("b1", "Inn", "Alm", "AA", 3, 3.0, 3, date(2022, 1, 2))]
    assert_rows_equal(mart.warehouse.read(summaries.LIVE_SUMMARY), expected)


def test_sliding_windows_count_late_reviews_once(mart, stream_with_crash):
    stream_with_crash(
        schemas.REVIEW.columns,
        lambda stream_df: summaries.track_regions(stream_df, mart),
        *LATE_REVIEWS,
    )
    expected = [
        *(("North", date(2020, 6, day), 1, None) for day in range(1, 8)),
        ("North", date(2021, 12, 26), 1, 2.0),
        *(("North", date(2021, 12, 27) + timedelta(days), 2, 3.0) for days in range(6)),
        ("North", date(2022, 1, 2), 1, 4.0),
    ]
    assert_rows_equal(summaries.regional_windows(mart.warehouse), expected)


def test_late_reviews_merge_sessions_across_days_and_months(
    warehouse, stream_with_crash, tmp_path
):
    def make_review(review_id, user_id, offset_minutes):
        event_time = datetime(2021, 1, 30) + timedelta(minutes=offset_minutes)
        return review(
            review_id,
            user_id=user_id,
            business_id=f"b{offset_minutes % 7}",
            date=str(event_time),
        )

    rng = random.Random(2)
    random_reviews = [
        make_review(f"r{rng.randrange(400)}", f"u{n % 3}", 5 * rng.randrange(1200))
        for n in range(600)
    ]
    # A four-day session, split in two until the missing review arrives in the last batch.
    split_session_reviews = [
        make_review(f"t{n}", "tireless", 30 * n) for n in range(200) if n != 30
    ]
    batches = (
        [
            *random_reviews[:300],
            *split_session_reviews,
            make_review("same", "quiet", 1430),
            make_review("same", "quiet", 1405),
        ],
        random_reviews[300:550],
        [
            *random_reviews[550:],
            make_review("t30", "tireless", 900),
            make_review("next", "quiet", 1460),
        ],
    )
    stream_with_crash(
        schemas.REVIEW.columns,
        lambda stream_df: sessions.track_sessions(stream_df, warehouse, DEFAULT_CUTOFF),
        *batches,
    )
    all_reviews_dir = write_tables(
        tmp_path / "all", raw_reviews=[row for batch in batches for row in batch]
    )
    sql = get_query_sql(sessions.stream_reviewer_sessions)
    assert_matches_sql(
        sessions.read_multi_review_sessions(warehouse), sql, all_reviews_dir
    )
