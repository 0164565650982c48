"""Test the warehouse lifecycle: rebuilds, backfills, merges, streaming, publishing and erasure."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reviewmart import cli, schemas
from reviewmart.errors import BadInputError, StaleTableError
from reviewmart.layers.mart import Mart
from reviewmart.plans import build, ingest, tables
from reviewmart.plans.lineage import refresh_line_lineage
from reviewmart.settings import Settings
from tests.builders import business, change, data_files, review, user, write_tables
from tests.compare import assert_rows_equal
from tests.runs import JOBS

TEA = business("b1", categories="Tea")
ZOO = business("b2", categories="Zoo", stars=1.0)
TIMESTAMP_2019 = "2019-05-05 05:05:05"


def _write_lines(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        )
    )
    return str(path)


def _write_export(export_dir: Path, businesses=(TEA, ZOO), reviews=(), users=()) -> str:
    for source_name, lines in {
        "business": businesses,
        "review": reviews,
        "user": users,
    }.items():
        _write_lines(export_dir / f"{source_name}.json", lines)
    _write_lines(export_dir / "states.csv", ["Alm,AA,North"])
    return str(export_dir)


def _get_category_ratings(spark, warehouse):
    return JOBS["category_kpis"](spark, warehouse.root).select(
        "category_name", "avg_rating"
    )


def test_reports_reject_tables_from_different_builds(spark, warehouse, tmp_path):
    build.build_warehouse(spark, _write_export(tmp_path / "old"), warehouse.root)
    art_business = business("b3", categories="Art", stars=2.0)
    new_export_dir = _write_export(
        tmp_path / "new", [TEA, ZOO, art_business], [review("r1", date="soon")]
    )
    with pytest.raises(BadInputError):
        build.build_warehouse(
            spark, new_export_dir, warehouse.root, Settings(strict=True), "second"
        )
    with pytest.raises(StaleTableError):
        _get_category_ratings(spark, warehouse)

    build.build_warehouse(spark, new_export_dir, warehouse.root, build_id="second")
    assert_rows_equal(
        _get_category_ratings(spark, warehouse),
        [("art", 2.0), ("tea", 4.0), ("zoo", 1.0)],
    )
    tables.dim_category(spark, new_export_dir, warehouse.root)
    with pytest.raises(StaleTableError, match="dim_category"):
        _get_category_ratings(spark, warehouse)


def test_backfill_merge_and_stream_match_full_rebuild(spark, warehouse, tmp_path):
    reviews = [
        review("withdrawn", useful=9),
        review("old", date=TIMESTAMP_2019),
        review("kept", useful=2),
    ]
    changes = [
        change(1, "2024-02-01", review("withdrawn", user_id=None)),
        change(
            2, "2024-02-01", review("old", date=TIMESTAMP_2019, useful=7, stars=1.0)
        ),
    ]
    _write_lines(
        tmp_path / "inbox" / "a.json",
        [review("streamed", date=TIMESTAMP_2019, useful=5)],
    )
    root = warehouse.root
    cli.main(["build", _write_export(tmp_path / "export", reviews=reviews), root])
    cli.main(["backfill", root, "2018-01-01"])
    feeds_dir = write_tables(tmp_path / "feeds", review_feed=changes)
    cli.main(["merge", feeds_dir, root, "--feeds", "review"])
    cli.main(["stream", str(tmp_path / "inbox"), root, "--once"])

    def assert_up_to_date(summary_df):
        assert_rows_equal(summary_df, [("b1", "Inn", "Alm", "AA", 3, 3.0, 14)])
        top_reviews_df = JOBS["top_useful_reviews"](spark, root).select(
            "position", "review_id"
        )
        assert_rows_equal(top_reviews_df, [(1, "old"), (2, "streamed"), (3, "kept")])

    assert_up_to_date(JOBS[schemas.SUMMARY_VIEW](spark, root))
    cli.main(["publish", root, "lifecycle"])
    assert_up_to_date(spark.newSession().table(f"lifecycle.{schemas.SUMMARY_VIEW}"))
    cli.main(["backfill", root, "2018-01-01"])
    cli.main(["compact", root])
    tables.fact_review(spark, root, root)
    assert_up_to_date(JOBS[schemas.SUMMARY_VIEW](spark, root))


def test_erasure_removes_user_id_from_all_data_files(spark, warehouse, tmp_path):
    # These synthetic lines are truncated so that they get quarantined.
    truncated_lines = ['{"user_id": "gone", "te', '{"user_id": "u1']
    reviews = [review("r1"), review("r2", user_id="gone"), *truncated_lines]
    users = [
        *[user("gone")] * 2,
        user("u1", friends="u2, gone ,u3"),
        user("u2", friends="gone"),
    ]
    feeds_dir = write_tables(
        tmp_path / "feeds",
        review_feed=[
            change(1, "2024-02-01", review("r3", user_id="gone", date="soon"))
        ],
        delete_feed=[
            change(2, "2024-02-01", {"source": "user", "document_id": "gone"})
        ],
    )
    cli.main(
        [
            "build",
            _write_export(tmp_path / "export", reviews=reviews, users=users),
            warehouse.root,
        ]
    )
    cli.main(["merge", feeds_dir, warehouse.root, "--feeds", "review"])
    cli.main(["erase", feeds_dir, warehouse.root])

    for file_path in data_files(warehouse.root):
        assert "gone" not in str(
            pq.ParquetFile(f"{warehouse.root}/{file_path}").read().to_pylist()
        )
    assert_rows_equal(
        warehouse.read(schemas.DIM_USER).select("friends"), [("u2,u3",), ("",)]
    )
    assert_rows_equal(
        warehouse.read(schemas.FACT_USER).select("friends_count"), [(2,), (1,)]
    )
    assert_rows_equal(
        ingest.quarantined_lines(warehouse, schemas.REVIEW).select("line_id"), [(4,)]
    )


def test_fact_create_date_defaults_to_today(spark, tmp_path):
    create_date = tables.fact_business_data(
        spark, write_tables(tmp_path, raw_businesses=[TEA])
    ).first()[-1]
    assert (datetime.now(UTC).date() - create_date).days in (0, 1)


def test_rejects_file_matching_multiple_sources(spark, warehouse, tmp_path):
    export_dir = _write_export(tmp_path, users=[user("u1")])
    ambiguous_path = _write_lines(tmp_path / "user_reviews.json", [review("r1")])
    with pytest.raises(BadInputError, match="user_reviews.json"):
        ingest.bronze_user(spark, export_dir)
    paths = {"review": ambiguous_path, "user": ambiguous_path}
    with pytest.raises(BadInputError, match="both as review and as user"):
        build.build_warehouse(spark, export_dir, warehouse.root, Settings(paths=paths))
    assert (
        ingest.bronze_review(spark, export_dir, settings=Settings(paths=paths)).count()
        == 1
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    line_by_outcome = {
        "gold": review("r"),
        "silver": review("r", user_id=None),
        "raw": review("r", date=TIMESTAMP_2019),
        "blank": " \r",
        "malformed": "made up\rto be malformed",
    }
    for name in ("a.txt", "deeper/b.txt"):
        _write_lines(tmp_path / "any" / name, [*line_by_outcome.values()] * 20)
    settings = Settings(paths={"review": str(tmp_path / "any")})
    lineage_df = refresh_line_lineage(
        Mart.open(session, str(tmp_path / "warehouse"), settings)
    )
    expected = [
        (name, *entry)
        for name in ("a.txt", "b.txt")
        for entry in enumerate([*line_by_outcome] * 20, 1)
    ]
    assert_rows_equal(
        lineage_df.select("file_name", "line_number", "outcome"), expected
    )
