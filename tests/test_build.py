"""Test end-to-end builds from export files. All documents and malformed lines are synthetic."""

import gzip
import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from reviewmart import cli, schemas
from reviewmart.definitions import get_query_sql
from reviewmart.errors import BadInputError
from reviewmart.layers.mart import Mart
from reviewmart.plans import build, ingest
from reviewmart.settings import LANDED_SETTINGS, Settings
from reviewmart.sources.warehouse import Warehouse
from tests.builders import business, data_files, review, user
from tests.compare import assert_rows_equal, run_sql
from tests.runs import JOBS, get_physical_plan, started

TRUNCATED_LINE = '{"review_id": "r9", "text": "cut o'
HOURS = {"Monday": "8:0-9:0"}
EXPECTED_SUMMARY = [("b1", "Café", "Alm", "AA", 2, 3.0, 2)]


def _write_export(export_dir: Path, *extra_review_lines: str) -> str:
    def to_ndjson(*documents):
        return "".join(f"{json.dumps(document)}\n" for document in documents)

    export_dir.mkdir(exist_ok=True)
    cafe = business("b1", name="Café", state=" aa", categories="Tea, tea", hours=HOURS)
    (export_dir / "business.json").write_text(
        to_ndjson(cafe, business("b2", is_open=0))
    )
    reviews = to_ndjson(review("r1"), review("old", date="2019-01-01 00:00:00"))
    (export_dir / "review-1.json").write_text(
        "\n".join([reviews, "  ", *extra_review_lines])
    )
    compressed = gzip.compress(
        to_ndjson(review("r2", stars=2, date="2022-01-01 00:00:00")).encode()
    )
    (export_dir / "review-2.json.gz").write_bytes(compressed)
    (export_dir / "user.json").write_text(
        to_ndjson(user("u1", member_since=None, joined="2021-5-1"))
    )
    states_csv = (
        '\ufeffName,Abbreviation,Region\r\n"Alm, Upper",AA,North\r\nShort,BB\r\n'
    )
    (export_dir / "states.csv").write_bytes(states_csv.encode())
    return str(export_dir)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse through the CLI from export files that contain bad records."""
    base_dir = tmp_path_factory.mktemp("built")
    export_dir = _write_export(
        base_dir / "export", TRUNCATED_LINE, json.dumps(review("r8", date="soon"))
    )
    cli.main(
        [
            "build",
            export_dir,
            str(base_dir / "warehouse"),
            "--field",
            "member_since=joined",
        ]
    )
    return Warehouse(spark, str(base_dir / "warehouse"))


def test_build_loads_export_files_into_star_schema(spark, built):
    assert_rows_equal(
        JOBS["vw_business_performance_summary"](spark, built.root), EXPECTED_SUMMARY
    )
    assert_rows_equal(built.read(schemas.DIM_STATE), [(1, "AA", "Alm, Upper", "North")])
    assert_rows_equal(built.read(schemas.BRIDGE), [("b1", 1), ("b1", 1)])
    assert_rows_equal(
        built.read(schemas.DIM_USER), [("u1", "Kim", date(2021, 5, 1), "", "None")]
    )
    hours = built.read(schemas.BRONZE[schemas.BUSINESS]).first().hours
    assert json.loads(hours) == HOURS


def test_all_facts_use_run_date_as_create_date(built):
    create_dates = {built.read(table).first().create_date for table in schemas.FACTS}
    assert len(create_dates) == 1 and (
        datetime.now(UTC).date() - create_dates.pop()
    ).days in (0, 1)


def test_bad_input_is_quarantined(built):
    quarantined_df = ingest.quarantined_lines(built, schemas.REVIEW)
    assert_rows_equal(
        quarantined_df.drop("line_id"), [("review-1.json", TRUNCATED_LINE)]
    )
    assert ingest.get_last_load_counts(built, schemas.REVIEW) == ingest.LoadCounts(
        4, 1, 3
    )
    invalid_dates_df = built.read(schemas.INVALID_REVIEW_DATES)
    assert_rows_equal(invalid_dates_df.select("review_id", "date"), [("r8", "soon")])


def test_silver_uses_predicate_pushdown_and_column_pruning(spark, built):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        Mart.open(session, built.root).derive(schemas.SILVER_BUSINESS)
    )
    assert (
        "bronze/business" in plan and "PushedFilters: [IsNotNull(review_count)]" in plan
    )
    assert "attributes" not in plan


def test_cli_commands_query_built_warehouse(spark, built, tmp_path, capsys):
    def run_and_read_output(*args):
        output_path = str(tmp_path / args[0])
        cli.main([*args, "--output", output_path])
        return spark.read.parquet(output_path)

    assert_rows_equal(
        run_and_read_output("sql", built.root, f"SELECT * FROM {schemas.SUMMARY_VIEW}"),
        EXPECTED_SUMMARY,
    )
    assert_rows_equal(
        run_and_read_output("run", "m_business_count", built.root), [("AA", "Alm", 1)]
    )
    slicers = ["review_year=2020,2021", "stars=4", "is_elite=false,null"]
    measure_args = [
        "--by",
        "region_name",
        *(f"--slicer={slicer}" for slicer in slicers),
    ]
    assert_rows_equal(
        run_and_read_output("measure", built.root, "review_count", *measure_args),
        [("North", 1)],
    )
    capsys.readouterr()
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["review_trend", "--strict"],
        ["review_trend", "--warehouse", "elsewhere"],
    ],
)
def test_run_rejects_unknown_jobs_and_unsupported_options(arguments):
    with pytest.raises(SystemExit, match=arguments[0]):
        cli.main(["run", arguments[0], "unused", *arguments[1:]])


def test_strict_mode_fails_on_malformed_line_before_writing(warehouse, tmp_path):
    mart = Mart(_write_export(tmp_path), warehouse, Settings(strict=True))
    assert ingest.load_export(mart, schemas.REVIEW) == ingest.LoadCounts(3, 0, 2)
    files_before = data_files(warehouse.root)
    _write_export(tmp_path, TRUNCATED_LINE)
    with pytest.raises(BadInputError, match="review-1.json"):
        ingest.load_export(mart, schemas.REVIEW)
    assert data_files(warehouse.root) == files_before


def test_failed_build_resumes_and_new_build_overwrites_it(spark, warehouse, tmp_path):
    export_dir = _write_export(tmp_path, json.dumps(review("r8", date="soon")))
    with pytest.raises(BadInputError, match="soon"):
        build.build_warehouse(
            spark, export_dir, warehouse.root, Settings(strict=True), "first"
        )
    committed_files = data_files(warehouse.root)
    assert warehouse.has(schemas.DIM_BUSINESS) and not warehouse.has(
        schemas.FACT_REVIEW
    )

    # Simulate the partial output of an interrupted write.
    partial_df = Mart.open(spark, warehouse.root).derive(schemas.FACT_REVIEW).limit(1)
    partial_df.write.partitionBy("review_yearmonth").parquet(
        warehouse.path(schemas.FACT_REVIEW)
    )
    counts = build.build_warehouse(spark, export_dir, warehouse.root, build_id="first")
    assert committed_files < data_files(warehouse.root)
    layers = [
        "raw/review",
        "raw/review (quarantined)",
        "bronze/review",
        "gold/fact_review",
    ]
    assert [counts[name] for name in layers] == [4, 0, 3, 2]
    assert_rows_equal(spark.table(schemas.SUMMARY_VIEW), EXPECTED_SUMMARY)

    assert (
        build.build_warehouse(spark, export_dir, warehouse.root, build_id="second")
        == counts
    )
    assert not committed_files & data_files(warehouse.root)
    assert_rows_equal(spark.table(schemas.SUMMARY_VIEW), EXPECTED_SUMMARY)


def test_reports_on_materialized_tables_match_reference_sql(
    spark, warehouse, awkward_dir
):
    build.run_stages(Mart(awkward_dir, warehouse, LANDED_SETTINGS))
    job_names = [
        "m_regional_avg_rating",
        "m_sliced_reviews",
        "region_drilldown",
        "elite_impact",
        "business_opening_hours",
        "top_useful_reviews",
    ]
    with started(spark, warehouse.root, job_names) as get_result:
        for name in job_names:
            assert_rows_equal(
                get_result(name).rows,
                run_sql(awkward_dir, get_query_sql(JOBS[name]))[1],
            )


def test_cutoff_requires_yyyy_mm_dd_format():
    with pytest.raises(ValueError):
        Settings(cutoff="20200101")
