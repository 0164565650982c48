"""Tests for warehouse table overwrites, merges and incomplete write detection."""

import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewmart.errors import IncompleteTableError, SchemaMismatchError
from reviewmart.reports.monitoring import describe_stored
from reviewmart.sources.scratch import (
    ScratchSpace,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from reviewmart.sources.table import SINGLE_PARTITION, Partitioning, Table
from reviewmart.sources.warehouse import Warehouse
from tests.builders import data_files, make_df, write_rows
from tests.compare import assert_rows_equal

COLUMNS = {"key": "string", "month": "string", "amount": "bigint"}
MONTHLY_TABLE = Table("gold", "monthly", COLUMNS, Partitioning("month"), key=("key",))
SINGLE_PARTITION_TABLE = Table("gold", "whole", COLUMNS, SINGLE_PARTITION, key=("key",))
ROWS = [
    ("a", "2021-01", 1),
    ("a", "2021-01", 1),
    ("b", "2021-02", None),
    ("", "2021-03", 3),
]


def test_replace_overwrites_entire_table_in_dynamic_mode(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse = Warehouse(session, str(tmp_path))
    assert warehouse.replace(MONTHLY_TABLE, make_df(session, COLUMNS, ROWS)) == 4
    assert_rows_equal(warehouse.read(MONTHLY_TABLE), ROWS)
    assert warehouse.replace(MONTHLY_TABLE, make_df(session, COLUMNS, ROWS[3:])) == 1
    assert_rows_equal(warehouse.read(MONTHLY_TABLE), ROWS[3:])


@pytest.mark.parametrize(
    "columns",
    [
        "key string, month string",
        "month string, key string, amount bigint",
        "key string, month string, amount double",
    ],
)
def test_replace_rejects_schema_mismatch(spark, warehouse, columns):
    with pytest.raises(SchemaMismatchError):
        warehouse.replace(MONTHLY_TABLE, make_df(spark, columns, []))


def test_describe_stored_reports_schema_drift(spark, warehouse):
    warehouse.replace(SINGLE_PARTITION_TABLE, make_df(spark, COLUMNS, ROWS))
    altered_table = replace(
        SINGLE_PARTITION_TABLE,
        columns={"key": "string", "amount": "double", "added": "date"},
    )
    assert_rows_equal(
        describe_stored(warehouse, [altered_table]).drop(
            "table_name", "position", "row_count"
        ),
        [
            ("key", "string", "string", 0, True),
            ("amount", "double", "bigint", 1, False),
            ("added", "date", None, 4, False),
            ("month", None, "string", 0, False),
        ],
    )


def test_describe_stored_reports_schema_drift_in_single_file(spark, warehouse):
    warehouse.replace(MONTHLY_TABLE, make_df(spark, COLUMNS, ROWS))
    drifted_path = Path(warehouse.path(MONTHLY_TABLE)) / "month=2021-02" / "z z.parquet"
    write_rows(drifted_path, {"amount": "string", "extra": "double"}, [("many", None)])
    mismatches_df = describe_stored(warehouse, [MONTHLY_TABLE]).filter("NOT conforms")
    assert_rows_equal(
        mismatches_df.select("column_name", "stored_type", "row_count"),
        [("key", None, 1), ("amount", "string", 1), ("extra", "double", 1)],
    )


def test_read_raises_after_failed_write(spark, warehouse):
    warehouse.replace(SINGLE_PARTITION_TABLE, make_df(spark, COLUMNS, ROWS))
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "'2021-01' AS month", "1 DIV id AS amount"
    )
    with pytest.raises(PySparkException):
        warehouse.replace(SINGLE_PARTITION_TABLE, failing_df)
    with pytest.raises(IncompleteTableError):
        warehouse.read(SINGLE_PARTITION_TABLE)


@pytest.mark.parametrize("session", ["spark", "spread_out"])
@pytest.mark.parametrize(
    "table", [MONTHLY_TABLE, SINGLE_PARTITION_TABLE], ids=lambda table: table.name
)
def test_merge_inserts_updates_and_deletes_rows(request, tmp_path, table, session):
    spark = request.getfixturevalue(session)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(table, make_df(spark, COLUMNS, ROWS))
    keys_df = make_df(spark, "key string", [("a",), ("b",), ("new",)])
    incoming_rows = [("a", "2021-04", 5), ("new", "2021-04", 6)]
    warehouse.merge(table, keys_df, make_df(spark, COLUMNS, incoming_rows))
    assert_rows_equal(warehouse.read(table), [ROWS[3], *incoming_rows])
    warehouse.merge(
        table, keys_df.filter("key = 'new'"), make_df(spark, COLUMNS, ROWS[2:3])
    )
    assert_rows_equal(warehouse.read(table), [*ROWS[2:], incoming_rows[0]])
    warehouse.compact(table)
    assert_rows_equal(
        warehouse.read_files(table).select(*COLUMNS), [*ROWS[2:], incoming_rows[0]]
    )


def test_read_prunes_partitions(spark, warehouse):
    warehouse.replace(MONTHLY_TABLE, make_df(spark, COLUMNS, ROWS))
    february_df = warehouse.read(MONTHLY_TABLE, ["2021-02", "2021-02", "1999-01"])
    assert_rows_equal(february_df, [ROWS[2]])
    assert all("month=2021-02" in path for path in february_df.inputFiles())
    assert_rows_equal(warehouse.read(MONTHLY_TABLE, ["1999-01"]), [])


def test_merge_appends_files_and_compaction_rewrites_only_affected_partitions(
    spark, warehouse
):
    warehouse.replace(MONTHLY_TABLE, make_df(spark, COLUMNS, ROWS))
    original_files = data_files(warehouse.path(MONTHLY_TABLE))
    incoming_df = make_df(spark, COLUMNS, [("b", "2021-02", 9)])
    warehouse.merge(MONTHLY_TABLE, incoming_df.select("key"), incoming_df)
    assert original_files < data_files(warehouse.path(MONTHLY_TABLE))
    assert_rows_equal(warehouse.read(MONTHLY_TABLE, ["2021-02"]), incoming_df)
    assert_rows_equal(warehouse.read(MONTHLY_TABLE, ["2021-01"]), ROWS[:2])

    warehouse.compact(MONTHLY_TABLE)
    compacted_files = data_files(warehouse.path(MONTHLY_TABLE))
    assert {Path(path).parent.name for path in original_files - compacted_files} == {
        "month=2021-02"
    }
    assert not [path for path in compacted_files if "_pending" in path]
    warehouse.compact(MONTHLY_TABLE)
    assert data_files(warehouse.path(MONTHLY_TABLE)) == compacted_files


def test_superseded_files_from_previous_run_are_listed_and_retained(
    spark, warehouse, monkeypatch
):
    warehouse.replace(MONTHLY_TABLE, make_df(spark, COLUMNS, ROWS))
    warehouse.merge(MONTHLY_TABLE, None, make_df(spark, COLUMNS, ROWS))
    assert not warehouse.superseded(MONTHLY_TABLE)
    monkeypatch.setattr("reviewmart.sources.warehouse._written_in_this_run", set())
    warehouse.compact(MONTHLY_TABLE)
    (superseded_dir,) = warehouse.superseded(MONTHLY_TABLE)
    df = warehouse.read(MONTHLY_TABLE)
    assert data_files(superseded_dir) and not [
        path for path in df.inputFiles() if "_pending" in path
    ]
    assert_rows_equal(df, ROWS * 2)


def test_compaction_combines_small_files_up_to_target_size(spark, warehouse):
    rows = [(str(i), "2021-01", i) for i in range(200)]
    warehouse.replace(
        MONTHLY_TABLE, make_df(spark, COLUMNS, rows).repartition(8), clustered=True
    )
    warehouse.compact(MONTHLY_TABLE, rows_per_file=70)
    assert 1 < len(data_files(f"{warehouse.path(MONTHLY_TABLE)}/month=2021-01")) <= 3
    assert_rows_equal(warehouse.read(MONTHLY_TABLE), rows)


def test_compaction_failure_during_swap_does_not_lose_or_duplicate_rows(
    spark, warehouse, monkeypatch
):
    warehouse.replace(MONTHLY_TABLE, make_df(spark, COLUMNS, ROWS))
    incoming_df = make_df(spark, COLUMNS, [("b", "2021-01", 9)])
    warehouse.merge(MONTHLY_TABLE, incoming_df.select("key"), incoming_df)
    expected = warehouse.read(MONTHLY_TABLE).collect()

    def delete_partition_and_fail(*_):
        shutil.rmtree(f"{warehouse.path(MONTHLY_TABLE)}/month=2021-01")
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_overwrite_partitions", delete_partition_and_fail)
        warehouse.compact(MONTHLY_TABLE)
    assert_rows_equal(warehouse.read(MONTHLY_TABLE), expected)
    warehouse.compact(MONTHLY_TABLE)
    assert_rows_equal(warehouse.read_files(MONTHLY_TABLE).drop("file_path"), expected)


def test_failed_partition_overwrite_is_retryable_unless_partition_is_missing(
    spark, warehouse
):
    warehouse.replace(MONTHLY_TABLE, make_df(spark, COLUMNS, ROWS))
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "'2021-01' AS month", "1 DIV id AS amount"
    )
    with pytest.raises(PySparkException):
        warehouse.replace_partitions(MONTHLY_TABLE, failing_df)
    january_df = make_df(spark, COLUMNS, ROWS[:1])
    warehouse.replace_partitions(MONTHLY_TABLE, january_df)
    assert_rows_equal(warehouse.read(MONTHLY_TABLE), ROWS[1:])

    # Simulate a crash between deleting a partition and renaming its replacement into place.
    shutil.rmtree(f"{warehouse.path(MONTHLY_TABLE)}/month=2021-02")
    with pytest.raises(IncompleteTableError, match="2021-02"):
        warehouse.replace_partitions(MONTHLY_TABLE, january_df)


def test_scratch_scope_cleans_up_only_data_materialized_in_scope(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3), "earlier")
    with scratch_scope(spark):
        assert materialize(spark.range(5), "scoped").count() == 5
        assert list(checkpoint_dir.glob("reviewmart/*/scoped-*"))
    assert (
        not list(checkpoint_dir.glob("reviewmart/*/scoped-*")) and outer_df.count() == 3
    )


def test_scratch_space_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchSpace(spark, "probe") as scratch:
        saved = scratch.save(spark.range(5), total=F.sum("id"))
        assert saved.metrics == {"total": 10} and saved.rows.count() == 5
        assert list(checkpoint_dir.glob("reviewmart/probe-*"))
    assert checkpoint_dir.exists() and not list(
        checkpoint_dir.glob("reviewmart/probe-*")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
