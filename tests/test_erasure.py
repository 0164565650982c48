"""Test user erasure, including its shuffles and intermediate storage. All IDs are synthetic."""

import pytest
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.errors import IncompleteTableError
from reviewmart.incremental.erasure import erase_users
from reviewmart.layers.mart import Mart
from reviewmart.sources import warehouse as storage
from reviewmart.sources.scratch import ScratchSpace
from tests.builders import make_df, review, user
from tests.compare import assert_rows_equal
from tests.runs import get_physical_plan


def _erase(warehouse, user_ids):
    user_ids_df = make_df(
        warehouse.spark, "user_id string", [(user_id,) for user_id in user_ids]
    )
    erase_users(Mart(warehouse.root, warehouse), user_ids_df)


@pytest.mark.parametrize("session", ["spark", "spread_out"])
def test_long_friend_list_is_not_materialized_per_erased_friend(
    request, tmp_path, monkeypatch, session
):
    spark = request.getfixturevalue(session)
    table = schemas.SILVER_USER
    warehouse = storage.Warehouse(spark, str(tmp_path))
    friend_ids = [f"friend{i:016}" for i in range(1000)]
    friends_by_user = {
        "many": ", ".join(friend_ids),
        "odd": f", {friend_ids[1]} ,a,a,{friend_ids[1]},",
        "none": None,
    }
    users = [
        user(user_id, friends=friends) for user_id, friends in friends_by_user.items()
    ]
    users += [user(friend_ids[3], friends="a, b"), user("alike", friends="a, b")]
    warehouse.replace(table, make_df(spark, table.columns, users))
    original_save, saved_sizes = ScratchSpace.save, []

    def save_and_record_size(scratch, df, **metrics):
        size = F.sum(F.length(F.to_json(F.struct(*df.columns))))
        saved = original_save(scratch, df, size=size, **metrics)
        saved_sizes.append(saved.metrics["size"])
        return saved

    monkeypatch.setattr(ScratchSpace, "save", save_and_record_size)
    _erase(warehouse, friend_ids[1::2])
    assert_rows_equal(
        warehouse.read(table).select("user_id", "friends"),
        [
            ("many", ", ".join(friend_ids[::2])),
            ("odd", ",a,a,"),
            ("none", None),
            ("alike", "a, b"),
        ],
    )
    assert sum(saved_sizes) < 5 * len(friends_by_user["many"])


def test_review_erasure_avoids_shuffle_and_compaction_shuffles_once(
    spark, warehouse, monkeypatch
):
    table = schemas.SILVER_REVIEW
    reviews = [review(f"r{i}", user_id=f"u{i % 10}") for i in range(100)]
    warehouse.replace(
        table, make_df(spark, table.columns, reviews).repartition(4), clustered=True
    )
    original_writer = storage._writer
    shuffle_counts = []

    def spy_writer(table, df, overwrite):
        shuffle_counts.append(get_physical_plan(df).count("Exchange hashpartitioning"))
        return original_writer(table, df, overwrite)

    monkeypatch.setattr(storage, "_writer", spy_writer)
    warehouse.compact(table)
    assert sum(shuffle_counts) == 1
    shuffle_counts.clear()
    _erase(warehouse, ["u0"])
    assert shuffle_counts == [0, 0]
    remaining_reviews = [row for row in reviews if row["user_id"] != "u0"]
    assert_rows_equal(
        warehouse.read(table), make_df(spark, table.columns, remaining_reviews)
    )


def test_interrupted_erasure_completes_on_retry(spark, warehouse, monkeypatch):
    table = schemas.SILVER_REVIEW
    only_review_in_partition = review("r3", user_id="gone", date="2022-01-01 00:00:00")
    reviews = [review("r1"), review("r2", user_id="gone"), only_review_in_partition]
    warehouse.replace(table, make_df(spark, table.columns, reviews))

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage.Warehouse, "_overwrite_partitions", raise_storage_error)
        _erase(warehouse, ["gone"])
    _erase(warehouse, ["gone"])
    assert_rows_equal(warehouse.read_files(table).select("review_id"), [("r1",)])


def test_raises_if_table_still_references_erased_user(spark, warehouse, monkeypatch):
    row_by_table = {
        schemas.SILVER_REVIEW: review("r1"),
        schemas.SILVER_USER: user("u1", friends="gone"),
    }
    for table, row in row_by_table.items():
        warehouse.replace(table, make_df(spark, table.columns, [row]))
    monkeypatch.setattr(storage.Warehouse, "rewrite", lambda *_: None)
    with pytest.raises(IncompleteTableError, match=r"\['silver/user'\] still name"):
        _erase(warehouse, ["gone"])
