"""Erase users from every stored layer, physically removing their rows from the data files.

Only partitions that reference an erased user are rewritten. Aggregates across users are left
unchanged. The feeds are external to the warehouse and are not modified, so a later change
reintroduces its user until the erasure is rerun. Rerunning is safe.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.concurrency import map_concurrently
from reviewmart.errors import IncompleteTableError
from reviewmart.functions.profiles import list_length
from reviewmart.incremental.upkeep import list_mutable_tables, list_obsolete_folders
from reviewmart.layers import gold
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.operators.sizing import broadcast_if_small, fits_broadcast
from reviewmart.plans.build import build_from_landed
from reviewmart.settings import Settings
from reviewmart.sources.landed import read_deletes
from reviewmart.sources.scratch import ScratchSpace
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import ROWS_PER_FILE, Warehouse

# Quarantined lines could not be parsed, so any token between quotes or commas may be an id.
_UNPARSED_COLUMNS = ("malformed_line", "content")


def erase_users(mart: Mart, user_ids: DataFrame) -> None:
    """Remove the users' profiles, reviews and quarantined lines, and their ids in friend lists.

    Raises if any table still references an erased user afterwards. Also raises if superseded
    folders from earlier runs remain, since they may contain the users' data. In that case, delete
    the paths listed in the error and rerun.
    """
    warehouse = mart.warehouse
    tables = [
        *list_mutable_tables(warehouse),
        *filter(warehouse.has, [schemas.DUPLICATE_USERS]),
    ]
    pii_tables = [
        table
        for table in tables
        if {"user_id", *_UNPARSED_COLUMNS} & set(table.columns)
    ]
    with ScratchSpace(mart.spark, "erasure") as scratch:
        erased = scratch.save(user_ids.toDF("named").dropna().distinct()).rows
        # Rows only need repartitioning into files after a shuffle join, not a broadcast join.
        rows_per_file = ROWS_PER_FILE
        if fits_broadcast(erased):
            erased, rows_per_file = F.broadcast(erased), None

        def erase_from(table: Table) -> None:
            references = _find_user_references(table, warehouse.read(table), erased)
            saved_references = scratch.save(
                references, partitions=F.collect_set("partition")
            )
            remove_references = partial(
                _remove_user_references, table, saved_references.rows, erased
            )
            warehouse.rewrite(
                table,
                saved_references.metrics["partitions"],
                remove_references,
                rows_per_file,
            )

        def find_remaining_references(table: Table) -> DataFrame:
            return _find_user_references(
                table, warehouse.read_files(table), erased
            ).select(F.lit(table.folder))

        map_concurrently(mart.spark, erase_from, pii_tables)
        if warehouse.has(schemas.FACT_USER):
            _recompute_friend_counts(warehouse)
        empty_df = mart.spark.range(0).select(F.lit(""))
        remaining = (
            reduce(
                DataFrame.union, map(find_remaining_references, pii_tables), empty_df
            )
            .distinct()
            .collect()
        )
    if failed_tables := sorted(folder for (folder,) in remaining):
        raise IncompleteTableError(f"{failed_tables} still name erased users")
    if obsolete_folders := list_obsolete_folders(warehouse):
        raise IncompleteTableError(
            f"the tables are clean; to finish the erasure, delete {obsolete_folders}"
        )


def _find_user_references(
    table: Table, rows: DataFrame, erased: DataFrame
) -> DataFrame:
    """Return one narrow row per occurrence of an erased user id in any searched column.

    Each holds the source row's ``partition``, a digest of each searched text column, and the id's
    ``position`` among the row's tokens, where the friend ids come first. The text itself is
    omitted, since a long list would be duplicated for each erased id in it.
    """
    token_arrays = []
    metadata_columns = {"partition": table.partitioning.value().cast("string")}
    for name in ("friends", *_UNPARSED_COLUMNS):
        if name in table.columns:
            tokens = F.split(name, "," if name == "friends" else '[,"]')
            token_arrays.append(
                F.coalesce(F.transform(tokens, lambda token: F.trim(token)), F.array())
            )
            metadata_columns[f"{name}_digest"] = _digest(name)
    if "user_id" in table.columns:
        token_arrays.append(F.array("user_id"))
    exploded_tokens = F.posexplode(F.concat(*token_arrays)).alias("position", "named")
    candidates = rows.withColumns(metadata_columns).select(
        *metadata_columns, exploded_tokens
    )
    return candidates.join(erased, "named", "left_semi").drop("named")


def _digest(column_name: str) -> Column:
    return F.unhex(F.sha2(column_name, 256))


def _remove_user_references(
    table: Table, found: DataFrame, erased: DataFrame, rows: DataFrame
) -> DataFrame:
    if "user_id" in table.columns:
        rows = lookup(rows, erased.toDF("user_id"), "user_id", "left_anti")
    for name in set(_UNPARSED_COLUMNS) & set(table.columns):
        join_key = f"{name}_digest"
        line_digests = broadcast_if_small(found.select(join_key).dropna().distinct())
        rows = lookup(
            rows.withColumn(join_key, _digest(name)),
            line_digests,
            join_key,
            "left_anti",
        )
    if "friends" in table.columns:
        join_key = "friends_digest"
        erased_positions = (
            found.dropna(subset=join_key)
            .groupBy(join_key)
            .agg(F.collect_set("position").alias("gone"))
        )
        joined = lookup(
            rows.withColumn(join_key, _digest("friends")),
            erased_positions,
            join_key,
            "left",
        )
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size("pieces") - 1), "gone"
        )
        retained_friends = F.transform(
            retained_positions, lambda position: F.col("pieces")[position]
        )
        friends = F.when(F.isnull("gone"), F.col("friends")).otherwise(
            F.array_join(retained_friends, ",")
        )
        rows = joined.withColumn("pieces", F.split("friends", ",")).withColumn(
            "friends", friends
        )
    rows = rows.select(*table.columns)
    return rows.distinct() if table is schemas.DIM_USER else rows


def _recompute_friend_counts(warehouse: Warehouse) -> None:
    """Rebuild the user fact from silver, since it has no friend lists. Keeps ``create_date``."""

    def rebuild_fact(fact: DataFrame) -> DataFrame:
        create_dates = fact.groupBy("user_id").agg(
            F.max("create_date").alias("create_date")
        )
        users = lookup(warehouse.read(schemas.SILVER_USER), create_dates, "user_id")
        return gold.fact_user(users, F.col("create_date"))

    table = schemas.FACT_USER
    partitions = warehouse.partitions_of(table, warehouse.read(table))
    warehouse.rewrite(table, partitions, rebuild_fact, rows_per_file=None)


def _control_totals(mart: Mart) -> DataFrame:
    audited_tables = {
        "raw_users": (mart.raw(schemas.USER), list_length("friends")),
        "raw_reviews": (mart.raw(schemas.REVIEW), "useful"),
        schemas.FACT_USER.name: (mart[schemas.FACT_USER], "friends_count"),
        schemas.FACT_REVIEW.name: (mart[schemas.FACT_REVIEW], "useful"),
    }
    totals = (
        rows.agg(F.lit(name), F.count("*"), F.coalesce(F.sum(measure), F.lit(0)))
        for name, (rows, measure) in audited_tables.items()
    )
    return reduce(DataFrame.union, totals).toDF(
        "table_name", "rows_after", "control_total"
    )


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Erase the users in the delete feed and return the main tables' row counts before and after.

    ``control_total`` is the sum of the remaining friend counts or useful votes. If the warehouse
    has no raw layer yet, it is built first.
    """
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    if not mart.warehouse.has(schemas.RAW[schemas.USER]):
        if any(map(mart.warehouse.has, schemas.FACTS)):
            raise IncompleteTableError(
                "erasure needs a warehouse with a raw layer of its own"
            )
        build_from_landed(mart)
    count_literals = [
        F.lit(value) for row in _control_totals(mart).collect() for value in row[:2]
    ]
    erase_users(
        mart, read_deletes(spark, data_dir, schemas.USER).select(schemas.USER.key)
    )
    rows_before = (
        F.create_map(*count_literals)[F.col("table_name")]
        .cast("bigint")
        .alias("rows_before")
    )
    return _control_totals(mart).select(
        "table_name", rows_before, "rows_after", "control_total"
    )
