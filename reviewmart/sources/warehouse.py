"""Read and write the declared tables under a single root directory.

Tables are plain Parquet. A table is complete once its directory contains a completion marker, which
is written after the data and deleted with it on overwrite. Merges are merge-on-read: new rows and
delete keys are stored separately and applied at read time until the table is compacted.
Each table supports one writer at a time. Files superseded by a compaction are deleted if this run
wrote them, and are otherwise listed for the warehouse's owner to delete.
"""

import json
import logging
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from reviewmart.errors import IncompleteTableError, StaleTableError
from reviewmart.operators.joins import lookup
from reviewmart.operators.sizing import get_broadcast_limit, estimate_broadcast_size
from reviewmart.sources.files import FileSystemClient
from reviewmart.sources.scratch import new_scratch_path
from reviewmart.sources.table import SINGLE_PARTITION, Table, to_ddl

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 2_000_000

# Tables are mostly text and random IDs, which zstd compresses much better than the default codec.
_COMPRESSION = "zstd"

# Streams never pause for a compaction job, so compact automatically past this many pending merges.
_MAX_PENDING_MERGES = 100

# (streaming query ID, monotonically increasing batch ID)
StreamBatchId = tuple[str, int]

_written_in_this_run: set[str] = set()


@dataclass(frozen=True)
class CompletionMarker:
    """Metadata stored in a table's completion marker.

    Attributes:
        write_id: Unique ID of this write of the table. Merges do not change it.
        row_count: Row count at write time, excluding later merges and appends.
        build_id: ID of the build that wrote the table, if any.
        inputs: Write IDs of the upstream tables, keyed by folder; None if not materialized.
        cutoff: Earliest document date the table covers.
        merges: Directory names of the merges awaiting compaction, oldest first.
        key_bytes: Estimated size of the delete keys in those merges.
        staged: Partitions of an in-progress rewrite, mapped to their target file counts, if set.
        stage: Name of the staging directory for those partitions.
        deliveries: Last batch ID merged from each streaming query.
    """

    write_id: str
    row_count: int
    build_id: str | None = None
    inputs: Mapping[str, str | None] = field(default_factory=dict)
    cutoff: str | None = None
    merges: Collection[str] = ()
    key_bytes: int = 0
    staged: Mapping[str, int | None] = field(default_factory=dict)
    stage: str | None = None
    deliveries: Mapping[str, int] = field(default_factory=dict)


class Warehouse:
    """Table storage under ``root``, which defaults to a new directory in shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self._files = FileSystemClient(spark, self.root)

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.folder}"

    def has(self, table: Table) -> bool:
        """Return whether the table exists and is complete."""
        return self._files.exists(self._marker(table.folder))

    def completion(self, table: Table) -> CompletionMarker:
        """Return the latest marker revision of a complete table."""
        if not self.has(table):
            raise IncompleteTableError(f"{self.path(table)} is missing or unfinished")
        return self._read_marker(self._marker(table.folder, self._revisions(table)))

    def write_id(self, folder: str) -> str | None:
        """Return the write ID of the table in ``folder``, or None if missing or incomplete."""
        marker_path = self._marker(folder)
        return (
            self._read_marker(marker_path).write_id
            if self._files.exists(marker_path)
            else None
        )

    def changed_inputs(self, marker: CompletionMarker) -> list[str]:
        """Return the upstream tables that have been overwritten since the table was built."""
        return [
            name
            for name, write_id in marker.inputs.items()
            if self.write_id(name) != write_id
        ]

    def require_current(self, table: Table) -> CompletionMarker:
        """Return the marker, or raise if an input was overwritten, to avoid mixing two builds."""
        marker = self.completion(table)
        if changed := self.changed_inputs(marker):
            raise StaleTableError(
                f"{self.path(table)} is older than its inputs {changed}"
            )
        return marker

    def note(self, table: Table, **updates: Any) -> None:
        """Update marker fields in a new revision file, as few stores support atomic overwrites."""
        updated_marker = replace(self.completion(table), **updates)
        self._write_marker(table, updated_marker, self._revisions(table) + 1)

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table's current rows. If ``partitions`` is given, no others are listed or read."""
        state = self.require_current(table)
        rows = self._scan(table, self.path(table), partitions)
        if state.staged:
            unstaged = rows.filter(
                ~table.partitioning.stored_value().isin(*state.staged)
            )
            rows = unstaged.union(
                self._scan(table, self._pending(table, state.stage), partitions)
            )
        rows = rows.selectExpr(*table.columns)
        if not state.merges:
            return rows

        inserts, delete_keys = self._merged(table, state)
        if partitions is not None:
            inserts = inserts.filter(
                table.partitioning.value().cast("string").isin(*partitions)
            )
        tombstones = delete_keys.toDF(
            *(f"_removed_{name}" for name in delete_keys.columns)
        )
        key_conditions = [F.expr(f"{name} <=> _removed_{name}") for name in table.key]
        is_superseded = [*key_conditions, F.col("_merge") < F.col("_removed__merge")]
        versions = rows.withColumn("_merge", F.lit(0)).union(inserts)
        return versions.join(tombstones, is_superseded, "left_anti").drop("_merge")

    def read_files(self, table: Table) -> DataFrame:
        """Read a table's base files with a ``file_path`` column, ignoring pending merges."""
        self.completion(table)
        return self._scan(table, self.path(table)).select("*", "_metadata.file_path")

    def partitions_of(self, table: Table, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``. As time periods, they are few."""
        partition_value = table.partitioning.value().cast("string")
        return [row[0] for row in rows.select(partition_value).distinct().collect()]

    def replace(
        self, table: Table, rows: DataFrame, clustered: bool = False, **metadata: Any
    ) -> int:
        """Create or overwrite a table, store ``metadata`` in its marker and return the row count.

        Set ``clustered`` to skip the shuffle when each task already covers only a few partitions.
        """
        metrics = Observation()
        observed = _prepare_for_write(table, rows, clustered).observe(
            metrics, F.count("*").alias("rows")
        )
        _writer(table, observed, "static").mode("overwrite").parquet(self.path(table))
        marker = CompletionMarker(uuid.uuid4().hex, metrics.get["rows"], **metadata)
        self._write_marker(table, marker)
        logger.info("wrote %d rows to %s", marker.row_count, table.folder)
        return marker.row_count

    def create_if_missing(self, table: Table, **metadata: Any) -> None:
        """Create an empty table if none exists, for jobs that only append or merge."""
        if not self.has(table):
            self.replace(table, table.empty(self.spark), clustered=True, **metadata)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table."""
        self.rewrite(table)
        _writer(table, _prepare_for_write(table, rows), "static").mode(
            "append"
        ).parquet(self.path(table))

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Those listed in ``partitions`` are overwritten even if they receive no rows.
        """
        state = self.completion(table)
        if state.merges or state.staged:
            raise IncompleteTableError(f"{self.path(table)} must be compacted first")
        with self._guarded_swap(table):
            self._overwrite_partitions(
                table, _prepare_for_write(table, rows), partitions
            )

    def merge(
        self,
        table: Table,
        delete_keys: DataFrame | None,
        rows: DataFrame,
        stream_batch: StreamBatchId | None = None,
    ) -> None:
        """Atomically delete all rows matching ``delete_keys`` and insert ``rows``.

        Only the changes are written. The merge is skipped if ``stream_batch`` was already merged.
        """
        table.check(rows)
        self._finish_rewrite(table)
        state = self.completion(table)
        if stream_batch and stream_batch[1] <= state.deliveries.get(
            stream_batch[0], -1
        ):
            return
        entries = rows.withColumn("_removes", F.lit(False))
        if delete_keys is not None:
            tombstones = delete_keys.select(*table.key, F.lit(True).alias("_removes"))
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        merge_name = _generate_unique_name()
        metrics = Observation()
        key_bytes = F.sum(
            F.when(F.col("_removes"), estimate_broadcast_size(table.key))
        ).alias("key_bytes")
        versioned = entries.withColumn("_merge", F.lit(len(state.merges) + 1))
        observed = versioned.observe(metrics, F.count("*").alias("entries"), key_bytes)
        observed.write.parquet(self._pending(table, merge_name))
        self.note(
            table,
            merges=(
                [*state.merges, merge_name] if metrics.get["entries"] else state.merges
            ),
            key_bytes=state.key_bytes + (metrics.get["key_bytes"] or 0),
            deliveries={
                **state.deliveries,
                **dict([stream_batch] if stream_batch else []),
            },
        )
        if len(state.merges) >= _MAX_PENDING_MERGES:
            self.rewrite(table)

    def compact(self, table: Table, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Apply pending merges and rewrite partitions that have too many small files."""
        self.rewrite(table, rows_per_file=rows_per_file)
        excess_files = F.count_distinct("file_path") - F.ceil(
            F.count("*") / rows_per_file
        )
        stats = (
            self.read_files(table)
            .groupBy(table.partitioning.stored_value())
            .agg(excess_files)
        )
        fragmented = [name for name, excess in stats.collect() if excess > 0]
        self.rewrite(table, fragmented, rows_per_file=rows_per_file)

    def rewrite(
        self,
        table: Table,
        partitions: Collection[str] = (),
        transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        rows_per_file: int | None = ROWS_PER_FILE,
    ) -> None:
        """Rewrite ``partitions`` and any with pending merges, then clean up superseded files.

        The new rows are staged first, and readers use the staged copy until it is committed. An
        interrupted run therefore never loses or duplicates rows, and the next run completes it.
        ``transform`` may modify or drop rows, but must not move them between partitions.

        Rows are shuffled once, into files of ``rows_per_file`` rows. If it is None, there is no
        shuffle and each task writes the rows it already holds.
        """
        self._finish_rewrite(table)
        state = self.completion(table)
        targets = set(partitions)
        if state.merges:
            inserts, delete_keys = self._merged(table, state)
            deleted_rows = lookup(
                self.read_files(table), delete_keys, table.key, "left_semi"
            )
            changed_rows = deleted_rows.select(*table.columns).union(
                inserts.drop("_merge")
            )
            targets.update(self.partitions_of(table, changed_rows))
        file_counts = dict.fromkeys(sorted(targets), 1 if rows_per_file else None)
        stage = _generate_unique_name()
        if targets:
            current = self.read(table, targets)
            if rows_per_file:
                row_counts = (
                    current.groupBy(table.partitioning.value().cast("string"))
                    .count()
                    .collect()
                )
                file_counts |= {
                    name: math.ceil(count / rows_per_file) for name, count in row_counts
                }
            writer = _writer(
                table,
                _prepare_for_write(table, transform(current), clustered=True),
                "static",
            )
            writer.parquet(self._pending(table, stage))
        if targets or state.merges:
            self.note(table, staged=file_counts, stage=stage, merges=[], key_bytes=0)
            self._finish_rewrite(table)
        for name in _written_in_this_run.intersection(self._superseded_names(table)):
            self._files.remove(self._pending(table, name))
            _written_in_this_run.remove(name)

    def superseded(self, table: Table) -> list[str]:
        """Return directories left by earlier runs that the table no longer references."""
        return [self._pending(table, name) for name in self._superseded_names(table)]

    def _superseded_names(self, table: Table) -> list[str]:
        state = self.completion(table)
        pending_dir = self._pending(table)
        names = (
            self._files.names_in(pending_dir) if self._files.exists(pending_dir) else []
        )
        return sorted(set(names) - {*state.merges, state.stage})

    def _finish_rewrite(self, table: Table) -> None:
        state = self.completion(table)
        if file_counts := state.staged:
            staged = self._scan(table, self._pending(table, state.stage)).select(
                *table.columns
            )
            self._overwrite_partitions(
                table,
                _repartition_for_file_count(table, staged, file_counts),
                file_counts,
            )
            self.note(table, staged={}, stage=None)

    def _scan(
        self, table: Table, path: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the Parquet files under ``path``, including the partition column."""
        columns = dict(table.columns)
        if table.partitioning:
            columns.setdefault(table.partitioning.column, "string")
        input_paths = (
            [path] if partitions is None else self._folders(table, path, partitions)
        )
        if not input_paths:
            return replace(table, columns=columns).empty(self.spark)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", path)
        return reader.parquet(*input_paths).selectExpr(*columns)

    def _merged(
        self, table: Table, state: CompletionMarker
    ) -> tuple[DataFrame, DataFrame]:
        """Return the pending inserts and delete keys, each with its ``_merge`` sequence number."""
        schema = to_ddl({**table.columns, "_merge": "int", "_removes": "boolean"})
        merge_paths = [self._pending(table, name) for name in state.merges]
        entries = self.spark.read.schema(schema).parquet(*merge_paths)
        delete_keys = entries.filter("_removes").select(*table.key, "_merge")
        if state.key_bytes <= get_broadcast_limit(self.spark):
            delete_keys = F.broadcast(delete_keys)
        return entries.filter("NOT _removes").drop("_removes"), delete_keys

    def _overwrite_partitions(
        self, table: Table, prepared: DataFrame, partitions: Collection[str]
    ) -> None:
        column = table.partitioning.column
        path = self.path(table)
        metrics = Observation()
        observed = prepared.observe(
            metrics, F.expr(f"collect_set(string({column})) AS filled")
        )
        _writer(table, observed, "dynamic").mode("overwrite").parquet(path)
        for folder in self._folders(
            table, path, set(partitions) - set(metrics.get["filled"])
        ):
            table.empty(self.spark).drop(column).write.mode("overwrite").parquet(folder)

    @contextmanager
    def _guarded_swap(self, table: Table) -> Iterator[None]:
        """Guard a partition overwrite, raising if an earlier failed run lost a partition.

        Spark replaces a partition by deleting it and then renaming the new one. A run that crashes
        in between leaves its partition manifest behind, which lets the next run detect the loss.
        """
        path = self.path(table)
        names = self._files.names_in(path)
        for stale_manifest in (name for name in names if name.endswith(".swap")):
            expected = json.loads(self._files.read_text(f"{path}/{stale_manifest}"))
            if missing := sorted(set(expected) - set(names)):
                raise IncompleteTableError(
                    f"{path} lost {missing} in a failed run; rebuild it"
                )
        manifest_path = f"{path}/_{uuid.uuid4().hex}.swap"
        self._files.create_text(
            manifest_path, json.dumps([name for name in names if "=" in name])
        )
        yield
        self._files.remove(manifest_path)

    def _folders(
        self, table: Table, path: str, partitions: Collection[str]
    ) -> list[str]:
        """Return the directories of the given partitions, skipping any that do not exist."""
        prefix = f"{path}/{table.partitioning.column}="
        return list(
            filter(self._files.exists, sorted({prefix + value for value in partitions}))
        )

    def _pending(self, table: Table, name: str = "") -> str:
        return f"{self.path(table)}/_pending/{name}"

    def _marker(self, folder: str, revision: int = 0) -> str:
        name = f"_revisions/{revision}.json" if revision else "_COMPLETE"
        return f"{self.root}/{folder}/{name}"

    def _revisions(self, table: Table) -> int:
        return self._files.count(f"{self.path(table)}/_revisions", "*.json")

    def _read_marker(self, path: str) -> CompletionMarker:
        return CompletionMarker(**json.loads(self._files.read_text(path)))

    def _write_marker(
        self, table: Table, marker: CompletionMarker, revision: int = 0
    ) -> None:
        path = self._marker(table.folder, revision)
        self._files.create_text(path, json.dumps(asdict(marker)))


def _generate_unique_name() -> str:
    name = uuid.uuid4().hex
    _written_in_this_run.add(name)
    return name


def _prepare_for_write(
    table: Table, rows: DataFrame, clustered: bool = False
) -> DataFrame:
    """Validate the schema and cluster rows by partition to avoid writing small files."""
    table.check(rows)
    if table.partitioning is None:
        return rows
    column = table.partitioning.column
    rows = rows.withColumn(column, table.partitioning.value())
    if clustered or table.partitioning is SINGLE_PARTITION:
        return rows
    # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
    return rows.hint("rebalance", column)


def _repartition_for_file_count(
    table: Table, rows: DataFrame, file_counts: Mapping[str, int | None]
) -> DataFrame:
    """Repartition so each table partition spans no more tasks than its file count, if set."""
    if None in file_counts.values():
        return _prepare_for_write(table, rows, clustered=True)
    count_map = F.create_map(
        *(F.lit(item) for entry in file_counts.items() for item in entry)
    )
    bucket = F.pmod(
        F.xxhash64(*table.columns), count_map[table.partitioning.stored_value()]
    )
    num_tasks = max(
        sum(file_counts.values()) - len(file_counts),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return _prepare_for_write(table, rows, clustered=True).repartition(
        num_tasks, table.partitioning.column, bucket
    )


def _writer(table: Table, rows: DataFrame, overwrite: str) -> DataFrameWriter:
    partition_columns = [table.partitioning.column] if table.partitioning else []
    if table.order:
        rows = rows.sortWithinPartitions(*partition_columns, *table.order)
    writer = rows.write.options(
        partitionOverwriteMode=overwrite, compression=_COMPRESSION
    )
    return writer.partitionBy(*partition_columns)
