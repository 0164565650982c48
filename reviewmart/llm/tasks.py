"""Helpers for running vectorized functions on size-bounded Arrow blocks in Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmart.sources.files import FileSystemClient
from reviewmart.sources.scratch import (
    MaterializedResult,
    ScratchSpace,
    get_scratch_root,
)

BLOCK_BYTES = 4 * 2**20

Columns = Mapping[str, Any]
BlockFunction = Callable[..., Iterable[Columns]]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_initialized_contexts: WeakSet = WeakSet()


def map_blocks(
    rows: DataFrame,
    func: BlockFunction,
    schema: str,
    by: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of whole rows, each with about ``block_bytes`` in column ``by``.

    ``func`` takes an Arrow record batch and yields mappings of ``schema`` column names to arrays.
    """
    batch_func = _wrap_batch_output(rows.sparkSession, func, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch[by]).to_numpy()
            for start, end in batch_ranges(sizes, block_bytes):
                yield from batch_func(batch[start:end])
        # Python workers are reused across tasks and would otherwise retain freed Arrow buffers.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    func: BlockFunction,
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. Callers must keep group sizes bounded."""
    table_func = _wrap_table_output(rows.sparkSession, func, schema)
    grouped = rows.repartition(n_partitions, *keys).groupBy(*keys)
    return grouped.applyInArrow(lambda group: table_func(group), schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: BlockFunction,
    schema: str,
    n_partitions: int,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by ``key`` and pass ``func`` both tables."""
    table_func = _wrap_table_output(left_df.sparkSession, func, schema)
    left_grouped, right_grouped = (
        df.repartition(n_partitions, key).groupBy(key) for df in (left_df, right_df)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        lambda left, right: table_func(left, right), schema
    )


def batch_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive (start, end) ranges by cumulative size.

    The total size of each range, excluding its last item, is below ``limit``.
    """
    batch_ids = (np.cumsum(sizes) - sizes) // limit
    offsets = [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(sizes)]
    return zip(offsets, offsets[1:])


class IntermediateTables(ScratchSpace):
    """Intermediate tables whose shuffle files are cleaned up as soon as the table is written.

    Tables are written to shared storage, so their shuffle files are never needed again, even after
    executor loss. Peak local disk usage is then that of the largest step, not the sum of all steps.
    """

    def save(self, rows: DataFrame, /, **metrics: Column) -> MaterializedResult:
        conf = rows.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().save(rows, **metrics)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ship_package_to_executors(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext, so executors do not need it installed."""
    sc = spark.sparkContext
    if sc in _initialized_contexts:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    # If the package was submitted as an archive, Spark has already distributed it.
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # Write outside any scratch scope so executors that start later can still fetch the archive.
        path = f"{get_scratch_root(spark)}/reviewmart/library-{uuid.uuid4().hex}.zip"
        FileSystemClient(spark, path).create(path, archive.getvalue())
        sc.addPyFile(path)
    _initialized_contexts.add(sc)


def _wrap_batch_output(
    spark: SparkSession, func: BlockFunction, schema: str
) -> Callable[..., Iterator[pa.RecordBatch]]:
    ship_package_to_executors(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda *args: (
        pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in func(*args)
    )


def _wrap_table_output(
    spark: SparkSession, func: BlockFunction, schema: str
) -> Callable[..., pa.Table]:
    batch_func = _wrap_batch_output(spark, func, schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda *args: pa.Table.from_batches(batch_func(*args), arrow_schema)
