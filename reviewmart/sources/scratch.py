"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result truncates lineage in iterative jobs, survives executor loss, and gives the
optimizer accurate size statistics for the next join.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reviewmart.sources.files import FileSystemClient

_active_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="reviewmart-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{_local_folder().name}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the active scratch scope or the scratch root."""
    parent_dir = _active_scope.get() or f"{get_scratch_root(spark)}/reviewmart"
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created inside the ``with`` block on exit.

    DataFrames are lazy and may depend on that data, so write or collect them inside the block.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
        FileSystemClient(spark, scope_dir).remove(scope_dir)


@dataclass(frozen=True, eq=False)
class MaterializedResult:
    """A DataFrame backed by scratch files, and the metrics observed while writing it."""

    rows: DataFrame
    metrics: dict[str, Any]


class ScratchSpace:
    """Storage for the intermediate results of one computation.

    When used as a context manager, it deletes the files on exit. Otherwise they are retained so
    lazily evaluated DataFrames can still read them.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._root = new_scratch_path(spark, prefix)
        self._paths: dict[MaterializedResult, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        FileSystemClient(self._spark, self._root).remove(self._root)

    def save(self, rows: DataFrame, /, **metrics: Column) -> MaterializedResult:
        """Materialize a DataFrame and compute the named aggregate metrics in the same pass."""
        path = f"{self._root}/{uuid.uuid4().hex}"
        observation = Observation()
        if metrics:
            rows = rows.observe(
                observation, *(expr.alias(name) for name, expr in metrics.items())
            )
        rows.write.parquet(path)
        materialized_df = self._spark.read.schema(rows.schema).parquet(path)
        result = MaterializedResult(materialized_df, observation.get if metrics else {})
        self._paths[result] = path
        return result

    def read_together(self, results: list[MaterializedResult]) -> DataFrame:
        """Read multiple materialized results with the same schema in a single scan."""
        reader = self._spark.read.schema(results[0].rows.schema)
        return reader.parquet(*(self._paths[result] for result in results))

    def discard(self, result: MaterializedResult) -> None:
        """Delete a result saved by this instance. It must not be read afterwards."""
        FileSystemClient(self._spark, self._root).remove(self._paths.pop(result))


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, to avoid recomputing it on reuse."""
    return ScratchSpace(rows.sparkSession, prefix).save(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
