"""Read per-file Parquet footer metadata. Spark's reader only exposes one schema for all files."""

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

_FILES_PER_TASK = 1000
_FOOTERS_SCHEMA = "table_name string, column_name string, stored_type string, rows bigint, nulls bigint"


def read_footers(
    spark: SparkSession, files: Sequence[tuple[str, str, Mapping[str, str]]]
) -> DataFrame:
    """Return statistics per file and column, given (table_name, URI, declared columns) tuples.

    The output columns are table_name, column_name, stored_type, rows and nulls. A declared column
    missing from a file has a null type, unless it is a partition column in the file's path. Footers
    are read on the executors, and a column is scanned only if the footer has no null count for it.
    """

    def count_nulls(file: pq.ParquetFile, name: str) -> int:
        row_groups = map(file.metadata.row_group, range(file.num_row_groups))
        chunks = [
            group.column(i) for group in row_groups for i in range(group.num_columns)
        ]
        chunk_stats = [
            chunk.statistics for chunk in chunks if chunk.path_in_schema == name
        ]
        if chunk_stats and all(
            stats is not None and stats.has_null_count for stats in chunk_stats
        ):
            return sum(stats.null_count for stats in chunk_stats)
        return sum(
            batch[name].null_count for batch in file.iter_batches(columns=[name])
        )

    def read_stats(
        table_name: str, uri: str, declared_types: Mapping[str, str]
    ) -> Iterator[tuple]:
        fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with pq.ParquetFile(path, filesystem=fs) as file:
            row_count = file.metadata.num_rows
            file_schema = file.schema_arrow
            for field in file_schema:
                dtype = from_arrow_type(
                    field.type, prefer_timestamp_ntz=True
                ).simpleString()
                yield table_name, field.name, dtype, row_count, count_nulls(
                    file, field.name
                )
        for name in declared_types.keys() - file_schema.names:
            is_partition_col = f"/{name}=" in unquote(uri)
            dtype, null_count = (
                (declared_types[name], 0) if is_partition_col else (None, row_count)
            )
            yield table_name, name, dtype, row_count, null_count

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * 3 + [pa.int64()] * 2
        names = [column.split()[0] for column in _FOOTERS_SCHEMA.split(", ")]
        for file in (row for batch in batches for row in batch.to_pylist()):
            columns = zip(
                *read_stats(file["table_name"], file["uri"], dict(file["declared"]))
            )
            yield pa.record_batch(list(map(pa.array, columns, types)), names)

    utf8 = pa.string()
    schema = pa.schema(
        {"table_name": utf8, "uri": utf8, "declared": pa.map_(utf8, utf8)}
    )
    manifest = pa.Table.from_pylist(
        [dict(zip(schema.names, file)) for file in files], schema
    )
    num_tasks = len(files) // _FILES_PER_TASK + 1
    return (
        spark.createDataFrame(manifest)
        .repartition(num_tasks, "uri")
        .mapInArrow(process_partition, _FOOTERS_SCHEMA)
    )
