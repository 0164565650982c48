"""Read and parse the site's export: NDJSON for businesses, reviews and users, and CSV for states.

A source is either a set of text files or a ``<source>_lines.parquet`` table with one row per line.
Text files are read from the source's configured path, or else discovered in the input directory by
source name, such as ``review-0001.json`` or ``states.csv``. Both formats are read as (line_id,
file_name, line) rows and share the same parsing logic.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.errors import BadInputError
from reviewmart.functions.records import json_value, parse_csv_record, parse_json_object
from reviewmart.operators.joins import lookup
from reviewmart.operators.sizing import broadcast_if_small
from reviewmart.schemas import JSON_SOURCES, LINE_COLUMNS, SOURCES, STATE, Source
from reviewmart.sources.files import FileSystemClient
from reviewmart.sources.landed import read_parquet
from reviewmart.sources.scratch import materialize

STATE_HEADER = "Name,Abbreviation,Region"

_MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"
# These are compared with the cutoff as strings, so numbers and objects must not be coerced to text.
_DATE_FIELDS = ("date", "member_since")


def read_lines(
    spark: SparkSession,
    input_dir: str,
    source: Source,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all lines of a source's export. For text files, ``line_id`` is a 1-based line number."""
    text_df = _scan_text_files(spark, input_dir, source, paths)
    if text_df is None:
        return read_parquet(spark, _lines_parquet_path(input_dir, source), LINE_COLUMNS)
    return with_line_numbers(text_df).select(*LINE_COLUMNS)


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to a text scan, returning (file_path, file_name, line_id, line).

    Large files are read as independent splits, so a first pass counts the lines in each split to
    compute its offset. Split size depends on the cores currently available, so the minimum
    partition count is pinned for the session. The query fails if a later scan still produces
    different splits.
    """
    spark = text_df.sparkSession
    if spark.conf.get(_MIN_PARTITIONS_CONFIG_KEY, None) is None:
        spark.conf.set(
            _MIN_PARTITIONS_CONFIG_KEY, spark.sparkContext.defaultParallelism
        )
    split_key = ["file_path", "file_block_start"]
    lines = text_df.select(
        *(f"_metadata.{name}" for name in (*split_key, "file_name")),
        F.monotonically_increasing_id().alias("place"),
        F.rtrim("value", F.lit("\r")).alias("line"),
    )
    splits = lines.groupBy(*split_key).agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    splits = materialize(splits.withColumn("last_number", running_total), "splits")
    line_id_sql = """if(last - place BETWEEN 0 AND size - 1, last_number - (last - place),
                   raise_error(file_path || ' was split differently when it was read again'))"""
    joined = lookup(lines, broadcast_if_small(splits), split_key, "left")
    return joined.selectExpr(
        "file_path", "file_name", f"{line_id_sql} AS line_id", "line"
    )


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, glob pattern or directory recursively, with LF as the only line separator."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def validate_source_paths(
    spark: SparkSession,
    input_dir: str,
    sources: Iterable[Source],
    paths: Mapping[str, str],
) -> None:
    """Raise if a file matches multiple sources or ``paths`` names an unknown source."""
    if unknown_sources := set(paths) - {source.name for source in SOURCES}:
        raise ValueError(f"there are no sources {sorted(unknown_sources)}")
    source_by_path: dict[str, Source] = {}
    for source in sources:
        text_df = _scan_text_files(spark, input_dir, source, paths)
        for path in () if text_df is None else text_df.inputFiles():
            if (existing := source_by_path.setdefault(path, source)) is not source:
                raise BadInputError(
                    f"{path} is given both as {existing.name} and as {source.name}"
                )


def _lines_parquet_path(input_dir: str, source: Source) -> str:
    return f"{input_dir}/{source.name}_lines.parquet"


def _scan_text_files(
    spark: SparkSession, input_dir: str, source: Source, paths: Mapping[str, str] | None
) -> DataFrame | None:
    if paths and source.name in paths:
        return read_text(spark, paths[source.name])
    if FileSystemClient(spark, input_dir).exists(
        _lines_parquet_path(input_dir, source)
    ):
        return None
    if source is STATE:
        return read_text(spark, f"{input_dir}/*{source.name}*.csv*")
    text_df = read_text(spark, f"{input_dir}/*{source.name}*.json*")
    for name in (path.rpartition("/")[2] for path in text_df.inputFiles()):
        if sum(candidate.name in name for candidate in JSON_SOURCES) > 1:
            raise BadInputError(
                f"the name {name} fits several sources; give each source its path"
            )
    return text_df


def stream_lines(
    spark: SparkSession, inbox_dir: str, bytes_per_batch: int = 2**36
) -> DataFrame:
    """Stream (file_name, line) rows from text files as they are moved into ``inbox_dir``."""
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.text(inbox_dir).selectExpr("_metadata.file_name", "value AS line")


def is_blank() -> Column:
    """Check whether a line is empty or all spaces. Blank lines are skipped, never rejected."""
    return F.trim("line") == ""


def is_malformed() -> Column:
    """Check whether a line is neither blank nor one JSON object. Cheaper than extracting fields."""
    return ~is_blank() & parse_json_object(F.col("line"), {}).isNull()


def parse_documents(
    lines: DataFrame, source: Source, field_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the NDJSON ``line`` column into ``malformed_line`` and the source's columns.

    ``malformed_line`` is null for valid documents and holds the raw text otherwise. Unknown fields
    are ignored. Missing fields and invalid numeric values become null. Objects in a string field,
    such as a business's hours, are kept as JSON strings. Each column is read from the field of the
    same name unless overridden in ``field_names``.
    """
    document = F.col("document")
    read_schema = {}
    columns = []
    for name, dtype in source.columns.items():
        field = (field_names or {}).get(name, name)
        if dtype == "string" and name not in _DATE_FIELDS:
            read_schema[field], value = "string", document[field]
        else:
            read_schema[field], value = "variant", json_value(document[field], dtype)
        columns.append(value.alias(name))
    return (
        lines.filter(~is_blank())
        .withColumn("document", parse_json_object(F.col("line"), read_schema))
        .select(
            "*",
            F.when(document.isNull(), F.col("line")).alias("malformed_line"),
            *columns,
        )
        .drop("line", "document")
    )


def parse_states(lines: DataFrame) -> DataFrame:
    """Parse the states CSV, skipping headers and empty lines and preserving field values as is."""
    line = F.col("line")
    records = lines.filter(~line.isin("", STATE_HEADER))
    return records.select(*parse_csv_record(line, list(STATE.columns)))
