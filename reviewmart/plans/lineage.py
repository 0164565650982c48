"""Line-level lineage: each export line's file, line number and the last layer it reaches."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.layers import bronze, gold, silver
from reviewmart.layers.mart import Mart
from reviewmart.schemas import Source
from reviewmart.sources import exports
from reviewmart.sources.table import Partitioning, Table

# The "malformed" partition acts as the quarantine and is the only one that retains the raw text.
LINE_LINEAGE = Table(
    "audit",
    "line_lineage",
    {
        "source": "string",
        "file_path": "string",
        "file_name": "string",
        "line_number": "bigint",
        "outcome": "string",
        "document_id": "string",
        "malformed_line": "string",
    },
    Partitioning("outcome"),
)


def refresh_line_lineage(mart: Mart) -> DataFrame:
    """Overwrite the lineage table from the NDJSON sources that have a configured path.

    ``outcome`` is blank, malformed, or the last layer the line's document reaches: raw, bronze,
    silver or gold. ``line_number`` is 1-based and includes blank lines.
    """
    paths = mart.settings.paths
    sources = [source for source in schemas.JSON_SOURCES if source.name in paths]
    if not sources:
        raise ValueError("give the path of at least one source")
    exports.validate_source_paths(mart.spark, mart.data_dir, sources, paths)

    def build_lineage(source: Source) -> DataFrame:
        lines = exports.with_line_numbers(
            exports.read_text(mart.spark, paths[source.name])
        )
        # Parse blank lines as empty documents so that they are not dropped.
        is_blank = exports.is_blank()
        updates = {
            "is_blank": is_blank,
            "line": F.when(is_blank, "{}").otherwise(F.col("line")),
        }
        flagged = lines.withColumns(updates)
        parsed = exports.parse_documents(flagged, source, mart.settings.field_names)
        return parsed.select(
            F.lit(source.name),
            "file_path",
            "file_name",
            "line_id",
            _classify_outcome(source, mart.cutoff(source)),
            source.key,
            "malformed_line",
        )

    lineage = reduce(DataFrame.union, map(build_lineage, sources)).toDF(
        *LINE_LINEAGE.columns
    )
    mart.warehouse.replace(LINE_LINEAGE, lineage, clustered=True)
    return mart.warehouse.read(LINE_LINEAGE)


def _classify_outcome(source: Source, cutoff: str) -> Column:
    in_bronze = bronze.in_scope(source, cutoff)
    in_silver = in_bronze & silver.is_usable(source)
    in_gold = in_silver & gold.has_join_keys(source)
    if source is schemas.REVIEW:
        in_gold &= gold.has_valid_date()
    return (
        F.when(F.col("is_blank"), "blank")
        .when(F.isnotnull("malformed_line"), "malformed")
        .when(in_gold, "gold")
        .when(in_silver, "silver")
        .when(in_bronze, "bronze")
        .otherwise("raw")
    )
