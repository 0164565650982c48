"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the other
tables. All but the last return the columns of ``documents`` and drop any extra columns.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_id
from reviewmart.llm.decontamination import find_leaks
from reviewmart.llm.jaccard_join import group_near_duplicates
from reviewmart.llm.packing import tokenize_and_chunk, pack_chunks
from reviewmart.llm.quality_rules import assess_quality
from reviewmart.llm.queries import read_benchmark, read_documents, get_tokenizer_path
from reviewmart.llm.secret_scan import redact_secrets
from reviewmart.llm.tasks import IntermediateTables
from reviewmart.operators.joins import lookup
from reviewmart.operators.sizing import broadcast_if_small
from reviewmart.sources.scratch import scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null or empty text. Does not deduplicate."""
    return (
        assess_quality(_select_document_columns(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Rows with a null ID are dropped, and duplicate IDs resolve to the row that sorts last. Texts
    with no words are never treated as near-duplicates.
    """
    deduplicated = deduplicate_by_id(_select_document_columns(docs))
    return _exclude_documents(
        deduplicated,
        group_near_duplicates(deduplicated).filter("doc_id != component_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage, and all rows with the same ID (null-safe)."""
    documents = _select_document_columns(docs)
    return _exclude_documents(
        documents, find_leaks(documents, read_benchmark(spark, sf_dir))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(_select_document_columns(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token IDs, their checksum and its position in a sequence.

    Null IDs are dropped, duplicate IDs are deduplicated, and null text yields a single end token.
    """
    chunks = tokenize_and_chunk(docs, get_tokenizer_path())
    packed = pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*(name for name in packed.columns if name != "ids"), "ids")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    intermediates = IntermediateTables(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    previous_output = None
    for _, stage in STAGES:
        with scratch_scope(spark):
            stage_output = intermediates.save(stage(spark, docs, sf_dir))
        if previous_output:
            intermediates.discard(previous_output)
        docs = stage_output.rows
        previous_output = stage_output
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(F.col(name).cast(data_type) for name, data_type in DOCUMENT_COLUMNS.items())
    )


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id``, broadcasting small ID sets to avoid shuffling the text."""
    excluded_ids = broadcast_if_small(excluded_docs.select("doc_id").distinct())
    return lookup(docs, excluded_ids, "doc_id", "left_anti")
