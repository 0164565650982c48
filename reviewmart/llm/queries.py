"""Jobs that run the corpus operators on a directory of tables, using production parameters.

The directory contains ``documents.parquet``, ``labels.parquet`` (doc_id, quality, toxic) and
``benchmark.parquet`` (item_id, text). Where an operator returns texts or token ids, its job
returns their digest instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.decontamination import flag_contaminated
from reviewmart.llm.jaccard_join import group_near_duplicates
from reviewmart.llm.language_model import train_language_model
from reviewmart.llm.packing import tokenize_and_chunk, pack_chunks
from reviewmart.llm.perplexity_filter import classify_by_perplexity
from reviewmart.llm.quality_rules import METRIC_COLUMNS, assess_quality
from reviewmart.llm.repeated_bytes import remove_repeated_bytes
from reviewmart.llm.repeated_passages import remove_repeated_passages
from reviewmart.llm.secret_scan import find_secrets
from reviewmart.llm.toxicity import train_toxicity_model

_BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: $TOKENIZER_DIR)."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the matching items."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify documents by perplexity, using those labelled good as the trusted set."""
    trusted = read_labels(spark, data_dir).filter("quality = 1")
    return classify_by_perplexity(read_documents(spark, data_dir), trusted).drop(
        "trusted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6 of 7 folds.

    ``base_score`` is a unigram baseline with add-one smoothing, which the model should outperform
    on the held-out fold.
    """
    docs = read_documents(spark, data_dir)
    held_out = _fold_id(7) == 2
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return per-document counts and digests."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte windows repeated in the corpus; return per-document counts and digests."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*_BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _fold_id(3) == 1
    model = train_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.size("hits").cast("bigint").alias("n_hits"),
        "evidence",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), get_tokenizer_path(tokenizer_dir)
    )
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count (five-word shingles, Jaccard threshold 0.75)."""
    return group_near_duplicates(read_documents(spark, data_dir), count_links=True)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", *METRIC_COLUMNS
    )


def _fold_id(n_folds: int) -> Column:
    """Assign folds by CRC32 of doc_id, so other tools can reproduce them. Null ids get fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(0))
