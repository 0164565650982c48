"""A corpus-wide Kneser-Ney language model, trained in Spark and memory-mapped for scoring.

The model is unpruned and stores counts rather than probabilities, so training needs no join or
group-by on history, which would be skewed by words like "the". Every statistic is a sum that is
pre-aggregated within each block. Orders are counted from highest to lowest, in one pass each. An
n-gram that occurs c times contributes 1/c per occurrence to the statistics of the next lower
order, so it counts once in total.

Scoring needs no shuffle. Workers memory-map the arrays and share them through the page cache.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.corpus import Corpus, doc_id, text
from reviewmart.llm.exchange import (
    PAYLOAD_SCHEMA,
    SHARD_BYTES,
    Exchange,
    Records,
    summed_by_address,
)
from reviewmart.llm.hash_arrays import ShardedHashTable
from reviewmart.llm.kneser_ney import Discounts, NGrams, discounts
from reviewmart.llm.tasks import Columns, IntermediateTables, map_blocks
from reviewmart.sources.files import FileSystemClient
from reviewmart.sources.scratch import new_scratch_path

# Stored per n-gram: its own counts, then its statistics as a history for the next higher order.
_STATISTICS = ("occurrences", "count", "total", "mass")
_SUMMARY_COLUMNS = ("n1", "n2", "n3", "n4", "n_grams", "sum_of_counts", "n_tokens")
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


@dataclass(frozen=True)
class _NGramLevel:
    """The n-gram table for one order, with summary statistics aggregated over all shards."""

    arrays: ShardedHashTable
    summary: dict[str, int]

    @property
    def discounts(self) -> Discounts:
        return discounts([self.summary[name] for name in _SUMMARY_COLUMNS[:4]])

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0, *self.discounts])[np.minimum(counts, 3).astype(np.int64)]


@dataclass(frozen=True)
class LanguageModel:
    """A lightweight handle to a trained model whose counts are kept in shared storage."""

    orders: tuple[_NGramLevel, ...]

    @property
    def train_tokens(self) -> int:
        return self.orders[0].summary["n_tokens"]

    @property
    def vocabulary_size(self) -> int:
        return self.orders[0].summary["n_grams"]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each text without truncation. A null or empty text has only the end token.

        Every row is scored, including those with duplicate or null ids. Other columns are ignored.
        Empty input gives empty output.

        Returns:
            doc_id, n_tokens, n_known (tokens seen in training), ``score`` (log10 probability),
            ``perplexity`` and ``unigram_score``, a unigram baseline with add-one smoothing.
        """
        scores = map_blocks(
            docs.select(doc_id(), text()), self._score_block, _SCORES_SCHEMA
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )

    def _score_block(self, block: pa.RecordBatch) -> Iterator[Columns]:
        ngrams = NGrams.of(block["text"], len(self.orders))
        positions = ngrams.tokens
        probability = np.full(len(positions), 1 / (self.vocabulary_size + 1))
        total, mass = self._empty_history()
        for n, level in enumerate(self.orders, start=1):
            stats = dict(zip(_STATISTICS, level.arrays.lookup(ngrams.keys[n])))
            if n == 1:
                occurrences = stats["occurrences"][positions]
            count = stats["count"][positions]
            interpolated = count - level.discount(count) + mass * probability
            np.divide(interpolated, total, out=probability, where=total > 0)
            total = stats["total"][positions - 1]
            mass = stats["mass"][positions - 1]
        unigram_probability = (occurrences + 1) / (
            self.train_tokens + self.vocabulary_size + 1
        )
        yield {
            "doc_id": block["doc_id"],
            "n_tokens": ngrams.n_tokens,
            "n_known": ngrams.sum_by_text((occurrences > 0).astype(np.int64)),
            "unigram_score": ngrams.sum_by_text(np.log10(unigram_probability)),
            "score": ngrams.sum_by_text(np.log10(probability)),
        }

    def _empty_history(self) -> tuple[int, float]:
        """Return the total count and discount mass of the empty history shared by all unigrams."""
        summary = self.orders[0].summary
        n1, n2 = summary["n1"], summary["n2"]
        counts_of_counts = (n1, n2, summary["n_grams"] - n1 - n2)
        return summary["sum_of_counts"], float(
            np.dot(counts_of_counts, self.orders[0].discounts)
        )


def train_language_model(
    docs: DataFrame, order: int = 3, shard_bytes: int = SHARD_BYTES
) -> LanguageModel:
    """Train a model by counting all n-grams up to ``order``.

    Only ``text`` is read, and rows are not deduplicated. A model trained on empty input contains
    only the unknown token and assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    corpus = Corpus.measured(docs.select(text()))
    exchange = Exchange.for_text(spark, corpus.n_bytes, shard_bytes)
    root = new_scratch_path(spark, "language-model")
    fs = FileSystemClient(spark, root)
    levels = []
    higher_level = None
    summary_schema = ", ".join(f"{name} bigint" for name in _SUMMARY_COLUMNS)
    summary_aggs = {
        name: F.coalesce(F.sum(name), F.lit(0)) for name in _SUMMARY_COLUMNS
    }
    with IntermediateTables(spark, "n-gram-counts") as tables:
        for n in range(order, 0, -1):
            # Spark identifies fetched directories by basename only, so the name must be unique.
            level_dir = fs.qualified(f"{root}/{n}-grams-{uuid.uuid4().hex}")
            fs.make_folder(level_dir)
            hash_table = ShardedHashTable(level_dir, exchange.bits, len(_STATISTICS))
            payloads = map_blocks(
                corpus.rows,
                partial(_emit_ngram_counts, exchange, n, higher_level),
                PAYLOAD_SCHEMA,
            )
            write_shard = partial(_write_shard, hash_table)
            summaries = exchange.deliver(
                payloads, write_shard, summary_schema, summed_by_address
            )
            higher_level = _NGramLevel(
                hash_table, tables.save(summaries, **summary_aggs).metrics
            )
            hash_table.publish(spark)
            levels.append(higher_level)
    return LanguageModel(tuple(reversed(levels)))


def _emit_ngram_counts(
    exchange: Exchange, n: int, above: _NGramLevel | None, block: pa.RecordBatch
) -> Iterator[Columns]:
    ngrams = NGrams.of(block["text"], n if above is None else n + 1)
    positions = ngrams.tokens
    if above is None:
        records = {
            "address": ngrams.keys[n][positions],
            "occurrences": np.ones(len(positions), np.int64),
        }
    else:
        occurrences, count, _, _ = above.arrays.lookup(ngrams.keys[n + 1][positions])
        contributions = {name: np.zeros(len(ngrams.keys[n])) for name in _STATISTICS}
        contributions["occurrences"][positions] = 1
        contributions["count"][positions] = 1 / occurrences
        contributions["total"][positions - 1] = count / occurrences
        contributions["mass"][positions - 1] = above.discount(count) / occurrences
        nonzero_indices = np.flatnonzero(
            contributions["occurrences"] + contributions["total"]
        )
        columns = {"address": ngrams.keys[n], **contributions}
        records = {name: values[nonzero_indices] for name, values in columns.items()}
    yield exchange.post(summed_by_address(records))


def _write_shard(arrays: ShardedHashTable, records: Records) -> Iterator[Columns]:
    sums = summed_by_address(records)
    zeros = np.zeros(len(sums["address"]))
    count = np.rint(sums.get("count", sums["occurrences"]))
    # Round off floating-point error from summing fractions, which would make equal rows differ.
    total = np.rint(sums.get("total", zeros))
    mass = sums.get("mass", zeros).round(9)
    arrays.write_shard(
        sums["address"], np.column_stack([sums["occurrences"], count, total, mass])
    )
    counts_of_counts = [np.sum(count == value) for value in (1, 2, 3, 4)]
    summary = (
        *counts_of_counts,
        np.sum(count > 0),
        count.sum(),
        sums["occurrences"].sum(),
    )
    yield {name: [int(value)] for name, value in zip(_SUMMARY_COLUMNS, summary)}
