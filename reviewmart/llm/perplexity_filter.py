"""Filter documents by their perplexity under Kneser-Ney models trained on trusted text.

Each language has two models, one per fold of its trusted texts. Every document is scored
out-of-fold, by the model that cannot have seen it or an exact duplicate. Scores of trusted and
untrusted documents are therefore comparable, and the trusted ones give a baseline for good text.

The log probability of a text is a sum of one weight per occurrence of a known n-gram: the n-gram's
gain over backing off, plus its backoff weight for the next token. Scoring is therefore a join of
the documents' n-grams with the model, partitioned by n-gram, followed by a sum. A fixed-size
broadcast prefilter (``screen``) reduces the size and skew of that join. Its Bloom filters drop
n-grams that are definitely not in the model, and it resolves the hot keys map-side.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import mix64, run_lengths, run_starts
from reviewmart.llm.corpus import doc_id, language, deduplicate_by_id, text
from reviewmart.llm.kneser_ney import Discounts, NGrams, discounts
from reviewmart.llm.tasks import Columns, IntermediateTables, map_blocks
from reviewmart.operators.joins import lookup
from reviewmart.operators.sizing import broadcast_if_small, repartition_if_small

# Round log10 perplexities to this many decimals to bound the aggregation state of exact quantiles.
_DECIMALS = 3
# Offsets of the 6-bit fields in an n-gram key that select its bits in a 64-bit Bloom filter.
_FILTER_SHIFTS = (40, 46, 52, 58)

_BLOCK_BYTES = 2**20
_NGRAMS_SCHEMA = "key bigint, history bigint, shorter bigint, occurrences bigint"
_TERMS_SCHEMA = "doc_id bigint, key bigint, n_tokens bigint, settled double"


def classify_by_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    quantile: float = 0.995,
    training_bytes: int = 16 * 2**20,
    min_trusted: int = 10,
    screen_bits: int = 20,
) -> DataFrame:
    """Mark documents as kept if their perplexity is at most the trusted documents' ``quantile``.

    Rows are deduplicated by id, and null ids are dropped. A null language is treated as a separate
    language. A null or empty text has only the end-of-text token, and long texts are not truncated.
    Documents exactly at the threshold are kept. Other columns are ignored, and empty input gives
    empty output.

    Args:
        trusted_ids: The ``doc_id`` of known good documents. Nulls and duplicates are ignored.
        training_bytes: Byte budget for the training sample of trusted text, split equally across
            languages. Scores and thresholds cover all documents regardless of this value.
        min_trusted: A language with fewer scored trusted documents has no threshold.
        screen_bits: The prefilter has ``2 ** screen_bits`` slots of 24 bytes. Does not affect the
            result.

    Returns:
        One row per document: doc_id, lang, trusted, n_tokens, ``perplexity`` (null without a
        model), its language's ``threshold``, ``bucket`` (head, middle or tail tercile of all that
        language's documents) and ``kept``, which is true if the perplexity or threshold is null.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    tables = IntermediateTables(docs.sparkSession, "perplexity")
    unique_docs = deduplicate_by_id(docs.select(doc_id(), text(), language()))
    trusted = trusted_ids.select(doc_id(), F.lit(True).alias("trusted")).distinct()
    sizes = unique_docs.select(
        "doc_id", "lang", (F.octet_length("text") + 1).alias("n_bytes")
    )
    metadata = tables.save(
        sizes.join(trusted, "doc_id", "left").fillna({"trusted": False})
    ).rows

    training_ids = tables.save(
        _sample_training_ids(metadata.filter("trusted"), training_bytes)
    ).rows
    sample = unique_docs.join(broadcast_if_small(training_ids), "doc_id", "semi")
    fold = F.pmod(F.xxhash64("text"), F.lit(2))
    weights = train_weights(sample.select("text", _model_key(fold)), order, tables)
    scores = score_with_weights(
        unique_docs.select("doc_id", "text", _model_key(1 - fold)),
        weights,
        order,
        screen_bits,
    )
    log_ppl = F.when(F.col("score") < 0, -F.col("score") / F.col("n_tokens"))
    scored = tables.save(
        metadata.join(scores, "doc_id").withColumn("surprise", log_ppl)
    ).rows
    return _apply_perplexity_threshold(scored, quantile, min_trusted)


def train_weights(
    texts: DataFrame, order: int, tables: IntermediateTables
) -> DataFrame:
    """Train models on (text, model) rows and return their (key, occurrences, weight) rows.

    The empty n-gram is keyed by the model's hash and occurs once before each token. All models use
    the same discounts.
    """
    count_of_counts = {
        f"n{value}": F.count_if(F.col("count") == value) for value in (1, 2, 3, 4)
    }
    with IntermediateTables(texts.sparkSession, "trusted-counts") as staging:
        texts = repartition_if_small(staging.save(texts).rows)
        count_tables, higher_order = [], None
        for n in range(order, 0, -1):
            count_tables.append(
                staging.save(_count_ngrams(texts, n, higher_order), **count_of_counts)
            )
            higher_order = count_tables[-1].rows

        # Process orders from low to high: the n-grams of one order are the histories of the next.
        previous, weights = None, []
        for counts in reversed(count_tables):
            ngrams = _with_discount(
                counts.rows,
                discounts([counts.metrics[name] for name in count_of_counts]),
            )
            histories = staging.save(_aggregate_histories(ngrams))
            lower_order = (
                _uniform_base_distribution(histories.rows)
                if previous is None
                else previous.rows
            )
            interpolated = staging.save(
                _interpolate_probabilities(ngrams, histories.rows, lower_order)
            )
            staging.discard(counts)
            weights.append(tables.save(_with_backoff(lower_order, histories.rows)).rows)
            for obsolete_table in filter(None, (histories, previous)):
                staging.discard(obsolete_table)
            previous = interpolated
        return reduce(
            DataFrame.union,
            weights,
            tables.save(previous.rows.drop("probability")).rows,
        )


def score_with_weights(
    texts: DataFrame, weights: DataFrame, order: int, screen_bits: int
) -> DataFrame:
    """Return n_tokens and the log10 probability ``score`` for each (doc_id, text, model) row.

    The score is 0 for a text whose model is missing from ``weights``.
    """
    screen = _broadcast_bloom_filters(weights, screen_bits)
    terms = map_blocks(
        texts,
        partial(_emit_score_terms, screen, order),
        _TERMS_SCHEMA,
        block_bytes=_BLOCK_BYTES,
    )
    joined = lookup(terms, weights.select("key", "weight"), "key", "left")
    term = F.when(F.col("n_tokens") > 0, F.col("settled")).otherwise(F.col("weight"))
    return joined.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum(term).alias("score")
    )


def _model_key(fold: Column) -> Column:
    return F.xxhash64(F.col("lang").isNull(), "lang", fold).alias("model")


def _sample_training_ids(trusted: DataFrame, training_bytes: int) -> DataFrame:
    """Sample ids by hash so that each language roughly fills its share of the byte budget."""
    lang_sizes = trusted.groupBy("lang").agg(F.sum("n_bytes").alias("available"))
    lang_budget = training_bytes / max(lang_sizes.count(), 1)
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    sampled = lookup(trusted, lang_sizes, "lang").filter(
        hash_fraction * F.col("available") < lang_budget
    )
    return sampled.select("doc_id")


def _count_ngrams(
    texts: DataFrame, n: int, higher_order: DataFrame | None
) -> DataFrame:
    """Count the n-grams of order ``n``.

    ``count`` is the continuation count (the number of ``higher_order`` n-grams ending with this
    one), or the raw count at the highest order.
    """
    partial_counts = map_blocks(texts, partial(_count_block, n), _NGRAMS_SCHEMA)
    ngrams = partial_counts.groupBy("key").agg(
        F.max("history").alias("history"),
        F.max("shorter").alias("shorter"),
        F.sum("occurrences").alias("occurrences"),
    )
    if higher_order is None:
        return ngrams.withColumn("count", F.col("occurrences"))
    return ngrams.join(
        higher_order.groupBy(F.col("shorter").alias("key")).count(), "key"
    )


def _count_block(n: int, block: pa.RecordBatch) -> Iterator[Columns]:
    ngrams = NGrams.of(block["text"], n, block["model"].to_numpy())
    keys = ngrams.keys[n].view(np.int64)
    lower_order_keys = ngrams.keys[n - 1].view(np.int64)
    positions = ngrams.tokens[keys[ngrams.tokens].argsort()]
    group_starts = run_starts(keys[positions])
    yield {
        "key": keys[positions[group_starts]],
        "history": lower_order_keys[positions[group_starts] - 1],
        "shorter": lower_order_keys[positions[group_starts]],
        "occurrences": run_lengths(group_starts, len(positions)),
    }


def _with_discount(ngrams: DataFrame, discount_by_count: Discounts) -> DataFrame:
    return ngrams.withColumn(
        "discount", F.lit(list(discount_by_count))[F.least("count", F.lit(3)) - 1]
    )


def _aggregate_histories(ngrams: DataFrame) -> DataFrame:
    return ngrams.groupBy("history").agg(
        F.sum("occurrences").alias("uses"),
        F.count("*").alias("followers"),
        F.sum("count").alias("total"),
        (F.sum("discount") / F.sum("count")).alias("backoff"),
    )


def _uniform_base_distribution(histories: DataFrame) -> DataFrame:
    """Return each model's empty n-gram, uniform over the vocabulary plus one unknown token."""
    uniform = histories.selectExpr(
        "history AS key", "uses", "1 / (followers + 1) AS probability"
    )
    return uniform.selectExpr(
        "key", "uses occurrences", "log10(probability) weight", "probability"
    )


def _interpolate_probabilities(
    ngrams: DataFrame, histories: DataFrame, lower_order: DataFrame
) -> DataFrame:
    """Compute each n-gram's ``probability`` and ``weight``, its log10 gain over backing off."""
    with_history = lookup(
        ngrams, histories.select("history", "total", "backoff"), "history"
    )
    joined = lookup(
        with_history, lower_order.selectExpr("key AS shorter", "probability"), "shorter"
    )
    terms = joined.selectExpr(
        "key",
        "occurrences",
        "(count - discount) / total own",
        "backoff * probability inherited",
    )
    return terms.selectExpr(
        "key",
        "occurrences",
        "log10(1 + own / inherited) weight",
        "own + inherited probability",
    )


def _with_backoff(ngrams: DataFrame, histories: DataFrame) -> DataFrame:
    """Add the backoff weights to the n-gram weights. Start markers occur only as histories."""
    backoff_weights = histories.selectExpr("history", "uses", "log10(backoff)")
    by_key = ngrams.drop("probability").union(backoff_weights).groupBy("key")
    return by_key.agg(
        F.max("occurrences").alias("occurrences"), F.sum("weight").alias("weight")
    )


def _broadcast_bloom_filters(weights: DataFrame, slot_bits: int) -> Broadcast:
    """Broadcast each slot's Bloom filter and the key and weight of its most frequent n-gram."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {s}) & 63))" for s in _FILTER_SHIFTS
    )
    with_slot = weights.withColumn("slot", F.pmod("key", F.lit(2**slot_bits)))
    # Each slot has few keys, scattered across partitions, so map-side aggregation would not help.
    by_slot = with_slot.repartition("slot").groupBy("slot")
    summaries = by_slot.agg(
        F.expr(f"bit_or({mask_sql}) AS marks"),
        F.expr("max(struct(occurrences, key, weight)) AS top"),
    )
    with IntermediateTables(weights.sparkSession, "screen") as tables:
        # Collects at most 2 ** slot_bits rows to the driver, regardless of model size.
        slots = tables.save(summaries.select("slot", "marks", "top.*")).rows.toArrow()
    screen = np.zeros((2**slot_bits, 3), np.uint64)
    for col_idx, name in enumerate(("marks", "key", "weight")):
        screen[slots["slot"].to_numpy(), col_idx] = (
            slots[name].to_numpy().view(np.uint64)
        )
    return weights.sparkSession.sparkContext.broadcast(screen)


def _emit_score_terms(
    screen: Broadcast, order: int, block: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield a row per n-gram that needs a lookup, and one per text with its hot-key weight sum."""
    ngrams = NGrams.of(block["text"], order, block["model"].to_numpy())
    ids = block["doc_id"].to_numpy()
    first_tokens = ngrams.tokens[np.cumsum(ngrams.n_tokens) - ngrams.n_tokens]
    text_indices = np.arange(len(ids))
    hot_scores = np.zeros(len(ids))
    for n in range(order + 1):
        positions = ngrams.tokens
        row_idx = text_indices.repeat(ngrams.n_tokens)
        if 0 < n < order:
            # Start markers are not tokens, but they form the first token's history.
            positions = np.append(positions, first_tokens - 1)
            row_idx = np.append(row_idx, text_indices)
        keys = ngrams.keys[n][positions]
        slots = (keys % len(screen.value)).view(np.int64)
        bloom_bits, hot_key, weight = screen.value.take(slots, axis=0).T
        is_hot_key = keys == hot_key
        hot_scores += np.bincount(
            row_idx, weight.view(np.float64) * is_hot_key, len(ids)
        )
        bloom_hits = reduce(
            np.bitwise_and, (bloom_bits >> (keys >> s & 63) for s in _FILTER_SHIFTS)
        )
        lookup_idx = np.flatnonzero((bloom_hits & 1).astype(bool) & ~is_hot_key)
        zeros = np.zeros(len(lookup_idx), np.int64)
        lookup_keys = keys[lookup_idx].view(np.int64)
        yield {
            "doc_id": ids[row_idx[lookup_idx]],
            "key": lookup_keys,
            "n_tokens": zeros,
            "settled": zeros,
        }
    # The join key of these rows is arbitrary, but must be evenly distributed to avoid skew.
    salt_keys = mix64(ids).view(np.int64)
    yield {
        "doc_id": ids,
        "key": salt_keys,
        "n_tokens": ngrams.n_tokens,
        "settled": hot_scores,
    }


def _apply_perplexity_threshold(
    scored: DataFrame, quantile: float, min_trusted: int
) -> DataFrame:
    log_ppl = F.round("surprise", _DECIMALS)
    trusted_log_ppl = F.when(F.col("trusted"), log_ppl)
    threshold = F.when(
        F.count(trusted_log_ppl) >= min_trusted, F.percentile(trusted_log_ppl, quantile)
    )
    lang_stats = scored.groupBy("lang").agg(
        threshold.alias("limit"), F.percentile(log_ppl, [1 / 3, 2 / 3]).alias("thirds")
    )
    lower = F.col("thirds")[0]
    upper = F.col("thirds")[1]
    bucket = (
        F.when(log_ppl <= lower, "head")
        .when(log_ppl <= upper, "middle")
        .when(log_ppl > upper, "tail")
    )
    return lookup(scored, lang_stats, "lang").select(
        "doc_id",
        "lang",
        "trusted",
        "n_tokens",
        F.pow(10.0, "surprise").alias("perplexity"),
        F.pow(10.0, "limit").alias("threshold"),
        bucket.alias("bucket"),
        F.coalesce(log_ppl <= F.col("limit"), F.lit(True)).alias("kept"),
    )
