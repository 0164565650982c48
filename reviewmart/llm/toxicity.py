"""Score documents for toxicity using a lexicon of offensive words and the context of each hit.

Each word is matched with the lexicon's Levenshtein automaton. A hit's weight decays with edit
distance, is heavily discounted in quotations or reported speech, and is boosted in direct address.
Logistic regression maps the peak passage weight and the weight per word to a probability, so a long
document neither dilutes a toxic passage nor scores high from scattered hits.

The lexicon and the model are trained on labelled documents, so any language is supported.
"""

import math
import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.errors import NotConvergedError
from reviewmart.llm import arrays
from reviewmart.llm.corpus import doc_id, text
from reviewmart.llm.lexicon import Lexicon, LexiconMatcher
from reviewmart.llm.tasks import Columns, IntermediateTables, map_blocks
from reviewmart.llm.words import Words
from reviewmart.operators.sizing import repartition_if_small

# Cue words for reported speech and direct address in English, German, French and Spanish.
REPORTED_SPEECH_WORDS = (
    *"said says called calls wrote quote quoted word term insult slur".split(),
    *"sagte nannte schrieb zitat wort begriff".split(),
    *"dit traité écrit citation mot terme".split(),
    *"dijo llamó escribió cita palabra término".split(),
)
SECOND_PERSON_WORDS = (
    *"you you're your yourself".split(),
    *"bist dich dein deine euch".split(),
    *"tu toi vous".split(),
    *"tú eres usted".split(),
)
_QUOTES = "\"“”„«»‘'’"
_EDGE_PUNCTUATION = string.punctuation + _QUOTES + "¡¿…"

_CONTEXT_WORDS = 5
_QUOTATION_WORDS = 40
_PASSAGE_WORDS = 200
_WEIGHT_PER_EDIT = 0.7
_CONTEXT_WEIGHTS = {"quoted": 0.1, "addressed": 2.0, "reported": 0.3, "plain": 1.0}

_STEM_LENGTHS = range(4, 9)
_MIN_FORMS_PER_STEM = 5
_MIN_TOXIC_RATIO = 0.75
# Mean and precision of the Gaussian prior on the coefficients. Untrained models use the mean.
_PRIOR = (-4.0, 2.5, 12.0)
_PRIOR_PRECISION = (0.1, 0.3, 0.003)

_WORD_COUNTS_SCHEMA = "word string, toxic bigint, clean bigint"
_HITS_SCHEMA = (
    "doc_id bigint, n_words bigint, evidence double, peak double, hits array<struct<"
    "position: bigint, term: string, edits: int, context: string, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and regression coefficients (intercept, peak evidence, evidence density)."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = _PRIOR

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document from its full text, without truncation.

        Rows are scored independently, including duplicates and null ids. Other columns are ignored,
        and empty input returns an empty result.

        Returns:
            doc_id, n_words, ``hits`` (word position, term, edits, context and weight of each),
            ``evidence`` (total hit weight), ``peak`` (maximum weight in any 200-word window) and
            ``score``, from 0 to 1. All texts without a hit, including null and empty ones, get the
            same score.
        """
        hits = _with_hits(docs.select(doc_id(), text()), self.lexicon)
        logit = sum(
            weight * feature
            for weight, feature in zip(self.coefficients, _feature_columns())
        )
        return hits.withColumn("score", 1 / (1 + F.exp(-logit)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = (),
    max_labelled: int = 30_000,
    max_entries: int = 50_000,
) -> ToxicityModel:
    """Learn a lexicon and fit a model from (doc_id, toxic) labels.

    Label rows containing nulls are dropped, conflicting labels resolve to toxic, and identical
    texts are deduplicated. Unless both classes are present, the model falls back to the seed terms
    and prior coefficients.

    Args:
        seed_terms: Known offensive words to add to the learned terms.
        max_labelled: Maximum number of labelled documents to train on, sampled by id hash.
        max_entries: Limit applied separately to the learned terms, stems and harmless words.
    """
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    labelled = docs.select(doc_id(), text()).join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    seeds = frozenset(term.lower() for term in seed_terms)
    with IntermediateTables(docs.sparkSession, "toxicity") as tables:
        indexed = deduplicated.withColumn("doc_id", F.monotonically_increasing_id())
        sample = tables.save(indexed, n=F.count("*"), n_toxic=F.count_if("toxic"))
        if sample.metrics["n_toxic"] in (0, sample.metrics["n"]):
            return ToxicityModel(Lexicon(seeds))
        texts = repartition_if_small(sample.rows)
        lexicon = _learn_lexicon(texts, seeds, max_entries, tables)
        targets = sample.rows.select("doc_id", F.col("toxic").cast("double"))
        features = _with_hits(texts, lexicon).select(
            "doc_id", F.array(*_feature_columns()).alias("x")
        )
        train_data = np.array(
            [[*x, y] for _, x, y in features.join(targets, "doc_id").collect()]
        )
    return ToxicityModel(lexicon, _fit_logistic(train_data[:, :-1], train_data[:, -1]))


def _learn_lexicon(
    texts: DataFrame, seeds: frozenset[str], limit: int, tables: IntermediateTables
) -> Lexicon:
    by_word = map_blocks(texts, _count_words, _WORD_COUNTS_SCHEMA).groupBy("word")
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    saved = tables.save(
        by_word.agg(*sums), n=F.count("*"), toxic=sums[0], clean=sums[1]
    )
    word_counts, totals = saved.rows, saved.metrics
    if not totals["toxic"] or not totals["clean"]:
        return Lexicon(seeds)

    toxic, clean = F.col("toxic"), F.col("clean")
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    toxic_ratio = toxic / (toxic + clean)
    clean_llr = F.when(
        clean > 0, clean * F.log((1 - toxic_ratio) / (1 - base_rate))
    ).otherwise(0.0)
    log_likelihood_ratio = toxic * F.log(toxic_ratio / base_rate) + clean_llr

    def collect_top_words(entries: DataFrame, score: Column) -> frozenset[str]:
        top_entries = entries.orderBy(score.desc(), "word").limit(limit)
        return frozenset(row.word for row in top_entries.select("word").collect())

    def collect_toxic_words(entries: DataFrame) -> frozenset[str]:
        # Correct for multiple testing: about one word in the vocabulary would pass by chance.
        is_significant = log_likelihood_ratio >= math.log(totals["n"])
        is_toxic = (toxic_ratio >= _MIN_TOXIC_RATIO) & (toxic_ratio > base_rate)
        return collect_top_words(
            entries.filter(is_toxic & is_significant), log_likelihood_ratio
        )

    prefixes = [
        F.when(F.length("word") > n, F.left("word", F.lit(n))) for n in _STEM_LENGTHS
    ]
    prefix_counts = word_counts.withColumn(
        "word", F.explode(F.array_compact(F.array(*prefixes)))
    )
    prefix_counts = prefix_counts.groupBy("word").agg(
        *sums, F.count_if(toxic > clean).alias("forms")
    )
    stems = collect_toxic_words(
        prefix_counts.filter(F.col("forms") >= _MIN_FORMS_PER_STEM)
    )
    lexicon = Lexicon(collect_toxic_words(word_counts) | seeds, stems)

    clean_words = word_counts.filter(clean >= toxic)
    false_positives = map_blocks(
        clean_words,
        partial(_find_fuzzy_matches, lexicon),
        _WORD_COUNTS_SCHEMA,
        by="word",
    )
    return replace(
        lexicon, harmless=collect_top_words(false_positives, clean) - lexicon.terms
    )


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit by Newton's method, with a Gaussian prior to prevent divergence on separable data."""
    prior = np.array(_PRIOR)
    precision = np.array(_PRIOR_PRECISION)

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        log_loss = np.sum(np.logaddexp(0, logits) - targets * logits)
        return log_loss + precision @ (coefficients - prior) ** 2 / 2

    coefficients = prior
    for _ in range(200):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - targets) + precision * (coefficients - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(precision)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            return tuple(coefficients.round(4).tolist())
        while loss(coefficients - step) > loss(coefficients):
            step /= 2
        coefficients = coefficients - step
    raise NotConvergedError("the toxicity model did not converge")


def _feature_columns() -> list[Column]:
    # Smooth the word count so that a single hit in a very short text does not inflate the density.
    return [
        F.lit(1.0),
        F.log1p("peak"),
        F.sqrt(F.col("evidence") / (F.col("n_words") + 20)),
    ]


def _with_hits(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    return map_blocks(texts, partial(_find_hits, lexicon), _HITS_SCHEMA)


@lru_cache(maxsize=1)
def _get_matcher(lexicon: Lexicon) -> LexiconMatcher:
    return LexiconMatcher(lexicon)


class _TokenizedBlock:
    """A block's tokens, dictionary-encoded so that each distinct word is evaluated only once."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(texts)
        self.bounds = words.bounds
        self.counts = words.counts
        self.written = words.values().cast(pa.large_string()).dictionary_encode()
        normalized = pc.utf8_trim(
            pc.utf8_lower(self.written.dictionary), _EDGE_PUNCTUATION
        ).dictionary_encode()
        self.vocabulary = normalized.dictionary
        self.numbers = normalized.indices.take(self.written.indices).to_numpy()

    def places_of(self, cues: Collection[str]) -> np.ndarray:
        is_cue = pc.is_in(self.vocabulary, pa.array(cues, pa.large_string()))
        return np.flatnonzero(np.asarray(is_cue)[self.numbers])

    def places_written_as(self, pattern: str) -> np.ndarray:
        is_match = pc.match_substring_regex(self.written.dictionary, pattern)
        return np.flatnonzero(np.asarray(is_match)[self.written.indices.to_numpy()])


def _count_words(block: pa.RecordBatch) -> Iterator[Columns]:
    """Count the toxic and clean documents that contain each word."""
    tokens = _TokenizedBlock(block["text"])
    pairs = np.sort(np.arange(len(block)).repeat(tokens.counts) << 32 | tokens.numbers)
    pairs = pairs[arrays.run_starts(pairs)]
    is_toxic = np.asarray(block["toxic"])[pairs >> 32]
    word_ids = pairs & 0xFFFFFFFF
    yield {
        "word": tokens.vocabulary,
        "toxic": np.bincount(word_ids[is_toxic], minlength=len(tokens.vocabulary)),
        "clean": np.bincount(word_ids[~is_toxic], minlength=len(tokens.vocabulary)),
    }


def _find_fuzzy_matches(lexicon: Lexicon, block: pa.RecordBatch) -> Iterator[Columns]:
    matches = map(_get_matcher(lexicon).match, block["word"].to_pylist())
    yield block.filter([match is not None for match in matches]).to_pydict()


def _find_hits(lexicon: Lexicon, block: pa.RecordBatch) -> Iterator[Columns]:
    tokens = _TokenizedBlock(block["text"])
    matches = list(map(_get_matcher(lexicon).match, tokens.vocabulary.to_pylist()))
    is_hit = np.array([match is not None for match in matches], bool)
    positions = np.flatnonzero(is_hit[tokens.numbers])
    rows = np.searchsorted(tokens.bounds, positions, side="right") - 1
    hit_matches = [matches[n] for n in tokens.numbers[positions]]
    contexts = _classify_contexts(tokens, positions, rows)
    edits = np.array([edits for edits, _ in hit_matches], np.int32)
    weights = _WEIGHT_PER_EDIT**edits * [
        _CONTEXT_WEIGHTS[context] for context in contexts
    ]

    passage_ends = np.minimum(positions + _PASSAGE_WORDS, tokens.bounds[rows + 1])
    prefix_sums = np.append(0, np.cumsum(weights))
    peaks = np.zeros(len(block))
    np.maximum.at(
        peaks,
        rows,
        prefix_sums[np.searchsorted(positions, passage_ends)] - prefix_sums[:-1],
    )
    terms = pa.array([term for _, term in hit_matches], pa.string())
    hits = pa.StructArray.from_arrays(
        [
            positions - tokens.bounds[rows],
            terms,
            edits,
            pa.array(contexts, pa.string()),
            weights,
        ],
        ["position", "term", "edits", "context", "weight"],
    )
    yield {
        "doc_id": block["doc_id"],
        "n_words": tokens.counts,
        "evidence": np.bincount(rows, weights, len(block)),
        # Round off the floating-point error that other texts in the block add to the prefix sums.
        "peak": peaks.round(6),
        "hits": arrays.to_list_array(np.searchsorted(positions, tokens.bounds), hits),
    }


def _classify_contexts(
    tokens: _TokenizedBlock, positions: np.ndarray, rows: np.ndarray
) -> list[str]:
    """Classify the context of each hit, using windows clipped to document boundaries."""
    first = tokens.bounds[rows]
    last = tokens.bounds[rows + 1] - 1

    def find_last_marker(markers: np.ndarray, until: np.ndarray) -> np.ndarray:
        return np.append(-1, markers)[np.searchsorted(markers, until, side="right")]

    def any_in_window(markers: np.ndarray, before: int, after: int) -> np.ndarray:
        return find_last_marker(
            markers, np.minimum(positions + after, last)
        ) >= np.maximum(positions - before, first)

    open_quotes = tokens.places_written_as(f"^[^\\pL\\pN]*[{_QUOTES}].|^«$")
    close_quotes = tokens.places_written_as(f".[{_QUOTES}][^\\pL\\pN]*$|^»$")
    is_quote_open = any_in_window(open_quotes, _QUOTATION_WORDS, 0) & (
        find_last_marker(open_quotes, positions)
        > find_last_marker(close_quotes, positions - 1)
    )
    masks = {
        "quoted": is_quote_open & any_in_window(close_quotes, 0, _QUOTATION_WORDS),
        "addressed": any_in_window(
            tokens.places_of(SECOND_PERSON_WORDS), _CONTEXT_WORDS, _CONTEXT_WORDS
        ),
        "reported": any_in_window(
            tokens.places_of(REPORTED_SPEECH_WORDS), _CONTEXT_WORDS, _CONTEXT_WORDS
        ),
    }
    return np.select(list(masks.values()), list(masks), "plain").tolist()
