"""Reject documents that do not look like their language, with built-in functions only.

A document has two histograms: of its characters by class, and of its words over the most common
words of its language and "any other". Each is compared with the language's reference by
Jensen-Shannon distance, from 0 (alike) to 1 (nothing in common). A short text differs from any
reference by chance alone. That expected part is taken off, and below a minimum length a histogram
is not judged at all.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.corpus import WORD_PATTERN, language, text
from reviewmart.operators.joins import lookup
from reviewmart.operators.ranking import top_per_group
from reviewmart.operators.sizing import broadcast_if_small
from reviewmart.sources.scratch import materialize

# Character classes. Small letters include marks and the letters of scripts without case. Whatever
# is in no class counts as a symbol.
_CHARACTER_CLASSES = {
    "white space": r"\x20\x09-\x0D",
    "small letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:'"()\p{Pd}\p{Pi}\p{Pf}""",
    "exclamation": "!?",
}
_MARKUP_SYMBOLS = "#*$%&|<>"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "char_distance",
    "word_distance",
    "reason",
)


@dataclass(frozen=True)
class QualityRules:
    """The limits. A value exactly at its limit passes.

    Attributes:
        min_words: Shorter texts fail the base rules.
        max_repeat_percent: So do texts with more of their words in repeated three-word windows.
        max_char_distance: The greatest distance between character histograms.
        max_word_distance: The greatest distance between word histograms.
        min_chars_to_judge: The characters of shorter texts are not judged.
        min_words_to_judge: The words of shorter texts are not judged.
        common_words: The number of words in a language's reference.
        min_reference_docs: A language with fewer documents long enough to judge has no reference.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_chars_to_judge: int = 200
    min_words_to_judge: int = 60
    common_words: int = 12
    min_reference_docs: int = 10


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Add the columns in ``MEASURES`` to each row, in place of any that have their names.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in three-word windows that occur twice or more. ``reason`` names the first rule broken,
    and is null where ``kept`` is true. A distance is null where it is not judged.

    Works row by row, repeats and null ids too; no rows give none. Null and empty texts have no
    words and fail, and long ones are measured whole. A null language is a language of its own, and
    one without a reference is held to the base rules only.

    Args:
        references: From ``language_references``. By default they are learned from ``docs``.
    """
    if references is None:
        references = language_references(docs, rules)
    references = broadcast_if_small(references)
    # The given columns travel under numbers, out of the way of those made here.
    given = {
        f"given_{n}": it
        for n, it in enumerate(docs.columns)
        if it.lower() not in METRIC_COLUMNS
    }
    carried = (docs[f"`{name}`"].alias(number) for number, name in given.items())
    texts = lookup(
        docs.select(*carried, text(), language()), references, "lang", "left"
    )
    measured = _with_distances(_with_base_metrics(texts), rules)

    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    reason = (
        F.when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(F.col("char_distance") > rules.max_char_distance, "odd_characters")
        .when(F.col("word_distance") > rules.max_word_distance, "odd_words")
    )
    verdict = {
        "base_failed": too_short | repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }
    others = (F.col(number).alias(name) for number, name in given.items())
    return measured.withColumns(verdict).select(*others, *METRIC_COLUMNS)


def language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Learn one row per language from all its documents: char_shares, common_words, word_shares.

    A class's share is its median over the documents, which junk cannot move while it is the
    minority. Words that are equally common are taken in alphabetical order.
    """
    texts = docs.select(language(), text())
    long_enough = _with_char_counts(texts).filter(
        F.col("n_chars") >= rules.min_chars_to_judge
    )
    # Rounding bounds the state of an exact median.
    medians = [
        F.median(F.round(F.try_divide(F.col("char_counts")[number], "n_chars"), 4))
        for number in range(len(_CHARACTER_CLASSES) + 1)
    ]
    characters = long_enough.groupBy("lang").agg(
        F.array(*medians).alias("char_shares"), F.count("*").alias("n_docs")
    )

    # Each text also counts its words under the empty word, which so comes first in its language.
    lowered = _with_columns_once(texts, words=_extract_words(F.lower("text")))
    every_word = lowered.select(
        "lang",
        F.size("words").alias("size"),
        F.explode(F.array_append("words", "")).alias("word"),
    )
    weight = F.when(F.col("word") == "", F.col("size")).otherwise(1)
    counts = every_word.groupBy("lang", "word").agg(F.sum(weight).alias("n"))
    top = top_per_group(counts, ["lang"], [F.desc("n"), "word"], rules.common_words + 1)
    entry = F.when(F.col("word") != "", F.struct("position", "word", "n"))
    vocabulary = top.groupBy("lang").agg(
        F.sort_array(F.collect_list(entry)).alias("top"), F.max("n").alias("total")
    )

    references = lookup(characters, vocabulary, "lang").filter(
        F.col("n_docs") >= rules.min_reference_docs
    )
    shares = references.select(
        "lang",
        _normalize_counts(F.col("char_shares")).alias("char_shares"),
        F.col("top.word").alias("common_words"),
        _normalize_counts(_append_remainder(F.col("top.n"), F.col("total"))).alias(
            "word_shares"
        ),
    )
    return materialize(shares, "language-references")


def _with_columns_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer copies a plain column's expression into filters and into the bodies of array
    functions, which would evaluate it once per element. It copies nothing out of a generator.
    """
    fields = F.struct(*(value.alias(name) for name, value in values.items()))
    return rows.select("*", F.inline(F.array(fields)))


def _extract_words(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(WORD_PATTERN), 0)


def _count_matching_chars(value: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{characters}]+", ""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return F.transform(counts, lambda count: F.try_divide(count, _array_sum(counts)))


def _append_remainder(counts: Column, total: Column) -> Column:
    return F.array_append(counts.cast("array<double>"), total - _array_sum(counts))


def _with_char_counts(texts: DataFrame) -> DataFrame:
    """Spaces and a-z are taken out first, so the classes go through only the ``rarer`` rest."""
    rows = _with_columns_once(
        texts, n_chars=F.length("text"), dense=F.replace("text", F.lit(" "))
    )
    rows = _with_columns_once(
        rows, n_dense=F.length("dense"), rarer=F.regexp_replace("dense", "[a-z]+", "")
    )
    counts = {
        name: _count_matching_chars(F.col("rarer"), signs)
        for name, signs in _CHARACTER_CLASSES.items()
    }
    counts["white space"] += F.col("n_chars") - F.col("n_dense")
    counts["small letters"] += F.col("n_dense") - F.length("rarer")
    rows = _with_columns_once(rows, classed=F.array(*counts.values()))
    return _with_columns_once(
        rows, char_counts=_append_remainder(F.col("classed"), F.col("n_chars"))
    )


def _with_base_metrics(texts: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    rows = _with_columns_once(
        _with_char_counts(texts), words=_extract_words(F.col("text")), lines=lines
    )
    rows = _with_columns_once(
        rows,
        n_words=F.size("words").cast("bigint"),
        word_chars=(F.col("n_chars") - F.col("char_counts")[0]).cast("bigint"),
        n_symbols=_count_matching_chars(F.col("rarer"), _MARKUP_SYMBOLS).cast("bigint"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast(
            "bigint"
        ),
    )
    rows = _with_repeated_windows(rows)
    newly_covered = F.expr(
        "transform(repeats, (at, i) -> least(3, at - get(repeats, i - 1)))"
    )
    return _with_columns_once(
        rows, n_repeat_words=_array_sum(newly_covered).cast("bigint")
    )


def _with_repeated_windows(rows: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted starts of all three-word windows that a text has twice or more.

    Each window first becomes one number, of its hash and its start, which sort fast. Only the few
    windows that share a hash are then sorted and compared as words.
    """
    steps = {
        "numbered": """sort_array(transform(
            slice(words, 1, greatest(size(words) - 2, 0)),
            (word, i) -> shiftleft(xxhash64(word, words[i + 1], words[i + 2]), 31) + i))""",
        "tied": """filter(
            if(size(numbered) > 1, sequence(1, size(numbered) - 1), array()),
            i -> shiftright(numbered[i] ^ numbered[i - 1], 31) = 0)""",
        "starts": """transform(
            array_union(tied, transform(tied, i -> i - 1)), i -> int(numbered[i] & 2147483647))""",
        "ordered": """sort_array(transform(starts, start -> struct(
            concat_ws(' ', words[start], words[start + 1], words[start + 2]) AS text, start)))""",
        "repeats": """sort_array(filter(ordered, (it, i) ->
            it.text IN (get(ordered, i - 1).text, get(ordered, i + 1).text)).start)""",
    }
    for name, formula in steps.items():
        rows = _with_columns_once(rows, **{name: F.expr(formula)})
    return rows


def _with_distances(rows: DataFrame, rules: QualityRules) -> DataFrame:
    # With spaces of its own on both sides, a word is counted by how much removing it takes away.
    rows = _with_columns_once(
        rows, spaced=F.expr("' ' || lower(array_join(words, '  ')) || ' '")
    )
    counts = """transform(common_words, it ->
        (octet_length(spaced) - octet_length(replace(spaced, ' ' || it || ' ')))
        / (octet_length(it) + 2))"""
    rows = _with_columns_once(rows, common_counts=F.expr(counts))
    n_chars = F.col("n_chars")
    n_words = F.col("n_words")
    word_counts = _append_remainder(F.col("common_counts"), n_words)
    of_chars = _jensen_shannon_distance(
        F.col("char_counts"), n_chars, F.col("char_shares")
    )
    of_words = _jensen_shannon_distance(word_counts, n_words, F.col("word_shares"))
    return _with_columns_once(
        rows,
        char_distance=F.when(n_chars >= max(rules.min_chars_to_judge, 1), of_chars),
        word_distance=F.when(n_words >= max(rules.min_words_to_judge, 1), of_words),
    )


def _jensen_shannon_distance(
    counts: Column, total: Column, reference: Column
) -> Column:
    """The Jensen-Shannon distance, less what ``total`` draws from the reference would show."""

    def part(share: Column, other: Column) -> Column:
        return F.when(
            share > 0, share * F.log2(2 * share / (share + other)) / 2
        ).otherwise(0.0)

    parts = F.zip_with(
        counts, reference, lambda n, q: part(n / total, q) + part(q, n / total)
    )
    by_chance = (F.size(reference) - 1) / (8 * math.log(2) * total)
    return F.when(
        reference.isNotNull(),
        F.sqrt(F.greatest(_array_sum(parts) - by_chance, F.lit(0.0))),
    )
