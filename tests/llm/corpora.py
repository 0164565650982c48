"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Ünï çödé\u00a0text 😀 with\u2003other spaces\x00and a null",
    "a" * 3000,
    "ab " * 700,
    "x" * 8 + " " + "x" * 9 + " " + "x" * 16 + " " + "x" * 17,
)

_STOPWORDS = "the of and to a in is that it for was on".split()
_SYLLABLES = "ka lo mi ra ten sol vu né dor pi".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of pseudowords mixed with about one third English stopwords."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_STOPWORDS) if rng.random() < 0.35 else pseudoword
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace up to ``n_edits`` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split on ASCII whitespace. ``lower`` lowercases A-Z only."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def make_documents(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (doc_id, text) or (doc_id, text, lang) tuples."""
    full_rows = [
        (*row, "en")[:3] + ("web", row[1] and len(row[1]) or 0) for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Create a documents DataFrame with three partitions."""
    table = make_documents(rows.items() if isinstance(rows, Mapping) else rows)
    return spark.createDataFrame(table).repartition(3, "doc_id")


def numbered(texts: Iterable[str | None], seed: int = 0) -> dict[int, str | None]:
    """Assign unique random IDs to texts, including negative and very large values."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-(2**61), 2**61), len(texts))
    return dict(zip(ids, texts))


def by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_true_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each maximal run of True values."""
    return [
        match.span()
        for match in re.finditer("1+", "".join("01"[flag] for flag in flags))
    ]
