"""Input preparation for all operators: normalize columns, deduplicate and compute corpus size."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BITMAP_WORDS = 2**20


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def language() -> Column:
    """Return the ``lang`` column as a string. Null is treated as a separate language."""
    return F.col("lang").cast("string").alias("lang")


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the maximum row per id, by struct ordering.

    The ids are counted first, so that texts are shuffled only if there are duplicates.
    """
    valid_df = df.filter(F.col("doc_id").isNotNull())
    if not valid_df.select(F.count("*") - F.count_distinct("doc_id")).first()[0]:
        return valid_df
    value_struct = F.struct(*(name for name in df.columns if name != "doc_id"))
    deduplicated_df = valid_df.groupBy("doc_id").agg(
        F.max(value_struct).alias("others")
    )
    return deduplicated_df.select("doc_id", "others.*").select(*df.columns)


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Before a join, drop most rows whose join key is not in ``keys_df``, without shuffling them.

    The filter is a fixed-size bitmap, so it can always be broadcast. Having more keys than bits
    only raises the false positive rate.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), 58)))")
    bitmap_df = keys_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(bit_mask).alias("_marks")
    )
    is_bit_set = (slot == F.col("_slot")) & (bit_mask.bitwiseAND(F.col("_marks")) != 0)
    return df.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")


@dataclass(frozen=True)
class Corpus:
    """Documents and their size statistics, which operators use to choose a shard count."""

    rows: DataFrame
    n_docs: int
    n_bytes: int

    @classmethod
    def measured(cls, df: DataFrame) -> Self:
        n_docs, n_bytes = df.select(F.count("*"), F.sum(F.octet_length("text"))).first()
        return cls(df, n_docs, n_bytes or 0)

    @classmethod
    def by_id(cls, docs: DataFrame) -> Self:
        """Build a corpus of (doc_id, text) rows, deduplicated by id."""
        return cls.measured(deduplicate_by_id(docs.select(doc_id(), text())))
