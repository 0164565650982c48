"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def state_code(state: Column | str) -> Column:
    """Uppercase a state code and trim surrounding spaces. Tabs are preserved."""
    return F.trim(F.upper(state))


def split_categories(categories: Column | str) -> Column:
    """Split a comma-separated list, dropping only the ASCII whitespace after each comma."""
    return F.split(categories, r",\s*")


def clean_category(piece: Column | str) -> Column:
    """Normalize a category name by lowercasing it and trimming Unicode whitespace."""
    return F.btrim(F.lower(piece), F.lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters, in order. Null gives an empty array."""
    # Replace separators first, since lowercasing can expand a letter into a letter and a
    # combining mark.
    cleaned_text = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L} ]+", " ")
    return F.array_remove(F.split(F.lower(cleaned_text), " "), "")
