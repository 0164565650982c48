"""Column expressions for the comma-separated lists and counters in user profiles."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_length(text: Column | str) -> Column:
    """Count items as the number of commas plus one. An empty string gives 1; null stays null."""
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return (comma_count + 1).cast("bigint")


def list_items(text: Column | str) -> Column:
    """Split a comma-separated string and trim spaces from each item."""
    return F.transform(F.split(text, ","), lambda item: F.trim(item))


def is_filled(text: Column | str) -> Column:
    """Check whether a string is neither null nor empty. Never returns null."""
    return F.coalesce(text, F.lit("")) != ""


def sum_counters(counters: Iterable[Column | str]) -> Column:
    """Sum counter columns, treating nulls as zero."""
    return reduce(add, (F.coalesce(counter, F.lit(0)) for counter in counters))
