"""Bronze layer: in-scope raw documents, with their values unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.schemas import BRONZE, BUSINESS, REVIEW, USER, Source


def in_scope(source: Source, cutoff: str) -> Column:
    """Return a source's filter: open businesses, reviews and users after the cutoff, all states.

    Dates are compared as strings and never parsed. A timestamp on the cutoff date passes, but the
    date alone does not. Malformed values that sort after digits also pass and are handled in gold.
    """
    if source is BUSINESS:
        return F.col("is_open") == 1
    if source is REVIEW:
        return F.col("date") > cutoff
    if source is USER:
        return F.col("member_since") > cutoff
    return F.lit(True)


def select(documents: DataFrame, source: Source, cutoff: str) -> DataFrame:
    """Build a source's bronze table from its raw documents."""
    return documents.filter(in_scope(source, cutoff)).select(*BRONZE[source].columns)
