"""Deduplicated star schema lookups that prevent join fan-out on fact tables.

Dimensions may have several rows per id and the bridge table may contain duplicate pairs, so reports
join these lookups instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.layers import bronze, gold, silver
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup


def state_regions(mart: Mart) -> DataFrame:
    """Return one (state, state_name, region_name) per code: the first by region, then name."""
    if mart.warehouse.has(schemas.DIM_STATE):
        states = mart[schemas.DIM_STATE]
    else:
        states = gold.filter_complete_states(mart[schemas.SILVER_STATE])
    deduped = states.groupBy("state").agg(
        F.min(F.struct("region_name", "state_name")).alias("first")
    )
    return deduped.select("state", "first.state_name", "first.region_name")


def with_region(mart: Mart, df: DataFrame) -> DataFrame:
    """Left join state_name and region_name on state; both are null for an unknown code."""
    return lookup(df, state_regions(mart), "state", "left")


def _businesses_with_ids(mart: Mart) -> DataFrame:
    return mart[schemas.SILVER_BUSINESS].filter(gold.has_join_keys(schemas.BUSINESS))


def business_locations(mart: Mart, attributes: Sequence[str]) -> DataFrame:
    """Return each business's distinct ``attributes``: any of region_name, state and city."""
    if mart.warehouse.has(schemas.DIM_BUSINESS):
        locations = mart[schemas.DIM_BUSINESS]
    else:
        # Deriving the dimension first would deduplicate twice.
        locations = _businesses_with_ids(mart)
    if "region_name" in attributes:
        locations = with_region(mart, locations)
    return locations.select("business_id", *attributes).distinct()


def business_categories(mart: Mart) -> DataFrame:
    """Return the distinct (business_id, category_name) pairs."""
    if mart.warehouse.has(schemas.BRIDGE):
        pairs = lookup(mart[schemas.BRIDGE], mart[schemas.DIM_CATEGORY], "category_id")
    else:
        # Avoid generating surrogate keys only to join back to the category names.
        pairs = gold.explode_categories(_businesses_with_ids(mart))
    return pairs.select("business_id", "category_name").distinct()


def business_details(mart: Mart) -> DataFrame:
    """Return the business dimension's bronze source rows, which include location and hours."""
    source = schemas.BUSINESS
    return mart[schemas.BRONZE[source]].filter(
        silver.is_usable(source) & gold.has_join_keys(source)
    )


def filter_known_businesses(mart: Mart, df: DataFrame) -> DataFrame:
    """Keep the rows whose business is in the business dimension."""
    return lookup(df, business_locations(mart, []), "business_id", "left_semi")


def user_status(mart: Mart) -> DataFrame:
    """Return one (user_id, is_elite) per user; a user is elite if any of their fact rows is."""
    return (
        mart[schemas.FACT_USER]
        .groupBy("user_id")
        .agg(F.max("is_elite").alias("is_elite"))
    )


def reviews_with_timestamps(mart: Mart) -> DataFrame:
    """Return the valid silver reviews with the full timestamp, which the fact table omits."""
    return gold.filter_valid_reviews(mart[schemas.SILVER_REVIEW])


def staged(documents: DataFrame, source: schemas.Source, cutoff: str) -> DataFrame:
    """Apply the bronze and silver filters to documents that bypass those tables, such as a feed."""
    return documents.filter(bronze.in_scope(source, cutoff) & silver.is_usable(source))


def with_raw_metadata(documents: DataFrame, origin: str, line_id: Column) -> DataFrame:
    """Add the raw layer's lineage columns to documents that were not loaded from an export."""
    return documents.withColumns(
        {
            "line_id": line_id.cast("bigint"),
            "file_name": F.lit(origin),
            "malformed_line": F.lit(None).cast("string"),
        }
    )
