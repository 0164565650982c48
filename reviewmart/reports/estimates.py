"""Sketch-based approximate aggregations: single pass, fixed size per group, no shuffle of ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.layers import relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Warehouse

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
_LOG_REGISTERS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

USER_SKETCHES = Table(
    "reports",
    "active_user_sketches",
    {"region_name": "string", "review_year": "bigint", "sketch": "binary"},
)


def build_user_sketches(mart: Mart) -> DataFrame:
    """Build a HyperLogLog sketch of reviewer ids per region and year."""
    regions = relations.business_locations(mart, ["region_name"])
    reviews = lookup(mart[schemas.FACT_REVIEW], regions, "business_id")
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _LOG_REGISTERS)
    return reviews.groupBy("region_name", "review_year").agg(sketch.alias("sketch"))


def combine_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate active users by region and year, region, year and overall."""
    level = F.lit(["region_year", "region", "year", "total"])[
        F.grouping_id().cast("int")
    ]
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("region_name", "review_year")
        .agg(level.alias("level"), estimate.alias("active_users"))
        .select("level", "region_name", "review_year", "active_users")
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write sketches per region and year, then use them to estimate active users at every level."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.replace(USER_SKETCHES, build_user_sketches(Mart.open(spark, data_dir)))
    return combine_sketches(warehouse.read(USER_SKETCHES))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length quantiles, in code points, per year and star rating."""
    reviews = Mart.open(spark, data_dir)[schemas.FACT_REVIEW].filter(
        F.isnotnull("review_text")
    )
    length = F.char_length("review_text").cast("bigint")
    quantiles = F.percentile_approx(
        length, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return reviews.groupBy("review_year", "stars").agg(
        F.count("*").alias("review_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
