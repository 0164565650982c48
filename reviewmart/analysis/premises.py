"""Analytics on bronze business fields outside the star schema: attributes, hours and location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.functions import geo
from reviewmart.functions.records import json_type, parse_json_object
from reviewmart.functions.text import clean_category, split_categories, state_code
from reviewmart.layers import relations
from reviewmart.layers.mart import Mart
from reviewmart.operators.joins import lookup
from reviewmart.operators.proximity import count_neighbours

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIME_PATTERN = r"([01]?\d|2[0-3]):[0-5]?\d"
_TIME_RANGE_PATTERN = rf"\A{_TIME_PATTERN}-{_TIME_PATTERN}\z"
_FULL_DAY_MASK = 2**24 - 1


def flatten_attributes(businesses: DataFrame) -> DataFrame:
    """Return one (business_id, attribute, attribute_value) row per string or boolean attribute.

    Fields nested one level deep are included and named ``parent.child``.
    """
    top_level_fields = F.explode(parse_json_object(F.col("attributes"))).alias(
        "parent", "outer"
    )
    nested_fields = F.explode_outer(F.col("outer").try_cast("map<string, variant>"))
    value = F.coalesce("inner", "outer")
    return (
        businesses.select("business_id", top_level_fields)
        .select("*", nested_fields.alias("child", "inner"))
        .filter(json_type(value).isin("string", "boolean"))
        .select(
            "business_id",
            F.concat_ws(".", "parent", "child").alias("attribute"),
            value.cast("string").alias("attribute_value"),
        )
    )


def business_attribute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the business count and mean rating for each attribute value."""
    mart = Mart.open(spark, data_dir)
    attributes = flatten_attributes(relations.business_details(mart)).distinct()
    return (
        lookup(attributes, mart[schemas.FACT_BUSINESS], "business_id")
        .groupBy("attribute", "attribute_value")
        .agg(F.count("*").alias("business_count"), F.avg("stars").alias("avg_rating"))
    )


def _parse_time_range(time_range: Column) -> Column:
    """Parse an "H:M-H:M" range into an array of four integers, or null if invalid."""
    time_parts = F.split(F.replace(time_range, F.lit("-"), F.lit(":")), ":")
    return F.when(time_range.rlike(_TIME_RANGE_PATTERN), time_parts.cast("array<int>"))


def _open_hours_mask(time_parts: Column) -> Column:
    """Return a bitmask with bit h set if the range covers h:00. Bits 24 and up are the next day."""
    open_minute = time_parts[0] * 60 + time_parts[1]
    close_minute = time_parts[2] * 60 + time_parts[3]
    close_minute = F.when(close_minute > open_minute, close_minute).otherwise(
        close_minute + 24 * 60
    )
    mask = F.pow(2, F.ceil(close_minute / 60)) - F.pow(2, F.ceil(open_minute / 60))
    return F.coalesce(mask.cast("bigint"), F.lit(0))


def business_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open businesses per state at the start of each hour of the week.

    Each day's hours are encoded as a bitmask, which is exploded into hourly rows only after
    businesses with identical hours have been aggregated.
    """
    businesses = relations.business_details(Mart.open(spark, data_dir))
    hours = parse_json_object(F.col("hours"), dict.fromkeys(WEEKDAYS, "string"))
    weekly_masks = (
        businesses.select(
            "business_id", state_code("state").alias("state"), hours.alias("hours")
        )
        .withColumns({day: _parse_time_range(F.col("hours")[day]) for day in WEEKDAYS})
        .groupBy("state", "business_id")
        .agg(*(F.bit_or(_open_hours_mask(F.col(day))).alias(day) for day in WEEKDAYS))
    )

    def build_day_mask(day_index: int) -> Column:
        overnight_mask = F.shiftright(WEEKDAYS[day_index - 1], 24)
        mask = (
            F.col(WEEKDAYS[day_index])
            .bitwiseAND(_FULL_DAY_MASK)
            .bitwiseOR(overnight_mask)
        )
        return F.struct(
            F.lit(WEEKDAYS[day_index]).alias("day_name"), mask.alias("bits")
        )

    return (
        weekly_masks.select(
            "state", F.inline(F.array(*map(build_day_mask, range(len(WEEKDAYS)))))
        )
        .groupBy("state", "day_name", "bits")
        .count()
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .filter(F.bit_get("bits", "hour_of_day") == 1)
        .groupBy(
            "state",
            "day_name",
            F.col("hour_of_day").cast("bigint").alias("hour_of_day"),
        )
        .agg(F.sum("count").alias("business_count"))
    )


def nearby_competitors(
    spark: SparkSession, data_dir: str, radius_metres: float = 500
) -> DataFrame:
    """For each geolocated business, count others within ``radius_metres`` that share a category."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    businesses = relations.business_details(Mart.open(spark, data_dir))
    categories = F.transform(split_categories("categories"), clean_category)
    points = businesses.filter(geo.has_valid_coordinates(latitude, longitude)).select(
        F.col("business_id").alias("id"),
        *geo.to_cartesian(latitude, longitude),
        F.array_remove(categories, "").alias("tags"),
    )
    return count_neighbours(points, geo.chord_length(radius_metres)).toDF(
        "business_id", "competitors"
    )
