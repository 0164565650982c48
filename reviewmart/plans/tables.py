"""Jobs that refresh a silver or gold table and return its stored contents.

Each job writes to ``warehouse_dir``, or to a new scratch directory if none is given. Inputs are
read from that warehouse if they exist there, and are otherwise derived from the landed documents
in ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewmart import schemas
from reviewmart.layers.mart import Mart
from reviewmart.plans.build import publish_summary, write_tables_once
from reviewmart.settings import Settings
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Warehouse


def refresh_tables(mart: Mart, *tables: Table) -> DataFrame:
    """Overwrite the tables in order and return the last one, read from the warehouse."""
    for table in tables:
        write_tables_once(mart, [table])
    return mart.warehouse.read(tables[-1])


def silver_business(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Stage open businesses with normalized state codes and categories parsed into an array."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(
        mart, schemas.BRONZE[schemas.BUSINESS], schemas.SILVER_BUSINESS
    )


def silver_review(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Stage recent reviews, partitioned by month to allow partition pruning."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.BRONZE[schemas.REVIEW], schemas.SILVER_REVIEW)


def silver_user(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Stage recent users that have a review count."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.BRONZE[schemas.USER], schemas.SILVER_USER)


def silver_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Stage the state-to-region mapping with trimmed values and renamed columns."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.SILVER_STATE)


def dim_state_mapping(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the state dimension with dense surrogate keys."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.DIM_STATE)


def dim_category(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the distinct cleaned categories with dense surrogate keys."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.DIM_CATEGORY)


def bridge_business_category(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the category dimension, then the bridge table that links businesses to its keys."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.DIM_CATEGORY, schemas.BRIDGE)


def dim_business_data(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the distinct business names and locations."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.DIM_BUSINESS)


def dim_user(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the distinct user profiles with parsed join dates."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.DIM_USER)


def fact_business_data(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write each business's rating and review count as of the snapshot date."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.FACT_BUSINESS)


def fact_user_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write each user's votes, compliments, friend count and elite status."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    return refresh_tables(mart, schemas.FACT_USER)


def fact_review(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the review fact. Invalid dates are quarantined, or fail the job in strict mode."""
    mart = Mart(data_dir, Warehouse(spark, warehouse_dir), settings)
    write_tables_once(mart, [schemas.FACT_REVIEW, schemas.INVALID_REVIEW_DATES])
    return mart.warehouse.read(schemas.FACT_REVIEW)


def vw_business_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of review totals, mean rating and useful votes per business."""
    return publish_summary(Mart.open(spark, data_dir))
