"""Fact jobs that reproduce historical loads using the landed data's snapshot date, not today's."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from reviewmart.incremental import facts
from reviewmart.plans import tables
from reviewmart.settings import LANDED_SETTINGS


def _with_snapshot_date(
    job: Callable[..., DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return job(spark, data_dir, settings=LANDED_SETTINGS)

    return wrapper


fact_business_data = _with_snapshot_date(tables.fact_business_data)
fact_user_metrics = _with_snapshot_date(tables.fact_user_metrics)
fact_review = _with_snapshot_date(tables.fact_review)
fact_business_upsert = _with_snapshot_date(facts.fact_business_upsert)
fact_user_metrics_upsert = _with_snapshot_date(facts.fact_user_metrics_upsert)
fact_review_upsert = _with_snapshot_date(facts.fact_review_upsert)
