"""Run the selected jobs concurrently, since a single small job leaves most cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from reviewmart import as_landed, catalog

# Jobs that add a load date to their rows run with the fixed date used in their reference SQL.
JOBS = {
    name: getattr(as_landed, name, job) for name, job in catalog.discover_jobs().items()
}


@dataclass(frozen=True)
class Result:
    columns: list[tuple[str, str]]
    rows: list[Row]
    plan: str


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def started(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[Callable[[str], Result]]:
    """Submit jobs and yield a function that waits for a job's result or re-raises its exception."""

    def run_job(name: str) -> Result:
        session = spark.newSession()
        # Use a time zone with daylight saving time, which must not affect any result.
        session.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = JOBS[name](session, data_dir)
        return Result(df.dtypes, df.collect(), get_physical_plan(df))

    pool = ThreadPoolExecutor(max_workers=8)
    futures = {name: pool.submit(run_job, name) for name in names}
    try:
        yield lambda name: futures[name].result()
    finally:
        pool.shutdown(cancel_futures=True)
