"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution picks broadcast joins by runtime size and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming aggregations keep one state row per business, too many for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config, which only ``overrides`` can change.

    Master, memory and partition counts are left to the deployment.
    """
    config = {**RECOMMENDED_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("reviewmart").config(map=config).getOrCreate()
