"""SparkSession setup for the CLI and tests. Jobs can run in any session passed to them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that must be set before Spark starts.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Without these, jobs with many steps repeatedly compile the same generated code and spend much
    # of their planning time capturing Python call sites.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults, applied only if not already set by the cluster or the caller.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default, sketches fall back to sort-based aggregation once a task exceeds 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming deduplication keeps every key in state, which would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``overrides`` taking precedence over all other config.

    Configure object stores through the standard ``spark.hadoop.fs.*`` properties.
    """
    builder = SparkSession.builder.appName("lakelore").config(
        map={**STARTUP_CONFIG, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
