"""SparkSession setup and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that must be set before the session starts.
_STARTUP_CONFIG = {
    "spark.app.name": "ditchbook",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs reuse more generated code than fits in the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults applied unless overridden by the cluster or the caller.
DEFAULT_CONFIG = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # An object with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each micro-batch's changelog instead of flushing and uploading state files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get the running SparkSession or create one with the given ``settings``."""
    builder = SparkSession.builder.config(map={**_STARTUP_CONFIG, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
