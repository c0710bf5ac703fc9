"""Shared streaming utilities: file sources, idempotent micro-batch writes and daily log tables."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ditchbook.operators.partitioning import repartition_for_parallelism
from ditchbook.sources import files
from ditchbook.sources.scratch import short_lived
from ditchbook.sources.store import Store, read_table
from ditchbook.tables import Table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Each micro-batch reads up to ``max_files`` files or, if that is unset, about ``max_bytes``.
    With ``poll_every`` the query runs until stopped; without it, the query processes all
    available data and terminates.
    """

    max_files: int | None = None
    max_bytes: int = 64 << 30
    poll_every: timedelta | None = None


AVAILABLE_NOW = TriggerConfig()


def read_landed_stream(
    spark: SparkSession, data_dir: str, table: Table, pace: TriggerConfig
) -> DataFrame:
    """Read the landed files of ``table`` as a stream, using its declared schema."""
    reader = spark.readStream.schema(table.schema)
    if pace.max_files:
        reader = reader.option("maxFilesPerTrigger", pace.max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", pace.max_bytes)
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{files.escape(str(data_dir))}/{{{table.name}.parquet}}")


def read_repartitioned_stream(
    spark: SparkSession, data_dir: str, table: Table, pace: TriggerConfig
) -> DataFrame:
    """Like ``read_landed_stream``, but repartition if there are too few files to use all cores."""
    stream = read_landed_stream(spark, data_dir, table, pace)
    if not Store(spark, data_dir).holds(table):
        return stream
    return repartition_for_parallelism(
        stream, "seq", judging_by=read_table(spark, data_dir, table)
    )


def read_bootstrap_stream(
    name: str, store: Store, table: Table, progress_dir: str | None
) -> DataFrame:
    """Stream the existing rows of ``table`` to bootstrap the state of the query ``name``.

    The table is snapshotted into the checkpoint directory on first start, and again if another job
    has written to it since. The query's aggregation must therefore be unaffected by duplicates.
    """
    snapshot_dir = f"{_get_progress_dir(name, store, progress_dir)}/stored_{table.name}"
    has_snapshot = any(files.glob_descending(store.spark, snapshot_dir, "*/_SUCCESS"))
    if not has_snapshot or not (store.last_writer(table) or "").startswith(f"{name}-"):
        store.open(table).write.parquet(f"{snapshot_dir}/{uuid.uuid4().hex}")
    return store.spark.readStream.schema(table.schema).parquet(
        f"{files.escape(snapshot_dir)}/*"
    )


def run(
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, Store], None],
    store: Store,
    progress_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Pass each micro-batch to ``apply_batch``, with a view of ``store`` that makes retries safe.

    The checkpoint is stored next to the tables unless ``progress_dir`` is set. For an aggregated
    stream, each micro-batch contains the updated keys and must be evaluated exactly once.
    """
    spark = store.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # The micro-batch belongs to a cloned session in which AQE may be disabled.
        # The union rebinds it to the job's own session, where AQE splits skewed joins.
        rebound_df = spark.createDataFrame([], batch_df.schema).limit(0).union(batch_df)
        with short_lived():
            apply_batch(rebound_df, store.as_writer(f"{name}-{query_id}-{batch_id}"))

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", _get_progress_dir(name, store, progress_dir))
    )
    if pace.poll_every:
        writer = writer.trigger(
            processingTime=f"{pace.poll_every.total_seconds()} seconds"
        )
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def daily_log_table(name: str, columns_ddl: str) -> Table:
    """Define an append-only table partitioned by ``day`` (days since the epoch)."""
    return Table(name, f"{columns_ddl}, day BIGINT", partitioned_by="day")


def read_log_near_batch(
    store: Store, log_table: Table, batch_df: DataFrame, days: int = 0
) -> DataFrame:
    """Read the daily log partitions within ``days`` of any ``day`` in ``batch_df``.

    The distinct days are collected for partition pruning, which is safe given their low cardinality.
    """
    if not store.holds(log_table):
        return store.open(log_table)
    batch_days = [day for (day,) in batch_df.select("day").distinct().collect()]
    partition_days = {
        day + offset for day in batch_days for offset in range(-days, days + 1)
    }
    return store.read_partitions(log_table, partition_days)


def _get_progress_dir(name: str, store: Store, progress_dir: str | None) -> str:
    return str(progress_dir or f"{store.root}/_progress/{name}")
