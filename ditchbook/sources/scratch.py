"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ditchbook.sources import files

_scoped_folders: ContextVar[list | None] = ContextVar("made_in_block", default=None)
_folders: WeakKeyDictionary[DataFrame, tuple] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/ditchbook/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new scratch directory on shared storage and read it back.

    This truncates the lineage, enables column pruning downstream and lets Spark choose join
    strategies from file sizes rather than estimates. The directory is deleted when the application
    exits, or when an enclosing ``short_lived`` block does.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    if (scoped_paths := _scoped_folders.get()) is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scoped_paths.append((file_system, hadoop_path))
    materialized = spark.read.schema(df.schema).parquet(files.escape(path))
    _folders[materialized] = file_system, hadoop_path
    return materialized


def release(materialized: DataFrame) -> None:
    """Delete the directory backing a ``materialize`` result, which must not be read again."""
    file_system, hadoop_path = _folders.pop(materialized)
    file_system.delete(hadoop_path, True)


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete data materialized in this block on exit, so streaming jobs do not accumulate it."""
    scoped_paths = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, hadoop_path in scoped_paths:
            file_system.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ditchbook-"))
    return sc.getCheckpointDir()
