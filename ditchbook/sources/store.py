"""A directory of versioned Parquet tables with atomic per-table commits.

An externally supplied table is stored as ``NAME.parquet`` and is never modified. Each write goes
to a new version directory under ``NAME/`` and is committed by adding a marker file next to its
data. A partial write therefore leaves the table unchanged, and nothing is ever overwritten or
deleted. A table supports concurrent readers, but only one writer at a time.
"""

import logging
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from typing import Literal, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ditchbook.operators.joins import anti_join
from ditchbook.operators.migration import convert_timestamps_to_utc
from ditchbook.sources import files, scratch
from ditchbook.tables import REGISTRY_TABLES, Table

# A table is compacted after this many upserts or appends, which bounds the number of version
# directories that a read has to scan.
MAX_UPSERTS = 500
MAX_APPENDS = 500

_COMMIT_MARKER = "_COMMITTED"
_REMOVED = "_removed"
_PARTITION = "partition"

logger = logging.getLogger(__name__)

WriteMode = Literal["replace", "append", "upsert"]


class TableWrite(NamedTuple):
    """A single write operation on a table.

    ``replace`` overwrites the table with ``rows`` and ``append`` adds them to it. ``upsert``
    deletes the keys in ``removed`` and then inserts or updates ``rows`` by key. Appends and upserts
    must not be mixed on the same table.
    """

    table: Table
    rows: DataFrame
    mode: WriteMode = "replace"
    removed: DataFrame | None = None


class _Version(NamedTuple):
    path: str
    number: int
    mode: str
    writer: str


class Store:
    """A table store at ``root``, or in a new shared directory if ``root`` is ``None``.

    Registry tables that do not exist in the store yet are initialized from ``seed``.

    ``writer`` identifies a retryable unit of work, such as a micro-batch. Retries are idempotent:
    they read the tables as of before the first attempt and skip writes that are already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        seed: str | None = None,
        writer: str | None = None,
    ):
        self.spark = spark
        self.root = str(root or scratch.new_scratch_path(spark, "output")).rstrip("/")
        self.seed = seed
        self.writer = writer
        if not root:
            logger.info("No output folder was given, so tables go to %s", self.root)

    def as_writer(self, writer: str | None) -> "Store":
        """Return a view of this store for ``writer``. With ``None``, all commits are visible."""
        return Store(self.spark, self.root, self.seed, writer)

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` exists here, as supplied input or a committed version."""
        return bool(self._current(table)) or files.exists(
            self.spark, self._supplied(table)
        )

    def read(self, table: Table) -> DataFrame:
        """Read a table, which must exist. Legacy timezone-naive timestamps are read as UTC."""
        versions = self._current(table)
        if not versions:
            return self._read_supplied(table)
        base_df = self._scan(
            table, *[version.path for version in versions if version.mode != "upsert"]
        )
        if not (
            upsert_paths := [
                version.path for version in versions if version.mode == "upsert"
            ]
        ):
            return base_df
        changes = self._scan(table.with_columns(f"{_REMOVED} BOOLEAN"), *upsert_paths)
        return _apply_upserts(
            base_df,
            changes,
            F.regexp_replace(_source_file_path(), "[^/]*$", ""),
            table.key,
        )

    def read_partitions(self, table: Table, values: Collection[int]) -> DataFrame:
        """Read the given partitions of a log table, pruning the files of all other partitions."""
        partition_value = F.regexp_extract(
            _source_file_path(), f"/{_PARTITION}=([^/]*)/[^/]*$", 1
        )
        return self.read(table).filter(
            partition_value.isin([str(value) for value in values])
        )

    def open(self, table: Table) -> DataFrame:
        """Read ``table``, falling back to the seed directory and then to an empty DataFrame."""
        if self.holds(table):
            return self.read(table)
        if self._is_seeded(table):
            return Store(self.spark, self.seed).open(table)
        return self.spark.createDataFrame([], table.schema).limit(0)

    def own_write(self, table: Table) -> DataFrame:
        """Return the rows that this writer has committed to ``table``."""
        paths = [
            version.path
            for version in self._versions(table)
            if version.writer == self.writer
        ]
        return self._scan(table, *paths)

    def last_writer(self, table: Table) -> str | None:
        """Return the writer of the latest committed version of ``table``, if any."""
        return next(
            (version.writer for version in reversed(self._versions(table))), None
        )

    def needs_rewrite(self, table: Table) -> bool:
        """Return whether the next upsert will write a full snapshot instead of just the changes."""
        versions = self._current(table)
        return not versions or len(versions) > MAX_UPSERTS

    def append_new(self, table: Table, df: DataFrame) -> TableWrite:
        """Build an append of the rows in ``df`` whose keys are not yet in a quarantine table.

        Only the ``seq`` range of ``df`` is scanned, so the cost does not grow with the table.
        """
        if self.holds(table):
            df = scratch.materialize(df)
            in_range = F.col("seq").between(*df.agg(F.min("seq"), F.max("seq")).first())
            df = anti_join(df, self.read(table).filter(in_range), table.key)
        return TableWrite(table, df, "append")

    def commit(self, *writes: TableWrite) -> None:
        """Stage the writes concurrently and, if all succeed, commit them in the order given."""
        pending = [
            write for write in writes if not self._already_committed(write.table)
        ]
        for table in (write.table for write in pending if write.mode == "append"):
            if len(self._current(table)) > MAX_APPENDS:
                self.as_writer(None)._rewrite(table)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._stage), write)
                for write in pending
            ]
        for path in [future.result() for future in futures]:
            files.touch(self.spark, f"{path}/{_COMMIT_MARKER}")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the contents of ``table`` with ``df`` and read the table back."""
        self.commit(TableWrite(table, df))
        return self.as_writer(None).read(table)

    def _rewrite(self, table: Table) -> None:
        files.touch(
            self.spark,
            f"{self._stage(TableWrite(table, self.read(table)))}/{_COMMIT_MARKER}",
        )

    def _stage(self, write: TableWrite) -> str:
        table, df, mode, _ = (
            self._prepare_upsert(write) if write.mode == "upsert" else write
        )
        next_version = (
            max((version.number for version in self._versions(table)), default=0) + 1
        )
        dir_name = f"{next_version:010d}_{mode}_{self.writer or 'batch'}_{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{table.name}/{dir_name}"
        if table.partitioned_by:
            df = df.withColumn(_PARTITION, F.col(table.partitioned_by))
            df.hint("rebalance", _PARTITION).write.partitionBy(_PARTITION).parquet(path)
        else:
            df.write.parquet(path)
        return path

    def _prepare_upsert(self, write: TableWrite) -> TableWrite:
        table, df, _, removed = write
        if not self.holds(table) and not self._is_seeded(table):
            return TableWrite(table, df)
        changes = df.withColumn(_REMOVED, F.lit(False))
        if removed is not None:
            tombstones = removed.select(*table.key, F.lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if self.needs_rewrite(table):
            return TableWrite(
                table, _apply_upserts(self.open(table), changes, F.lit(0), table.key)
            )
        return TableWrite(table, changes, "upsert")

    def _versions(self, table: Table) -> list[_Version]:
        """List committed versions in order, starting at the latest snapshot by another writer."""
        versions = []
        table_dir = f"{self.root}/{table.name}"
        for marker in files.glob_descending(
            self.spark, table_dir, f"*/{_COMMIT_MARKER}"
        ):
            path = marker.removesuffix(f"/{_COMMIT_MARKER}")
            number, mode, writer = (
                path.rpartition("/")[2].rpartition("_")[0].split("_", 2)
            )
            versions.append(_Version(path, int(number), mode, writer))
            if mode == "replace" and writer != self.writer:
                break
        return versions[::-1]

    def _current(self, table: Table) -> list[_Version]:
        return [
            version
            for version in self._versions(table)
            if version.writer != self.writer
        ]

    def _already_committed(self, table: Table) -> bool:
        table_dir = f"{self.root}/{table.name}"
        marker_glob = f"*_{self.writer}_*/{_COMMIT_MARKER}"
        return self.writer is not None and any(
            files.glob_descending(self.spark, table_dir, marker_glob)
        )

    def _is_seeded(self, table: Table) -> bool:
        return self.seed is not None and table.name in {
            registry_table.name for registry_table in REGISTRY_TABLES
        }

    def _supplied(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def _read_supplied(self, table: Table) -> DataFrame:
        if not table.legacy_times:
            return self._scan(table, self._supplied(table))
        raw_df = self.spark.read.parquet(files.escape(self._supplied(table)))
        return convert_timestamps_to_utc(raw_df).to(StructType.fromDDL(table.schema))

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        # Partition discovery fails across multiple root paths, so the files also store the column.
        reader = self.spark.read.option(
            "recursiveFileLookup", bool(table.partitioned_by)
        )
        return reader.schema(table.schema).parquet(*map(files.escape, paths))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` from ``data_dir`` with its declared schema."""
    return Store(spark, data_dir).read(table)


def infer_report_table(name: str, df: DataFrame) -> Table:
    """Build a table definition with its schema inferred from ``df``."""
    return Table(name, df.schema.toNullable().toDDL())


def publish(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a job's result as the table ``name`` and read it back."""
    return Store(df.sparkSession, output_dir).replace(infer_report_table(name, df), df)


def _source_file_path() -> Column:
    return F.col("_metadata.file_path")


def _apply_upserts(
    base_df: DataFrame, changes: DataFrame, version: Column, key_cols: tuple[str, ...]
) -> DataFrame:
    """Merge ``changes`` into ``base_df``. The latest version wins; on ties upserts beat deletes."""
    precedence = F.struct(version, ~F.col(_REMOVED))
    latest = changes.groupBy(*key_cols).agg(
        F.max_by(F.struct(*base_df.columns, _REMOVED), precedence).alias("latest")
    )
    upserts = latest.select("latest.*").filter(~F.col(_REMOVED)).drop(_REMOVED)
    return anti_join(base_df, changes, key_cols).unionByName(upserts)
