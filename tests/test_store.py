from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ditchbook.sources import scratch
from ditchbook.sources.store import Store, TableWrite
from ditchbook.tables import Table
from tests.support import assert_rows, make_df

COUNTS = Table("counts", "name STRING, count INT", ("name",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "odd [name] {here}"))


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, COUNTS.schema, rows)


def test_missing_table_opens_empty_but_raises_on_read(store):
    assert store.open(COUNTS).dtypes == [("name", "string"), ("count", "int")]
    assert store.open(COUNTS).isEmpty()
    with pytest.raises(AnalysisException):
        store.read(COUNTS)


def test_replace_accepts_dataframe_derived_from_same_table(store, counts):
    before = store.replace(COUNTS, counts(("a", 1)))
    after = store.replace(COUNTS, before.withColumn("count", F.col("count") + 1))
    assert_rows(before, [("a", 1)])
    assert_rows(after, [("a", 2)])


def test_commit_publishes_nothing_when_any_write_fails(store, counts):
    store.replace(COUNTS, counts(("a", 1)))
    other_table = Table("other", COUNTS.schema)
    failing_df = store.read(COUNTS).filter(
        F.raise_error("stopped for the test").isNull()
    )
    with pytest.raises(Exception, match="stopped for the test"):
        store.commit(
            TableWrite(COUNTS, counts(("a", 2))), TableWrite(other_table, failing_df)
        )
    assert_rows(store.read(COUNTS), [("a", 1)])
    assert not store.holds(other_table)
    assert_rows(store.replace(COUNTS, counts(("a", 3))), [("a", 3)])


def test_upserts_write_deltas_until_compaction_threshold(store, counts, monkeypatch):
    monkeypatch.setattr("ditchbook.sources.store.MAX_UPSERTS", 2)
    batches = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2, "c": 2}, ["a", "b"]),
        ({"b": 3, None: 3}, ["c"]),
        ({"d": 4}, [None]),
        ({}, ["a", "unknown"]),
    ]
    expected = {}
    for updates, deleted_keys in batches:
        deletes_df = counts(*[(name, 0) for name in deleted_keys])
        store.commit(TableWrite(COUNTS, counts(*updates.items()), "upsert", deletes_df))
        expected = {
            name: count for name, count in expected.items() if name not in deleted_keys
        } | updates
        assert_rows(store.read(COUNTS), expected.items())
    modes = [
        path.name.split("_")[1] for path in sorted(Path(store.root, "counts").iterdir())
    ]
    assert modes == ["replace", "upsert", "upsert", "replace", "upsert"]


def test_retry_reads_previous_snapshot_and_is_idempotent(store, counts):
    store.as_writer("first").commit(TableWrite(COUNTS, counts(("a", 1)), "append"))
    for _ in range(2):
        writer = store.as_writer("second")
        assert_rows(writer.read(COUNTS), [("a", 1)])
        writer.commit(TableWrite(COUNTS, counts(("b", 2)), "append"))
        assert_rows(writer.own_write(COUNTS), [("b", 2)])
    assert_rows(store.read(COUNTS), [("a", 1), ("b", 2)])


def test_append_compaction_keeps_retries_idempotent(store, counts, monkeypatch):
    monkeypatch.setattr("ditchbook.sources.store.MAX_APPENDS", 2)
    for batch_id in [0, 1, 2, 3, 3]:
        store.as_writer(f"batch{batch_id}").commit(
            TableWrite(COUNTS, counts(("a", batch_id)), "append")
        )
    assert_rows(store.read(COUNTS), [("a", batch_id) for batch_id in range(4)])
    assert len({Path(file).parent for file in store.read(COUNTS).inputFiles()}) == 2


def test_scratch_context_cleans_up_only_its_own_tables(counts):
    def exists_on_disk(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = scratch.materialize(counts(("a", 1)))
    with scratch.short_lived():
        scoped_df = scratch.materialize(outer_df)
        assert exists_on_disk(scoped_df)
    assert exists_on_disk(outer_df) and not exists_on_disk(scoped_df)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(configured_session, "scratch").startswith(
        "hdfs:///shared/"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_cluster_session({}), "scratch")
