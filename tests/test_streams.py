"""Tests that streams match batch results regardless of batching, input order and restarts."""

import itertools
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ditchbook import session, tables
from ditchbook.jobs import discover_jobs
from ditchbook.sources.store import Store
from ditchbook.streaming import fetches, registry, sightings
from ditchbook.streaming.runner import TriggerConfig
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    schedule,
    schedule_page,
    write_file,
)

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}
STREAM_SOURCES = ("sightings", "schedule_responses", "schedule_pages")
QUARANTINE_TABLES = (
    tables.REJECTED_SIGHTINGS,
    tables.REJECTED_SCHEDULES,
    tables.FAILED_PAGES,
)


def land_files(data_dir, **rows_by_table):
    for name, rows in rows_by_table.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        write_file(table_dir / f"{len(list(table_dir.iterdir()))}.parquet", name, rows)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_matches_batch_result_after_out_of_order_input_and_crash(
    spark, data, output, tmp_path, stop_before_commit, name
):
    rows = generate_edge_case_tables(seed=2)
    for table in STREAM_SOURCES:
        random.Random(1).shuffle(rows[table])
    batches = [{table: rows[table][i::3] for table in STREAM_SOURCES} for i in range(3)]
    data_dir = data(**rows | batches[0])

    def run_stream():
        checkpoint_dir = str(tmp_path / "progress")
        return STREAMING_JOBS[name](
            spark, data_dir, output, checkpoint_dir, pace=TriggerConfig(max_files=1)
        )

    run_stream()
    land_files(data_dir, **batches[1])
    land_files(data_dir, **batches[2])
    # Fail the second micro-batch after all but its last table have been committed.
    table_count = len(list(Path(output).iterdir()))
    commit_counter = itertools.count(1)
    stop_before_commit(lambda _: next(commit_counter) == table_count)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run_stream()

    assert_matches_sql(run_stream(), data_dir, name)
    store = Store(spark, output)
    for quarantine_df in map(store.read, filter(store.holds, QUARANTINE_TABLES)):
        assert 0 < quarantine_df.count() == quarantine_df.distinct().count()


def test_incremental_batch_writes_only_affected_members(spark, data, output):
    data_dir = data(
        api_addresses=[(str(key), "1", "old", day(-5), day(0)) for key in range(100)]
    )
    registry.stream_address_upserts(spark, data_dir, output)
    land_files(
        data_dir,
        sightings=[(1, "1", None, "tie", day(0)), (2, "2", "2", "too old", day(-400))],
    )
    result = registry.stream_address_upserts(spark, data_dir, output)
    assert_rows(
        result.filter("id IN ('1', '2')"),
        [("1", None, "tie", day(-5), day(0)), ("2", "1", "old", day(-400), day(0))],
    )
    assert result.count() == 100
    assert pq.read_table(max(Path(output, "api_addresses").iterdir())).num_rows == 2


def test_state_is_recovered_from_changelog_after_crash(
    spark, data, output, configure, stop_before_commit
):
    configure(session.DEFAULT_CONFIG)
    data_dir = data(
        sightings=[(1, "1", "1", "first", day(2)), (2, "2", "1", "stays", day(2))]
    )
    registry.stream_address_upserts(spark, data_dir, output)
    assert any(Path(output).rglob("*.changelog"))

    land_files(data_dir, sightings=[(3, "1", "2", "moved", day(4))])
    stop_before_commit(lambda path: "/api_addresses/" in path)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        registry.stream_address_upserts(spark, data_dir, output)

    land_files(
        data_dir,
        sightings=[(4, "1", "3", "late", day(3)), (5, "2", "3", "late", day(1))],
    )
    assert_rows(
        registry.stream_address_upserts(spark, data_dir, output),
        [("1", "2", "moved", day(2), day(4)), ("2", "1", "stays", day(1), day(2))],
    )


def test_refresh_timestamps_are_not_committed_before_addresses(
    spark, data, output, stop_before_commit
):
    data_dir = data(
        api_subdivisions=[("1", "Oak", day(0), day(0), None)],
        schedule_responses=[(1, "1", 200, schedule(1, (5, "5 Oak St")), day(1))],
    )
    stop_before_commit(lambda path: "/api_addresses/" in path)
    with pytest.raises(StreamingQueryException):
        registry.stream_schedule_ingest(spark, data_dir, output)
    assert not Store(spark, output).holds(tables.API_SUBDIVISIONS)


def test_empty_schedule_supersedes_late_arriving_older_schedule(spark, data, output):
    data_dir = data(schedule_responses=[(1, "1", 200, schedule(1, (5, "a")), day(1))])
    assert fetches.stream_current_rosters(spark, data_dir, output).count() == 1
    for response in [
        (2, "1", 404, None, day(3)),
        (3, "1", 200, schedule(1, (6, "b")), day(2)),
    ]:
        land_files(data_dir, schedule_responses=[response])
        assert fetches.stream_current_rosters(spark, data_dir, output).isEmpty()


def test_late_request_merges_two_sessions(spark, data, output):
    data_dir = data(
        schedule_responses=[
            (1, "1", 500, None, day(0)),
            (2, "1", 404, None, day(0, hours=1)),
        ]
    )
    assert fetches.stream_fetch_sessions(spark, data_dir, output).count() == 2
    land_files(data_dir, schedule_responses=[(3, "1", None, None, day(0, minutes=30))])
    merged = fetches.stream_fetch_sessions(spark, data_dir, output)
    assert_rows(merged, [("1", day(0), day(0, hours=1), 3, 2, 404)])


def test_late_fallback_page_replaces_unmatched_row(spark, data, output):
    data_dir = data(schedule_responses=[(1, "1", 500, None, day(1))])
    unmatched_df = fetches.stream_failed_fetch_fallbacks(spark, data_dir, output)
    assert_rows(unmatched_df, [(1, "1", day(1), None, None)])
    timestamps = [day(0), day(2, microseconds=1)]
    land_files(
        data_dir,
        schedule_pages=[
            (seq, "1", schedule_page(), ts) for seq, ts in enumerate(timestamps)
        ],
    )
    matched_df = fetches.stream_failed_fetch_fallbacks(spark, data_dir, output)
    assert_rows(matched_df, [(1, "1", day(1), 0, day(0))])


def test_duplicate_address_is_retracted_when_no_longer_shared(spark, data, output):
    data_dir = data(sightings=[(1, "9", "1", "X", day(0)), (2, "10", "2", "X", day(0))])
    assert_rows(
        sightings.stream_duplicate_addresses(spark, data_dir, output), [("X", 2, "10")]
    )
    land_files(data_dir, sightings=[(3, "9", "1", "Y", day(1))])
    assert sightings.stream_duplicate_addresses(spark, data_dir, output).isEmpty()


def test_subdivision_becomes_overdue_as_other_fetches_advance_event_time(
    spark, data, output
):
    data_dir = data(
        api_subdivisions=[("1", "Oak", day(0), day(0), day(0))],
        schedule_responses=[(1, "1", 500, None, day(7))],
    )
    assert fetches.stream_overdue_subdivisions(spark, data_dir, output).isEmpty()
    land_files(data_dir, schedule_responses=[(2, "2", 404, None, day(8))])
    assert_rows(
        fetches.stream_overdue_subdivisions(spark, data_dir, output), [("1", day(0), 1)]
    )
    land_files(data_dir, schedule_responses=[(3, "1", 404, None, day(6))])
    assert fetches.stream_overdue_subdivisions(spark, data_dir, output).isEmpty()


def test_polling_stream_ingests_new_files_while_running(spark, data, output):
    data_dir, store = data(), Store(spark, output)
    trigger = TriggerConfig(poll_every=timedelta(milliseconds=200))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            sightings.stream_dedupe_sightings, spark, data_dir, output, pace=trigger
        )
        try:
            deadline = time.monotonic() + 120
            for count in (1, 2):
                staged_path = Path(data_dir, "staged.parquet")
                write_file(
                    staged_path, "sightings", [(count, "9", "1", "X", day(count))]
                )
                staged_path.rename(
                    Path(data_dir, "sightings.parquet", f"{count}.parquet")
                )
                while store.open(sightings.OBSERVATION_LOG).count() < count:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().count() == 2


def corrupt_files(paths):
    """Overwrite files with invalid Parquet so that any job reading them fails."""
    assert paths
    for path in paths:
        path.write_bytes(b"made up for the test, and no Parquet")


def test_incremental_batch_does_not_read_target_table_or_processed_input(
    spark, data, output
):
    data_dir = data(
        api_addresses=[(str(key), "1", "old", day(-5), day(0)) for key in range(100)],
        sightings=[(1, "1", "2", "first", day(2))],
    )
    registry.stream_address_upserts(spark, data_dir, output)
    corrupt_files(
        [
            *Path(output).glob("api_addresses/*/*.parquet"),
            *Path(data_dir).glob("*/*.parquet"),
        ]
    )
    land_files(
        data_dir,
        sightings=[(2, "1", "3", "late", day(1)), (3, "2", "3", "moved", day(1))],
    )
    registry.stream_address_upserts(spark, data_dir, output)
    written_df = spark.read.parquet(str(max(Path(output, "api_addresses").iterdir())))
    assert_rows(
        written_df.select("id", "address", "first_seen_at", "last_seen_at"),
        [("1", "first", day(-5), day(2)), ("2", "moved", day(-5), day(1))],
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_dedupe_sightings",
        "stream_failed_fetch_fallbacks",
        "stream_fetch_sessions",
        "stream_weekly_coverage",
    ],
)
def test_incremental_batch_skips_files_outside_its_date_range(
    spark, data, output, name
):
    def make_batch(seq, event_time):
        return {
            "sightings": [(seq, "9", "1", "X", event_time)],
            "schedule_responses": [(seq, "1", 500, None, event_time)],
        }

    data_dir = data(**make_batch(1, day(0)))
    STREAMING_JOBS[name](spark, data_dir, output)
    corrupt_files(existing_files := list(Path(output).rglob("*.parquet")))
    land_files(data_dir, **make_batch(2, day(30)))
    STREAMING_JOBS[name](spark, data_dir, output)
    assert len(list(Path(output).rglob("*.parquet"))) > len(existing_files)


def test_restarted_stream_picks_up_writes_from_another_job(spark, data, output):
    data_dir = data(
        sightings=[(1, "5", "1", "sighted", day(1))],
        schedule_responses=[(1, "2", 200, schedule(2, (5, "fetched")), day(3))],
    )
    registry.stream_address_upserts(spark, data_dir, output)
    registry.stream_schedule_ingest(spark, data_dir, output)
    land_files(data_dir, sightings=[(2, "5", "1", "late", day(2))])
    result = registry.stream_address_upserts(spark, data_dir, output)
    assert_rows(result, [("5", "2", "fetched", day(1), day(3))])
