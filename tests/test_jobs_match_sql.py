"""Check that deterministic jobs return the same rows as their reference SQL."""

import pytest

from ditchbook import sql
from ditchbook.jobs import discover_jobs
from ditchbook.operators.ordered import MAX_UNSLICED_ROWS_KEY
from tests.support import assert_matches_sql, catalog, day, write_tables

JOBS = {name: job for name, job in discover_jobs().items() if sql.has_statement(name)}

JOBS_WITH_ORDERED_GROUPS = [
    "address_history",
    "catalog_changes",
    "compact_response_archive",
    "failure_streaks",
    "member_moves",
    "nearest_parcel_on_street",
    "overlapping_subdivisions",
    "publish_clean_directory",
    "replay_refresh_decisions",
    "schedule_churn",
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    """Write a dataset whose only row is an empty catalog response, which a refresh requires."""
    input_dir = tmp_path_factory.mktemp("empty")
    return write_tables(input_dir, catalog_responses=[(1, "A", 200, catalog(), day(0))])


@pytest.mark.parametrize("name", JOBS_WITH_ORDERED_GROUPS)
def test_job_matches_sql_when_large_groups_are_sliced(spark, name, awkward, configure):
    configure({MAX_UNSLICED_ROWS_KEY: "1", "spark.sql.shuffle.partitions": "32"})
    assert_matches_sql(JOBS[name](spark, awkward), awkward, name)
