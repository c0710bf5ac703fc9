import pytest

from ditchbook import tables
from ditchbook.plans.json_route import (
    NoCatalogError,
    rebuild_addresses_from_archive,
    refresh_from_json,
)
from ditchbook.sources.store import Store, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_row_counts,
    catalog,
    day,
    schedule,
    write_file,
)


def test_refresh_upserts_incrementally_from_empty_store(spark, tmp_path, output):
    def run_refresh(run_day, *entries):
        landing_dir = tmp_path / f"landing{run_day}"
        bodies = {
            "catalog_responses": catalog((1, "Oak")),
            "schedule_responses": schedule(1, *entries),
        }
        for name, body in bodies.items():
            write_file(
                landing_dir / f"{name}.parquet",
                name,
                [(run_day, "1", 200, body, day(run_day))],
            )
        return refresh_from_json(spark, str(landing_dir), output, now=day(run_day))

    run_refresh(0, (30, "4 N Oak St"), (50, "6 N Oak St"))
    run_refresh(7, (50, "fetched too early"))
    assert_rows(
        run_refresh(8, (50, "8 Elm")),
        [
            ("subdivision", "1", None, "Oak", day(0), day(8), day(8)),
            ("address", "30", "1", "4 N Oak St", day(0), day(0), None),
            ("address", "50", "1", "8 Elm", day(0), day(8), None),
        ],
    )


def test_response_is_applied_atomically_or_quarantined(spark, data, output):
    null_address_body = schedule(1, (10, "good"), (11, None))
    unknown_parent_body = schedule(999, (12, "orphan"))
    input_dir = data(
        api_subdivisions=[("5", "Fresh", day(-9), day(-9), day(-1))],
        catalog_responses=[
            (1, "A", 200, catalog(*[(key, "x") for key in range(1, 5)]), day(0))
        ],
        schedule_responses=[
            (1, "1", 200, null_address_body, day(1)),
            (2, "2", 200, unknown_parent_body, day(2)),
            (3, "3", 404, None, day(3)),
            (4, "4", 200, schedule(5, (13, "listed elsewhere")), day(4)),
            (5, "5", 500, "not due, so not quarantined", day(5)),
        ],
    )
    result_df = refresh_from_json(spark, input_dir, output)
    scrape_times = {"1": None, "2": None, "3": day(3), "4": day(4), "5": day(-1)}
    assert_rows(
        result_df.select("id", "subdivision_id", "last_scraped_at"),
        [("13", "5", None), *[(key, None, ts) for key, ts in scrape_times.items()]],
    )
    assert_rows(
        read_table(spark, output, tables.REJECTED_SCHEDULES).select("body", "reason"),
        [(null_address_body, "null_value"), (unknown_parent_body, "unknown_parent")],
    )


def test_refresh_without_catalog_fails_and_writes_no_registry_tables(
    spark, data, output
):
    input_dir = data(catalog_responses=[(1, "A", 503, "busy", day(0))])
    with pytest.raises(NoCatalogError):
        refresh_from_json(spark, input_dir, output)
    store = Store(spark, output)
    assert not store.holds(tables.API_SUBDIVISIONS) and not store.holds(
        tables.API_ADDRESSES
    )
    assert_rows(store.read(tables.REJECTED_CATALOGS).select("body"), [("busy",)])


@pytest.mark.parametrize("table", ["api_addresses", "api_subdivisions"])
def test_interrupted_refresh_commits_no_scrape_times_and_recovers_on_restart(
    spark, awkward, output, stop_before_commit, table
):
    stop_before_commit(lambda path: f"/{table}/" in path)
    with pytest.raises(OSError):
        refresh_from_json(spark, awkward, output)
    store = Store(spark, output)
    assert not store.holds(tables.API_SUBDIVISIONS)
    quarantined = collect_row_counts(store.read(tables.REJECTED_SCHEDULES))

    assert_matches_sql(
        refresh_from_json(spark, awkward, output), awkward, "refresh_from_json"
    )
    assert collect_row_counts(store.read(tables.REJECTED_SCHEDULES)) == quarantined


def test_rebuild_from_archive_is_idempotent(spark, awkward, output):
    def rebuild():
        addresses_df = rebuild_addresses_from_archive(spark, awkward, output)
        return collect_row_counts(addresses_df), collect_row_counts(
            read_table(spark, output, tables.REJECTED_SCHEDULES)
        )

    assert rebuild() == rebuild()


def test_rerunning_completed_refresh_does_not_revert_member_move(spark, data, output):
    input_dir = data(
        catalog_responses=[(1, "A", 200, catalog((1, "Oak"), (2, "Elm")), day(-11))],
        schedule_responses=[
            (1, "1", 200, schedule(1, (5, "5 Oak St")), day(-10)),
            (2, "2", 200, schedule(2, (5, "5 Elm St")), day(-1)),
        ],
    )
    for _ in range(2):
        members_df = refresh_from_json(spark, input_dir, output, now=day(0)).filter(
            "entity = 'address'"
        )
        assert_rows(
            members_df, [("address", "5", "2", "5 Elm St", day(-10), day(-1), None)]
        )


def test_new_batch_with_same_run_timestamp_is_applied_and_appends_rejects(
    spark, data, output
):
    for key in (1, 2):
        input_dir = data(
            catalog_responses=[(1, "A", 200, catalog((key, "Oak")), day(0))],
            schedule_responses=[
                (1, str(key), 500, "busy", day(0)),
                (2, str(key), 200, schedule(key, (key + 4, "x")), day(0)),
            ],
        )
        result_df = refresh_from_json(spark, input_dir, output, now=day(0))
    assert_rows(result_df.filter("entity = 'address'").select("id"), [("5",), ("6",)])
    rejected_df = read_table(spark, output, tables.REJECTED_SCHEDULES)
    assert_rows(rejected_df.select("seq", "request_key"), [(1, "1"), (1, "2")])
