from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ditchbook import tables
from ditchbook.plans import page_route
from ditchbook.plans.page_failures import group_failure_pages
from ditchbook.sources.store import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    day,
    make_dropdown_page,
    collect_rows,
    schedule_page,
)


def test_refresh_keeps_first_spelling_and_ignores_pages_not_in_catalog(
    spark, data, output
):
    input_dir = data(
        catalog_pages=[
            (1, "A", make_dropdown_page((7, "Oak"), (8, "Elm"), (9, "Ash")), day(0))
        ],
        schedule_pages=[
            (1, "7", schedule_page("1 n Oak st", " Ditch ", "", "1 N OAK ST"), day(2)),
            (2, "7", schedule_page("1 N Oak St"), day(1)),
            (3, "8", "<p>Unavailable", day(1)),
            (4, "6", schedule_page("2 Unlisted Rd"), day(1)),
        ],
    )
    assert_rows(
        page_route.refresh_from_pages(spark, input_dir, output),
        [
            ("subdivision", "7", "7", "Oak", day(2), day(1)),
            ("address", "7:1 N OAK ST", "7", "1 n Oak st", day(2), day(1)),
        ],
    )
    assert_rows(read_table(spark, output, page_route.RUN_SUMMARY), [(1, 2, 3)])
    assert_rows(
        read_table(spark, output, tables.FAILED_PAGES).select("seq", "artifact_name"),
        [(3, "dom-error-20240201-000000-000000Z.html")],
    )


def test_refresh_continues_when_quarantine_write_fails(spark, awkward, output, caplog):
    Path(output).mkdir()
    Path(output, tables.FAILED_PAGES.name).write_text("a file where the folder belongs")
    result_df = page_route.refresh_from_pages(spark, awkward, output)
    assert_matches_sql(result_df, awkward, "refresh_from_pages")
    assert "Could not keep the failed pages" in caplog.text


def test_interrupted_refresh_recovers_on_restart(
    spark, awkward, output, stop_before_commit
):
    stop_before_commit(lambda path: "/page_subdivisions/" in path)
    with pytest.raises(OSError):
        page_route.refresh_from_pages(spark, awkward, output)
    result_df = page_route.refresh_from_pages(spark, awkward, output)
    assert_matches_sql(result_df, awkward, "refresh_from_pages")


def test_rerunning_quarantine_writes_no_duplicates(spark, awkward, output):
    counts = [
        page_route.quarantine_failed_pages(spark, awkward, output).count()
        for _ in range(2)
    ]
    stored_count = sum(
        pq.read_metadata(path).num_rows for path in Path(output).rglob("*.parquet")
    )
    assert counts == [stored_count, stored_count]


def test_timestamp_migration_is_idempotent(spark, awkward, output, tmp_path):
    page_route.migrate_legacy_timestamps(spark, awkward, output)
    for source, target in [(awkward, output), (output, str(tmp_path / "again"))]:
        result_df = page_route.migrate_legacy_timestamps(spark, source, target)
        assert_matches_sql(result_df, awkward, "migrate_legacy_timestamps")


def test_distinguishes_layout_changes_from_transient_errors(spark, data):
    def make_page(key, content):
        return f"<html><nav>Home</nav><h1>Estate {'ABCDEFGH'[key]}</h1>{content}</html>"

    valid_page = schedule_page("1 Oak St")
    # These failures are synthetic test data.
    contents = [valid_page, *[valid_page.replace("Full schedule", "All turns")] * 3]
    contents += ["<p>Error 502</p>", "<p>Error 503</p>"]
    pages = [
        *[make_page(key, text) for key, text in enumerate(contents)],
        None,
        "<html><na",
    ]
    input_dir = data(
        schedule_pages=[
            (seq, str(seq), html, day(seq)) for seq, html in enumerate(pages)
        ],
        catalog_pages=[(1, "A", make_page(0, '<li role="option"></li>'), day(0))],
    )
    assert_rows(
        group_failure_pages(spark, input_dir).select(
            "page_type",
            "kind",
            "message",
            "page_count",
            "first_fetched_at",
            "page_share",
        ),
        [
            ("schedule", "layout_changed", "<h2>All turns", 3, day(1), 3 / 8),
            ("schedule", "notice", "<p>Error #", 2, day(4), 2 / 8),
            ("schedule", "missing", None, 1, day(6), 1 / 8),
            ("schedule", "cut_off", None, 1, day(7), 1 / 8),
            ("catalog", "layout_changed", None, 1, day(0), 1.0),
        ],
    )


def test_failure_grouping_covers_all_failed_pages_with_few_groups(spark, supplied):
    counts = collect_rows(
        group_failure_pages(spark, supplied(0.1)).select("page_count")
    )
    failed_count = page_route.quarantine_failed_pages(spark, supplied(0.1)).count()
    assert sum(count for (count,) in counts) == failed_count
    assert len(counts) < failed_count / 20
