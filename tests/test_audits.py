"""Tests for registry audits and consolidation. All malformed pages are synthetic."""

from datetime import date

from ditchbook import tables
from ditchbook.plans.consolidation import PAGE_KEY_MAP, merge_page_registry
from ditchbook.plans.dropdowns import shadowed_options, unreadable_dropdown_alerts
from ditchbook.plans.page_route import refresh_from_pages
from ditchbook.plans.violations import audit_stored_registry
from ditchbook.sources.store import Store, read_table
from ditchbook.streaming.registry import stream_address_upserts, stream_page_addresses
from tests.support import assert_rows, day, make_dropdown_page, schedule_page


def test_audit_detects_nulls_and_orphan_written_by_stream(spark, data, output):
    data_dir = data(
        api_subdivisions=[("1", "Oak", day(0), day(0), None)],
        api_addresses=[("4", None, "", day(0), day(0))],
        page_subdivisions=[("9", None, None, day(0))],
        sightings=[
            (1, "5", "01", "A", day(1)),
            (2, "6", "2", "A", day(1)),
            (3, "6", "1", "A", day(2)),
        ],
    )
    violations = [
        ("page_subdivisions", "9", "name", "not_null", None),
        ("page_subdivisions", "9", "first_seen_at", "not_null", None),
        ("stream_address_upserts", "5", "subdivision_id", "foreign_key", "01"),
    ]
    assert_rows(audit_stored_registry(spark, data_dir), violations)
    stream_address_upserts(spark, data_dir, output)
    # The orphan is now persisted, so it also appears in the schedule stream's projected output.
    new_violations = [
        (name, *violations[-1][1:])
        for name in ("api_addresses", "stream_schedule_ingest")
    ]
    assert_rows(
        audit_stored_registry(spark, data_dir, output), violations + new_violations
    )


def test_merge_maps_page_keys_to_api_ids_and_preserves_timestamps(spark, data, output):
    api_times = (day(2), day(3))
    page_times = (day(1), day(2))
    data_dir = data(
        api_subdivisions=[
            (k, name, *api_times, None) for k, name in zip("123", ["Oak", "Elm", "elm"])
        ],
        api_addresses=[
            (k, subdivision_id, "1 a", *api_times)
            for k, subdivision_id in zip("567", ["1", "1", None])
        ],
        page_subdivisions=[(" oak", "Oak", *page_times), ("Elm", "Elm", *page_times)],
        page_addresses=[
            ("OAK:1 A", "OAK", "1  A", *page_times),
            ("OAK:2 B", "OAK", "2 b", *page_times),
            ("Elm:1 A", "Elm", "1 a", *page_times),
        ],
    )
    assert_rows(
        merge_page_registry(spark, data_dir, output).drop("last_scraped_at"),
        [
            ("subdivision", "both", "1", None, "Oak", day(1), day(3)),
            ("subdivision", "api", "2", None, "Elm", *api_times),
            ("subdivision", "api", "3", None, "elm", *api_times),
            ("subdivision", "page", "Elm", None, "Elm", *page_times),
            ("address", "both", "5", "1", "1 a", day(1), day(3)),
            ("address", "both", "6", "1", "1 a", day(1), day(3)),
            ("address", "api", "7", None, "1 a", *api_times),
            ("address", "page", "OAK:2 B", "1", "2 b", *page_times),
            ("address", "page", "Elm:1 A", "Elm", "1 a", *page_times),
        ],
    )
    assert_rows(
        read_table(spark, output, PAGE_KEY_MAP).drop("entity"),
        [(" oak", "1"), ("OAK:1 A", "5"), ("OAK:1 A", "6")]
        + [("Elm", None), ("OAK:2 B", None), ("Elm:1 A", None)],
    )
    assert not any(map(Store(spark, output).holds, tables.REGISTRY_TABLES))


def test_option_is_shadowed_by_first_substring_match(spark, data):
    options = [
        (1, "Oak  Park"),
        (2, "oak"),
        (1, "Park"),
        (3, "Elm"),
        (4, "k e"),
        (5, "LM"),
        (6, "E_m"),
    ]
    data_dir = data(
        catalog_pages=[(1, "A", make_dropdown_page(*options), day(0))],
        page_addresses=[("2:A", "2", "A", day(0), day(0))],
    )
    assert_rows(
        shadowed_options(spark, data_dir),
        [
            (1, "A", 2, "2", "oak", 1, "1", "Oak Park", 1),
            (1, "A", 6, "5", "LM", 4, "3", "Elm", 0),
        ],
    )


def test_alerts_on_week_without_readable_dropdown(spark, data):
    valid_html = make_dropdown_page((1, "Oak"), (1, "Oak"), (2, "Elm"))
    captures = [
        ("A", valid_html, 0),
        ("A", None, 4),
        ("A", "<p>", 5),
        ("A", "", 11),
        ("B", None, 0),
    ]
    data_dir = data(
        catalog_pages=[
            (n, key, html, day(d)) for n, (key, html, d) in enumerate(captures)
        ]
    )
    assert_rows(
        unreadable_dropdown_alerts(spark, data_dir),
        [
            ("A", date(2024, 2, 5), 2, day(0), 2),
            ("B", date(2024, 1, 29), 1, None, None),
        ],
    )


def test_alerts_and_logs_when_no_dropdown_is_readable(spark, data, caplog):
    data_dir = data(catalog_pages=[(1, "A", "<p>Unavailable", day(0))])
    assert_rows(
        unreadable_dropdown_alerts(spark, data_dir),
        [("A", date(2024, 1, 29), 1, None, None), (None, None, 1, None, None)],
    )
    assert refresh_from_pages(spark, data_dir).isEmpty()
    assert caplog.text.count("No dropdown page") == 2


def test_invalid_html_entity_does_not_block_other_pages(spark, data, tmp_path):
    data_dir = data(
        catalog_pages=[(1, "A", make_dropdown_page((1, "Oak")), day(0))],
        schedule_pages=[
            (1, "9", "&#" + "9" * 5000, day(0)),
            (2, "1", schedule_page("a"), day(0)),
        ],
    )
    for job in (refresh_from_pages, stream_page_addresses):
        job(spark, data_dir, output := str(tmp_path / job.__name__))
        assert_rows(
            read_table(spark, output, tables.PAGE_ADDRESSES).select("address"), [("a",)]
        )
        assert_rows(
            read_table(spark, output, tables.FAILED_PAGES).select("seq"), [(1,)]
        )
