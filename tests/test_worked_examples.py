"""Small hand-computed examples that verify the jobs independently of their reference SQL."""

from datetime import date
from math import log

import pytest

from ditchbook.jobs import discover_jobs
from ditchbook.plans import stages
from tests.support import (
    assert_rows,
    catalog,
    day,
    make_dropdown_page,
    collect_rows,
    schedule,
    schedule_page,
)

JOBS = discover_jobs()


def members(*rows):
    """Build member rows from (id, subdivision, address), first seen on day -9 and last on day 0."""
    return [(*row, day(-9), day(0)) for row in rows]


def at(*addresses):
    """Build one member row per address in subdivision "1", with sequential IDs from "0"."""
    return members(*[(str(key), "1", address) for key, address in enumerate(addresses)])


def make_timestamped_rows(*rows):
    """Prepend a 1-based ``seq`` to each row and convert its trailing day offset to a timestamp."""
    return [
        (seq, *values, day(offset)) for seq, (*values, offset) in enumerate(rows, 1)
    ]


def make_oak_street_parcels(*parcels):
    return [
        (parcel_id, house_number, "N", "OAK", "ST")
        for parcel_id, house_number in parcels
    ]


OAK = [("1", "Oak", day(-9), day(-9), day(0))]
MOVING_MEMBER_SIGHTINGS = make_timestamped_rows(
    ("5", "1", "A", 1),
    ("5", "1", "lost", 3),
    ("5", "2", "B", 3),
    ("5", "1", "A", 4),
    ("5", "1", "A", 2),
    (None, "1", "A", 2),
)
OUTAGE_RESPONSES = make_timestamped_rows(
    ("1", 500, None, 7),
    ("1", 500, None, 8),
    ("1", 200, "{", 9),
    ("1", 404, None, 10),
    ("1", 500, None, 11),
)

EXAMPLES = {
    "address_history": (
        {"sightings": MOVING_MEMBER_SIGHTINGS},
        [
            ("5", 1, "1", "A", day(1), day(2), day(3)),
            ("5", 2, "2", "B", day(3), day(3), day(4)),
            ("5", 3, "1", "A", day(4), day(4), None),
        ],
    ),
    "address_key_collisions": (
        {
            "api_addresses": members(
                ("9", "1", "1  oak"), ("10", "1", "1 Oak"), ("3", "2", "1 Oak")
            )
        },
        [("1:1 OAK", 2, 2, "10")],
    ),
    "catalog_changes": (
        {
            "catalog_responses": make_timestamped_rows(
                ("A", 200, catalog((1, "OAK"), (3, "Ash")), 3),
                ("A", 500, catalog(), 2),
                ("A", 200, catalog((1, "Oak"), (2, "Elm")), 1),
            )
        },
        [
            (1, "A", day(3), "1", "renamed", "Oak", "OAK"),
            (1, "A", day(3), "2", "removed", "Elm", None),
            (1, "A", day(3), "3", "added", None, "Ash"),
        ],
    ),
    "collapse_sightings": (
        {
            "sightings": 2
            * make_timestamped_rows(
                ("5", None, "last", 3), ("5", "1", "first", 1), ("5", "1", None, 4)
            )
        },
        [("5", None, "last", "first", day(1), day(3), 2)],
    ),
    "compact_response_archive": (
        {"schedule_responses": OUTAGE_RESPONSES},
        [
            ("1", 1, 500, None, day(7), day(8), 2),
            ("1", 3, 200, "{", day(9), day(9), 1),
            ("1", 4, 404, None, day(10), day(10), 1),
            ("1", 5, 500, None, day(11), day(11), 1),
        ],
    ),
    "duplicates_after_refresh": (
        {
            "api_addresses": at("X", "X", "Y"),
            "catalog_responses": make_timestamped_rows(
                ("A", 200, catalog((1, "Oak")), 0)
            ),
            "schedule_responses": make_timestamped_rows(
                ("1", 200, schedule(1, (1, "Y")), 0)
            ),
        },
        [("X", 2, 1, "resolved", "0"), ("Y", 1, 2, "new", "1")],
    ),
    "extract_schedule_addresses": (
        {
            "schedule_pages": make_timestamped_rows(
                ("7", schedule_page("Ditch", " 1 oak ", "", "ditch"), 1)
            )
        },
        [
            (1, 1, "7", "1 oak", "7:1 OAK", day(1)),
            (1, 2, "7", "ditch", "7:DITCH", day(1)),
        ],
    ),
    "extract_subdivision_options": (
        {
            "catalog_pages": make_timestamped_rows(
                ("A", make_dropdown_page((1, " "), ("", "Oak")) + "<mat-option>Elm", 1)
            )
        },
        [(1, "A", 1, "", "Oak", day(1)), (1, "A", 2, "Elm", "Elm", day(1))],
    ),
    "failure_streaks": (
        {"schedule_responses": OUTAGE_RESPONSES},
        [("1", 1, day(7), day(9), 3, day(10))],
    ),
    "foreign_key_violations": (
        {
            "api_subdivisions": OAK,
            "sightings": 2
            * make_timestamped_rows(
                (None, "01", "A", 1), ("5", "1", "A", 1), ("5", None, "A", 1)
            ),
        },
        [(1, None, "01", "A", day(1))],
    ),
    "frequent_address_texts": (
        {
            "sightings": make_timestamped_rows(
                *[("5", "1", str(text), 1) for text in [*range(2500), *["n/a"] * 9]]
            )
        },
        [("N/A", 9)],
    ),
    "fuzzy_parcel_match": (
        {
            "api_addresses": at("1 N Oka St", "1 N Oak St", "2 N Oak St", "1 N Elm St"),
            "parcels": make_oak_street_parcels((8, "1"), (7, "1")),
        },
        [("0", "1 N Oka St", 7, "1 N OAK ST", 2)],
    ),
    "link_accounts_to_members": (
        {
            "api_addresses": at("1 Oak", "2 Oak", "2 oak"),
            "search_responses": make_timestamped_rows(
                *[
                    (
                        "x",
                        200,
                        f'{{"waterAccountNumber": "0{n}", "subdivisionId": 1,'
                        f' "completeAddress": "{n} OAK, TOWN"}}',
                        1,
                    )
                    for n in (1, 2, 3)
                ]
            ),
        },
        [
            ("01", "1", "1 OAK", 1, "0"),
            ("02", "1", "2 OAK", 2, None),
            ("03", "1", "3 OAK", 0, None),
        ],
    ),
    "match_addresses_to_parcels": (
        {
            "api_addresses": at("1 n oak  st", "1 N Oak St."),
            "parcels": 2 * make_oak_street_parcels((8, "1"), (7, "1")),
        },
        [("0", "1 n oak  st", 2, 7), ("1", "1 N Oak St.", 0, None)],
    ),
    "member_address_clusters": (
        {
            "api_addresses": members(
                ("9", "1", "1 Oak"), ("10", "2", "2 Elm"), ("4", "1", "UNKNOWN")
            ),
            "sightings": make_timestamped_rows(
                ("5", "1", "1 OAK", 1), ("5", "1", "2 elm", 2), ("5", "1", "UNKNOWN", 3)
            ),
        },
        [("9", "10", 3), ("10", "10", 3), ("5", "10", 3), ("4", "4", 1)],
    ),
    "member_moves": (
        {"sightings": MOVING_MEMBER_SIGHTINGS},
        [("1", "2", 1, 1, day(3), day(3)), ("2", "1", 1, 1, day(4), day(4))],
    ),
    "mine_word_variants": (
        {
            "sightings": make_timestamped_rows(
                *[
                    ("5", "1", text, 1)
                    for text in ("1 Oak St", "1 Oak Street", "2 Oak St", "1 Ok St")
                ],
                *[
                    ("6", "1", text, 1)
                    for text in ("1 Elm st", "1 Elm Street", "2 Elm St")
                ],
            )
        },
        [("ST", "STREET", 2)],
    ),
    "nearest_parcel_on_street": (
        {
            "api_addresses": at("15 N Oak St", "099 N Oak St", "15 S Oak St"),
            "parcels": make_oak_street_parcels(
                (1, "20"), (3, "10"), (2, "10"), (4, "15A")
            ),
        },
        [("0", "N OAK ST", 15, 2, 10, 5), ("1", "N OAK ST", 99, 1, 20, 79)],
    ),
    "overlapping_subdivisions": (
        {
            "sightings": make_timestamped_rows(
                *[
                    (None, key, text, 1)
                    for key, texts in {"9": "abc", "10": "ABD", "3": "axy"}.items()
                    for text in texts
                ]
            )
        },
        [("10", "9", 0.5)],
    ),
    "page_run_summary": (
        {
            "catalog_pages": make_timestamped_rows(
                ("A", make_dropdown_page((1, "a"), (2, "b"), (3, "c")), 0)
            ),
            "schedule_pages": make_timestamped_rows(
                ("1", schedule_page("x", "x"), 1),
                ("2", schedule_page(), 1),
                ("4", schedule_page("y"), 1),
            ),
        },
        [(2, 1, 2)],
    ),
    "parse_street_addresses": (
        {
            "api_addresses": at(
                "1 North Oak Hill Street, Apt. 2", "2 N Court", "3 West", "4A Oak St"
            )
        },
        [
            ("0", "1", "N", "OAK HILL", "ST", "APT 2"),
            ("1", "2", "N", "COURT", None, None),
            ("2", "3", None, "WEST", None, None),
            ("3", None, None, None, None, None),
        ],
    ),
    "payload_field_drift": (
        {
            "schedule_responses": make_timestamped_rows(
                ("1", 200, '{"scheduleDetails": [{"a": 1}, {"a": 2.5}, 7]}', 1),
                ("1", 200, '{"scheduleDetails": [{"a": 1, "A": null}]}', 2),
                ("1", 500, '{"error": "busy"}', 3),
            )
        },
        [
            ("schedule", "scheduleDetails", "array", 2, 2, day(1), day(2)),
            ("line", "a", "number", 3, 2, day(1), day(2)),
            ("line", "A", "null", 1, 1, day(2), day(2)),
        ],
    ),
    "primary_key_violations": (
        {
            "api_addresses": members((None, "1", "A"), ("1", "1", "A")),
            "sightings": 2 * make_timestamped_rows(("5", None, "A", 1)),
            "parcels": make_oak_street_parcels((7, "1"), (7, "1"), (7, "2"), (8, "2")),
        },
        [
            ("api_addresses", None, 1, 1),
            ("sightings", "1", 2, 1),
            ("parcels", "7", 3, 2),
        ],
    ),
    "reconcile_registries": (
        {
            "api_addresses": at("a", "A ", "b") + members(("9", None, "c")),
            "page_addresses": [
                (f"1:{text}", "1", text, day(1), day(2)) for text in "AC"
            ],
        },
        [
            ("1:A", "both", 2, day(0), day(2)),
            ("1:B", "api", 1, day(0), None),
            ("1:C", "page", 0, None, day(2)),
        ],
    ),
    "registry_change_feed": (
        {
            "api_addresses": at("A", "A", "A", "A"),
            "sightings": make_timestamped_rows(
                ("0", None, "B", 0),
                ("1", "1", "a", 1),
                ("2", "2", "B", -1),
                ("3", "1", "A", 1),
                ("9", "1", "C", 1),
            ),
        },
        [
            ("0", "move", "1", "A", None, "B", day(0)),
            ("1", "respell", "1", "A", "1", "a", day(1)),
            ("9", "insert", None, None, "1", "C", day(1)),
        ],
    ),
    "registry_growth_weekly": (
        {
            "api_addresses": [
                (str(offset), "1", "A", day(offset), day(20)) for offset in (-2, 4, 12)
            ]
        },
        [
            ("api", date(2024, 1, 29), 2, 2),
            ("api", date(2024, 2, 5), 0, 2),
            ("api", date(2024, 2, 12), 1, 3),
        ],
    ),
    "replay_refresh_decisions": (
        {"api_subdivisions": OAK, "schedule_responses": OUTAGE_RESPONSES},
        [
            (1, "1", day(7), "not_due", day(0)),
            (2, "1", day(8), "failed", day(0)),
            (3, "1", day(9), "failed", day(0)),
            (4, "1", day(10), "refreshed", day(10)),
            (5, "1", day(11), "not_due", day(10)),
        ],
    ),
    "score_odd_addresses": (
        {"api_addresses": at("a", "")},
        [("0", "a", round((log(2) + log(3 / 2)) / 2, 9)), ("1", "", round(log(2), 9))],
    ),
    "search_addresses": (
        {
            "api_addresses": at("1  oak st", "1 Orchard", "11 Oak"),
            "search_responses": make_timestamped_rows(
                *[(term, 500, None, 1) for term in ("1 o", "1 OA ", "1 _", "1")]
            ),
        },
        [
            ("1 O", "0", "1", "1  oak st"),
            ("1 OA", "0", "1", "1  oak st"),
            ("1 O", "1", "1", "1 Orchard"),
        ],
    ),
    "search_request_urls": (
        {"api_addresses": at("1/2 ñ*", "1/2 ñ*", "ab")},
        [("1/2 ñ*", "https://utility.example/address/search/1/2%20%C3%B1%2A")],
    ),
    "spelling_clusters": (
        {
            "sightings": make_timestamped_rows(
                *[
                    ("5", "1", t, 1)
                    for t in ("1 oaks", "1 Oaks", "1 Oak", "1 Ok", "2 Oak")
                ]
            )
        },
        [
            ("1 OAKS", 2, 3, "1 OAKS"),
            ("1 OAK", 1, 3, "1 OAKS"),
            ("1 OK", 1, 3, "1 OAKS"),
            ("2 OAK", 1, 1, "2 OAK"),
        ],
    ),
    "stream_new_members": (
        {
            "api_subdivisions": OAK,
            "api_addresses": at("A"),
            "sightings": make_timestamped_rows(
                ("0", "1", "A", 1),
                ("5", "2", "B", 2),
                ("5", "1", "C", 1),
                ("00", "2", "D", 1),
            ),
        },
        [("5", "1", "Oak", "C", day(1)), ("00", "2", None, "D", day(1))],
    ),
    "stream_page_addresses": (
        {
            "page_addresses": [("1:A", "1", "A", day(2), day(2))],
            "schedule_pages": make_timestamped_rows(
                ("1", schedule_page("B"), 3), ("1", schedule_page("a", "b"), 1)
            ),
        },
        [("1:A", "1", "A", day(1), day(2)), ("1:B", "1", "b", day(1), day(3))],
    ),
    "stream_weekly_coverage": (
        {
            "sightings": 2
            * make_timestamped_rows(
                ("5", None, "A", 0), ("5", None, "A", 1), ("6", None, "A", 1)
            )
        },
        [
            (day(-6), None, 1, 1),
            *[(day(n), None, 3, 2) for n in range(-5, 1)],
            (day(1), None, 2, 2),
        ],
    ),
    "street_irrigation_coverage": (
        {
            "api_addresses": at("1 n oak st", "1 N Oak St"),
            "parcels": 2 * make_oak_street_parcels((7, "1"), (8, "2")),
        },
        [("N OAK ST", 2, 1, 0.5)],
    ),
    "subdivision_profile": (
        {
            "api_subdivisions": [*OAK, ("2", "Elm", day(0), day(0), None)],
            "api_addresses": at("-", "-", "1 Oak", "2 Oak")
            + members(("9", None, "1 Oak")),
        },
        [
            ("1", "Oak", day(0), 4, 3, 2, 3, day(0)),
            ("2", "Elm", None, 0, 0, 0, 0, None),
        ],
    ),
    "subdivision_successors": (
        {
            "sightings": MOVING_MEMBER_SIGHTINGS
            + [(10 + n, "6", key, "A", day(n)) for n, key in enumerate("789")]
        },
        [
            ("1", "2", None, None),
            ("2", "1", None, None),
            ("7", "8", "9", 2),
            ("8", "9", "9", 1),
        ],
    ),
    "vanished_addresses": (
        {
            "api_subdivisions": OAK,
            "api_addresses": [
                (str(h), "1", "A", day(-9), day(0, hours=-h)) for h in (1, 47)
            ],
        },
        [("47", "1", "A", day(0, hours=-47), day(0), 1)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(spark, data, name):
    inputs, expected = EXAMPLES[name]
    assert_rows(JOBS[name](spark, data(**inputs)), expected)


def test_addresses_are_sorted_by_code_point_then_by_string_id(spark, data):
    expected = [
        ("4", "10 Oak"),
        ("10", "9 Oak"),
        ("9", "9 Oak"),
        ("2", "Z"),
        ("1", "a"),
        ("0", "ñ"),
    ]
    data_dir = data(
        api_addresses=members(
            *[(key, "1", text) for key, text in sorted(expected)[::-1]]
        )
    )
    assert (
        collect_rows(stages.sorted_addresses(spark, data_dir).select("id", "address"))
        == expected
    )
