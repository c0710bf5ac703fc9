"""Tests for response decoding. The malformed bodies are synthetic test data."""

import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ditchbook import tables
from ditchbook.functions.json_text import decode_json, is_valid_json
from ditchbook.plans import archive, decoding
from ditchbook.sources.responses import CATALOG_SCHEMA
from ditchbook.sources.store import read_table
from tests.support import assert_rows, catalog, day, evaluate, schedule


def landed(*responses):
    return [
        (seq, "1", status, body, day(0)) for seq, (status, body) in enumerate(responses)
    ]


def test_is_valid_json_requires_exactly_one_value(spark):
    valid = [
        "null",
        "0",
        '""',
        " [ ] ",
        '{"a": 1, "a": 2}',
        '{"a": "\\u00f1\\n"}',
        "1e999",
    ]
    invalid = [
        None,
        "",
        " ",
        "{",
        '{"a": 1}}',
        "[1]]",
        "1 2",
        "1, 2",
        "{'a': 1}",
        "NaN",
        "07",
    ]
    invalid += ['{"a": 1,}', '"tab\there"', '"open', "[] // comment", "\ufeff[]"]
    results = evaluate(spark, is_valid_json, valid + invalid)
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_schedule_classification_uses_first_matching_outcome(spark, data, output):
    valid_body = schedule(1, (3, ""), ("3", "again"))
    cases = [
        (200, valid_body, "ok", 2),
        (600, valid_body, "ok", 2),
        (200, schedule("2", (3, "in the catalog")), "ok", 1),
        (200, schedule(None, (3, "no parent")), "ok", 1),
        (200, schedule(999), "ok", 0),
        (200, '{"scheduleDetails": null}', "ok", 0),
        (404, "<html>", "not_found", 0),
        (500, valid_body, "http_error", None),
        (None, None, "http_error", None),
        (200, valid_body[:-2], "bad_json", None),
        (200, valid_body + " trailing", "bad_json", None),
        (200, f"[{valid_body}]", "bad_json", None),
        (200, '{"scheduleDetails": "[]"}', "bad_json", None),
        (200, schedule(999, (3, "fine"), (4, None)), "null_value", 2),
        (
            200,
            '{"scheduleDetails": [{"MemberId": 3, "address": "x"}]}',
            "null_value",
            1,
        ),
        (
            200,
            '{"scheduleDetails": [7, {"memberId": 3, "address": "x"}]}',
            "null_value",
            2,
        ),
        (200, schedule("01", (3, "zero-padded")), "unknown_parent", 1),
    ]
    data_dir = data(
        api_subdivisions=[("1", "Oak", day(-9), day(-9), None)],
        catalog_responses=landed((200, catalog((2, "Elm")))),
        schedule_responses=landed(*[case[:2] for case in cases]),
    )
    result = decoding.classify_schedule_responses(spark, data_dir, output)
    assert_rows(result, [(seq, "1", *case[2:]) for seq, case in enumerate(cases)])
    assert_rows(
        read_table(spark, output, tables.REJECTED_SCHEDULES).select(
            "status", "body", "reason"
        ),
        [case[:3] for case in cases if case[2] not in ("ok", "not_found")],
    )


def test_invalid_catalog_is_quarantined_in_full(spark, data, output):
    invalid_body = catalog((1, "Oak"), (2, None))
    responses = [
        (200, catalog((7, "Oak"), ("7", "Peña"))),
        (200, invalid_body),
        (404, "[]"),
        (200, "{}"),
    ]
    result = decoding.read_catalog_json(
        spark, data(catalog_responses=landed(*responses)), output
    )
    assert_rows(
        result.select("position", "id", "name"), [(1, "7", "Oak"), (2, "7", "Peña")]
    )
    assert_rows(
        read_table(spark, output, tables.REJECTED_CATALOGS).select("body", "reason"),
        [(invalid_body, "null_value"), ("[]", "http_error"), ("{}", "bad_json")],
    )


def test_read_search_json_accepts_single_hit_or_array(spark, data, output):
    hit = '{"waterAccountNumber": "007", "subdivisionId": 7}'
    responses = [
        (200, f"\n {hit}"),
        (200, f"[3, {hit}]"),
        (200, "[]"),
        (200, f"{hit},{hit}"),
    ]
    result = decoding.read_search_json(
        spark, data(search_responses=landed(*responses)), output
    )
    assert_rows(
        result.select("seq", "position", "account_number", "subdivision_id"),
        [(0, 1, "007", "7"), (1, 1, None, None), (1, 2, "007", "7")],
    )
    rejected = read_table(spark, output, tables.REJECTED_SEARCHES)
    assert_rows(rejected.select("seq", "reason"), [(3, "bad_json")])


def test_duplicate_json_keys_are_accepted_in_unconfigured_session(spark, data):
    line = '{"memberId": 3, "address": "old", "address": "new"}'
    data_dir = data(
        schedule_responses=landed(
            (200, '{"subdivisionId": 1, "meta": {"k": 1, "k": 2}}'),
            (200, f'{{"scheduleDetails": [7, {line}]}}'),
        ),
        search_responses=landed(
            (200, '[3, {"waterAccountNumber": "1", "n": 1, "n": 2}]')
        ),
    )
    hits = decoding.read_search_json(spark.newSession(), data_dir)
    assert_rows(hits.select("position", "account_number"), [(1, None), (2, "1")])
    lines = decoding.read_schedule_json(spark.newSession(), data_dir)
    assert_rows(lines.select("member_id", "address"), [(None, None), ("3", "new")])
    outcomes = decoding.classify_schedule_responses(spark.newSession(), data_dir)
    assert_rows(outcomes.select("seq", "outcome"), [(0, "ok"), (1, "null_value")])
    fields = archive.payload_field_drift(spark.newSession(), data_dir).filter(
        "level = 'schedule'"
    )
    assert_rows(
        fields.select("field", "json_type"),
        [("subdivisionId", "number"), ("meta", "object"), ("scheduleDetails", "array")],
    )


JSON_INJECTION_SUFFIXES = [
    '],"x":[1',
    '],"closed":true} junk',
    ",null]}",
    ',{}],"x":[1',
    ",[]]} [",
    ",",
]


def test_json_injection_cannot_escape_wrapper_array(spark, data):
    def make_injected_responses(body):
        return landed(*[(200, body + suffix) for suffix in JSON_INJECTION_SUFFIXES])

    data_dir = data(
        catalog_responses=make_injected_responses(catalog((1, "Oak"))),
        schedule_responses=make_injected_responses(schedule(None, (3, "x"))),
        search_responses=make_injected_responses('{"waterAccountNumber": "1"}'),
    )
    assert decoding.read_catalog_json(spark, data_dir).isEmpty()
    assert decoding.read_search_json(spark, data_dir).isEmpty()
    outcomes = decoding.classify_schedule_responses(spark, data_dir).select("outcome")
    assert_rows(outcomes, [("bad_json",)] * len(JSON_INJECTION_SUFFIXES))
    assert archive.fetch_health_daily(spark, data_dir).filter("ok_count > 0").isEmpty()


@given(st.randoms(use_true_random=True))
def test_json_validation_matches_strict_parser_on_mutated_bodies(spark, rng):
    def generate_mutated_body():
        body = catalog((1, "Oak"), (2, "Elm"))
        for _ in range(rng.randrange(3)):
            pos = rng.choice([0, len(body), rng.randrange(len(body))])
            inserted = rng.choice(
                [*'[]{},:" 7\\', "", '"id": 5,', "3,", *JSON_INJECTION_SUFFIXES]
            )
            body = body[:pos] + inserted + body[pos + rng.randrange(2) :]
        return body

    def validate_with_python(body):
        try:
            return {"valid": True, "catalog": isinstance(json.loads(body), list)}
        except ValueError:
            return {"valid": False, "catalog": False}

    def validate_with_spark(body):
        decoded = decode_json(spark, body, CATALOG_SCHEMA)
        return F.struct(
            is_valid_json(body).alias("valid"), decoded.isNotNull().alias("catalog")
        )

    bodies = [generate_mutated_body() for _ in range(300)]
    assert list(zip(bodies, evaluate(spark, validate_with_spark, bodies))) == [
        (b, validate_with_python(b)) for b in bodies
    ]
