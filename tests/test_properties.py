import json
from collections import defaultdict
from statistics import mean

import pytest

from ditchbook.plans.properties import PROPERTIES, PROPERTY_RECORDS, resolve_properties
from ditchbook.sources.store import Store, read_table
from tests.support import assert_rows, day, collect_rows, sql_rows


def members(**addresses):
    return [(key, "1", address, day(0), day(1)) for key, address in addresses.items()]


def read_property_ids(spark, output):
    records_df = read_table(spark, output, PROPERTY_RECORDS)
    rows = collect_rows(records_df.select("source", "record_id", "property_id"))
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2] for row in rows}


def test_merges_only_records_of_same_property(spark, data, output):
    search_result = {
        "waterAccountNumber": "007",
        "completeAddress": "1 N OAK ST, TOWN",
        "subdivisionId": 1,
    }
    input_dir = data(
        parcels=[
            (1, "1", "N", "OAK", "ST"),
            (1, "40", "E", "CORNER", "RD"),
            (2, "3", "N", "OAK", "ST"),
            (3, "0", "N", "OAK", "ST"),
            (4, "0", "N", "OAK", "ST"),
            (5, "8", "N", "53RD", "ST"),
            (6, "8", "N", "15TH", "ST"),
            (7, "9", "N", "PALM", "ST"),
            (8, "2", "N", "MAPLE", "ST"),
            (9, "4", "N", "MARLE", "ST"),
        ],
        api_addresses=members(
            spelled_out="1 North Oak Street #2",
            other_entrance="40 E Corner Rd",
            typo="1 N Oka St",
            untyped="3 Oak",
            across_town="1 S Oak St",
            ten_blocks_on="8 N 63rd St",
            ten_blocks_back="8 N 5th St",
            other_tree="9 N Elm St",
            real_street="2 N Marle St",
            refuted_typo="3 N Oaks St",
            wrong_verdict="9 N Oak St",
            confirmed="-",
            placeholder="-",
        ),
        page_addresses=[("1:1 N OAK ST", "1", "1 n oak st", day(-3), day(0))],
        search_responses=[(1, "1 N", 200, json.dumps(search_result), day(0))],
        parcel_reviews=[
            (1, "confirmed", 3, True, day(0)),
            (2, "wrong_verdict", 2, True, day(0)),
            (3, "refuted_typo", 2, False, day(0)),
            (4, "spelled_out", 4, True, day(0)),
        ],
    )
    properties_df = resolve_properties(spark, input_dir, output)
    records_by_property = defaultdict(set)
    for (_, record_id), property_id in read_property_ids(spark, output).items():
        records_by_property[property_id].add(record_id)
    assert records_by_property.pop(None) == {"placeholder"}
    assert sorted(map(sorted, records_by_property.values())) == [
        ["007", "1", "1:1 N OAK ST", "other_entrance", "spelled_out", "typo"],
        ["2", "untyped"],
        ["3", "confirmed"],
        ["4"],
        *[[parcel_id] for parcel_id in "56789"],
        ["across_town"],
        ["other_tree"],
        ["real_street"],
        ["refuted_typo"],
        ["ten_blocks_back"],
        ["ten_blocks_on"],
        ["wrong_verdict"],
    ]
    assert_rows(properties_df.select("property_id"), zip(records_by_property))
    assert_rows(
        properties_df.filter("parcel_id = 1").drop("property_id"),
        [("1 N OAK ST", 1, 1, 3, 1, 1, day(-3), day(1))],
    )


def test_property_ids_are_stable_across_refreshes(spark, data, output):
    initial_dir = data(
        parcels=[
            (1, "1", "N", "OAK", "ST"),
            (2, "5", "N", "ASH", "ST"),
            (3, "5", "N", "ASH", "ST"),
        ],
        api_addresses=members(mover="1 N Oak St", early="7 N Elmm St"),
    )
    resolve_properties(spark, initial_dir, output)
    old_ids = read_property_ids(spark, output)
    # Simulate county updates: a street rename, a lot split and a late-arriving parcel record.
    updated_dir = data(
        parcels=[
            (1, "1", "N", "MAPLE", "ST"),
            (2, "5", "N", "ASH", "ST"),
            (3, "6", "N", "ASH", "ST"),
            (4, "7", "N", "ELM", "ST"),
        ],
        api_addresses=members(mover="5 N Ash St", early="7 N Elmm St"),
    )
    resolve_properties(spark, updated_dir, output)
    new_ids = read_property_ids(spark, output)
    assert new_ids["parcel", "1"] == old_ids["parcel", "1"]
    assert (
        new_ids["parcel", "2"] == old_ids["parcel", "2"] == new_ids["member", "mover"]
    )
    assert new_ids["parcel", "3"] not in old_ids.values()
    assert new_ids["parcel", "4"] == old_ids["member", "early"]


def test_property_ids_are_unaffected_by_chunk_size_or_failure_between_commits(
    spark, data, output, configure, monkeypatch, stop_before_commit
):
    # Consecutive parcels in each group of eight share an address, forming three chains.
    addresses = [
        (key, key + offset + key // 8) for key in range(24) for offset in (1, 2)
    ]
    input_dir = data(
        parcels=[(key, str(number), "N", "OAK", "ST") for key, number in addresses]
    )
    expected = collect_rows(resolve_properties(spark, input_dir))
    assert len(expected) == 3

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr("ditchbook.operators.graph.BATCHES_PER_CHUNK", 1)
    stop_before_commit(lambda path: "/properties/" in path)
    with pytest.raises(OSError):
        resolve_properties(spark, input_dir, output)
    assert not Store(spark, output).holds(PROPERTIES)
    assert_rows(resolve_properties(spark, input_dir, output), expected)


def test_every_record_is_counted_in_exactly_one_property(spark, awkward, output):
    properties_df = resolve_properties(spark, awkward, output)
    records_df = read_table(spark, output, PROPERTY_RECORDS)
    total_count_expr = (
        "parcel_count + member_count + page_address_count + account_count"
    )
    assert_rows(
        properties_df.selectExpr("property_id", total_count_expr),
        collect_rows(records_df.dropna().groupBy("property_id").count()),
    )
    assert_rows(
        records_df.filter("source = 'member'").select("record_id"),
        sql_rows(awkward, "SELECT id FROM api_addresses"),
    )
    assert_rows(resolve_properties(spark, awkward), collect_rows(properties_df))


def test_resolution_meets_accuracy_threshold_on_holdout_reviews(
    spark, supplied, data, output
):
    source_dir = supplied(0.01)
    inputs = {
        name: sql_rows(source_dir, f"FROM {name}")
        for name in ("api_addresses", "parcels")
    }
    resolve_properties(spark, data(**inputs), output)
    property_ids = read_property_ids(spark, output)
    reviews_query = "SELECT member_id, parcel_id::VARCHAR, is_match FROM parcel_reviews"
    is_correct = [
        (property_ids["member", member_id] == property_ids["parcel", parcel_id])
        == label
        for member_id, parcel_id, label in sql_rows(source_dir, reviews_query)
        if label is not None and ("parcel", parcel_id) in property_ids
    ]
    assert mean(is_correct) >= 0.9


def test_empty_input_returns_no_properties(spark, data):
    assert resolve_properties(spark, data()).isEmpty()
