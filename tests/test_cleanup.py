from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from ditchbook import tables
from ditchbook.operators import duplicates
from ditchbook.operators.ordered import MAX_UNSLICED_ROWS_KEY
from ditchbook.plans import cleanup, parcels
from ditchbook.sources.store import read_table
from tests.support import assert_rows, collect_row_counts, day, collect_rows


def members(**addresses):
    return [
        (key[1:], "1", address, day(0), day(0)) for key, address in addresses.items()
    ]


def test_dedupe_compares_ids_as_strings_and_addresses_case_sensitively(spark, data):
    input_dir = data(
        api_addresses=members(m9="X St", m10="X St", m11="Y St", m12="x St")
    )
    for job, expected_ids in [
        (cleanup.duplicate_address_report, ["9", "10"]),
        (cleanup.dedupe_addresses, ["10", "11", "12"]),
        (cleanup.keep_only_duplicate_keepers, ["10"]),
        (cleanup.duplicate_delete_preview, ["9", "11", "12"]),
    ]:
        assert_rows(
            job(spark, input_dir).select("id"), [(key,) for key in expected_ids]
        )


def test_dedupe_is_idempotent_but_repeated_legacy_delete_removes_all_rows(
    spark, awkward
):
    addresses_df = read_table(spark, awkward, tables.API_ADDRESSES)
    deduped_df = duplicates.select_canonical_rows(addresses_df)
    assert collect_row_counts(
        duplicates.select_canonical_rows(deduped_df)
    ) == collect_row_counts(deduped_df)
    assert duplicates.select_canonical_rows(
        duplicates.select_canonical_rows(addresses_df, 2), 2
    ).isEmpty()


def test_cleanup_jobs_do_not_modify_registry(spark, data):
    rows = members(m1=",", m2="X St", m3="X St")
    data_dir = data(api_addresses=rows)
    cleanup.dedupe_addresses(spark, data_dir, data_dir)
    cleaned_df = cleanup.short_address_cleanup(spark, data_dir, data_dir, min_length=5)
    assert_rows(cleaned_df.select("deleted"), [(True,)] * 3)
    assert_rows(read_table(spark, data_dir, tables.API_ADDRESSES), rows)


def test_duplicate_report_is_sorted_by_code_point(spark, awkward):
    addresses = [
        row[2] for row in collect_rows(cleanup.duplicate_address_report(spark, awkward))
    ]
    assert addresses and addresses == sorted(addresses)


def test_published_directory_is_sorted_by_address_across_files(
    spark, supplied, output, configure
):
    configure(
        {
            MAX_UNSLICED_ROWS_KEY: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    cleanup.publish_clean_directory(spark, supplied(0.01), output)
    files = sorted(Path(output).rglob("*.parquet"))
    rows = [row for path in files for row in pq.read_table(path).to_pylist()]
    assert len(files) > 1
    assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))
    assert [row["address"] for row in rows] == sorted(row["address"] for row in rows)


def test_parcel_sample_defaults_to_ten_rows_and_returns_all_for_large_size(
    spark, awkward
):
    all_addresses = Counter(
        (address,)
        for _, address in collect_rows(parcels.parcel_addresses(spark, awkward))
    )
    sample = collect_row_counts(parcels.parcel_address_sample(spark, awkward))
    assert sample.total() == 10 and sample <= all_addresses
    assert (
        collect_row_counts(parcels.parcel_address_sample(spark, awkward, size=10_000))
        == all_addresses
    )
