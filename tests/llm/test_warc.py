"""Tests for WARC I/O and recovery. The pages and archive corruption defined here are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from ditchbook.llm import queries, warc
from ditchbook.llm.warc_salvage import salvage
from tests.llm.corpus import collect_sorted, prose, table, write_corpus
from tests.support import assert_matches_sql, assert_rows

CAPTURED_AT = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)


def record(block):
    """Build a record that mimics a third-party writer: WARC/1.0, folded header, Base32 digest."""
    digest = base64.b32encode(hashlib.sha1(block).digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date:\r\n 2025-01-01"
        b"\r\nWARC-Block-Digest: sha1:%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
    ) % (digest, len(block), block)


def read_decompressed_warcs(warc_dir):
    return b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(warc_dir).glob("*.warc.gz")
    )


def test_edge_case_pages_round_trip_matches_sql(spark, tmp_path):
    html_with_record = f"<pre>{record(b'inner').decode()}\x1f\x8b\x08\0</pre>"
    htmls = [None, "", "x" * 99, "é" * 50, html_with_record, prose(0, 100_000)]
    urls = [None, "", "http://a.example/\r\nWARC-Type: revisit", " http://b.example/ü "]
    pages = [(40 - n, urls[n % 4], htmls[n % 6]) for n in range(45)]
    data_dir = write_corpus(tmp_path, pages=pages)
    assert_matches_sql(
        queries.archive_round_trip(spark, data_dir), data_dir, "archive_round_trip"
    )


def test_supplied_pages_round_trip_matches_sql(spark, supplied):
    data_dir = supplied(0.01)
    assert_matches_sql(
        queries.archive_round_trip(spark, data_dir), data_dir, "archive_round_trip"
    )


def test_writes_standard_gzip_and_deduplicates_payloads(spark, output):
    html, large_html = prose(0), "x" * (17 << 20)
    pages = [
        (1, "http://a.example/", html),
        (2, None, html),
        (2, None, html),
        (None, None, large_html),
    ]
    conflicting_df = table(spark, "pages", pages).selectExpr(
        "*", "1 AS digest", "2 AS original"
    )
    warc.write_archives(conflicting_df, output, CAPTURED_AT, records_per_file=2)
    content = read_decompressed_warcs(output)
    assert content.count(html.encode()) == 1
    assert content.count(b"WARC-Date: 2025-03-04T05:06:07Z\r\n") == 4

    resolved_df = warc.resolve_revisits(warc.read_archives(spark, output), ["payload"])
    assert collect_sorted(resolved_df.select("page_id", "payload"), "payload") == [
        page[2].encode() for page in pages
    ]


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_salvage_recovers_intact_records_and_accounts_for_all_bytes(wrap):
    rng = random.Random(0)
    blocks = [prose(n, 40).encode() for n in range(5)]
    for _ in range(400):
        parts = [wrap(record(block)) for block in blocks]
        corrupt_idx = rng.randrange(5)
        start, stop = sorted(rng.choices(range(len(parts[corrupt_idx]) + 1), k=2))
        parts[corrupt_idx] = (
            parts[corrupt_idx][:start]
            + rng.randbytes(rng.randrange(9))
            + parts[corrupt_idx][stop:]
        )
        data = b"".join(parts)

        segments = list(salvage(data))
        recovered = [segment.block for segment in segments if not segment.problem]
        assert recovered in (blocks, blocks[:corrupt_idx] + blocks[corrupt_idx + 1 :])
        assert (
            b"".join(data[offset : offset + length] for offset, length, *_ in segments)
            == data
        )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"noise", "no_version_line"),
        (record(b"abc").replace(b"abc", b"abd"), "bad_digest"),
        (record(b"abc").replace(b"abc", b"ab"), "bad_length"),
        (record(b"abc")[:25], "bad_headers"),
        (gzip.compress(record(b"abc"))[:-6], "bad_gzip"),
        (gzip.compress(record(bytes(5_000))), "too_large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failed_check(damaged, problem):
    gap, next_record = salvage(damaged + record(b"next"), max_member_bytes=1_000)
    assert (gap.problem, gap.block, next_record.block) == (problem, damaged, b"next")


def test_gaps_are_quarantined_and_orphaned_revisit_has_null_payload(
    spark, tmp_path, output
):
    warc.write_archives(
        table(spark, "pages", [(n, None, prose(0)) for n in (1, 2)]),
        output,
        CAPTURED_AT,
    )
    content = read_decompressed_warcs(output)
    (tmp_path / "damaged.warc").write_bytes(
        content.replace(b" the ", b" teh ") + record(b"")[:-9]
    )

    quarantine_path = str(tmp_path / "gaps")
    records = warc.quarantine_gaps(
        warc.read_archives(spark, str(tmp_path)), quarantine_path
    )
    resolved_df = warc.resolve_revisits(records, ["payload"])
    assert_rows(
        resolved_df.select("page_id", "payload", "refers_to"), [(2, None, None)]
    )
    assert ("bad_digest",) in spark.read.parquet(quarantine_path).select(
        "problem"
    ).collect()


def test_gzip_member_yields_same_segments_above_and_below_size_limit():
    rng = random.Random(0)
    for _ in range(50):
        parts = [record(rng.randbytes(rng.randrange(30_000))) for _ in range(20)]
        corrupt_idx = rng.randrange(20)
        start, stop = sorted(rng.choices(range(len(parts[corrupt_idx]) + 1), k=2))
        parts[corrupt_idx] = (
            parts[corrupt_idx][: rng.choice([start, start % 150])]
            + parts[corrupt_idx][stop:]
        )
        data = gzip.compress(b"".join(parts), 1) + record(b"next")
        assert list(salvage(data, max_member_bytes=40_000)) == list(salvage(data))


def test_oversized_record_does_not_affect_other_records_in_gzip_member():
    oversized = record(bytes(5_000) + record(b"look-alike"))
    bad_length = record(b"abc").replace(b"Length: 3", b"Length: 3000")
    data = gzip.compress(
        record(b"a") + bad_length + record(b"b") + oversized + record(b"c")
    )
    actual = [
        segment.problem or segment.block
        for segment in salvage(data, max_member_bytes=1_000)
    ]
    assert actual == [b"a", "bad_length", b"b", "too_large", b"c"]


def test_long_gap_in_large_gzip_member_is_split_into_chunks():
    noise = random.Random(0).randbytes(200_000)
    *gaps, next_record = salvage(
        gzip.compress(noise + record(b"next")), max_member_bytes=1_000
    )
    assert len(gaps) > 1 and b"".join(gap.block for gap in gaps) == noise
    assert next_record.block == b"next"


def test_reads_all_records_from_300_mb_gzip_member():
    record_bytes = record(bytes(1 << 20))
    compressor = zlib.compressobj(1, wbits=31)
    data = (
        b"".join(compressor.compress(record_bytes) for _ in range(300))
        + compressor.flush()
    )
    assert sum(not segment.problem for segment in salvage(data)) == 300


def test_read_archives_respects_max_member_bytes(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(record(bytes(5_000))))
    for limit, problem in [(1_000, "too_large"), (10_000, None)]:
        records = warc.read_archives(spark, str(tmp_path), max_member_bytes=limit)
        assert_rows(records.select("problem"), [(problem,)])
