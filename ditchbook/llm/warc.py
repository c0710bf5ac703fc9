"""Write pages as web archives (WARC 1.1) and recover records from possibly corrupt archives.

I/O uses Spark's built-in writer and reader, so any storage that Spark supports works, and a failed
task leaves no partial file. Each task loads one archive at a time, which must fit in its memory.
"""

import gzip
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ditchbook.llm.batches import MEGABYTE, map_blocks
from ditchbook.llm.warc_salvage import MAX_MEMBER_BYTES, salvage
from ditchbook.operators.joins import lookup_join
from ditchbook.sources import files

# For smaller payloads, a revisit reference takes more space than repeating the payload.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 2_000

_CRLF = "\r\n"
_HTTP_HEAD = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "
_SALVAGE_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 4 * MEGABYTE
# Object stores implement rename as a copy, so the calls are slow but can run concurrently.
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the minimum
    id becomes a response record and the others become revisit records. Null html is written as an
    empty payload, and a null URL or id is omitted from the headers. Duplicate rows produce
    duplicate records, and a row without an id is always a response. Other columns are ignored.
    """
    records = _with_original_ids(pages, min_revisit_bytes).select(
        _serialize_record(captured_at).alias("record")
    )
    gzip_members = records.select(
        map_blocks("record", _gzip_block, "BINARY").cast("string")
    )
    options = {
        "lineSep": "\0",
        "compression": "none",
        "maxRecordsPerFile": records_per_file,
    }
    gzip_members.write.options(**options).text(output_dir)
    _rename_part_files(pages.sparkSession, output_dir)


def read_archives(
    spark: SparkSession, input_dir: str, max_member_bytes: int = MAX_MEMBER_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``input_dir`` into one row per record or gap.

    Every row has ``file``, ``offset`` and ``length``. A record has ``headers`` keyed by lowercase
    name, columns for the most common headers, and its ``payload`` with any HTTP headers stripped.
    A gap (an unreadable byte range) has its first error in ``problem`` and its bytes as payload.

    Gzip members can be of any size. About ``max_member_bytes`` of a member are buffered at a time,
    so a single gzipped record above that limit is reported as a gap.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(files.escape(input_dir))
    )
    salvage_files = partial(_salvage_files, max_member_bytes)
    segments = archives.select("path", "content").mapInArrow(
        salvage_files, from_arrow_schema(_SALVAGE_SCHEMA)
    )
    headers = F.col("headers")
    return segments.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "original_id": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("long"),
        }
    )


def quarantine_gaps(segments: DataFrame, quarantine_dir: str) -> DataFrame:
    """Append gap rows to the Parquet log in ``quarantine_dir`` and return the valid records."""
    segments.where("problem IS NOT NULL").write.mode("append").parquet(quarantine_dir)
    return segments.where("problem IS NULL").drop("problem")


def resolve_revisits(records: DataFrame, inherited_cols: list[str]) -> DataFrame:
    """Copy ``inherited_cols`` and the page id (as ``refers_to``) from responses to their revisits.

    These columns are null for a revisit whose response is missing.
    """
    is_revisit = F.col("record_type") == "revisit"
    originals = (
        records.where(~is_revisit)
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(F.min(F.struct("page_id", *inherited_cols)).alias("original"))
    )
    resolved_cols = {
        name: F.when(is_revisit, F.col("original")[name]).otherwise(F.col(name))
        for name in inherited_cols
    }
    return (
        lookup_join(records.where(is_revisit), originals, "original_id")
        .unionByName(records.where(~is_revisit), allowMissingColumns=True)
        .withColumns({**resolved_cols, "refers_to": F.col("original.page_id")})
        .drop("original")
    )


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``payload`` and ``digest``, plus the ``original`` page id for revisits.

    Duplicates are grouped by digest alone. Payloads are joined to that result by page, so a heavily
    duplicated payload does not skew a single task.
    """
    payloads = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    candidates = payloads.where(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "digest"
    )
    candidates = candidates.distinct()
    originals = candidates.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("n")
    )
    revisits = lookup_join(
        candidates, originals.where("n > 1").drop("n"), "digest", "inner"
    )
    return lookup_join(
        payloads, revisits.where("page_id > original"), ["page_id", "digest"]
    )


def _serialize_record(captured_at: datetime) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_headers = F.concat(
        F.lit(_HTTP_HEAD), F.length("payload"), F.lit(2 * _CRLF)
    ).cast("binary")
    block = F.when(is_revisit, http_headers).otherwise(
        F.concat(http_headers, "payload")
    )
    escaped_url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": escaped_url,
        "WARC-Profile": F.when(is_revisit, profile),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(block, 256)),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    warc_headers = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF))
    return F.concat(warc_headers.cast("binary"), block, F.lit(2 * _CRLF.encode()))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without looking it up."""
    name_hash = F.md5(F.concat_ws(":", page_id_col, "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _gzip_block(records: pa.LargeBinaryArray) -> pa.Array:
    """Compress each record to a gzip member, omitting the final zero byte that the writer appends.

    A member ends with the most significant byte of its uncompressed size, which is zero below
    16 MB. Larger members are followed by an empty member so that they also end in zero.
    """
    members = (
        gzip.compress(record, compresslevel=3, mtime=0)
        for record in records.to_pylist()
    )
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    def rename(part_path: str) -> None:
        file_system, source = files.resolve_hadoop_path(spark, part_path)
        _, target = files.resolve_hadoop_path(
            spark, part_path.removesuffix("txt") + "warc.gz"
        )
        if not file_system.rename(source, target):
            raise OSError(f"Could not give {part_path} the name of an archive.")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, files.glob_descending(spark, output_dir, "part-*.txt")))


def _salvage_files(
    room: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for offset, length, headers, block, problem in salvage(
                content.as_py(), room
            ):
                if headers and headers.get("content-type", "").startswith(
                    "application/http"
                ):
                    block = block.partition(2 * _CRLF.encode())[2]
                rows.append((path, offset, length, problem, headers, block))
                buffered_bytes += len(block) + len(path)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(rows, pa.struct(_SALVAGE_SCHEMA))
                    )
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_SALVAGE_SCHEMA))
        )
