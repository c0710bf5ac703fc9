"""Recover the valid records from a web archive and report every unreadable byte range as a gap."""

import base64
import copy
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

# Buffer limit for a decompressed gzip member, to avoid running out of memory. Members can be of
# any size, but a single record above this limit is reported as a gap.
MAX_MEMBER_BYTES = 256 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_LINE_BYTES = len(b"WARC/1.1\r\n")
_POSSIBLE_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
# Header or continuation lines up to a blank line. The count is capped so false matches fail fast.
_HEADER_LINES = re.compile(rb"((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n){1,1000}+)\r\n")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_INFLATE_STEP = 16_384
_GAP_CHUNK_BYTES = 4 << 20


class ArchiveSegment(NamedTuple):
    """A byte range of an archive: either a record, or a gap with its first error in ``problem``."""

    offset: int
    length: int
    headers: dict[str, str] | None
    block: bytes
    problem: str | None = None


class _CorruptArchiveError(Exception):
    """Raised when validation fails. The message identifies the failed check."""


class _Member:
    """Streaming reader for the gzip member at ``offset``, with ``held`` as its read buffer."""

    def __init__(self, data: bytes, offset: int):
        self.held = bytearray()
        self._data = data
        self._at = offset
        self._inflater = zlib.decompressobj(wbits=31)

    def fill(self, size: int) -> bool:
        """Decompress until ``size`` bytes are buffered. Return False if the member ends first."""
        while len(self.held) < size and not self._inflater.eof:
            chunk = self._data[self._at : self._at + _INFLATE_STEP]
            if not chunk:
                raise _CorruptArchiveError("truncated")
            try:
                self.held += self._inflater.decompress(chunk)
            except zlib.error:
                raise _CorruptArchiveError("bad_gzip") from None
            self._at += len(chunk)
        return len(self.held) >= size

    def skip(self, size: int) -> None:
        while size and self.fill(1):
            num_skipped = min(size, len(self.held))
            del self.held[:num_skipped]
            size -= num_skipped

    def fork(self) -> "_Member":
        """Return a copy that can read ahead without advancing this reader."""
        clone = copy.copy(self)
        clone.held, clone._inflater = self.held.copy(), self._inflater.copy()
        return clone

    def finish(self) -> int:
        """Validate and discard the rest of the member, then return its end offset."""
        while self.fill(1):
            self.held.clear()
        return self._at - len(self._inflater.unused_data)


def salvage(
    data: bytes, max_member_bytes: int = MAX_MEMBER_BYTES
) -> Iterator[ArchiveSegment]:
    """Yield the records and gaps of an uncompressed or gzipped archive in order.

    After a validation failure, reading resumes at the next gzip member or version line that passes
    all checks. A gap's ``block`` contains its raw bytes. Segments inside a valid gzip member report
    the offset and length of that member.

    A member that decompresses to more than ``max_member_bytes`` is streamed record by record. A
    record above that limit becomes a gap; the first such gap has the compressed member as its
    ``block``.
    """
    offset, gap_start, problem = 0, 0, None
    while offset < len(data):
        try:
            if max_member_bytes and data.startswith(_GZIP_MAGIC, offset):
                member_segments, end = _read_member(data, offset, max_member_bytes)
                segments = (
                    segment._replace(offset=offset, length=end - offset)
                    for segment in member_segments
                )
            else:
                headers, block, end = _parse_record(data, offset)
                segments = [ArchiveSegment(offset, end - offset, headers, block)]
        except _CorruptArchiveError as error:
            problem = problem or str(error)
            next_match = _POSSIBLE_START.search(data, offset + 1)
            offset = next_match.start() if next_match else len(data)
            continue
        if problem:
            yield ArchiveSegment(
                gap_start, offset - gap_start, None, data[gap_start:offset], problem
            )
        yield from segments
        offset, gap_start, problem = end, end, None
    if problem:
        yield ArchiveSegment(
            gap_start, offset - gap_start, None, data[gap_start:], problem
        )


def _read_member(
    data: bytes, offset: int, max_bytes: int
) -> tuple[Iterator[ArchiveSegment], int]:
    """Return the segments and end offset of the gzip member at ``offset``."""
    member = _Member(data, offset)
    if not member.fill(max_bytes + 1):
        return salvage(bytes(member.held), max_member_bytes=0), member.finish()
    # The checksum comes last, so a large member is decompressed twice: to validate, then to parse.
    end = member.finish()
    return (
        _salvage_stream(_Member(data, offset), memoryview(data)[offset:end], max_bytes),
        end,
    )


def _salvage_stream(
    member: _Member, compressed: memoryview, max_bytes: int
) -> Iterator[ArchiveSegment]:
    """Yield a valid member's records and gaps without offsets or lengths, chunking long gaps."""
    gap, problem = bytearray(), None
    while member.fill(1):
        try:
            segment = _consume_record(member, max_bytes)
        except _CorruptArchiveError as error:
            segment, problem = None, problem or str(error)
            gap += _consume_corrupt_bytes(member)
        if gap and (
            segment
            or len(gap) >= min(max_bytes, _GAP_CHUNK_BYTES)
            or not member.fill(1)
        ):
            yield ArchiveSegment(0, 0, None, bytes(gap), problem)
            gap.clear()
        if segment:
            if segment.problem:
                segment = segment._replace(block=bytes(compressed))
                compressed = compressed[:0]
            yield segment
            problem = None


def _consume_record(member: _Member, max_bytes: int) -> ArchiveSegment:
    """Consume the next record. If validation fails, the read position is unchanged."""
    buffer, read_size = member.held, _INFLATE_STEP
    while member.fill(read_size) and read_size < max_bytes:
        if not _VERSION_LINE.match(buffer) or _BLANK_LINE in buffer:
            break
        read_size *= 2
    _, _, end = _parse_head(buffer, 0)
    record_size = end + len(_BLANK_LINE)
    if record_size <= max_bytes:
        member.fill(record_size)
        headers, block, _ = _parse_record(buffer, 0)
        member.skip(record_size)
        return ArchiveSegment(0, 0, headers, bytes(block))

    # Check the record terminator first, so a corrupt length does not skip over valid records.
    lookahead = member.fork()
    lookahead.skip(end)
    if not lookahead.fill(len(_BLANK_LINE)):
        raise _CorruptArchiveError("truncated")
    if not lookahead.held.startswith(_BLANK_LINE):
        raise _CorruptArchiveError("bad_length")
    member.skip(record_size)
    return ArchiveSegment(0, 0, None, b"", "too_large")


def _consume_corrupt_bytes(member: _Member) -> bytearray:
    """Consume buffered bytes up to the next version line, or up to a tail that could start one."""
    has_more = member.fill(_INFLATE_STEP)
    if next_match := _VERSION_LINE.search(member.held, 1):
        corrupt_bytes = member.held[: next_match.start()]
    else:
        corrupt_bytes = member.held[: -_VERSION_LINE_BYTES if has_more else None]
    member.skip(len(corrupt_bytes))
    return corrupt_bytes


def _parse_head(data: bytes, offset: int) -> tuple[dict[str, str], int, int]:
    """Return the headers of the record at ``offset`` and its block's declared start and end."""
    if not (version_match := _VERSION_LINE.match(data, offset)):
        raise _CorruptArchiveError("no_version_line")
    if not (header_match := _HEADER_LINES.match(data, version_match.end())):
        raise _CorruptArchiveError("bad_headers")
    headers = _parse_headers(header_match[1])
    return (
        headers,
        header_match.end(),
        header_match.end() + int(headers["content-length"]),
    )


def _parse_record(data: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    headers, start, end = _parse_head(data, offset)
    if not data.startswith(_BLANK_LINE, end):
        raise _CorruptArchiveError(
            "truncated" if end + len(_BLANK_LINE) > len(data) else "bad_length"
        )
    block = data[start:end]
    if not _matches_digest(block, headers.get("warc-block-digest", "")):
        raise _CorruptArchiveError("bad_digest")
    return headers, block, end + len(_BLANK_LINE)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    fields = [line.partition(":") for line in lines]
    names = [name.lower() for name, _, _ in fields]
    headers = {name: value.strip(" \t") for name, (_, _, value) in zip(names, fields)}
    # A record truncated within its headers runs into the next record's, which can duplicate them.
    is_complete = all(names.count(name) == 1 for name in _REQUIRED_HEADERS)
    if not is_complete or not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptArchiveError("bad_headers")
    return headers


def _matches_digest(block: bytes, expected_digest: str) -> bool:
    """Check a block against a base16 or base32 digest. Unknown algorithms always pass."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32 = base64.b32encode(digest).decode().lower()
    return value in (digest.hex(), base32, base32.rstrip("="))
