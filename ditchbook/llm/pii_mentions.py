"""Extract recognized and candidate PII mentions from text.

All searches run in linear time in the text length, even on adversarial input.
"""

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from ditchbook.llm.batches import map_blocks
from ditchbook.llm.stop_words import STOP_WORDS

# PII kinds that can be detected by format alone.
BASE_KINDS = ("email", "ip", "card", "phone")

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "base": pa.bool_(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_IP_PART = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"@|\[at\]|\(at\)"
_PREFILTER = re.compile(rf"[0-9]|{_AT}".encode())
# Matches a number of six or more digits in any grouping, or a word containing an at sign or digit.
_CANDIDATE = re.compile(
    r"(?<![\w@.+-])(?:"
    r"(?P<number>[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,24})"
    rf"|(?P<address>\w[\w.+-]{{0,63}}+(?:{_AT})[\w.-]{{0,63}}\w)"
    r"|(?P<code>(?=[\w-]{0,63}[0-9])\w[\w-]{4,62}\w)"
    r")(?![\w@])"
)
_CONTEXT_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]")
_CONTEXT_CHARS = 60


def extract_mentions(text: Column | str) -> Column:
    """Extract identifiers and candidates from a text, with the context ``patterns`` around each.

    ``base`` mentions are detected by format. Candidates come from the text between them and usually
    have a null ``kind``. ``start`` and ``end`` are code point offsets, and ``end`` is exclusive.
    """

    def scan_block(texts: pa.LargeBinaryArray) -> pa.Array:
        mentions = [
            (
                list(_iter_mentions(text.decode(errors="replace")))
                if _PREFILTER.search(text)
                else []
            )
            for text in texts.to_pylist()
        ]
        return pa.array(mentions, _MENTIONS_TYPE)

    return map_blocks(text, scan_block, from_arrow_type(_MENTIONS_TYPE).simpleString())


def _iter_mentions(text: str) -> Iterator[tuple]:
    base_mentions = sorted(_find_base_mentions(text), key=lambda mention: mention[1:])
    for kind, start, end in base_mentions:
        slot = "address" if kind == "email" else "number"
        yield kind, True, start, end, text[start:end], _context_patterns(
            text, start, end, slot
        )

    cursor = 0
    for _, start, end in [*base_mentions, (None, len(text), len(text))]:
        for match in _CANDIDATE.finditer(text, cursor, max(start, cursor)):
            # A number first matched together with an adjacent one may be valid in isolation.
            kinds = (
                kind
                for kind, *span in _find_base_mentions(match[0])
                if span == [0, len(match[0])]
            )
            patterns = _context_patterns(text, *match.span(), match.lastgroup)
            yield next(kinds, None), False, *match.span(), match[0], patterns
        cursor = max(cursor, end)


def _find_base_mentions(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    yield from (("email", *span) for span in _find_email_spans(text))
    for match in _IP.finditer(text):
        if all(map(_IP_PART.fullmatch, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        if 16 <= len(digits := _digits(match[0])) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    # Scan backwards from each domain to avoid trying a local part at every letter of a long word.
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def _digits(number: str) -> list[int]:
    return [int(char) for char in number if char.isdigit()]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    ) % 10 == 0


def _context_patterns(text: str, start: int, end: int, slot: str) -> list[str]:
    """Return the token patterns around a slot that contain a multi-character non-stop word."""
    before = [
        "^",
        *_CONTEXT_TOKEN.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower()),
    ]
    after = [*_CONTEXT_TOKEN.findall(text[end : end + _CONTEXT_CHARS].lower()), "$"]
    contexts = [
        (before[-3:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:3]),
    ]
    patterns = {
        " ".join([*left, f"<{slot}>", *right])
        for left, right in contexts
        if any(len(token) > 1 and token not in STOP_WORDS for token in left + right)
    }
    return sorted(patterns)
