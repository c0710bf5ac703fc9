from urllib.parse import quote

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ditchbook.functions.streets import parse_street_address, site_address
from ditchbook.functions.text import (
    address_key,
    is_short,
    normalize_address,
    strip_text,
)
from ditchbook.functions.urls import percent_encode
from tests.support import evaluate

UNICODE_SAMPLES = [f"{char}a{char}{char}b{char}" for char in map(chr, range(0x3100))]


def test_whitespace_handling_matches_python(spark):
    stripped = evaluate(spark, strip_text, UNICODE_SAMPLES)
    assert stripped == [text.strip() for text in UNICODE_SAMPLES]
    normalized = evaluate(spark, normalize_address, UNICODE_SAMPLES)
    word_counts = [text.count(" ") + 1 for text in normalized]
    assert word_counts == [len(text.split()) for text in UNICODE_SAMPLES]


@given(st.lists(st.text("aZ1ßñİŉ🏠., \t\n\x1c\x85\xa0\u2003\u200b"), min_size=30))
def test_normalize_address_matches_python_and_is_idempotent(spark, texts):
    expected = [" ".join(word.upper() for word in text.split()) for text in texts]
    assert evaluate(spark, normalize_address, texts + expected) == expected + expected


def test_address_key_normalizes_case_and_whitespace(spark):
    variants = ["1  n Oak st", "1 N OAK ST"]
    keys = evaluate(spark, lambda text: address_key(F.lit("7"), text), variants)
    assert keys == ["7:1 N OAK ST"] * 2


def test_is_short_counts_code_points_without_trimming(spark):
    texts = ["", ",", "🏠🏠", "   ", "1 A"]
    assert evaluate(spark, is_short, texts) == [True, True, True, False, False]


def test_percent_encode_matches_urllib_quote(spark):
    terms = [*UNICODE_SAMPLES, "a/b~*+ %2F%7E", "🏠"]
    assert evaluate(spark, percent_encode, terms) == [quote(term) for term in terms]


def test_street_addresses_are_parsed_into_fields(spark):
    cases = {
        "12 north Oak Hill Street, Lot 9": ("12", "N", "OAK HILL", "ST", "LOT 9"),
        "12 N": ("12", None, "N", None, None),
        "12 N St": ("12", "N", "ST", None, None),
        "12 St. Mary Way St": ("12", None, "ST MARY", "WAY", "ST"),
        "12 Northgate Stables": ("12", None, "NORTHGATE STABLES", None, None),
        "12 Oak "
        + "x " * 50_000
        + "Rd": ("12", None, "OAK" + " X" * 50_000, "RD", None),
        "12A N Oak St": (None,) * 5,
        "12": (None,) * 5,
        "": (None,) * 5,
    }
    parsed = evaluate(spark, parse_street_address, cases)
    assert [tuple(fields.values()) for fields in parsed] == list(cases.values())


def test_site_address_drops_units_and_abbreviates_words(spark):
    texts = [
        "12 North Oak Street #4",
        "12a n. oak st.",
        "12 1/2 N Oak St",
        "0 N Oak St",
        "UNKNOWN",
    ]
    expected = ["12 N OAK ST", "12A N OAK ST", "12 1/2 N OAK ST", None, None]
    assert evaluate(spark, site_address, texts) == expected
