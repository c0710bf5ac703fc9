"""Address text normalization and key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The utility's search rejects shorter terms, so a shorter string cannot be a valid address.
MIN_ADDRESS_LENGTH = 3

# Unicode whitespace, including the no-break space and the separators U+001C to U+001F.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITE_SPACE_RUN = r"(?U)[\s\x1c-\x1f]+"


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def normalize_address(text: Column | str) -> Column:
    """Uppercase, trim and collapse whitespace, preserving punctuation and abbreviations."""
    return F.trim(F.regexp_replace(F.upper(text), _WHITE_SPACE_RUN, " "))


def address_key(subdivision_id: Column | str, address: Column | str) -> Column:
    """Build the natural key for an address with no member id, such as ``7:1 N OAK ST``."""
    return F.concat(subdivision_id, F.lit(":"), normalize_address(address))


def is_short(text: Column | str, min_length: int = MIN_ADDRESS_LENGTH) -> Column:
    """Check whether ``text`` has fewer than ``min_length`` code points, without trimming."""
    return F.length(text) < min_length


def starts_with_digit(text: Column | str) -> Column:
    """Check whether ``text`` starts with an ASCII digit, as a house number does."""
    return F.ascii(text).between(ord("0"), ord("9"))


def first_word(text: Column | str) -> Column:
    """Return the part of normalized ``text`` before the first space."""
    return F.substring_index(text, " ", 1)


def after_first_word(text: Column | str) -> Column:
    """Return the part of normalized ``text`` after the first space (empty if there is none)."""
    return F.substr(text, F.length(first_word(text)) + 2)
