"""Build request URLs for an external fetcher."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert Spark's form encoding to URL path encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def percent_encode(text: Column | str) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``_ . - ~ /``."""
    encoded = F.url_encode(text)
    for form_encoded, path_encoded in _FORM_TO_PATH.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(path_encoded))
    return encoded


def schedule_url(base_url: str, subdivision_id: Column | str) -> Column:
    """Build the URL for a subdivision's schedule. The id is not URL-encoded."""
    return F.concat(F.lit(base_url), subdivision_id)


def search_url(base_url: str, term: Column | str) -> Column:
    """Build the URL for an address search."""
    return F.concat(F.lit(base_url), percent_encode(term))
