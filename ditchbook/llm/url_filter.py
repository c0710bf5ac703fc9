"""Page filtering with site allow/block rules and a URL blocklist.

Both lists are stored as keys in one blocked Bloom filter. Each page URL is expanded into candidate
keys, and only those that pass the filter are joined to the lists, which removes false positives.
The lists are never collected to the driver, so they can be of any size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ditchbook.functions.evaluation import bind
from ditchbook.llm.bloom import MAX_BYTES, BlockedBloomFilter
from ditchbook.llm.columns import with_lookup_columns
from ditchbook.operators.joins import lookup_join
from ditchbook.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that identify the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|fbclid|gclid|ref)="
# Distinguishes full-URL keys from rule keys, in which this character can never match.
_URL_KEY_PREFIX = "#"


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _lower_case(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Removes the scheme, user info, default port, leading ``www.``, trailing slash, fragment and
    tracking parameters, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"^(?:[^@]*@)?(?:www\.)?|\.?(?::(?:80|443))?\z", ""
    )
    path = F.rtrim(extract_path(url), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    default: str = ALLOW,
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties resolved in favour of block rules and then by name. If no rule matches, a page is blocked
    if ``blocked_urls`` has a ``url`` with the same canonical form, and gets ``default`` otherwise.

    A null URL, or one without ``://``, has an empty host and path and matches nothing. Rules
    without a host or verdict are ignored, and a null path is treated as empty. All rows are
    preserved, including duplicates, and the added columns replace any with the same names.
    """
    rules = rules.filter("host <> '' AND verdict IS NOT NULL").fillna("", "path")
    entries = materialize(_build_lookup_entries(rules, blocked_urls))
    bloom = BlockedBloomFilter.build(entries, "entry", max_bytes=max_filter_bytes)
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    size_aggs = F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(
        F.length("path")
    )
    label_counts, path_lengths = rules.agg(*size_aggs).first()

    url = F.col("url")
    keys = _candidate_rule_keys(url, label_counts, path_lengths)
    if blocked_urls is not None:
        keys = F.array_append(keys, _url_key(url))
    candidates = pages.select("url", F.explode(keys).alias("entry"))
    candidates = candidates.filter(bloom.might_contain(F.col("entry")))

    precedence = F.struct(
        F.coalesce(-F.length("rule"), F.lit(0)),
        F.col("verdict") != BLOCK,
        "rule",
        "verdict",
    )
    best_matches = (
        lookup_join(candidates, entries.hint("shuffle_hash"), "entry", "inner")
        .groupBy(url.alias("key"))
        .agg(F.min(precedence).alias("best"))
        .select("key", "best.rule", "best.verdict")
    )
    return with_lookup_columns(pages, url, best_matches).withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "verdict": F.coalesce("verdict", F.lit(default)),
        }
    )


def _build_lookup_entries(
    rules: DataFrame, blocked_urls: DataFrame | None
) -> DataFrame:
    rule = F.concat(_lower_case(F.col("host")), "path")
    entries = rules.select(rule.alias("entry"), rule.alias("rule"), "verdict")
    if blocked_urls is not None:
        entries = entries.union(
            blocked_urls.select(_url_key(F.col("url")), F.lit(None), F.lit(BLOCK))
        )
    return entries.dropna(subset="entry").distinct()


def _candidate_rule_keys(
    url: Column, label_counts: list[int], path_lengths: list[int]
) -> Column:
    """Combine each host suffix with each path prefix, using only lengths found in the rules."""

    def distinct_substrings(
        text: Column, sizes: list[int], extract: Callable[[Column, Column], Column]
    ) -> Column:
        size_array = F.lit(sorted(sizes)).cast("ARRAY<INT>")
        return F.array_distinct(
            bind(
                text, lambda value: F.transform(size_array, lambda n: extract(value, n))
            )
        )

    def host_suffix(host: Column, label_count: Column) -> Column:
        return F.call_function("substring_index", host, F.lit("."), -label_count)

    def append_path_prefixes(domains: Column) -> Column:
        prefixes = distinct_substrings(extract_path(url), path_lengths, F.left)
        return F.transform(
            prefixes, lambda prefix: F.transform(domains, lambda d: F.concat(d, prefix))
        )

    return F.flatten(
        bind(
            distinct_substrings(extract_host(url), label_counts, host_suffix),
            append_path_prefixes,
        )
    )


def _url_key(url: Column) -> Column:
    return F.concat(F.lit(_URL_KEY_PREFIX), canonical_url(url))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _lower_case(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
