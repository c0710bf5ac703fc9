import itertools

import pytest
from pyspark.sql import functions as F

from ditchbook.llm import queries
from ditchbook.llm.bloom import MAX_BYTES, BlockedBloomFilter
from ditchbook.llm.url_filter import canonical_url, apply_url_rules
from tests.llm.corpus import collect_sorted, table, write_corpus
from tests.support import assert_matches_sql, evaluate, make_df

RULE_SCHEMA = "host STRING, path STRING, verdict STRING"


def test_edge_case_url_verdicts_match_sql(spark, tmp_path):
    prefixes = ["https://", "://", "x?to=ftp://", "//"]
    hosts = ["org", "A.Example.ORG", "notexample.org", "example.org:80", "İ.COM"]
    hosts += [".com", "org.", ""]
    paths = ["", "/", "/es/", "/es", "/ES/", "/en/19?a=/es/"]
    paths += ["/de/\n#x", "?q=/fr/", "/fr/http://a/"]
    urls = [None, "", "http://" + "a." * 20_000 + "org/" + "x" * 100_000]
    urls += map("".join, itertools.product(prefixes, hosts, paths))
    data_dir = write_corpus(tmp_path, pages=enumerate(urls))
    assert_matches_sql(queries.url_verdicts(spark, data_dir), data_dir, "url_verdicts")


def test_supplied_url_verdicts_match_sql(spark, supplied):
    assert_matches_sql(
        queries.url_verdicts(spark, supplied(0.1)), supplied(0.1), "url_verdicts"
    )


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTPS://ann@WWW.Shop.Example.:443/Cart//?b=2&utm_source=x&a=1#top": (
            "shop.example/Cart?a=1&b=2"
        ),
        "http://shop.example:8080/?&ref=x": "shop.example:8080",
        "shop.example/cart": None,
        None: None,
    }
    assert evaluate(spark, canonical_url, cases) == list(cases.values())


@pytest.mark.parametrize("filter_bytes", [64, MAX_BYTES])
def test_blocks_only_blocklisted_urls_regardless_of_bloom_filter_saturation(
    spark, filter_bytes
):
    pages = table(
        spark, "pages", [(n, f"https://www.a.example/{n}/#top") for n in range(3_000)]
    )
    blocklist = make_df(
        spark, "url STRING", [(f"http://A.example/{n}",) for n in range(0, 3_000, 3)]
    )
    rules = make_df(spark, RULE_SCHEMA, [("a.example", "/9", "allow")])
    verdicts_df = apply_url_rules(
        pages, rules, blocklist, max_filter_bytes=filter_bytes
    )
    blocked_ids = collect_sorted(verdicts_df.filter("verdict = 'block'"), "page_id")
    assert blocked_ids == [n for n in range(0, 3_000, 3) if not str(n).startswith("9")]


def test_block_rule_wins_length_ties_and_incomplete_rules_are_ignored(spark):
    rules = [
        ("a.example", "/", "allow"),
        ("EXAMPLE", "/xy", "block"),
        ("b.test", None, "allow"),
    ]
    rules += [(None, "/", "block"), ("", "", "allow"), ("c.test", "/", None)]
    urls = [
        "http://a.example/xyz",
        "http://a.example/x",
        "http://b.test",
        "http://c.test/",
        None,
    ]
    verdicts_df = apply_url_rules(
        table(spark, "pages", enumerate(urls)).selectExpr(
            "*", "1 AS rule", "2 AS entry", "3 AS key"
        ),
        make_df(spark, RULE_SCHEMA, 2 * rules),
        default="block",
    )
    assert collect_sorted(verdicts_df, "rule", "verdict", "entry", "key") == [
        ("example/xy", "block", 2, 3),
        ("a.example/", "allow", 2, 3),
        ("b.test", "allow", 2, 3),
        *[(None, "block", 2, 3)] * 2,
    ]


def test_uses_default_verdict_without_rules_or_blocklist(spark):
    pages = table(spark, "pages", [(None, "http://a.example/")] * 2)
    empty_rules = make_df(spark, RULE_SCHEMA, [])
    assert (
        collect_sorted(apply_url_rules(pages, empty_rules), "verdict") == ["allow"] * 2
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.build(spark.range(20_000), "id")
    matched_df = spark.range(120_000).filter(bloom.might_contain(F.col("id")))
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 300
