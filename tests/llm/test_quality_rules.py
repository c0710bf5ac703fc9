"""Tests for the quality rules. All low-quality texts defined here are synthetic."""

import random
import re

from ditchbook.llm import queries
from ditchbook.llm.quality_rules import (
    Rule,
    apply_rules,
    drop_failing,
    compute_text_metrics,
)
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support import assert_matches_sql, sql_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "A\n", "\n", " ", "#|", "\r\n", "é\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)]
    texts += [*EDGE_CASE_TEXTS, prose(0, 100_000), "a " * 50_000]
    metrics_df = compute_text_metrics(documents(spark, texts))
    assert collect_sorted(metrics_df, *COUNT_COLUMNS) == list(
        map(plain.text_counts, texts)
    )


def test_counts_letterless_words_at_any_position(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé東1-🙂\xa0  \t\n", k=size % 20)) for size in range(500)
    ]
    expected = [
        sum(
            not any(map(str.isalpha, word)) for word in plain.WORD_PATTERN.findall(text)
        )
        for text in texts
    ]
    assert (
        collect_sorted(
            compute_text_metrics(documents(spark, texts)), "n_letterless_words"
        )
        == expected
    )


def test_each_rule_flags_only_its_target_defect(spark):
    words = prose(0).split()
    lines = [" ".join(words[start : start + 10]) for start in range(0, 120, 10)]
    cases = {
        **{prose(0, lang=lang): [] for lang in ("en", "de", "es")},
        " ".join(words[:50]): [],
        " ".join(words[:49]): ["too_short"],
        None: ["too_short"],
        " ".join(words + words[:40]): [],
        " ".join(words + words[:41]): ["repeated_phrases"],
        " ".join([*words, "x" * 2_000]): ["word_length"],
        " ".join([*words, "#" * 20]): ["symbols"],
        " ".join([*words, *map(str, range(60))]): ["words_without_letters"],
        "x ".join([*words, ""]): ["stop_words"],
        "\nMenu\nHome\n".join(lines): ["repeated_lines"],
        "".join(f" • {line}\n" for line in lines): ["bullet_lines"],
        "... \n".join(lines): ["ellipsis_lines"],
    }
    actual = collect_sorted(
        apply_rules(documents(spark, cases)), "failed_rules", "kept"
    )
    assert actual == [
        (failed_rules, not failed_rules) for failed_rules in cases.values()
    ]


def test_accepts_custom_or_empty_rule_list(spark):
    docs = documents(spark, ["a b", "a b c", None])
    assert collect_sorted(
        drop_failing(docs, [Rule("long", "n_words", at_most=2)]), "doc_id"
    ) == [0, 2]
    assert collect_sorted(drop_failing(docs, []), "doc_id") == [0, 1, 2]


def test_supplied_documents_match_sql_counts_and_quality_labels(spark, supplied):
    data_dir = supplied(0.01)
    verdicts_df = queries.quality_rule_verdicts(spark, data_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "failed_rules"), data_dir, "text_counts"
    )
    labels = dict(sql_rows(data_dir, "SELECT doc_id, quality FROM labels"))
    for row in verdicts_df.where("n_words >= 50").collect():
        assert row.kept == labels.get(row.doc_id, row.kept)


def test_plan_has_no_python_udf_or_shuffle(spark, supplied, capsys):
    drop_failing(spark.read.parquet(f"{supplied(0.001)}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("FileScan") == 1
    )
