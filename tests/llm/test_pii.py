"""Tests for PII detection and masking. All addresses, numbers and badge IDs are synthetic."""

import hashlib
import random

from ditchbook.llm import pii, queries
from ditchbook.llm.pii_mentions import BASE_KINDS
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    write_corpus,
)
from tests.support import assert_rows, make_df

CARD_NUMBER = "4111111111111111"


def found_in(spark, texts, **options):
    spans = collect_sorted(
        pii.find_personal_data(documents(spark, texts), **options), "spans"
    )
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in text_spans]
        for text, text_spans in zip(texts, spans)
    ]


def test_structured_identifiers_match_reference_patterns(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@@..  -+(a🙂é",
        "x.y",
        "1.",
        "255.",
        "256",
        "007",
        "+1 555",
        "0100",
        CARD_NUMBER,
        "1.2.3.4",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(1_500)),
    ]

    def build_expected_row(doc_id, text):
        spans = plain.find_identifiers(text)
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result = queries.personal_data_spans(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert_rows(
        result.drop("spans"), [build_expected_row(*row) for row in enumerate(texts)]
    )
    for text, spans in zip(texts, collect_sorted(result, "spans")):
        assert {"%s:%d:%d" % span for span in plain.find_identifiers(text)} <= set(
            spans.split(",")
        )


def test_bootstrapping_propagates_from_seeds_to_new_values_and_patterns(spark):
    seed_texts = [f"Please call me on +1 202 555 01{n:02d} today" for n in range(20)]
    local_numbers = [f"555-01{n:02d}" for n in range(8)]
    texts = [
        "Our hotline: 555-0199",
        "Invoice total 555-0188",
        "Somewhere else 555-0103 again",
        *seed_texts,
        *[f"Please call me on {number} today" for number in local_numbers],
        *[f"Our hotline: {number}" for number in local_numbers],
    ]
    assert found_in(spark, texts)[:3] == [
        [("phone", "555-0199")],
        [],
        [("phone", "555-0103")],
    ]
    assert found_in(spark, texts, settings=pii.BootstrapConfig(max_passes=1))[0] == []


def test_learns_new_pii_kind_from_custom_seeds(spark):
    texts = [f"Staff badge no. QX-10{n} was issued" for n in range(6)] + [
        "Model QX-900 is sold"
    ]
    seeds = make_df(
        spark, "kind STRING, value STRING", [("badge", f"qx-10{n}") for n in range(5)]
    )
    assert found_in(spark, texts, seeds=seeds)[5:] == [[("badge", "QX-105")], []]


def test_does_not_learn_patterns_from_duplicates_or_mixed_kinds(spark):
    duplicates = ["Ring the desk +1 202 555 0100"] * 50
    mixed = [
        f"See also {fmt % n}"
        for n in range(6)
        for fmt in ("10.0.0.%d", "+1 202 555 011%d")
    ]
    texts = ["Ring the desk 555-0177", "See also 555-0166", *duplicates, *mixed]
    assert found_in(spark, texts)[:2] == [[], []]


def test_masking_changes_only_pii_spans(spark):
    cases = {
        "🙂 to ann@mail.example, from 10.0.0.1.": "🙂 to [EMAIL], from [IP].",
        f"{CARD_NUMBER}@bank.example paid": "[CARD] paid",
        f"+1 (202) 555-0100 {CARD_NUMBER}": "[PHONE] [CARD]",
        **{
            text: text
            for text in [
                *EDGE_CASE_TEXTS,
                prose(0),
                "3.14, 300.1.1.1 and 4111111111111112",
            ]
        },
    }
    masked_df = pii.mask_personal_data(documents(spark, cases))
    assert collect_sorted(masked_df, "text") == list(cases.values())


def test_detects_pii_after_long_character_runs(spark):
    runs = [
        "a" * 300_000,
        "7" * 300_000,
        "1." * 150_000,
        "@" * 300_000,
        "+1 " * 100_000,
    ]
    actual = found_in(spark, [f"{run} then bo@mail.example" for run in runs])
    assert [spans[-1] for spans in actual] == [("email", "bo@mail.example")] * len(runs)
