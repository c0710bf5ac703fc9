"""Tests for the corpus pipeline and behaviour common to all queries. All PII is synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ditchbook.llm import (
    byte_bpe,
    language_id,
    pii,
    quality_classifier,
    quality_rules,
    queries,
)
from ditchbook.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, prose, table, write_corpus
from tests.support import collect_row_counts

QUERIES = [
    queries.bpe_round_trip,
    queries.personal_data_spans,
    queries.embedding_groups,
    queries.quality_scores,
    queries.packed_pieces,
    queries.predicted_languages,
    queries.archive_round_trip,
    queries.url_verdicts,
    queries.quality_rule_verdicts,
    queries.simhash_groups,
    corpus_pipeline.run,
]

# Output and temporary column names used by the operators, plus names that need escaping.
CONFLICTING_COLUMNS = "ids SCORE lang_pred kept n_words spans key row fingerprint start group _key _result"
CONFLICTING_COLUMNS = [
    *CONFLICTING_COLUMNS.split(),
    "_words",
    "_spans",
    "_lookup__key",
    "a.b",
    "a b",
    "a`b",
]


def with_conflicting_columns(docs):
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    )


def test_each_stage_is_applied_and_preserves_other_columns(spark, tmp_path):
    clean_rows = [
        (n, prose(n, 300, lang), lang) for n, lang in enumerate(["de", "en", "es"] * 8)
    ]
    pii_text = f"{prose(50)} ann@mail.example"
    rows = [
        *clean_rows,
        (30, " ".join(map(str, range(100))), "en"),
        (31, None, None),
        (32, "the same words " * 40, "en"),
        (33, clean_rows[1][1].upper(), "en"),
        clean_rows[2],
        (34, pii_text, None, None, len(pii_text)),
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    docs = input_df = with_conflicting_columns(table(spark, "documents", rows))
    remaining_ids = sorted(row[0] for row in rows)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[30, 31], [32], [2, 33], []]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == input_df.dtypes
        assert collect_sorted(docs, "doc_id", *CONFLICTING_COLUMNS) == [
            (n, *["mine"] * len(CONFLICTING_COLUMNS)) for n in remaining_ids
        ]

    masked_text = f"{prose(50)} [EMAIL]"
    unchanged = [(text, None) for _, text, _ in clean_rows]
    assert collect_sorted(docs, "text", "n_chars") == [
        *unchanged,
        (masked_text, len(masked_text)),
    ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted(pieces, "doc_id") == remaining_ids
    assert collect_row_counts(
        corpus_pipeline.run(spark, data_dir)
    ) == collect_row_counts(pieces)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_annotation_preserves_rows_and_overwrites_only_output_columns(spark):
    rows = 2 * [
        (doc_id, text, "en") for doc_id in (None, 1) for text in EDGE_CASE_TEXTS
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows))
    vocabulary = byte_bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})
    quality_model = quality_classifier.fit_quality_model(
        docs, table(spark, "labels", [(1, 1)])
    )
    language_model = language_id.fit_language_model(docs)
    for annotated_df, overwritten_cols in [
        (byte_bpe.encode_and_decode(docs, vocabulary), {"ids"}),
        (pii.find_personal_data(docs), {"spans"}),
        (quality_classifier.score_quality(docs, quality_model), {"SCORE"}),
        (language_id.identify_languages(docs, language_model), {"SCORE", "lang_pred"}),
        (quality_rules.apply_rules(docs), {"kept", "n_words"}),
    ]:
        result = annotated_df.toArrow().to_pylist()
        assert len(result) == len(rows)
        assert {
            name for name in CONFLICTING_COLUMNS if result[0].get(name) != "mine"
        } == overwritten_cols
