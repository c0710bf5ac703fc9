import zlib

import numpy as np
import pytest

from ditchbook.llm import language_id, queries
from ditchbook.llm.language_id import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import documents, collect_sorted, prose, table, write_corpus
from tests.support import collect_row_counts, sql_rows

LABELLED_DOCS = [
    (n, prose(n, 60, lang), lang) for n, lang in enumerate(["de", "en", "es"] * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(100, None, "xx"), (101, "123", "xx"), (102, "no label", None)]
    return fit_language_model(table(spark, "documents", LABELLED_DOCS + invalid_rows))


def test_predicts_language_of_held_out_documents(spark, supplied):
    languages = dict(sql_rows(supplied(0.01), "SELECT doc_id, lang FROM documents"))
    held_out = (
        queries.predicted_languages(spark, supplied(0.01)).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.98


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    def predict(rows):
        return collect_row_counts(
            queries.predicted_languages(spark, write_corpus(tmp_path, documents=rows))
        )

    relabelled = [
        (n, text, "xx" if zlib.crc32(str(n).encode()) % 4 == 2 else lang)
        for n, text, lang in LABELLED_DOCS
    ]
    assert predict(LABELLED_DOCS) == predict(relabelled)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    texts = [
        f"{prose(1, 2_000)} {prose(1, 60_000, 'de')}",
        prose(1, 20, "es") + " 1" * 5_000,
    ]
    texts += ["東京", None, "", "12 + ½ 🙂"]
    actual = collect_sorted(
        identify_languages(documents(spark, texts), model), "lang_pred", "score"
    )
    assert model.languages == ("de", "en", "es")
    assert [lang for lang, score in actual[:2] if 0.9 < score <= 1] == ["de", "es"]
    assert actual[2][0] in model.languages and actual[3:] == [("und", 0)] * 3


def test_drops_low_confidence_texts(spark, model):
    docs = documents(spark, [prose(1), f"{prose(1)} {prose(1, lang='de')}", "42", None])
    assert collect_sorted(drop_unidentified(docs, model), "doc_id") == [0, 1]
    assert collect_sorted(drop_unidentified(docs, model, min_score=0.9), "doc_id") == [
        0
    ]


def test_model_without_labels_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["words", "42"])
    model = fit_language_model(docs)
    assert collect_sorted(identify_languages(docs, model), "lang_pred") == [
        "und",
        "und",
    ]
    assert collect_sorted(drop_unidentified(docs, model), "text") == ["words"]


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(spark):
    sample = language_id._sample_excerpts(table(spark, "documents", LABELLED_DOCS), 4)
    assert list(map(len, sample.values())) == [4, 4, 4]
    assert sample == language_id._sample_excerpts(
        table(spark, "documents", LABELLED_DOCS * 3).repartition(5), 4
    )


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, value.shape) for name, value in model.weights.items()
    }
    windows = rng.integers(256, size=(3, language_id.WINDOW_BYTES), dtype=np.uint8)

    def compute_loss(name, step):
        perturbed = weights | {name: weights[name] + step}
        _, probs = language_id._classify(
            perturbed, language_id._convolve(perturbed, windows).max(axis=0)
        )
        return -np.log(probs.diagonal()).mean()

    for name, gradient in language_id._gradients(
        weights, windows, np.arange(3)
    ).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradient * step).sum() == pytest.approx(central_diff, rel=1e-4)
