import zlib

import numpy as np
import pyarrow as pa

from ditchbook.llm import queries, random_indexing
from ditchbook.llm.learning import sigmoid
from ditchbook.llm.quality_classifier import (
    fit_quality_model,
    fit_temperature,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    table,
    write_corpus,
)
from tests.support import collect_row_counts, sql_rows


def junk(seed):
    """Generate synthetic low-quality text."""
    words = prose(seed).split()
    return [" | ".join(words), "$$$ ".join(words), " ".join(words[:2] * 60)][seed % 3]


TEXTS = [junk(n) if n % 4 == 0 else prose(n) for n in range(160)]
LABELS = [(n, int(n % 4 != 0)) for n in range(160)]


def test_held_out_scores_are_accurate_and_calibrated(spark, supplied):
    labels = dict(sql_rows(supplied(0.01), "SELECT doc_id, quality FROM labels"))
    held_out = (
        queries.quality_scores(spark, supplied(0.01)).filter("held_out").collect()
    )
    y_true, scores, y_pred = np.transpose(
        [
            (labels[row.doc_id], row.score, row.predicted)
            for row in held_out
            if row.doc_id in labels
        ]
    )
    assert (y_pred == (scores >= 0.5)).all()
    assert all((y_pred[y_true == label] == label).mean() >= 0.9 for label in (0, 1))
    assert np.mean((scores - y_true) ** 2) < 0.03


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(labels):
        data_dir = write_corpus(tmp_path, documents=enumerate(TEXTS), labels=labels)
        return collect_row_counts(queries.quality_scores(spark, data_dir))

    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 3 == 1)) for n, label in LABELS
    ]
    assert compute_scores(LABELS) == compute_scores(flipped_labels)


def test_scoring_uses_full_text_and_handles_edge_cases(spark):
    labels = table(
        spark, "labels", [*LABELS, *LABELS[:5], (7, None), (None, 1), (999, 0)]
    )
    model = fit_quality_model(documents(spark, TEXTS), labels)
    text_with_junk_suffix = " ".join([prose(1_001), *map(junk, range(1_000))])
    texts = [prose(1_001), text_with_junk_suffix, *EDGE_CASE_TEXTS]
    scores = collect_sorted(score_quality(documents(spark, texts), model), "score")
    assert scores[0] > 0.5 > scores[1]
    assert scores[2] == scores[3] and all(0 <= score <= 1 for score in scores)


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, TEXTS[:3])
    scored_df = score_quality(docs, fit_quality_model(docs, table(spark, "labels", [])))
    assert collect_sorted(scored_df, "score", "predicted") == [(0.5, 1)] * 3


def test_word_vectors_reflect_context_similarity_regardless_of_partitioning(spark):
    docs = documents(
        spark, ["the cat sleeps", "the dog sleeps", "buy pills now", "alone", *TEXTS]
    )
    vectors = random_indexing.learn_word_vectors(docs)
    assert (vectors == random_indexing.learn_word_vectors(docs.repartition(3))).all()
    slots, _ = random_indexing.hash_words_to_slots(
        pa.array(["cat dog pills alone"], pa.large_binary())
    )
    cat, dog, pills, alone = vectors[slots]
    assert cat @ dog > 0.99 and cat @ pills < 0.5 and not alone.any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert 2.7 < fit_temperature(3 * logits, targets) < 3.3
