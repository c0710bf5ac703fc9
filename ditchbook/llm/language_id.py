"""Language identification with a byte-level convolutional network.

The network embeds the bytes of a fixed-length window, applies convolution filters of several
widths, max-pools each filter's activations and computes probabilities with a softmax. Each text is
split into windows, whose predictions are averaged, weighted by their number of letter bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ditchbook.llm.batches import lengths_to_offsets, map_blocks
from ditchbook.llm.columns import with_struct_fields
from ditchbook.llm.learning import Weights, train_with_adam, softmax

UNDETERMINED = "und"
MIN_SCORE = 0.4

# Maximum number of distinct training texts per language. Each contributes one excerpt.
TEXTS_PER_LANGUAGE = 1_000
EXCERPT_CHARS = 1_024
MAX_LANGUAGES = 256

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)

_LETTER = r"\p{L}"
_CHANNELS = 8
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_WINDOW_BATCH_SIZE = 32
_LETTER_BYTES = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size depends only on the number of languages."""

    languages: tuple[str, ...]
    weights: Weights

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the language probabilities for each text, aggregated over all its windows."""
        counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
        windows = _as_windows(
            [text.ljust(n * WINDOW_BYTES) for text, n in zip(texts, counts)]
        )
        pooled = [
            _convolve(self.weights, windows[start : start + _WINDOW_BATCH_SIZE]).max(
                axis=0
            )
            for start in range(0, len(windows), _WINDOW_BATCH_SIZE)
        ]
        _, window_probs = _classify(self.weights, np.concatenate(pooled))
        letter_counts = (
            np.count_nonzero(_LETTER_BYTES[windows], axis=1, keepdims=True) + 1e-6
        )
        totals = np.add.reduceat(
            window_probs * letter_counts, lengths_to_offsets(counts)[:-1]
        )
        return totals / totals.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    seed: int = 0,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling at most ``texts_per_language`` texts per language.

    Sampling is based on a hash of the text, so duplicates count once and the model is independent
    of ids and partitioning. Rows with no language or no letters are excluded. If no rows remain,
    the model has no languages.
    """
    excerpts = _sample_excerpts(labelled_docs, texts_per_language)
    if not excerpts:
        return LanguageModel((), {})
    return LanguageModel(tuple(excerpts), _train(list(excerpts.values()), seed))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full ``text`` as ``lang_pred``, with its ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by language name. All rows are preserved, including
    duplicates, and existing ``lang_pred`` and ``score`` columns are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict_block(texts: pa.LargeBinaryArray) -> pa.Array:
        texts = texts.to_pylist()
        probs = model.probabilities(texts)
        has_letter = np.array([bool(text) for text in texts])
        labels = np.where(
            has_letter, np.array(model.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = has_letter * probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [labels.tolist(), scores], ["lang_pred", "score"]
        )

    valid_text = F.when(_has_letter(), F.col("text"))
    return with_struct_fields(
        docs, map_blocks(valid_text, predict_block, "lang_pred STRING, score DOUBLE")
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows whose text scores at least ``min_score`` for a known language.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_identified).select("row.*")


def _has_letter() -> Column:
    return F.col("text").rlike(_LETTER)


def _sample_excerpts(labelled_docs: DataFrame, quota: int) -> dict[str, list[bytes]]:
    """Return one excerpt from each of the ``quota`` texts with the lowest hashes per language."""
    hashed_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & _has_letter()
    ).select("lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"))
    sizes = (
        hashed_docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    if not sizes:
        return {}

    # Pre-filter by hash so only about twice the quota is shuffled, regardless of language size.
    hash_cutoffs = F.map_from_arrays(
        F.lit([lang for lang, _ in sizes]),
        F.lit([2**63 * 2 * (quota + 10) / n for _, n in sizes]),
    )
    start = (
        F.col("draw") % F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1)) + 1
    )
    excerpt = F.substring("text", start.cast("int"), EXCERPT_CHARS).cast("binary")
    sample = (
        hashed_docs.filter(F.col("draw") <= hash_cutoffs[F.col("lang")])
        .select("lang", "draw", excerpt.alias("excerpt"))
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
    )
    excerpts = {}
    for row in sorted(sample.collect()):
        excerpts.setdefault(row.lang, []).append(bytes(row.excerpt))
    return excerpts


def _as_windows(padded_texts: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(padded_texts).lower(), np.uint8).reshape(
        -1, WINDOW_BYTES
    )


def _transpose_and_pad(windows: np.ndarray) -> np.ndarray:
    """Transpose windows to columns and pad with spaces so filters fit at the last positions."""
    return np.vstack(
        [windows.T, np.full((_MAX_FILTER_WIDTH - 1, len(windows)), ord(" "), np.uint8)]
    )


def _convolve(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Compute activations of shape (position, window, filter) with one matrix multiplication."""
    count = len(windows)
    embedded = weights["embedding"].take(_transpose_and_pad(windows).ravel(), axis=1)
    shifted = [
        embedded[:, i * count : (i + WINDOW_BYTES) * count]
        for i in range(_MAX_FILTER_WIDTH)
    ]
    return (np.vstack(shifted).T @ weights["filters"]).reshape(WINDOW_BYTES, count, -1)


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + weights["filter_bias"], 0)
    return features, softmax(features @ weights["output"] + weights["output_bias"])


def _gradients(weights: Weights, windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Compute mean cross-entropy gradients, which flow only through the max-pooled positions."""
    rows = np.arange(len(windows))
    activations = _convolve(weights, windows)
    features, grad_logits = _classify(weights, activations.max(axis=0))
    grad_logits[rows, labels] -= 1
    grad_logits /= len(windows)
    grad_pooled = grad_logits @ weights["output"].T * (features > 0)

    # Einsum axes: r = byte offset within a filter, w = window, f = filter, c = channel.
    positions = activations.argmax(axis=0) + np.arange(_MAX_FILTER_WIDTH)[:, None, None]
    byte_ids = _transpose_and_pad(windows)[positions, rows[:, None]]
    filters = weights["filters"].reshape(_MAX_FILTER_WIDTH, _CHANNELS, -1)
    grad_embedded = np.einsum("rcf,wf->crwf", filters, grad_pooled).reshape(
        _CHANNELS, -1
    )
    grad_filters = np.einsum(
        "crwf,wf->rcf", weights["embedding"][:, byte_ids], grad_pooled
    )
    return {
        "embedding": np.array(
            [np.bincount(byte_ids.ravel(), grad, 256) for grad in grad_embedded]
        ),
        "filters": grad_filters.reshape(weights["filters"].shape),
        "filter_bias": grad_pooled.sum(axis=0),
        "output": features.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


def _train(excerpts: list[list[bytes]], seed: int) -> Weights:
    rng = np.random.default_rng(seed)
    num_languages = len(excerpts)
    widths = np.repeat(FILTER_WIDTHS, max(16, num_languages))
    # All filters share one matrix, so narrower filters are masked to zero beyond their width.
    filter_mask = np.repeat(np.arange(_MAX_FILTER_WIDTH), _CHANNELS)[:, None] < widths
    initial_weights = {
        "embedding": rng.normal(0, 0.5, (_CHANNELS, 256)),
        "filters": rng.normal(0, 0.2, filter_mask.shape) * filter_mask,
        "filter_bias": np.zeros(len(widths)),
        "output": rng.normal(0, 0.1, (len(widths), num_languages)),
        "output_bias": np.zeros(num_languages),
    }

    def crop(
        label: int, excerpt_fraction: float, offset_fraction: float, length: int
    ) -> bytes:
        excerpt = excerpts[label][int(excerpt_fraction * len(excerpts[label]))]
        start = int(offset_fraction * max(len(excerpt) - length + 1, 1))
        return excerpt[start : start + length].ljust(WINDOW_BYTES)

    def compute_gradients(weights: Weights) -> Weights:
        labels = rng.integers(num_languages, size=_WINDOW_BATCH_SIZE)
        # Include partially filled windows to simulate short texts.
        lengths = rng.integers(8, 2 * WINDOW_BYTES, len(labels)).clip(max=WINDOW_BYTES)
        windows = _as_windows(
            list(map(crop, labels, *rng.random((2, len(labels))), lengths))
        )
        gradients = _gradients(weights, windows, labels)
        gradients["filters"] *= filter_mask
        return gradients

    weights = {
        name: value.astype(np.float32) for name, value in initial_weights.items()
    }
    return train_with_adam(
        weights, compute_gradients, steps=200 + 75 * num_languages, rate=0.02
    )
