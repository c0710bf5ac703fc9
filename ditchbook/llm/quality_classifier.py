"""Document quality classifier: pooled word vectors, a two-layer network and temperature scaling.

Word vectors are learned from all texts without labels. The network is trained on a bounded sample
of labelled documents. The temperature is fitted on out-of-fold predictions, so that scores are
calibrated probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ditchbook.llm.batches import map_blocks
from ditchbook.llm.columns import with_struct_fields
from ditchbook.llm.learning import Weights, train_with_adam, sigmoid
from ditchbook.llm.random_indexing import (
    POOLED_FEATURES,
    learn_word_vectors,
    pool_word_vectors,
)
from ditchbook.llm.sampling import sample_by_hash
from ditchbook.llm.sharing import broadcast_with_code

# Maximum number of labelled documents used to train the network.
MAX_TRAINING_DOCUMENTS = 10_000

HIDDEN_UNITS = 32
_FOLDS = 4
_STEPS = 400
_BATCH_SIZE = 128
_WEIGHT_DECAY = 1e-3
_TEMPERATURES = np.geomspace(0.1, 20, 120)


@dataclass(frozen=True)
class Network:
    """Two-layer feedforward network over standardized features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of high quality."""
        return _forward(self.weights, (features - self.centre) / self.scale)[1]


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters needed for scoring. The size is fixed at just over 8 MB."""

    word_vectors: np.ndarray
    network: Network
    temperature: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``text`` from ``docs`` and ``quality`` (0 or 1) from ``labels``, joined by ID.

    Null labels and labels with no matching document are ignored. A document with several labels
    uses the minimum, and duplicate IDs count once. With no labels, every score is 0.5.
    """
    word_vectors = learn_word_vectors(docs, seed)
    features, targets = _build_training_set(docs, labels, word_vectors, max_documents)

    folds = np.argsort(np.argsort(targets, kind="stable")) % _FOLDS
    oof_logits = np.zeros(len(targets))
    for val_mask in (folds == fold for fold in range(_FOLDS)):
        oof_logits[val_mask] = _train(
            features[~val_mask], targets[~val_mask], seed
        ).logits(features[val_mask])
    network = _train(features, targets, seed)
    return QualityModel(word_vectors, network, fit_temperature(oof_logits, targets))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and ``predicted``.

    ``predicted`` is 1 if the score is at least 0.5 and 0 otherwise. Null text is scored as empty
    text. All rows are preserved, including duplicates. Existing columns with the same names are
    overwritten.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    def score_block(texts: pa.LargeBinaryArray) -> pa.Array:
        local_model = broadcast_model.value
        logits = local_model.network.logits(
            pool_word_vectors(texts, local_model.word_vectors)
        )
        scores = sigmoid(logits / local_model.temperature).round(9)
        predicted = (scores >= 0.5).astype(np.int32)
        return pa.StructArray.from_arrays([scores, predicted], ["score", "predicted"])

    return with_struct_fields(
        docs, map_blocks("text", score_block, "score DOUBLE, predicted INT")
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimizes the log loss of the scaled ``logits``.

    Targets are smoothed with one pseudo-count per class. Otherwise, separable classes would push
    the probabilities to 0 and 1.
    """
    num_pos = targets.sum()
    num_neg = (1 - targets).sum()
    smoothed_targets = np.where(
        targets == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2)
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return (np.logaddexp(0, scaled) - smoothed_targets * scaled).sum()

    return float(min([1.0, *_TEMPERATURES], key=log_loss))


def _build_training_set(
    docs: DataFrame, labels: DataFrame, word_vectors: np.ndarray, max_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_hash(valid_labels, "doc_id", max_documents)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def pool_block(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            map(bytes, pool_word_vectors(texts, broadcast_vectors.value)), pa.binary()
        )

    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("features", map_blocks("text", pool_block, "BINARY"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by([("features", "ascending"), ("quality", "ascending")])
    )
    features = np.frombuffer(b"".join(sample["features"].to_pylist()))
    return features.reshape(-1, POOLED_FEATURES), sample["quality"].to_numpy().astype(
        float
    )


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def _train(features: np.ndarray, targets: np.ndarray, seed: int) -> Network:
    rng = np.random.default_rng(seed)
    weights = {
        "hidden": rng.normal(0, POOLED_FEATURES**-0.5, (POOLED_FEATURES, HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }
    if not len(targets):
        return Network(np.zeros(POOLED_FEATURES), np.ones(POOLED_FEATURES), weights)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    standardized = (features - mean) / scale

    def compute_batch_gradients(weights: Weights) -> Weights:
        batch_idx = rng.integers(len(targets), size=_BATCH_SIZE)
        hidden, logits = _forward(weights, standardized[batch_idx])
        grad_logits = (sigmoid(logits) - targets[batch_idx]) / _BATCH_SIZE
        grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
        return {
            "hidden": standardized[batch_idx].T @ grad_hidden
            + _WEIGHT_DECAY * weights["hidden"],
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits + _WEIGHT_DECAY * weights["output"],
            "output_bias": grad_logits.sum(keepdims=True),
        }

    return Network(
        mean,
        scale,
        train_with_adam(weights, compute_batch_gradients, _STEPS, rate=0.01),
    )
