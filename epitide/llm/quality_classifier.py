"""Document quality classifier using attention-based multiple instance learning.

Each document is a bag of passages. A dense layer encodes each passage, gated attention pools the
encodings, and a logistic output layer scores the result (Ilse, Tomczak and Welling 2018). Training
needs only document-level labels: attention learns which passages matter, so a single low-quality
passage can determine the score of a long document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, xxhash64

from epitide.llm.batches import (
    flatten,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    unflatten,
)
from epitide.llm.corpus import quality_labels, valid_text
from epitide.llm.passages import NUM_FEATURES, passage_features
from epitide.sources.scratch import materialize

_LONG_BAG = 128
_PASSAGE_BYTES = 4 * NUM_FEATURES


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters and sample size limits.

    Training uses at most `max_documents` labelled rows, sampled by a hash of their id. If the
    sample exceeds `max_passages` passages (0.5 KB each), the longest documents are dropped.
    """

    max_documents: int = 6000
    max_passages: int = 120_000
    hidden_units: int = 24
    attention_units: int = 12
    steps: int = 800
    batch_documents: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 0


class AttentionModel(NamedTuple):
    """Parameters of the passage encoder, the gated attention layer and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _ForwardPass(NamedTuple):
    """Forward pass activations. `pooled` and `scores` are per document, the rest per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def train_classifier(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> AttentionModel:
    """Train on the rows of `docs` (doc_id, text) that have `labels` (doc_id, quality 0 or 1).

    Null and conflicting labels are ignored. With no labels, the model scores every text 0.5.
    """
    features, offsets, targets = _collect_training_sample(docs, labels, settings)
    return fit(features, offsets, targets, settings)


def score_documents(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and per-passage `attention` weights for each row of `docs`.

    The score depends only on the text. Null and empty texts count as one passage with no features.
    """

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        features, offsets = passage_features(texts)
        result = _forward(model, features, offsets)
        weights = pa.array(result.weights.astype(np.float32))
        return [
            pa.array(result.scores),
            pa.ListArray.from_arrays(offsets.astype(np.int32), weights),
        ]

    texts = docs.select("doc_id", valid_text())
    return map_texts(texts, score_batch, "score double, attention array<float>")


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    settings: TrainingSettings,
) -> AttentionModel:
    """Minimise bag-level cross-entropy with Adam, decaying the learning rate to zero.

    Very long bags are sampled less often so they cannot dominate runtime, but are never truncated.
    """
    rng = np.random.default_rng(settings.seed)
    hidden_dim = settings.hidden_units
    attention_dim = settings.attention_units
    model = AttentionModel(
        rng.normal(0, NUM_FEATURES**-0.5, (NUM_FEATURES, hidden_dim)),
        np.zeros(hidden_dim),
        *rng.normal(0, hidden_dim**-0.5, (2, hidden_dim, attention_dim)),
        rng.normal(0, attention_dim**-0.5, attention_dim),
        np.zeros(hidden_dim),
        np.zeros(1),
    )
    bag_weights = 1 / np.maximum(np.diff(offsets), _LONG_BAG)
    moments = [np.zeros((2, *param.shape)) for param in model]
    for step in range(1, settings.steps + 1 if len(targets) else 0):
        indices = np.unique(
            rng.choice(
                len(bag_weights),
                settings.batch_documents,
                p=bag_weights / bag_weights.sum(),
            )
        )
        starts = offsets[indices]
        ends = offsets[indices + 1]
        batch = (
            features[concat_ranges(starts, ends)],
            sizes_to_offsets(ends - starts),
            targets[indices],
        )
        lr = settings.learning_rate * min(1, 2 - 2 * step / settings.steps)
        for param, grad, (mean, mean_sq) in zip(
            model, gradient(model, *batch), moments
        ):
            grad = grad + settings.weight_decay * param
            mean += 0.1 * (grad - mean)
            mean_sq += 0.01 * (grad**2 - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return model


def predict(
    model: AttentionModel, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the score for each bag of passages."""
    return _forward(model, features, offsets).scores


def gradient(
    model: AttentionModel,
    features: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
) -> AttentionModel:
    """Compute the gradient of the mean bag-level cross-entropy with respect to each parameter."""
    encoded, content, gate, weights, pooled, scores = _forward(model, features, offsets)
    sizes = np.diff(offsets)
    d_logit = (scores - targets) / len(targets)
    d_passage_logit = np.repeat(d_logit, sizes) * weights
    d_attn_logits = d_passage_logit * (
        (encoded - np.repeat(pooled, sizes, axis=0)) @ model.output
    )
    d_gated = np.outer(d_attn_logits, model.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded_attn = d_content @ model.content.T + d_gate @ model.gate.T
    d_encoder = (np.outer(d_passage_logit, model.output) + d_encoded_attn) * (
        1 - encoded**2
    )
    return AttentionModel(
        encoder=features.T @ d_encoder,
        encoder_bias=d_encoder.sum(axis=0),
        content=encoded.T @ d_content,
        gate=encoded.T @ d_gate,
        attention=d_attn_logits @ (content * gate),
        output=d_logit @ pooled,
        output_bias=d_logit.sum(keepdims=True),
    )


def _forward(
    model: AttentionModel, features: np.ndarray, offsets: np.ndarray
) -> _ForwardPass:
    starts, sizes = offsets[:-1], np.diff(offsets)
    encoded = np.tanh(features @ model.encoder + model.encoder_bias)
    content = np.tanh(encoded @ model.content)
    gate = _sigmoid(encoded @ model.gate)
    attn_logits = (content * gate) @ model.attention
    weights = np.exp(
        attn_logits - np.repeat(np.maximum.reduceat(attn_logits, starts), sizes)
    )
    weights /= np.repeat(np.add.reduceat(weights, starts), sizes)
    pooled = np.add.reduceat(encoded * weights[:, None], starts)
    scores = _sigmoid(pooled @ model.output + model.output_bias)
    return _ForwardPass(encoded, content, gate, weights, pooled, scores)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Featurise a bounded sample on the executors and collect features, bag offsets and labels."""

    def pack_features(texts: pa.Array) -> list[pa.Array]:
        features, bag_offsets = passage_features(texts)
        return [
            pa.array(np.diff(bag_offsets)),
            unflatten(features.ravel(), bag_offsets * NUM_FEATURES, pa.binary()),
        ]

    matched_labels = quality_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_key = xxhash64("doc_id", lit(settings.seed))
    sampled_labels = matched_labels.orderBy(sample_key, "doc_id").limit(
        settings.max_documents
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    texts = texts.select(
        xxhash64("doc_id", "text").alias("ticket"), "quality", valid_text()
    )
    sample = materialize(
        map_texts(texts, pack_features, "passages long, features binary")
    )

    doc_sizes = sample.select("passages", "ticket").distinct().orderBy("ticket")
    doc_sizes = sorted(doc_sizes.limit(settings.max_documents).collect())
    n_docs = np.searchsorted(
        np.cumsum([row[0] for row in doc_sizes]), settings.max_passages, "right"
    )
    selected_keys = pa.table(
        {"ticket": pa.array([row[1] for row in doc_sizes[:n_docs]], pa.int64())}
    )
    rows = sample.join(
        broadcast(docs.sparkSession.createDataFrame(selected_keys)), "ticket"
    )
    table = rows.dropDuplicates(["ticket"]).toArrow().sort_by("ticket")
    data, byte_offsets = flatten(table["features"].combine_chunks())
    features = data.view(np.float32).reshape(-1, NUM_FEATURES)
    return (
        features,
        byte_offsets // _PASSAGE_BYTES,
        table["quality"].to_numpy().astype(float),
    )
