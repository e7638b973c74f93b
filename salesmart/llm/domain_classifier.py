"""A lightweight classifier that predicts domain probabilities for a text.

It uses softmax regression on hashed byte bigram frequencies, which distinguish languages, markup and spam
at a cost of a few nanoseconds per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from salesmart.llm.expressions import text_or_empty
from salesmart.llm.sampling import bounded_sample
from salesmart.llm.tasks import map_rows

_FEATURE_BITS = 10
# Fibonacci hashing multiplier: the odd 16-bit integer nearest to 2^16 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint16(40503)
_L2_PENALTY = 1e-4
_NUM_ITERATIONS = 200


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, text: bytes) -> np.ndarray:
        """Return the probability of each of `domains` for a UTF-8 encoded text."""
        return _softmax(_extract_features(text) @ self.weights + self.intercepts)


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: tuple[str, ...],
    max_examples: int = 5000,
) -> DomainClassifier:
    """Fit on at most `max_examples` documents (`doc_id`, `text`) whose `domain` in `labels` is one of `domains`.

    Labels that are null, not in `domains` or have no matching document are ignored; duplicates count once. A domain
    without examples gets probability 0. If there are no examples at all, the predicted distribution is uniform.
    """
    valid_labels = (
        labels.select("doc_id", "domain")
        .filter(col("domain").isin(*domains))
        .distinct()
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id"),
        "doc_id",
        max_examples,
    )
    texts = docs.select("doc_id", text_or_empty("text").cast("binary").alias("text"))
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "domain")
        .agg(F.min("text"))
    )
    table = map_rows(
        examples, _featurise_rows, "doc_id long, domain string, features array<float>"
    ).toArrow()
    if not table.num_rows:
        return DomainClassifier(
            domains,
            np.zeros((1 << _FEATURE_BITS, len(domains))),
            np.zeros(len(domains)),
        )

    table = table.sort_by([("doc_id", "ascending"), ("domain", "ascending")])
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
    targets = np.array(table["domain"].to_pylist())[:, None] == np.array(domains)
    weights, intercepts = _fit_softmax(features, targets.astype(np.float32))
    return DomainClassifier(
        domains, weights, np.where(targets.any(axis=0), intercepts, -np.inf)
    )


def _featurise_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((doc_id, domain, _extract_features(text)) for doc_id, domain, text in rows)


def _extract_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed bigram frequencies, giving unit L2 norm regardless of text length."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint16)
    buckets = ((codes[:-1] << 8 | codes[1:]) * _HASH_MULTIPLIER) >> (16 - _FEATURE_BITS)
    return np.sqrt(
        np.bincount(buckets, minlength=1 << _FEATURE_BITS) / max(len(buckets), 1),
        dtype=np.float32,
    )


def _fit_softmax(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with Nesterov momentum. Features are centred and scaled to total variance 1, so a step size of 2 is safe."""
    mean = features.mean(axis=0)
    scale = max(float(np.sqrt(features.var(axis=0).sum())), 1e-6)
    inputs = np.hstack(
        [(features - mean) / scale, np.ones((len(features), 1), np.float32)]
    )
    lookahead = params = np.zeros((inputs.shape[1], targets.shape[1]), np.float32)
    for step in range(_NUM_ITERATIONS):
        gradient = (
            inputs.T @ (_softmax(inputs @ lookahead) - targets) / len(inputs)
            + _L2_PENALTY * lookahead
        )
        prev_params = params
        params = lookahead - 2 * gradient
        lookahead = params + step / (step + 3) * (params - prev_params)
    weights = params[:-1].astype(np.float64) / scale
    return weights, params[-1] - mean @ weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
