"""Resample a corpus to target domain weights when domain membership is probabilistic.

A document with `t` tokens, domain posteriors `p` and sampling rate `r` contributes `r * t * p` expected tokens to
the domains. The rates are fitted by projected gradient descent on the squared error between these totals and their
targets: each step updates every rate along its gradient and clips it to the allowed range.

A rate's gradient is the dot product of `p` and a small vector shared by all documents. Each step therefore costs one
aggregation over a narrow table. Per-document rates are never stored, since the step vectors define the fitted mixture.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    xxhash64,
)

from salesmart.llm.domain_classifier import DomainClassifier
from salesmart.llm.expressions import index_range, text_or_empty, unique_column_name
from salesmart.llm.tasks import map_batches, map_rows, ship_package
from salesmart.storage.scratch import materialize

_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rate model. `expected_tokens` and `target_tokens` have one entry per classifier domain."""

    classifier: DomainClassifier
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...]
    target_tokens: np.ndarray
    expected_tokens: np.ndarray

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute each document's sampling rate from its row of `posteriors`."""
        rates = np.full(len(posteriors), self.first_rate)
        for step in self.steps:
            rates = np.clip(rates + posteriors @ step, 0, self.max_rate)
        return rates


def fit_mixture(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    epochs: float = 1.0,
    max_rate: float = np.inf,
    tolerance: float = 1e-4,
    max_steps: int | None = None,
) -> Mixture:
    """Fit nonnegative sampling rates that split a token budget across domains according to `weights`.

    The budget is `epochs` times the corpus token count. Tokens are split on ASCII whitespace; null and empty texts
    have none. Every row of `docs_df` counts, including duplicates. Weights are normalised to sum to 1, and missing
    domains default to 0. Fitting stops when the largest error or change in the totals is within `tolerance` as a
    fraction of the budget. Infeasible targets get a least-squares approximation. Rates and steps are unbounded unless
    `max_rate` or `max_steps` is set. A warning lists every domain whose `expected_tokens` miss its `target_tokens`.
    """
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains]
    )
    if (
        weights.keys() - set(classifier.domains)
        or domain_weights.min() < 0
        or not domain_weights.sum() > 0
    ):
        raise ValueError(
            f"Weights must be for {classifier.domains}, not negative and not all zero"
        )
    texts_df = docs_df.select(text_or_empty("text").cast("binary"))
    classified_df = map_rows(
        texts_df,
        partial(_classify, classifier),
        "n_tokens long, posteriors array<double>",
    )
    memberships_df = materialize(classified_df, "memberships")

    # Precondition the residuals with the inverse of the overlap matrix. A step size of 1 then reaches the targets
    # unless a rate is clipped, and never overshoots.
    overlap_matrix = _sum_over_batches(
        memberships_df, _compute_overlap_matrix, len(domain_weights) ** 2
    ).reshape(len(domain_weights), -1)
    preconditioner = np.linalg.pinv(overlap_matrix, rcond=1e-9, hermitian=True)
    available_tokens = overlap_matrix.sum(axis=1)
    initial_rate = float(min(epochs, max_rate))
    targets = epochs * available_tokens.sum() * domain_weights / domain_weights.sum()
    mixture = Mixture(
        classifier, initial_rate, max_rate, (), targets, initial_rate * available_tokens
    )
    max_change = np.inf
    while max_steps is None or len(mixture.steps) < max_steps:
        residuals = targets - mixture.expected_tokens
        if min(np.abs(residuals).max(), max_change) <= tolerance * targets.sum():
            break
        next_mixture = replace(
            mixture, steps=(*mixture.steps, preconditioner @ residuals)
        )
        expected = _sum_over_batches(
            memberships_df, partial(_expected_tokens, next_mixture), len(domain_weights)
        )
        mixture, max_change = (
            replace(next_mixture, expected_tokens=expected),
            np.abs(expected - mixture.expected_tokens).max(),
        )
    _warn_of_unmet_targets(mixture, tolerance)
    return mixture


def assign_sampling_rates(
    docs_df: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add `n_tokens`, per-domain `posteriors`, the most likely `domain`, `rate` and `copies` to each document.

    `copies` is the stochastically rounded rate, so its expected value is the rate. The random draw is a hash of
    `seed`, `doc_id` and `text`, so it is stable across retries, handles null ids, and is identical for duplicate rows.
    Null text is treated as empty, and long texts are not truncated. Ties go to the first domain. Empty input gives
    empty output. Other columns pass through, but any with the same name as an output column are overwritten.
    """
    temp_col = unique_column_name(docs_df, "_rated")
    domains = lit(list(mixture.classifier.domains))
    rate_struct = col(temp_col)
    output_columns = {
        "n_tokens": rate_struct["n_tokens"],
        "posteriors": map_from_arrays(domains, rate_struct["posteriors"]),
        "domain": domains[rate_struct["likeliest"]],
        "rate": rate_struct["rate"],
        "copies": _sample_copy_count(rate_struct["rate"], seed),
    }
    return (
        docs_df.withColumn(temp_col, _sampling_rate_column(docs_df, mixture))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def resample(docs_df: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Resample the corpus by emitting each row unchanged `copies` times, as computed by `assign_sampling_rates`."""
    copy_col = unique_column_name(docs_df, "_copy")
    with_counts_df = docs_df.withColumn(
        copy_col,
        _sample_copy_count(_sampling_rate_column(docs_df, mixture)["rate"], seed),
    )
    return with_counts_df.withColumn(
        copy_col, explode(index_range(col(copy_col)))
    ).drop(copy_col)


def _warn_of_unmet_targets(mixture: Mixture, tolerance: float) -> None:
    totals = zip(
        mixture.classifier.domains,
        mixture.expected_tokens,
        mixture.target_tokens,
        strict=True,
    )
    unmet = [
        f"{domain} gets {expected:.0f} tokens instead of {target:.0f}"
        for domain, expected, target in totals
        if abs(expected - target) > tolerance * mixture.target_tokens.sum()
    ]
    if unmet:
        warnings.warn(
            f"The mixture misses its targets: {', '.join(unmet)}",
            RuntimeWarning,
            stacklevel=3,
        )


def _sample_copy_count(rate: Column, seed: int) -> Column:
    uniform_draw = (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    return floor(rate + uniform_draw).cast("int")


def _sampling_rate_column(docs_df: DataFrame, mixture: Mixture) -> Column:
    ship_package(docs_df.sparkSession)

    @arrow_udf(
        "struct<n_tokens: long, posteriors: array<double>, likeliest: int, rate: double>"
    )
    def compute_rate(texts: pa.Array) -> pa.Array:
        tokens, posteriors = zip(
            *_classify(mixture.classifier, ((text.as_py(),) for text in texts)),
            strict=True,
        )
        posterior_matrix = np.stack(posteriors)
        columns = (
            tokens,
            posteriors,
            posterior_matrix.argmax(axis=1).astype(np.int32),
            mixture.rates(posterior_matrix),
        )
        return pa.StructArray.from_arrays(
            [*map(pa.array, columns)], ["n_tokens", "posteriors", "likeliest", "rate"]
        )

    # Mark the UDF nondeterministic so the optimiser doesn't copy it into a filter and classify every text twice.
    return compute_rate.asNondeterministic()(text_or_empty("text").cast("binary"))


def _classify(classifier: DomainClassifier, rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((len(text.split()), classifier.posteriors(text)) for (text,) in rows)


def _compute_overlap_matrix(tokens: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    return ((posteriors.T * tokens) @ posteriors).ravel()


def _expected_tokens(
    mixture: Mixture, tokens: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    return (mixture.rates(posteriors) * tokens) @ posteriors


def _sum_over_batches(
    memberships_df: DataFrame,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `batch_fn` to the token counts and posteriors of each batch and sum the resulting vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in filter(len, batches):
            posteriors = (
                batch["posteriors"].flatten().to_numpy().reshape(len(batch), -1)
            )
            total += batch_fn(batch["n_tokens"].to_numpy(), posteriors)
        yield pa.record_batch([pa.array([total])], ["total"])

    partial_sums_df = map_batches(
        memberships_df, sum_partition, "total array<double>"
    ).select(posexplode("total"))
    sums = dict(partial_sums_df.groupBy("pos").sum("col").collect())
    return np.array([sums.get(pos, 0.0) for pos in range(size)])
