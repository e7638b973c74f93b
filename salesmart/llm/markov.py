"""Likelihood ratio scoring of URLs with two character-level variable-order Markov models.

Training counts each character after every context of up to `order` characters, across all examples. Each character
is predicted from its longest observed context. Witten-Bell smoothing interpolates a context's counts with the
prediction of the next lower order.

All counts are stored in a table. The most frequent contexts are also broadcast, so most characters are scored
without a shuffle. Characters that follow a rarer context are scored by joining to the table.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    log,
    md5,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
)

from salesmart.llm.expressions import unique_column_name
from salesmart.llm.tasks import map_batches, ship_package, take_text_batch
from salesmart.operators.joins import lookup_join
from salesmart.storage.scratch import materialize, create_local_dataframe

# Each symbol takes six bits. 0 is reserved so that contexts of different lengths have distinct encodings; the most
# recent character is in the lowest bits. All characters outside the common URL alphabet map to a single symbol.
_BITS_PER_SYMBOL = 6
_NUM_SYMBOLS = 1 << _BITS_PER_SYMBOL
_BOUNDARY, _OTHER = 1, 2
_ALPHABET = (
    string.ascii_lowercase + string.digits + "-._~:/?#[]@!$&'()*+,;=% "
).encode()
_SYMBOL_OF_BYTE = np.full(256, _OTHER, np.int64)
_SYMBOL_OF_BYTE[list(_ALPHABET)] = _SYMBOL_OF_BYTE[list(_ALPHABET.upper())] = (
    np.arange(len(_ALPHABET)) + _OTHER + 1
)
_MAX_ORDER = 63 // _BITS_PER_SYMBOL - 1
_BATCH_BYTES = 1_000_000


@dataclass(frozen=True)
class _FrequentContexts:
    """Broadcast lookup table of probabilities for the most frequent contexts.

    `chances[label, c, s]` is P(s | contexts[c]) under the accepted (0) or rejected (1) model. Bit `s` of
    `extensions[c]` is set if prepending symbol `s` gives a context that was observed but is not in this table.
    """

    order: int
    contexts: np.ndarray
    chances: np.ndarray
    extensions: np.ndarray

    def longest(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and length of the longest stored suffix of each full-order context."""
        match_indices = np.zeros_like(contexts)
        lengths = np.zeros_like(contexts)
        for length in range(1, self.order + 1):
            suffixes = contexts % _NUM_SYMBOLS**length
            indices = np.searchsorted(self.contexts, suffixes).clip(
                max=len(self.contexts) - 1
            )
            is_match = self.contexts[indices] == suffixes
            match_indices[is_match], lengths[is_match] = indices[is_match], length
        return match_indices, lengths

    def log_ratios(self, urls: list[bytes]) -> np.ndarray:
        """Compute the log-likelihood ratio of each URL using only the frequent contexts."""
        symbols, starts, contexts_by_order = _encode_contexts(urls, self.order)
        accepted_probs, rejected_probs = self.chances[
            :, self.longest(contexts_by_order[-1])[0], symbols
        ].astype(np.float64)
        return np.add.reduceat(np.log(rejected_probs / accepted_probs), starts)


@dataclass(frozen=True)
class LikelihoodRatio:
    """Fitted accepted and rejected models, stored as `frequent` contexts plus a count table for any rare ones."""

    spark: SparkSession
    frequent: _FrequentContexts
    rare_counts: DataFrame | None

    @property
    def contexts(self) -> np.ndarray:
        """The contexts that are broadcast."""
        return self.frequent.contexts

    def with_scores(self, df: DataFrame, output_col: str, url: Column) -> DataFrame:
        """Add a column with the per-symbol log-likelihood ratio of `url` (binary, not null).

        The end-of-URL marker counts as a symbol. A positive score means the URL is more likely under the rejected model.
        """
        ship_package(self.spark)
        frequent_broadcast = self.spark.sparkContext.broadcast(self.frequent)

        @arrow_udf("double")
        def log_ratio(urls: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        np.empty(0),
                        *map(
                            frequent_broadcast.value.log_ratios,
                            _batch_urls(urls.to_pylist()),
                        ),
                    ]
                )
            )

        n_symbols = F.length(url) + 1
        if self.rare_counts is None:
            return df.withColumn(output_col, log_ratio(url) / n_symbols)
        join_key = unique_column_name(df, "_digest")
        correction_col = unique_column_name(df, "_rest")
        urls_df = (
            df.select(url.alias("url"))
            .distinct()
            .withColumn("digest", unhex(md5("url")))
        )
        corrections_df = _score_rare_contexts(
            urls_df, frequent_broadcast, self.rare_counts
        ).toDF(join_key, correction_col)
        joined_df = lookup_join(
            df.withColumn(join_key, unhex(md5(url))), corrections_df, [join_key]
        )
        return joined_df.withColumn(
            output_col,
            (log_ratio(url) + coalesce(correction_col, lit(0.0))) / n_symbols,
        ).drop(join_key, correction_col)

    def scores(self, urls: list[bytes]) -> np.ndarray:
        """Score a small list of URLs using `with_scores` and collect the results in input order."""
        urls_df = create_local_dataframe(
            self.spark, enumerate(urls), "place long, url binary"
        )
        return np.array(
            [
                row["score"]
                for row in sorted(
                    self.with_scores(urls_df, "score", col("url")).collect()
                )
            ]
        )


def fit_likelihood_ratio(
    examples_df: DataFrame, order: int, max_contexts: int
) -> LikelihoodRatio:
    """Fit both models on all examples, using the `url` (binary) and `rejected` columns.

    At most `max_contexts` contexts are broadcast. This trades memory for speed and affects scores only through rounding.
    """
    if not 0 <= order <= _MAX_ORDER or max_contexts < 1:
        raise ValueError(
            f"The order must be from 0 to {_MAX_ORDER}, and max_contexts at least 1"
        )
    partial_counts_df = map_batches(
        examples_df,
        partial(_count_ngrams, order),
        "rejected boolean, gram long, count long",
    )
    ngrams_df = partial_counts_df.groupBy("rejected", "gram").agg(
        F.sum("count").alias("count")
    )
    counts_df = materialize(ngrams_df, "grams").withColumn(
        "context", shiftright("gram", _BITS_PER_SYMBOL)
    )
    # A context's suffix always ranks ahead of it: it is at least as frequent, and its smaller encoding breaks ties.
    ranked_df = (
        counts_df.groupBy("context")
        .agg(F.sum("count").alias("total"))
        .orderBy(desc("total"), "context")
    )
    frequent_df = broadcast(
        materialize(ranked_df.limit(max_contexts).select("context"), "contexts")
    )
    frequent_counts = counts_df.join(frequent_df, "context", "left_semi").toArrow()
    rare_counts_df = counts_df.join(frequent_df, "context", "left_anti")

    labels, ngrams, counts = (
        frequent_counts[name].to_numpy() for name in ("rejected", "gram", "count")
    )
    contexts = np.union1d(ngrams >> _BITS_PER_SYMBOL, [0])
    probs = [
        _compute_smoothed_probabilities(
            contexts, ngrams[labels == label], counts[labels == label], order
        )
        for label in (0, 1)
    ]
    mask_table = _build_extension_masks(rare_counts_df, frequent_df).toArrow()
    extension_masks = np.zeros(len(contexts), np.int64)
    extension_masks[np.searchsorted(contexts, mask_table["context"].to_numpy())] = (
        mask_table["symbols"].to_numpy()
    )
    frequent = _FrequentContexts(order, contexts, np.stack(probs), extension_masks)
    return LikelihoodRatio(
        examples_df.sparkSession,
        frequent,
        rare_counts_df if extension_masks.any() else None,
    )


def _build_extension_masks(
    rare_counts_df: DataFrame, frequent_df: DataFrame
) -> DataFrame:
    """For each frequent `context`, build a bitmask of the `symbols` that form a rare context when prepended."""
    oldest_symbol_shift = (
        f"int((length(bin(context)) - 1) div {_BITS_PER_SYMBOL} * {_BITS_PER_SYMBOL})"
    )
    shifts_df = rare_counts_df.selectExpr(
        "context AS rare", f"{oldest_symbol_shift} AS shift"
    )
    split_df = shifts_df.selectExpr(
        "rare % shiftleft(1L, shift) AS context",
        "int(shiftright(rare, shift)) AS symbol",
    )
    bitmask = expr("bit_or(shiftleft(1L, symbol))")
    return (
        split_df.join(frequent_df, "context", "left_semi")
        .groupBy("context")
        .agg(bitmask.alias("symbols"))
    )


def _score_rare_contexts(
    urls_df: DataFrame, shared: Broadcast, rare_counts_df: DataFrame
) -> DataFrame:
    """Compute the log-likelihood ratio correction for each URL with rare contexts, keyed by `digest`.

    Each distinct n-gram is smoothed once, from its longest frequent context up through the longer, rare ones.
    """
    occurrences_df = materialize(
        map_batches(
            urls_df,
            partial(_count_rare_ngrams, shared),
            "digest binary, gram long, times long",
        ),
        "uses",
    )
    schema = "gram long, context long, if_accepted double, if_rejected double"
    expanded_df = map_batches(
        occurrences_df.select("gram").distinct(),
        partial(_expand_longer_contexts, shared),
        schema,
    )
    transitions_df = rare_counts_df.select(
        "context", "rejected", "count", (col("gram") % _NUM_SYMBOLS).alias("symbol")
    )
    symbol_count = F.sum(
        when(col("symbol") == col("gram") % _NUM_SYMBOLS, col("count")).otherwise(0)
    )
    context_stats = struct(
        "context",
        symbol_count.alias("seen"),
        F.sum("count").alias("total"),
        count("*").alias("kinds"),
    )
    ngram_cols = ("gram", "if_accepted", "if_rejected")
    matched_df = lookup_join(expanded_df, transitions_df, ["context"], "inner")
    context_stats_df = matched_df.groupBy(*ngram_cols, "rejected", "context").agg(
        context_stats.alias("level")
    )

    def interpolate(backoff_prob: Column, stats: Column) -> Column:
        return (stats["seen"] + stats["kinds"] * backoff_prob) / (
            stats["total"] + stats["kinds"]
        )

    def compute_log_correction(rejected: bool, base_prob: Column) -> Column:
        stats_by_order = sort_array(
            collect_list(when(col("rejected") == rejected, col("level")))
        )
        return log(aggregate(stats_by_order, base_prob, interpolate) / base_prob)

    correction = compute_log_correction(
        True, col("if_rejected")
    ) - compute_log_correction(False, col("if_accepted"))
    corrections_df = (
        context_stats_df.groupBy(*ngram_cols)
        .agg(correction.alias("term"))
        .select("gram", "term")
    )
    return (
        lookup_join(occurrences_df, corrections_df, ["gram"], "inner")
        .groupBy("digest")
        .agg(F.sum(col("times") * col("term")))
    )


def _count_rare_ngrams(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count occurrences per URL of each full-order n-gram whose longest observed context is rare."""
    frequent = shared.value
    for batch in batches:
        row_offset = 0
        for url_batch in _batch_urls(batch["url"].to_pylist()):
            symbols, starts, (*_, contexts) = _encode_contexts(
                url_batch, frequent.order
            )
            context_indices, lengths = frequent.longest(contexts)
            preceding_symbols = (contexts >> _BITS_PER_SYMBOL * lengths) % _NUM_SYMBOLS
            rare_positions = np.flatnonzero(
                frequent.extensions[context_indices] >> preceding_symbols & 1
            )
            pairs = np.stack(
                [
                    np.searchsorted(starts, rare_positions, "right") - 1,
                    contexts[rare_positions] << _BITS_PER_SYMBOL
                    | symbols[rare_positions],
                ]
            )
            (url_indices, ngrams), counts = np.unique(pairs, axis=1, return_counts=True)
            yield pa.record_batch(
                [batch["digest"].take(row_offset + url_indices), ngrams, counts],
                ["digest", "gram", "times"],
            )
            row_offset += len(url_batch)


def _expand_longer_contexts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each n-gram to one row per context longer than its longest frequent context.

    Each row carries both models' probabilities given that frequent context.
    """
    frequent = shared.value
    for batch in batches:
        ngrams = batch["gram"].to_numpy()
        context_indices, lengths = frequent.longest(ngrams >> _BITS_PER_SYMBOL)
        probs = frequent.chances[:, context_indices, ngrams % _NUM_SYMBOLS].astype(
            np.float64
        )
        for length in range(1, frequent.order + 1):
            is_longer = lengths < length
            columns = [
                ngrams[is_longer],
                (ngrams[is_longer] >> _BITS_PER_SYMBOL) % _NUM_SYMBOLS**length,
                *probs[:, is_longer],
            ]
            yield pa.record_batch(
                columns, ["gram", "context", "if_accepted", "if_rejected"]
            )


def _batch_urls(urls: list[bytes]) -> Iterator[list[bytes]]:
    """Batch URLs by total size, since each character needs about 100 bytes of working memory."""
    indexed_urls = enumerate(urls)
    while url_batch := [url for _, url in take_text_batch(indexed_urls, _BATCH_BYTES)]:
        yield url_batch


def _encode_contexts(
    urls: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the concatenated URL symbols, each URL's start offset, and each position's context at every order."""
    lengths = np.array([len(url) + 1 for url in urls], np.int64)
    starts = np.cumsum(lengths) - lengths
    symbols = _SYMBOL_OF_BYTE[
        np.frombuffer(b"".join(url + b"\0" for url in urls), np.uint8)
    ]
    symbols[starts + lengths - 1] = _BOUNDARY
    positions_in_url = np.arange(len(symbols)) - np.repeat(starts, lengths)
    contexts = [np.zeros_like(symbols)]
    for lag in range(order):
        preceding_symbols = np.where(
            positions_in_url > lag, np.roll(symbols, lag + 1), _BOUNDARY
        )
        contexts.append(contexts[-1] | preceding_symbols << (_BITS_PER_SYMBOL * lag))
    return symbols, starts, contexts


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["rejected"].to_numpy(zero_copy_only=False)
        urls_by_label = {
            label: batch["url"].filter(labels == label).to_pylist()
            for label in (False, True)
        }
        for label, url_batch in (
            (label, url_batch)
            for label, urls in urls_by_label.items()
            for url_batch in _batch_urls(urls)
        ):
            symbols, _, contexts_by_order = _encode_contexts(url_batch, order)
            for contexts in contexts_by_order:
                ngrams, counts = np.unique(
                    contexts << _BITS_PER_SYMBOL | symbols, return_counts=True
                )
                yield pa.record_batch(
                    [np.full(len(ngrams), label), ngrams, counts],
                    ["rejected", "gram", "count"],
                )


def _compute_smoothed_probabilities(
    contexts: np.ndarray, ngrams: np.ndarray, counts: np.ndarray, order: int
) -> np.ndarray:
    """Compute Witten-Bell smoothed probabilities, one row per context.

    Sorted contexts are grouped by increasing length, so each order is smoothed after the one it backs off to.
    """
    table = np.zeros((len(contexts), _NUM_SYMBOLS), np.float32)
    table[
        np.searchsorted(contexts, ngrams >> _BITS_PER_SYMBOL), ngrams % _NUM_SYMBOLS
    ] = counts
    start = 0
    for length in range(order + 1):
        end = np.searchsorted(contexts, _NUM_SYMBOLS**length)
        symbol_counts = table[start:end]
        backoff_indices = np.searchsorted(
            contexts, contexts[start:end] % _NUM_SYMBOLS ** max(length - 1, 0)
        )
        backoff_probs = table[backoff_indices] if length else 1 / _NUM_SYMBOLS
        n_distinct = np.maximum(
            np.count_nonzero(symbol_counts, axis=1, keepdims=True), 1
        ).astype(np.float32)
        table[start:end] = (symbol_counts + n_distinct * backoff_probs) / (
            symbol_counts.sum(axis=1, keepdims=True) + n_distinct
        )
        start = end
    return table
