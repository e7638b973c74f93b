"""Filter URLs with allow/block rules, falling back to a character-level classifier when no rule matches."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    lit,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from salesmart.llm.expressions import text_or_empty, unique_column_name
from salesmart.llm.logistic import fit_logistic
from salesmart.llm.markov import LikelihoodRatio, fit_likelihood_ratio
from salesmart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5
# Calibration uses a histogram of rounded scores, whose size doesn't depend on the number of URLs.
_SCORE_DECIMALS = 3


class Rule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A calibrated URL classifier. The log odds of rejection are `slope * score + intercept`, scored by `ratio`."""

    ratio: LikelihoodRatio
    slope: float
    intercept: float


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, and the matching `rule` and `verdict` (null if none matches).

    The host follows the first `://` and is ASCII-lowercased. If the URL is null or has no `://`, host and path
    are empty. The longest matching rule applies, with ties broken by list order. Rules are inlined into the query
    plan, so keep the list short. Other columns pass through, unless an output column of the same name replaces them.
    """
    url = text_or_empty("url")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    null_str = lit(None).cast("string")
    return parsed.withColumns(
        {
            "rule": coalesce(
                *(
                    when(_matches_rule(rule), rule.host + rule.path)
                    for rule in sorted_rules
                ),
                null_str,
            ),
            "verdict": coalesce(
                *(when(_matches_rule(rule), rule.verdict) for rule in sorted_rules),
                null_str,
            ),
        }
    )


def fit_url_model(
    examples: DataFrame, order: int = 5, max_contexts: int = 50_000
) -> UrlModel:
    """Fit a classifier on rows of `url` and `verdict` (allow or block), ignoring other verdicts and duplicate rows.

    80% of the URLs train the character models, which keep every context of up to `order` characters. The holdout
    set calibrates scores into probabilities with Platt scaling; if it is missing a class, all examples are used
    instead. If those are also missing a class, the model predicts a probability of 0.5 for every URL.
    The `max_contexts` most frequent contexts are broadcast and the rest are joined, which doesn't affect the scores.
    """
    labelled = examples.filter(col("verdict").isin(ALLOW, BLOCK))
    url_labels = labelled.select(
        _url_bytes().alias("url"), (col("verdict") == BLOCK).alias("rejected")
    )
    deduplicated = materialize(url_labels.distinct(), "urls")
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    ratio = fit_likelihood_ratio(deduplicated.filter(~is_holdout), order, max_contexts)

    rounded_score = F.round("score", _SCORE_DECIMALS).alias("score")
    for calibration_set in (deduplicated.filter(is_holdout), deduplicated):
        scored = ratio.with_scores(calibration_set, "score", col("url")).select(
            rounded_score, "rejected"
        )
        histogram = sorted(scored.groupBy("score", "rejected").count().collect())
        if len({row["rejected"] for row in histogram}) == 2:
            return UrlModel(ratio, *_calibrate(*np.array(histogram, np.float64).T))
    return UrlModel(ratio, 0.0, 0.0)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Run `apply_rules`, add `score` and `block_probability`, and use the model's `verdict` where no rule matches.

    The model blocks a URL only if its probability is strictly greater than `threshold`. Null URLs are scored as
    empty strings, and long URLs are not truncated. Rows are classified independently, so ids and duplicate rows
    have no effect. Empty input returns an empty result.
    """
    tmp_col = unique_column_name(pages, "_score")
    scored = apply_rules(model.ratio.with_scores(pages, tmp_col, _url_bytes()), rules)
    probability = 1 / (1 + exp(-(model.slope * col(tmp_col) + model.intercept)))
    verdict = coalesce("verdict", when(probability > threshold, BLOCK).otherwise(ALLOW))
    return scored.withColumns(
        {"verdict": verdict, "score": col(tmp_col), "block_probability": probability}
    ).drop(tmp_col)


def _matches_rule(rule: Rule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )


def _url_bytes() -> Column:
    return text_or_empty("url").cast("binary")


def _calibrate(
    scores: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept.

    Targets are smoothed away from 0 and 1, which keeps the slope finite when the classes are perfectly separable.
    """
    n_rejected = counts @ labels
    n_accepted = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    slope, intercept = fit_logistic(
        features, targets, counts, prior=np.zeros(2), penalty=1e-9
    )
    return float(slope), float(intercept)
