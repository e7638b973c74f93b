"""Tests for URL rules, character n-gram scoring and held-out accuracy. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm.corpus_jobs import URL_RULES
from salesmart.llm.markov import fit_likelihood_ratio
from salesmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tests.comparing import collect_tuples
from tests.llm.corpus import make_dataframe

LABELED_URL_SCHEMA = "url string, verdict string"
WORDS_BY_VERDICT = {
    ALLOW: ["library", "garden", "history", "news", "shop"],
    BLOCK: ["jackpot", "pills", "free4u", "bet", "shop"],
}


def generate_labeled_urls(seed, count):
    rng = random.Random(seed)
    verdicts = rng.choices([ALLOW, BLOCK], [3, 1], k=count)
    pattern = "https://{}{}.test/{}"
    return [
        (
            pattern.format(
                rng.choice(WORDS_BY_VERDICT[v]),
                rng.randrange(10**4),
                rng.choice(WORDS_BY_VERDICT[v]),
            ),
            v,
        )
        for v in verdicts
    ]


def test_apply_rules_parses_host_and_path_and_picks_longest_match(spark):
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/1?q=/x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, None),
        ("http://É.com/de/\nx#top", "É.com", "/de/\nx", "com/de/", BLOCK),
        ("http://a.com:80/fr/", "a.com:80", "/fr/", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = apply_rules(
        make_dataframe(spark, [row[:1] for row in expected], "url string"), URL_RULES
    )
    assert Counter(collect_tuples(result_df)) == Counter(expected)


@pytest.mark.parametrize(("order", "max_contexts"), [(3, 10**5), (3, 1), (5, 150)])
def test_scores_match_python_witten_bell_reference(spark, order, max_contexts):
    examples = generate_labeled_urls(1, 200)
    counts = defaultdict(Counter)
    for url, verdict in examples:
        padded = "^" * order + url + "^"
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                counts[verdict, padded[pos - length : pos]][padded[pos]] += 1

    def smoothed_prob(verdict, context, symbol):
        backoff_prob = (
            smoothed_prob(verdict, context[1:], symbol) if context else 1 / 64
        )
        freqs = counts[verdict, context]
        return (
            (freqs[symbol] + len(freqs) * backoff_prob) / (freqs.total() + len(freqs))
            if freqs
            else backoff_prob
        )

    def score(url):
        padded = "^" * order + url + "^"
        ngrams = [
            (padded[pos - order : pos], padded[pos])
            for pos in range(order, len(padded))
        ]
        return sum(
            math.log(smoothed_prob(BLOCK, *ngram) / smoothed_prob(ALLOW, *ngram))
            for ngram in ngrams
        ) / len(ngrams)

    train_df = make_dataframe(
        spark,
        [(url.encode(), verdict == BLOCK) for url, verdict in examples],
        "url binary, rejected boolean",
    )
    urls = ["", "ftp://zzz", *(url for url, _ in generate_labeled_urls(2, 30))]
    actual = fit_likelihood_ratio(train_df, order, max_contexts).scores(
        [url.encode() for url in urls]
    )
    assert actual == pytest.approx([score(url) for url in urls], abs=1e-4)


def test_pruned_models_are_accurate_and_calibrated_on_held_out_urls(spark):
    model = fit_url_model(
        make_dataframe(spark, generate_labeled_urls(3, 4000), LABELED_URL_SCHEMA),
        max_contexts=400,
    )
    assert len(model.ratio.contexts) == 400
    holdout_df = make_dataframe(
        spark, generate_labeled_urls(4, 1000), "url string, truth string"
    )
    classified = collect_tuples(
        classify_urls(holdout_df, model), "truth", "verdict", "block_probability"
    )
    labels, predictions, block_probs = map(np.array, zip(*classified, strict=True))
    assert (labels == predictions).mean() > 0.96
    assert block_probs.mean() == pytest.approx((labels == BLOCK).mean(), abs=0.02)
    assert set(
        collect_tuples(
            classify_urls(holdout_df, model, [Rule(ALLOW, "test", "/")]), "verdict"
        )
    ) == {(ALLOW,)}


@pytest.mark.parametrize(
    "examples",
    [[], [(None, BLOCK), ("http://a.test/", BLOCK), ("http://b.test/", None)]],
)
def test_allows_edge_case_urls_when_training_data_lacks_a_class(spark, examples):
    model = fit_url_model(make_dataframe(spark, examples, LABELED_URL_SCHEMA))
    urls = [(None,), ("",), ("",), ("http://漢.test/" + "a" * 100_000,)]
    classified_df = classify_urls(
        make_dataframe(spark, urls, "url string", clashing="verdict host score _score"),
        model,
    )
    assert (
        collect_tuples(classified_df, "verdict", "block_probability", "_score")
        == [(ALLOW, 0.5, "the caller's")] * 4
    )
    assert classify_urls(make_dataframe(spark, [], "url string"), model).isEmpty()


def test_join_and_broadcast_scoring_match_on_edge_case_and_duplicate_urls(spark):
    examples = generate_labeled_urls(5, 300)
    urls = [
        None,
        "",
        "http://漢.test/" + "news12" * 200_000,
        *(url for url, _ in examples[:20] * 2),
    ]
    pages_df = make_dataframe(
        spark,
        list(enumerate(urls)),
        "page_id long, url string",
        clashing="_digest _rest",
    )
    joined, broadcast = (
        collect_tuples(
            classify_urls(pages_df, model),
            "page_id",
            "score",
            "block_probability",
            "verdict",
            "_digest",
            "_rest",
        )
        for model in (
            fit_url_model(
                make_dataframe(spark, examples, LABELED_URL_SCHEMA), max_contexts=limit
            )
            for limit in (50, 10**5)
        )
    )
    assert len(joined) == len(urls)
    assert joined == [pytest.approx(row, abs=1e-4) for row in broadcast]
