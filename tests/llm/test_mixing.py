"""Test that fitted sampling rates meet their targets, using two synthetic languages and mixed-language documents."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm.domain_classifier import fit_domain_classifier
from salesmart.llm.mixing import fit_mixture, assign_sampling_rates, resample
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import make_dataframe, edge_case_documents

DOMAIN_ALPHABETS = {"north": "aeknrst", "south": "ilmopuv"}
DOMAINS = (*DOMAIN_ALPHABETS, "unseen")
LABEL_SCHEMA = "doc_id long, domain string"


def random_domain_text(domain, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(DOMAIN_ALPHABETS[domain], k=5))
        for _ in range(rng.randint(20, 80))
    )


TRUE_DOMAINS = {n: "south" if n % 4 == 0 else "north" for n in range(100, 1100)}
SINGLE_DOMAIN_DOCS = [
    (n, random_domain_text(domain, n)) for n, domain in TRUE_DOMAINS.items()
]
MIXED_DOMAIN_DOCS = [
    (n, f"{random_domain_text('north', n)} {random_domain_text('south', -n - 1)}")
    for n in range(2000, 2100)
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_dataframe(
        spark,
        SINGLE_DOMAIN_DOCS + MIXED_DOMAIN_DOCS + edge_case_documents(),
        clashing="rate domain _rated _copy",
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [
        *list(TRUE_DOMAINS.items())[:300],
        (100, "south"),
        (101, None),
        (None, "north"),
        (9999, "north"),
        (102, "west"),
    ]
    return fit_domain_classifier(
        docs, make_dataframe(spark, labels, LABEL_SCHEMA), DOMAINS, max_examples=200
    )


def test_classifier_is_accurate_on_held_out_documents_and_uncertain_on_mixed_domains(
    classifier,
):
    assert all(
        DOMAINS[classifier.posteriors(text.encode()).argmax()] == TRUE_DOMAINS[n]
        for n, text in SINGLE_DOMAIN_DOCS[300:]
    )
    assert (
        np.median(
            [
                classifier.posteriors(text.encode()).max()
                for _, text in MIXED_DOMAIN_DOCS
            ]
        )
        < 0.9
    )


def test_expected_token_counts_meet_targets_and_resampling_follows_rates(
    docs, classifier
):
    mixture = fit_mixture(docs, classifier, {"north": 1, "south": 1}, epochs=0.8)
    rate_rows = collect_dicts(assign_sampling_rates(docs, mixture))
    total_tokens = sum(len((row["text"] or "").encode().split()) for row in rate_rows)
    for domain in DOMAIN_ALPHABETS:
        expected_tokens = sum(
            row["rate"] * row["n_tokens"] * dict(row["posteriors"])[domain]
            for row in rate_rows
        )
        assert expected_tokens == pytest.approx(0.4 * total_tokens, rel=1e-3)
    assert all(
        0 <= row["rate"] <= 4 and abs(row["copies"] - row["rate"]) < 1
        for row in rate_rows
    )
    assert sum(row["copies"] for row in rate_rows) == pytest.approx(
        sum(row["rate"] for row in rate_rows), rel=0.06
    )

    resampled_df = resample(docs, mixture)
    assert resampled_df.columns == docs.columns
    expected_counts = Counter(
        (row["doc_id"], row["text"]) for row in rate_rows for _ in range(row["copies"])
    )
    assert Counter(collect_tuples(resampled_df, "doc_id", "text")) == expected_counts


def test_rates_are_clamped_when_targets_are_infeasible(spark, classifier):
    single_domain_df = make_dataframe(spark, SINGLE_DOMAIN_DOCS)
    mixture = fit_mixture(single_domain_df, classifier, {"south": 1}, max_rate=2)
    for domain, rate in collect_tuples(
        assign_sampling_rates(single_domain_df, mixture), "domain", "rate"
    ):
        assert rate == 2 if domain == "south" else 0 <= rate < 0.01
    assert mixture.expected_tokens[1] < 0.6 * mixture.target_tokens[1]


def test_handles_empty_documents_and_labels(spark):
    empty_df = make_dataframe(spark, [])
    untrained_classifier = fit_domain_classifier(
        empty_df, make_dataframe(spark, [], LABEL_SCHEMA), DOMAINS
    )
    assert untrained_classifier.posteriors(b"any text") == pytest.approx([1 / 3] * 3)
    assert resample(
        empty_df, fit_mixture(empty_df, untrained_classifier, {"north": 1})
    ).isEmpty()
    with pytest.raises(ValueError, match="Weights"):
        fit_mixture(empty_df, untrained_classifier, {"west": 1})


def test_upsamples_rare_domain_to_meet_target(spark, classifier):
    imbalanced_df = make_dataframe(
        spark,
        [
            (n, text)
            for n, text in SINGLE_DOMAIN_DOCS
            if TRUE_DOMAINS[n] == "north" or n % 40 == 0
        ],
    )
    mixture = fit_mixture(imbalanced_df, classifier, {"north": 1, "south": 1})
    assert mixture.expected_tokens[:2] == pytest.approx(
        mixture.target_tokens[:2], rel=1e-3
    )
    token_counts = Counter(
        TRUE_DOMAINS[n]
        for n, text in collect_tuples(resample(imbalanced_df, mixture))
        for _ in text.split()
    )
    assert token_counts["south"] == pytest.approx(token_counts["north"], rel=0.15)


def test_warns_on_unmet_targets(spark, classifier):
    with pytest.warns(RuntimeWarning, match=r"south gets \d+ tokens instead of \d+"):
        fit_mixture(
            make_dataframe(spark, SINGLE_DOMAIN_DOCS),
            classifier,
            {"south": 1},
            max_rate=2,
        )
