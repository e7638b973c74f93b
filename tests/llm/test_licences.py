"""Test licence detection at any position in a text, checking Dice coefficients against a pure Python reference."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest

from salesmart.llm.licence_templates import TEMPLATES, Template
from salesmart.llm.licences import scan_licences
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    make_dataframe,
    edge_case_documents,
    random_words,
    uses_python_workers,
    random_sentence,
)

# Synthetic notices mapped to their expected licence.
NOTICES = {
    "Released under the MIT License.": "MIT",
    " * LICENSED UNDER THE APACHE\n * LICENSE, VERSION 2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Distributed under the GNU General Public License version 2": "GPL-2.0",
    "Licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "(c) 2020 Nobody. All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under the GNU General Public License, version 1": None,
    "Licensed under the Tulip License.": None,
    "All rights of the reserved seats fall under the general public rules.": None,
}


def bigrams(words):
    return set(pairwise(words))


def test_detects_notices_embedded_in_text(spark):
    rows = [
        (n, f"{random_sentence(n, 40)} {notice} {random_sentence(n, 9)}")
        for n, notice in enumerate(NOTICES)
    ]
    result_df = scan_licences(make_dataframe(spark, rows))
    assert collect_tuples(result_df, "doc_id", "licence") == list(
        enumerate(NOTICES.values())
    )
    assert not uses_python_workers(result_df)


def test_each_template_matches_only_itself(spark):
    result_df = scan_licences(
        make_dataframe(
            spark, [(n, template.text) for n, template in enumerate(TEMPLATES)]
        )
    )
    for (_, matches), template in zip(
        collect_tuples(result_df, "doc_id", "matches"), TEMPLATES, strict=True
    ):
        n_words = len(re.findall(r"[^\W_]+", template.text))
        assert matches == [
            {
                "licence": template.licence,
                "dice": 1.0,
                "first_word": 0,
                "n_words": n_words,
            }
        ]


def test_edited_licences_match_when_reference_dice_meets_threshold(spark):
    template_words = random_words(1, 101)
    variants = [
        [
            "changed" if n % 5 == 4 and n < 5 * n_edits else w
            for n, w in enumerate(template_words)
        ]
        for n_edits in range(20)
    ]
    variants += [template_words[:length] for length in range(60, 75)]
    rows = [
        (n, f"{random_sentence(2, 30)} {' '.join(words)} {random_sentence(3, 30)}")
        for n, words in enumerate(variants)
    ]
    result_df = scan_licences(
        make_dataframe(spark, rows), [Template("Own", " ".join(template_words))]
    )
    for (_, dice), words in zip(
        collect_tuples(result_df, "doc_id", "dice"), variants, strict=True
    ):
        expected = (
            2
            * len(bigrams(words) & bigrams(template_words))
            / (len(bigrams(words)) + len(bigrams(template_words)))
        )
        assert dice == (pytest.approx(expected) if expected >= 0.8 else None)


def test_detects_multiple_licences_at_end_of_long_text(spark):
    text = f"{random_sentence(1, 50_000)}\nAll rights reserved.\n{TEMPLATES[0].text}"
    ((matches,),) = collect_tuples(
        scan_licences(make_dataframe(spark, [(1, text)])), "matches"
    )
    actual = [(match["licence"], match["first_word"]) for match in matches]
    assert actual == [("MIT", 50_003), ("LicenseRef-All-Rights-Reserved", 50_000)]


def test_breaks_ties_by_template_order(spark):
    templates = [
        Template("First", "free for all"),
        Template("Second", "free for all"),
        Template("Empty", ""),
    ]
    assert collect_tuples(
        scan_licences(make_dataframe(spark, [(1, "Free for all!")]), templates),
        "licence",
    ) == [("First",)]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    result_df = scan_licences(
        make_dataframe(spark, edge_case_documents(), clashing="licence _matches")
    )
    assert collect_tuples(result_df, "licence", "matches", "_matches") == [
        (None, [], "the caller's")
    ] * len(edge_case_documents())
    assert scan_licences(make_dataframe(spark, [])).isEmpty()


def test_detects_all_notices_in_a_document(spark):
    # Synthetic third-party notices.
    mit = f"Copyright 2020 Foo Inc.\n{TEMPLATES[0].text}\n{random_sentence(1, 60)}\n"
    apache = "Licensed under the Apache License, Version 2.0."
    gpl = "under the GNU General Public License, version"
    licences_by_text = {
        mit * 2: ["MIT"] * 2,
        f"{apache} Copyright 2021 Bar Ltd. {apache}": ["Apache-2.0"] * 2,
        f"Licensed {gpl} 2. {random_sentence(2, 30)} Distributed {gpl} 3.": [
            "GPL-2.0",
            "GPL-3.0",
        ],
        f"Released under the MIT License. {apache}": ["Apache-2.0", "MIT"],
        "All rights reserved. " * 300: ["LicenseRef-All-Rights-Reserved"] * 300,
    }
    actual = collect_tuples(
        scan_licences(make_dataframe(spark, list(enumerate(licences_by_text)))),
        "doc_id",
        "matches",
    )
    assert [[match["licence"] for match in matches] for _, matches in actual] == list(
        licences_by_text.values()
    )
    assert [match["dice"] for _, matches in actual[:2] for match in matches] == [
        1.0
    ] * 4


def test_selects_non_overlapping_spans_best_first_until_none_remain(spark):
    rng = random.Random(1)
    template_words = "a b c d a b e f".split()
    fragments = [
        template_words,
        template_words[:5],
        template_words[2:],
        template_words[:2] * 9,
        ["x"],
        ["y", "e", "f"],
    ]
    texts = [sum(rng.choices(fragments, k=6), []) for _ in range(100)]
    docs_df = make_dataframe(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    for n, matches in collect_tuples(
        scan_licences(docs_df, [Template("Own", " ".join(template_words))]),
        "doc_id",
        "matches",
    ):
        scores = {}
        for end in range(len(texts[n]) + 1):
            for start in range(end):
                span_bigrams = bigrams(texts[n][start:end])
                n_shared = len(span_bigrams & bigrams(template_words))
                if (
                    dice := 2
                    * n_shared
                    / (len(span_bigrams) + len(bigrams(template_words)))
                ) >= 0.8:
                    scores[range(start, end)] = n_shared, dice
        spans = [
            range(match["first_word"], match["first_word"] + match["n_words"])
            for match in matches
        ]
        assert [match["dice"] for match in matches] == pytest.approx(
            [scores[span][1] for span in spans]
        )
        for span in spans:
            assert scores[span] == max(scores.values())
            scores = {
                candidate: score
                for candidate, score in scores.items()
                if set(span).isdisjoint(candidate)
            }
        assert not scores
