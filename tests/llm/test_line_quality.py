"""Test text metrics against a pure Python reference, and boilerplate removal against hand-computed results."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesmart.llm.line_quality import QualityThresholds, evaluate_document_quality
from salesmart.llm.text_measures import TEXT_METRICS
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    make_dataframe,
    edge_case_documents,
    get_executed_plan,
    uses_python_workers,
    random_sentence,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_python_reference_for_every_row(spark):
    rng = random.Random(1)
    repetitive_texts = [" ".join(rng.choices("abcde", k=size)) for size in range(90)]
    half_repeated_text = " ".join(
        [random_sentence(1, 15), random_sentence(2, 30), random_sentence(1, 15)]
    )
    docs = [
        *edge_case_documents(),
        *enumerate(
            [
                *repetitive_texts,
                half_repeated_text,
                random_sentence(3, 49),
                random_sentence(4, 50),
            ],
            start=100,
        ),
    ]
    quality_df = evaluate_document_quality(
        make_dataframe(spark, [(*doc, None) for doc in docs], SOURCE_DOCUMENT_SCHEMA)
    )
    expected = [(doc_id, *compute_quality_metrics(text or "")) for doc_id, text in docs]
    assert Counter(
        collect_tuples(quality_df, "doc_id", *TEXT_METRICS, "base_failed")
    ) == Counter(expected)
    assert not uses_python_workers(quality_df)
    assert get_executed_plan(quality_df.filter("kept")).count("array_join(lambda") == 1


def test_removes_boilerplate_per_host_and_rejects_documents_with_too_little_text_left(
    spark,
):
    boilerplate = random_sentence(99, 60)
    rows = [
        (
            n,
            f"Posted {n} days ago!\n{random_sentence(n, 90)}\n\n---\n{boilerplate}",
            "blog",
        )
        for n in range(5)
    ]
    rows += [
        (5, f"{random_sentence(5, 59)}\n{boilerplate.upper()}", "blog"),
        (6, f"{random_sentence(6, 20)}\n{boilerplate}", "shop"),
    ]
    rows.append((7, f"{random_sentence(7, 49)}\nposted 12 days ago", "blog"))
    quality_df = evaluate_document_quality(
        make_dataframe(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    )
    assert collect_tuples(quality_df, "doc_id", "text", "n_removed_lines", "kept") == [
        *[(n, f"{random_sentence(n, 90)}\n\n---", 2, True) for n in range(5)],
        (5, random_sentence(5, 59), 1, False),
        (6, rows[6][1], 0, True),
        (7, random_sentence(7, 49), 1, False),
    ]


def test_duplicates_count_once_and_boilerplate_must_exceed_both_thresholds(spark):
    duplicate_rows = [(n, random_sentence(0, 60), None) for n in range(30)]
    shared_line_rows = [
        (n, f"{random_sentence(n, 60)}\n{'in four' if n < 34 else 'in six'}", None)
        for n in range(30, 40)
    ]
    docs_df = make_dataframe(
        spark, duplicate_rows + shared_line_rows, SOURCE_DOCUMENT_SCHEMA
    )

    def get_trimmed_doc_ids(thresholds):
        return [
            n
            for (n,) in collect_tuples(
                evaluate_document_quality(docs_df, limits=thresholds).filter(
                    "n_removed_words > 0"
                ),
                "doc_id",
            )
        ]

    assert get_trimmed_doc_ids(QualityThresholds()) == list(range(34, 40))
    assert get_trimmed_doc_ids(QualityThresholds(line_percent_of_host=60)) == []


def test_handles_column_collisions_and_empty_input(spark):
    docs_df = make_dataframe(
        spark,
        [(1, random_sentence(1, 60), "blog")],
        SOURCE_DOCUMENT_SCHEMA,
        clashing="kept _content _removed line host content",
    )
    assert collect_tuples(
        evaluate_document_quality(docs_df), "kept", "_content", "line"
    ) == [(True, "the caller's", "the caller's")]
    assert evaluate_document_quality(
        make_dataframe(spark, [], SOURCE_DOCUMENT_SCHEMA)
    ).isEmpty()


def test_removes_boilerplate_from_host_with_thousands_of_documents(spark):
    footers = ["in four"] * 4 + ["in five"] * 5 + ["in fifty"] * 50 + [""] * 5941
    rows = [
        (n, f"{random_sentence(n, 55)}\n{footer}", "portal")
        for n, footer in enumerate(footers)
    ]
    trimmed_df = evaluate_document_quality(
        make_dataframe(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    ).filter("n_removed_lines > 0")
    assert collect_tuples(trimmed_df, "doc_id", "text", "kept") == [
        (n, random_sentence(n, 55), True) for n in range(4, 59)
    ]


def test_article_revisions_count_once_but_boilerplate_heavy_pages_count_separately(
    spark,
):
    def make_revision(n):
        words = random_sentence(0, 200).split()
        words[7 * n % 200] = random_sentence(1000 + n, 1)
        return "\n".join(
            " ".join(words[start : start + 50]) for start in range(0, 200, 50)
        )

    articles = [
        *map(make_revision, range(300)),
        *(random_sentence(n, 60) for n in range(1, 5)),
    ]
    rows = [
        (n, f"{article}\nShare this page", "news") for n, article in enumerate(articles)
    ]
    rows += [
        (n, f"{random_sentence(n, 80)}\n{random_sentence(99, 100)}", "shop")
        for n in range(400, 410)
    ]
    assert collect_tuples(
        evaluate_document_quality(make_dataframe(spark, rows, SOURCE_DOCUMENT_SCHEMA)),
        "doc_id",
        "text",
        "kept",
    ) == [
        *[(n, article, True) for n, article in enumerate(articles)],
        *[(n, random_sentence(n, 80), False) for n in range(400, 410)],
    ]
