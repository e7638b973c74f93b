"""Test that training samples are deterministic and respect their row and byte limits."""

from __future__ import annotations

from salesmart.llm.sampling import bounded_sample, sample_short_texts
from tests.comparing import collect_tuples
from tests.llm.corpus import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    docs_df = make_dataframe(
        spark, [(n, f"text {n}") for n in range(1000)], DOCUMENT_SCHEMA
    )
    sample = collect_tuples(bounded_sample(docs_df, "doc_id", 30))
    assert len(sample) == 30
    assert (
        collect_tuples(bounded_sample(docs_df.repartition(7), "doc_id", 30)) == sample
    )


def test_excludes_texts_over_byte_limit(spark):
    texts = ["", "abcd", "éé", "ééé", "abcde", None]
    docs_df = make_dataframe(
        spark, [(n, texts[n % len(texts)]) for n in range(300)], DOCUMENT_SCHEMA
    )
    expected = [
        row
        for row in collect_tuples(
            bounded_sample(docs_df, "doc_id", 60), "doc_id", "text"
        )
        if row[1] in texts[:3]
    ]
    assert (
        expected
        and collect_tuples(
            sample_short_texts(docs_df, "doc_id", "text", 60, max_bytes=4)
        )
        == expected
    )
    assert sample_short_texts(
        make_dataframe(spark, [], DOCUMENT_SCHEMA), "doc_id", "text", 60, max_bytes=4
    ).isEmpty()
