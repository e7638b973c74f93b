"""Test the jobs and pipeline on the sample corpus, and the pipeline stages on edge cases and empty input."""

from __future__ import annotations

import html
import re
import zlib
from functools import partial
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from salesmart.concurrency import run_concurrently
from salesmart.llm import corpus_jobs
from salesmart.llm.__main__ import main
from salesmart.sql_text import load_statement
from salesmart.storage.scratch import materialize
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import (
    make_dataframe,
    edge_case_documents,
    random_sentence,
    tokenizer,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_column_by_id(corpus_dir, table, column):
    rows = pq.read_table(f"{corpus_dir}/{table}.parquet")
    return dict(sorted(zip(rows[0].to_pylist(), rows[column].to_pylist(), strict=True)))


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", ["duplicate_components", "quality_verdicts"])
def test_cli_job_matches_reference_sql(spark, sample_feeds, tmp_path, job):
    main([job, "--corpus", sample_feeds, "--save", str(tmp_path / job)], spark)
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{sample_feeds}/documents.parquet'"
        )
        assert_same_rows(
            pq.read_table(tmp_path / job),
            conn.sql(load_statement(job)).to_arrow_table(),
        )


def test_piece_digests_match_sentencepiece(spark, small_feeds):
    processor = SentencePieceProcessor(model_file=tokenizer(corpus_jobs.PIECE_MODEL))
    expected = []
    for doc_id, text in read_column_by_id(small_feeds, "documents", "text").items():
        ids = processor.encode(text, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(processor.decode(ids)),
            )
        )
    assert collect_tuples(corpus_jobs.piece_round_trip(spark, small_feeds)) == expected


def test_token_file_checksums_match_reference_tokenizer(spark, small_feeds):
    reference_tokenizer = Tokenizer.from_file(tokenizer(corpus_jobs.WORD_TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in read_column_by_id(small_feeds, "documents", "text").items():
        ids = np.array(
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        collect_tuples(corpus_jobs.token_file_round_trip(spark, small_feeds))
        == expected
    )


def test_neighbours_have_high_recall_against_brute_force(spark, large_feeds):
    vectors = np.array(
        list(read_column_by_id(large_feeds, "embeddings", "embedding").values())
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, len(vectors), 20)
        for vec_id in np.argsort(-dot_products[query_id])[:20]
    }
    actual = collect_tuples(
        corpus_jobs.find_embedding_neighbours(spark, large_feeds), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.97 * len(expected)


def test_extracted_page_texts_match_article_content(spark, sample_feeds):
    expected = []
    for page_id, page in read_column_by_id(sample_feeds, "pages", "html").items():
        html_blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in html_blocks
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    assert (
        collect_tuples(
            corpus_jobs.extract_page_texts(spark, sample_feeds),
            "page_id",
            "text",
            "n_chars",
        )
        == expected
    )


def test_detects_licences_in_exactly_the_documents_with_a_notice(spark, sample_feeds):
    notice_pattern = re.compile(
        r"All rights reserved|under the MIT License|License, [Vv]ersion \d|under CC BY\S* 4\.0"
    )
    expected_ids = [
        (n,)
        for n, text in read_column_by_id(sample_feeds, "documents", "text").items()
        if notice_pattern.search(text)
    ]
    assert (
        collect_tuples(
            corpus_jobs.scan_corpus_licences(spark, sample_feeds).filter(
                "licence IS NOT NULL"
            ),
            "doc_id",
        )
        == expected_ids
    )


def test_sampling_rates_meet_domain_weights_and_unlabelled_languages_are_predicted(
    spark, sample_feeds
):
    rate_rows = collect_dicts(corpus_jobs.compute_sampling_rates(spark, sample_feeds))
    total_tokens = sum(row["n_tokens"] for row in rate_rows)
    for domain, weight in corpus_jobs.DOMAIN_WEIGHTS.items():
        assert (
            abs(
                sum(
                    row["n_tokens"] * row["rate"] * row[f"p_{domain}"]
                    for row in rate_rows
                )
                / total_tokens
                - weight
            )
            < 1e-3
        )
    language_by_id = read_column_by_id(sample_feeds, "documents", "lang")
    label_by_id = read_column_by_id(sample_feeds, "labels", "quality")
    held_out = [
        row
        for row in rate_rows
        if row["doc_id"] not in label_by_id and row["domain"] != "noisy"
    ]
    assert (
        np.mean([row["domain"] == language_by_id[row["doc_id"]] for row in held_out])
        > 0.95
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = "Subscribe to our letter"
    original = random_sentence(1, 200)
    texts = {n: f"{random_sentence(n, 80)}\n{footer}" for n in range(100, 110)} | {
        200: original,
        201: f"{original} again",
    }
    rows = [
        (doc_id, text, "en", "blog", None)
        for doc_id, text in [*texts.items(), (200, original)]
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in edge_case_documents()]
    make_dataframe(
        spark, [(100, 1), (101, None)], "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")

    def run_stages(df):
        results = []
        for _, stage in corpus_pipeline.STAGES:
            results.append(df := materialize(stage(spark, df, str(tmp_path)), "stage"))
        return results

    inputs = [
        make_dataframe(spark, rows, DOCUMENT_SCHEMA, clashing="kept ids rate"),
        make_dataframe(spark, [], DOCUMENT_SCHEMA),
    ]
    (clean_df, deduplicated_df, resampled_df, encoded_df), empty_results = (
        run_concurrently(spark, [partial(run_stages, df) for df in inputs])
    )
    assert all(result.isEmpty() for result in empty_results)
    assert (
        clean_df.columns
        == deduplicated_df.columns
        == resampled_df.columns
        == list(corpus_pipeline.DOCUMENT_COLUMNS)
    )
    valid_ids = [(n,) for n in [*range(12, 42), *range(100, 110), 200]]
    assert collect_tuples(clean_df, "doc_id") == [*valid_ids, (200,), (201,)]
    assert collect_tuples(clean_df.filter("doc_id = 100"), "text", "n_chars") == [
        (random_sentence(100, 80), len(random_sentence(100, 80)))
    ]
    assert collect_tuples(deduplicated_df, "doc_id") == valid_ids
    assert (
        set() < set(collect_tuples(resampled_df)) < set(collect_tuples(deduplicated_df))
    )
    expected_digests = [
        (doc_id, digest(text))
        for doc_id, text in collect_tuples(resampled_df, "doc_id", "text")
    ]
    assert collect_tuples(encoded_df, "doc_id", "decoded_sha256") == expected_digests


def test_pipeline_runs_on_the_sample_corpus(spark, small_feeds):
    encoded = collect_dicts(corpus_pipeline.run(spark, small_feeds))
    assert encoded and all(row["n_tokens"] == len(row["ids"]) > 25 for row in encoded)
