"""Test that encoding with the chunk lookup table produces the same token IDs as SentencePiece."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from salesmart.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    make_dataframe,
    edge_case_documents,
    get_executed_plan,
    tokenizer,
)


@pytest.fixture(scope="module")
def model():
    return tokenizer("piece_bpe_32k.model")


@pytest.mark.parametrize("block_chars", [1, 2000, 32_000_000])
def test_token_ids_and_decoded_texts_match_sentencepiece(spark, model, block_chars):
    rng = random.Random(block_chars)
    fragments = [" ", " ", " " * 17, "▁", "\n", "\t", "the", "a", "é", "😀", "12", "."]
    docs = [
        *edge_case_documents(),
        *(
            (n, "".join(rng.choices(fragments, k=rng.randrange(25))))
            for n in range(100, 400)
        ),
    ]
    processor = SentencePieceProcessor(model_file=model)
    expected = [
        (doc_id, processor.encode(text or "", add_eos=True)) for doc_id, text in docs
    ]

    result_df = decode_pieces(
        encode_pieces(
            make_dataframe(spark, docs, clashing="ids block shard"), model, block_chars
        ),
        model,
    )
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in collect_tuples(result_df)
    ) == Counter(
        (doc_id, tuple(ids), processor.decode(ids)) for doc_id, ids in expected
    )


def test_fused_decode_matches_chained_decode_with_one_worker_per_task(spark, model):
    docs_df = make_dataframe(spark, edge_case_documents())
    fused_df = encode_pieces(docs_df, model, decode=True)
    chained_df = decode_pieces(encode_pieces(docs_df, model), model)
    assert "ArrowEvalPython" in get_executed_plan(
        chained_df
    ) and "ArrowEvalPython" not in get_executed_plan(fused_df)
    assert Counter(map(repr, fused_df.collect())) == Counter(
        map(repr, chained_df.collect())
    )
    assert encode_pieces(make_dataframe(spark, []), model, decode=True).isEmpty()


def test_handles_empty_input_and_missing_token_ids(spark, model):
    assert decode_pieces(
        encode_pieces(make_dataframe(spark, []), model), model
    ).isEmpty()
    missing_ids_df = make_dataframe(
        spark, [(1, None), (2, [])], "doc_id long, ids array<int>", clashing="text"
    )
    assert collect_tuples(decode_pieces(missing_ids_df, model), "doc_id", "text") == [
        (1, None),
        (2, ""),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(spark, model):
    """The text is deliberately corrupted for this test."""
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'6120FF' AS string) AS text")
    assert collect_tuples(
        decode_pieces(encode_pieces(invalid_utf8_df, model), model), "text"
    ) == [("a �",)]
