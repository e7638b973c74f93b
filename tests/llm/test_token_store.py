"""Test that full and single-document reads of a token store return the reference tokenizer's exact token IDs."""

from __future__ import annotations

import json
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from tokenizers import Tokenizer

from salesmart.llm.token_store import read_token_store, write_token_store
from salesmart.llm.word_encoder import WordEncoder
from tests.comparing import collect_tuples
from tests.llm.corpus import (
    make_dataframe,
    edge_case_documents,
    random_sentence,
    tokenizer,
)

WORD_TOKENIZER = "word_bpe_49k.json"
SHORT_DOCUMENTS = [
    (n, f"{random_sentence(n % 37, 12)} {random_sentence(n % 41, 12)}")
    for n in range(100, 900)
]
DOCS = edge_case_documents() + SHORT_DOCUMENTS


def reference_token_ids(tokenizer_name, texts):
    reference_tokenizer = Tokenizer.from_file(tokenizer(tokenizer_name))
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_store(
        make_dataframe(spark, DOCS, clashing="ids start file"),
        str(store_dir),
        tokenizer(WORD_TOKENIZER),
        end_id=1,
    )
    return store_dir


def test_round_trip_stores_tokens_in_doc_id_order(spark, store):
    starts, doc_ids, token_ids = zip(
        *collect_tuples(read_token_store(spark, str(store)), "start", "doc_id", "ids"),
        strict=True,
    )
    expected = zip(
        DOCS,
        reference_token_ids(WORD_TOKENIZER, [text for _, text in DOCS]),
        strict=True,
    )
    actual = Counter(zip(doc_ids, map(tuple, token_ids), strict=True))
    assert actual == Counter((doc_id, (*ids, 1)) for (doc_id, _), ids in expected)
    assert list(doc_ids) == [*sorted(doc_ids[:-2]), None, None]
    assert list(starts) == [0, *accumulate(map(len, token_ids[:-1]))]


def test_single_document_read_needs_only_its_frame_and_the_dictionary(spark, store):
    dictionary = (store / "dictionary.zstd").read_bytes()
    (entry,) = pq.read_table(
        store / "index", filters=[("doc_id", "=", 500)]
    ).to_pylist()
    shard = (store / "shards" / entry["file"]).read_bytes()
    assert shard[:32] == sha256(dictionary).digest()

    stored_frame = shard[entry["offset"] : entry["offset"] + entry["size"]]
    serialised = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(stored_frame)
    ids = np.frombuffer(
        serialised, json.loads((store / "manifest.json").read_text())["id_type"]
    )
    assert collect_tuples(
        read_token_store(spark, str(store), "doc_id = 500"), "ids"
    ) == [(ids.tolist(),)]
    assert len(stored_frame) < len(zstandard.compress(serialised)) / 2


def test_rejects_overwrite_and_mismatched_dictionary(spark, store, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_store(
            make_dataframe(spark, []), str(store), tokenizer(WORD_TOKENIZER), end_id=1
        )
    (tmp_path / "manifest.json").write_bytes((store / "manifest.json").read_bytes())
    (tmp_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path))


@pytest.mark.parametrize(("rows", "expected"), [([], []), ([(3, None)], [(3, 0, [1])])])
def test_handles_too_few_rows_to_train_a_dictionary(spark, tmp_path, rows, expected):
    write_token_store(
        make_dataframe(spark, rows), str(tmp_path), tokenizer(WORD_TOKENIZER), end_id=1
    )
    assert collect_tuples(read_token_store(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_with_full_cache_and_significant_whitespace(
    name, monkeypatch
):
    monkeypatch.setattr("salesmart.llm.word_encoder._MOST_WORDS_IN_MEMORY", 20)
    rng = random.Random(1)
    fragments = [
        *"  \n\x1c\xa0aAJsSÉßÿ×1.,!'<|\u030c\u0338",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        *(text or "" for _, text in DOCS),
        *("".join(rng.choices(fragments, k=8)) for _ in range(3000)),
    ]
    encoder = WordEncoder(Path(tokenizer(name)).read_text(encoding="utf-8"))
    actual = [
        np.frombuffer(encoder.encode([text.encode()])[0], encoder.id_type).tolist()
        for text in texts
    ]
    assert actual == reference_token_ids(name, texts)
