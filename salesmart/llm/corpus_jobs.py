"""Jobs that run the operators on a corpus folder, where each table is stored as `<name>.parquet`.

| table           | columns                              |
|-----------------|--------------------------------------|
| `documents`     | doc_id, text, lang, source, n_chars  |
| `labels`        | doc_id, quality (0 or 1)             |
| `pages`         | page_id, url, html                   |
| `embeddings`    | vec_id, embedding                    |
| `conversations` | conv_id, turn, role, text            |

Jobs that produce token ids or formatted texts return their counts and digests, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from salesmart.llm.chat_format import (
    format_reply_trees,
    extract_masked_texts,
    parse_turns,
)
from salesmart.llm.domain_classifier import fit_domain_classifier
from salesmart.llm.licences import scan_licences
from salesmart.llm.line_quality import evaluate_document_quality
from salesmart.llm.main_text import extract_main_text, fit_block_classifier
from salesmart.llm.mixing import Mixture, fit_mixture, assign_sampling_rates
from salesmart.llm.near_duplicates import find_near_duplicates
from salesmart.llm.neighbours import build_index, find_nearest_neighbours
from salesmart.llm.reply_trees import chain_turns
from salesmart.llm.sentence_pieces import encode_pieces
from salesmart.llm.token_store import read_token_store, write_token_store
from salesmart.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from salesmart.storage.scratch import new_scratch_path

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Target shares of the training tokens: high-quality text by language, plus a little noisy text in any language.
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.17, "fr": 0.17, "es": 0.14, "noisy": 0.04}
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def scan_corpus_licences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's best-matching licence, its Dice score and position, and all matched licences."""
    scanned = scan_licences(read_table(spark, corpus_dir, "documents"))
    best_match = get("matches", 0)
    all_licences = array_join(array_distinct("matches.licence"), " ").alias(
        "all_licences"
    )
    return scanned.select(
        "doc_id",
        "licence",
        "dice",
        best_match["first_word"].alias("first_word"),
        all_licences,
    )


def find_embedding_neighbours(
    spark: SparkSession, corpus_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the `k` nearest neighbours by inner product for each embedding whose id is divisible by `query_every`."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % query_every == 0), k
    )


def classify_page_urls(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to character models trained on the rule-labelled URLs."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, fit_url_model(apply_rules(pages, URL_RULES)), URL_RULES
    ).drop("url")


def piece_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece; return the token count and digests of the ids and text."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    decoded = encode_pieces(
        read_table(spark, corpus_dir, "documents"), model_path, decode=True
    )
    return decoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def duplicate_components(
    spark: SparkSession, corpus_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return the smallest id in each document's near-duplicate cluster, and whether the document has that id."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), shingle_words
    )


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's size, repetition and boilerplate removal metrics, and whether it passes the filter."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text", "source")
    return evaluate_document_quality(docs).drop("text", "source")


def token_file_round_trip(
    spark: SparkSession,
    corpus_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and CRC-32 of 32-bit ids."""
    store_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = read_table(spark, corpus_dir, "documents")
    write_token_store(
        docs, store_dir, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=1
    )
    return read_token_store(spark, store_dir, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def compute_sampling_rates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and the sampling rate and copy count that meet `DOMAIN_WEIGHTS`."""
    docs = read_table(spark, corpus_dir, "documents")
    docs_with_rates = assign_sampling_rates(
        docs, fit_language_mixture(docs, read_table(spark, corpus_dir, "labels"))
    )
    posteriors = [
        col("posteriors")[domain].alias(f"p_{domain}") for domain in DOMAIN_WEIGHTS
    ]
    return docs_with_rates.select(
        "doc_id", "source", "n_tokens", "domain", "rate", "copies", *posteriors
    )


def extract_page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text and its length, using a block classifier fitted on the same pages."""
    pages = read_table(spark, corpus_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def fit_language_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit sampling rates to `DOMAIN_WEIGHTS`. Examples are labelled by language, or as "noisy" if low quality."""
    labelled = (
        labels.select("doc_id", "quality")
        .distinct()
        .join(docs.select("doc_id", "lang").distinct(), "doc_id")
    )
    domain = when(col("quality") == 0, "noisy").when(col("quality") == 1, col("lang"))
    classifier = fit_domain_classifier(
        docs, labelled.withColumn("domain", domain), tuple(DOMAIN_WEIGHTS)
    )
    return fit_mixture(docs, classifier, DOMAIN_WEIGHTS)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and parse them back; return counts and digests of the turns and the loss mask's text."""
    formatted = col("formatted")
    parsed = format_reply_trees(chain_turns(turns)).select(
        "conv_id",
        parse_turns(formatted).alias("turns"),
        array_join(extract_masked_texts(formatted, col("loss_spans")), "").alias(
            "trained"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
