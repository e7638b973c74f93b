"""Text preprocessing pipeline: quality filtering, near-duplicate removal, domain mixing and tokenization.

Each stage consumes the previous stage's output. All but the last return only the columns of the `documents`
table. See each stage's underlying operator for how it handles nulls, duplicate rows and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from salesmart.llm.corpus_jobs import (
    PIECE_MODEL,
    fit_language_mixture,
    read_table,
    get_tokenizer_path,
)
from salesmart.llm.line_quality import evaluate_document_quality
from salesmart.llm.mixing import resample
from salesmart.llm.near_duplicates import drop_near_duplicates
from salesmart.llm.sentence_pieces import encode_pieces
from salesmart.storage.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are too short, repetitive or lost too much text."""
    filtered_docs = evaluate_document_quality(docs.select(*DOCUMENT_COLUMNS)).filter(
        "kept"
    )
    return filtered_docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=5, similarity_percent=80
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each domain gets its target share of the original token count."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return resample(
        docs, fit_language_mixture(docs, read_table(spark, sf_dir, "labels"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece `ids`, token count and the SHA-256 hash of the decoded text."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_domains),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
